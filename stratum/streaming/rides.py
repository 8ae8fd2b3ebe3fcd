"""Streaming ride counts per start station and hour.

Rides are read as a file stream and counted in one-hour tumbling windows
per start station, distinct by ride_id. The event-time watermark bounds the
window state: a ride arriving more than the watermark delay behind the
newest ride is dropped, and so is a repeat arriving after its hour's state
has expired (it would only have been counted twice). Results are upserted per station and
hour, and the checkpoint lets a stopped query resume without counting
anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.streaming.sinks import read_upserted, run_to_end, upsert_writer

# Late rides arrive up to 10 days behind later ones; one day of margin on top.
RIDE_WATERMARK = "11 days"
STATION_HOUR_SCHEMA = ("station_id string, hour_start timestamp_ntz, n_rides long, "
                       "casual_rides long")


def event_time(ntz: str) -> F.Column:
    """A wall-clock timestamp without zone read as a UTC instant, for watermarks."""
    return F.timestamp_micros(F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ntz)))


def wall_clock(instant: F.Column) -> F.Column:
    """The inverse of ``event_time``: a UTC instant back to a timestamp without zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def station_hour_counts(rides: DataFrame, watermark: str = RIDE_WATERMARK) -> DataFrame:
    """Distinct rides and casual rides per start station and hour of a ride stream.

    Each station-hour keeps the set of its ride ids in state, so a repeated
    row, or a copy of a ride arriving in a later batch, is counted once. The
    set is bounded by the rides one station starts in one hour, and the
    watermark drops it once the hour can receive no more rides.
    """
    timed = (rides.where(F.col("start_station_id").isNotNull())
             .withColumn("_et", event_time("started_at")).withWatermark("_et", watermark))
    casual = F.when(F.col("member_casual") == "casual", F.col("ride_id"))
    return timed.groupBy(F.col("start_station_id").alias("station_id"),
                         F.window("_et", "1 hour").alias("w")).agg(
        F.size(F.collect_set("ride_id")).cast("long").alias("n_rides"),
        F.size(F.collect_set(casual)).cast("long").alias("casual_rides")).select(
        "station_id", wall_clock(F.col("w.start")).alias("hour_start"), "n_rides",
        "casual_rides")


def run_station_hours(spark: SparkSession, rides: DataFrame, sink_path: str, checkpoint: str) -> DataFrame:
    """Process all that the ride stream offers now, then return the upserted station-hour table.

    Rerunning after a stop resumes from ``checkpoint``.
    """
    query = (station_hour_counts(rides).writeStream.outputMode("update")
             .foreachBatch(upsert_writer(sink_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return read_upserted(spark, sink_path, ["station_id", "hour_start"],
                         ["n_rides", "casual_rides"], STATION_HOUR_SCHEMA)
