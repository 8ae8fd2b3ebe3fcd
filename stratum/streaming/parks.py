"""Streaming mean occupancy rate per car park and hour, with late readings merged.

Within a car park and hour, a reading is identified by its timestamp and,
when copies differ, the one with the greatest occupancy counts. That rule
needs the hour's readings, so each (car park, hour) keeps the set of them
(about two readings an hour) as its aggregation state. The state of an
hour is dropped once the event-time watermark passes the end of the hour;
readings of such hours are dropped too. Each update emits
the hour's reading count and mean rate, upserted into the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.streaming.rides import event_time, wall_clock
from stratum.streaming.sinks import read_upserted, run_to_end, upsert_writer

# Readings arrive up to five days late; one day of margin on top.
PARK_WATERMARK = "6 days"
HOURLY_SCHEMA = ("system_code_number string, hour_start timestamp_ntz, n_readings long, "
                 "mean_rate double")


def hourly_rate(readings: DataFrame, watermark: str = PARK_WATERMARK) -> DataFrame:
    """Reading count and mean clamped rate per car park and hour of a reading stream."""
    timed = readings.withColumn("_et", event_time("last_updated")).withWatermark("_et", watermark)
    hours = timed.groupBy("system_code_number", F.window("_et", "1 hour").alias("w")).agg(
        F.sort_array(F.collect_set(F.struct("last_updated", "occupancy", "capacity"))).alias("_copies"))
    # In this order, the copy that counts is the last one of its timestamp.
    counted = F.filter("_copies", lambda r, i: (r["capacity"] > 0) & ~r["last_updated"].eqNullSafe(
        F.get("_copies", i + 1)["last_updated"]))
    rates = F.transform(counted, lambda r: F.least(F.greatest(r["occupancy"] / r["capacity"], F.lit(0.0)), F.lit(1.0)))
    return (hours.select("system_code_number", wall_clock(F.col("w.start")).alias("hour_start"), rates.alias("_rates"))
            .where(F.size("_rates") > 0)
            .select("system_code_number", "hour_start", F.size("_rates").cast("long").alias("n_readings"),
                    (F.aggregate("_rates", F.lit(0.0), lambda total, x: total + x) / F.size("_rates")).alias("mean_rate")))


def run_hourly_rate(spark: SparkSession, readings: DataFrame, sink_path: str, checkpoint: str) -> DataFrame:
    """Process all that the stream of readings offers now, then return the upserted hourly table."""
    query = (hourly_rate(readings).writeStream.outputMode("update")
             .foreachBatch(upsert_writer(sink_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return read_upserted(spark, sink_path, ["system_code_number", "hour_start"],
                         ["n_readings", "mean_rate"], HOURLY_SCHEMA)
