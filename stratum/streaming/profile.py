"""A profile of rides kept up to date from stored sketches, so that no file is read twice.

Each batch of new files leaves one small summary a month: a count, HyperLogLog
sketches of the distinct rides and stations, and a KLL sketch of the durations. Summaries of any number of
batches combine into the profile of a month, or of all rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.core import duration_minutes
from stratum.session import path_exists
from stratum.streaming.sinks import run_to_end, upsert_writer

#: Sizes of the sketches: a standard error of 1.2% for distinct counts, and ranks within 0.4% for quantiles.
HLL_BITS, KLL_ITEMS = 13, 800

PROFILE = "ride_month date, n_rows long, approx_rides long, approx_stations long, p50 double, p90 double"


def summarise(rides: DataFrame) -> DataFrame:
    """One summary per month of the rides' start."""
    minutes = duration_minutes("started_at", "ended_at")
    return rides.groupBy(F.trunc("started_at", "month").alias("ride_month")).agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg("ride_id", F.lit(HLL_BITS)).alias("rides"),
        F.hll_sketch_agg("start_station_id", F.lit(HLL_BITS)).alias("stations"),
        F.kll_sketch_agg_double(F.when(minutes > 0, minutes), F.lit(KLL_ITEMS)).alias("minutes"))


def combined(summaries: DataFrame) -> DataFrame:
    """Profile of each month, and of all months under a null one."""
    every = summaries.withColumn("ride_month", F.lit(None).cast("date"))
    merged = [rows.groupBy("ride_month").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("rides").alias("rides"), F.hll_union_agg("stations").alias("stations"),
        F.kll_merge_agg_double("minutes", F.lit(KLL_ITEMS)).alias("minutes")) for rows in (summaries, every)]
    some = F.kll_sketch_get_n_double("minutes") > 0

    def quantile(rank: float) -> F.Column:
        return F.when(some, F.kll_sketch_get_quantile_double(F.when(some, F.col("minutes")), F.lit(rank)))

    return merged[0].unionByName(merged[1]).select(
        "ride_month", "n_rows", F.hll_sketch_estimate("rides").alias("approx_rides"), F.hll_sketch_estimate("stations").alias("approx_stations"),
        quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def run_profile(spark: SparkSession, rides: DataFrame, folder: str) -> DataFrame:
    """Summarise what the ride stream holds beyond the last commit, and combine all summaries."""
    table = f"{folder}/summaries"
    write = upsert_writer(table)
    run_to_end(rides.writeStream.foreachBatch(lambda batch, number: write(summarise(batch), number))
               .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    if not path_exists(spark, table):
        return spark.createDataFrame([], PROFILE)
    summaries, profiles = spark.read.parquet(table), f"{folder}/profiles"
    last = summaries.agg(F.max("batch_id")).first()[0]
    # Merging quantile sketches involves chance: without new files, the profile stays the one written before.
    if not path_exists(spark, f"{profiles}/batch_id={last}"):
        upsert_writer(profiles)(combined(summaries), last)
    return spark.read.schema(PROFILE + ", batch_id long").parquet(profiles).where(F.col("batch_id") == last).drop("batch_id")
