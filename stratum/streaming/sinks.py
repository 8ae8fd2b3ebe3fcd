"""Upsert sinks for streaming aggregates, built on ``foreachBatch`` and Parquet.

Each micro-batch writes its updated result rows into its own ``batch_id``
partition with dynamic partition overwrite. A batch that is replayed after a
failure rewrites the same partition, so the sink stays exactly-once together
with the query's checkpoint. Readers take, per key, the row of the latest
batch: that is the upserted table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import path_exists


def upsert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending one idempotent partition per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    return write


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str],
                  values: Sequence[str], schema: str) -> DataFrame:
    """Per key, the values written by the latest batch; empty when nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema + ", batch_id long").parquet(path)
    latest = F.max(F.struct("batch_id", *values)).alias("_r")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_r.{v}").alias(v)
                                                         for v in values])


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
