"""Card payments scored for fraud as they arrive, by a model of the day before.

Each micro-batch scores the payments that no earlier batch has, and keeps them in its own
partition; a batch replayed after a stop rewrites that partition alone. Where copies of a payment
differ, the earliest counts: an earlier copy that arrives late is scored and takes its place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.core import elapsed_hour
from stratum.operators.clean import first_per_key
from stratum.session import path_exists
from stratum.streaming.sinks import run_to_end, upsert_writer

DAY = 86_400
INPUTS = [*[f"v{i}" for i in range(1, 29)], "amount"]
SCORED = "txn_id long, time double, amount double, score double"


def _inputs(payments: DataFrame) -> DataFrame:
    return payments.select("*", F.coalesce(elapsed_hour("time").cast("double"), F.lit(0.0)).alias("_hour"),
                           *[F.coalesce(c, F.lit(0.0)).alias(f"_{c}") for c in INPUTS])


def first_day_model(payments: DataFrame, path: str) -> PipelineModel | None:
    """The fraud model of the first day, loaded from ``path`` or fitted and saved there.

    None if that day holds no fraud, or nothing else.
    """
    if path_exists(payments.sparkSession, path):
        return PipelineModel.load(path)
    day = first_per_key(payments.where(F.col("time").isNotNull()), ["txn_id"], ["time"])
    day = _inputs(day.where((F.col("time") < DAY) & F.col("class").isNotNull())).checkpoint()
    if day.select("class").distinct().count() < 2:
        return None
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["_hour", *[f"_{c}" for c in INPUTS]], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="class", regParam=0.001)]).fit(day)
    model.save(path)
    return PipelineModel.load(path)


def score_batch(batch: DataFrame, batch_id: int, model: PipelineModel | None, table: str) -> None:
    """Score the batch's payments that no earlier batch holds at the same time or before."""
    spark = batch.sparkSession
    payments = first_per_key(batch.where(F.col("time").isNotNull()), ["txn_id"], ["time"])
    if path_exists(spark, table):
        known = spark.read.schema(SCORED + ", batch_id long").parquet(table).where(
            F.col("batch_id") < batch_id).select(F.col("txn_id").alias("_id"), F.col("time").alias("_t"))
        payments = payments.join(known, F.col("txn_id").eqNullSafe(F.col("_id"))
                                 & (F.col("_t") <= F.col("time")), "left_anti")
    if model is None:
        scored = payments.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(_inputs(payments)).withColumn(
            "score", vector_to_array("probability")[1])
    upsert_writer(table)(scored.select("txn_id", "time", "amount", "score").checkpoint(), batch_id)


def run_scoring(spark: SparkSession, payments: DataFrame, model: PipelineModel | None, folder: str) -> DataFrame:
    """Score what the payment stream holds beyond the last commit; returns the payments after the first day."""
    table = f"{folder}/scored"
    run_to_end(payments.writeStream.foreachBatch(
        lambda batch, batch_id: score_batch(batch, batch_id, model, table))
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    if not path_exists(spark, table):
        return spark.createDataFrame([], SCORED + ", alert boolean")
    scored = spark.read.schema(SCORED + ", batch_id long").parquet(table).drop("batch_id")
    return first_per_key(scored, ["txn_id"], ["time"]).where(F.col("time") >= DAY).select(
        "txn_id", "time", "amount", "score", (F.col("score") >= 0.5).alias("alert"))
