"""Car-park occupancy: a clean half-hour panel, daily series analysis, forecasts and a model.

Readings are reduced to one row per car park and half-hour slot before any
per-park work, so a car park's series holds at most 48 rows a day however
many raw readings (or repeats) arrive. Daily analyses run on one row per
park and day.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.forecast import forecast_arima, partial_autocorrelation, residual_diagnostics
from stratum.operators.timeseries import (autocorrelation, forecast_errors,
                                          residual_anomalies, seasonal_decompose)
from stratum.session import path_exists, table_folder
from stratum.sources.tables import load, load_stream

SLOT_MINUTES = 30
PERIOD = 7
FORECAST_DAYS = 14
ANOMALY_K = 1.5
MAX_LAG = 20
PANEL_COLUMNS = ["system_code_number", "slot", "capacity", "occupancy", "rate", "clamped"]
_EPOCH = dt.datetime(1970, 1, 1)


def readings(raw: DataFrame) -> DataFrame:
    """Repeated rows count once; for one park and time, the greatest occupancy counts."""
    best = F.max(F.struct("occupancy", "capacity")).alias("_r")
    return raw.groupBy("system_code_number", "last_updated").agg(best).select(
        "system_code_number", "last_updated", F.col("_r.capacity").alias("capacity"),
        F.col("_r.occupancy").alias("occupancy"))


def round_to_slot(ts: str | Column, minutes: int = SLOT_MINUTES) -> Column:
    """Timestamp rounded to the nearest ``minutes`` boundary; half-way rounds up."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = minutes * 60_000_000
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)
    slot_micros = F.floor((micros + F.lit(step // 2)) / F.lit(step)) * F.lit(step)
    return F.timestamp_add("MICROSECOND", slot_micros, F.lit(_EPOCH).cast("timestamp_ntz"))


def occupancy_rate(occupancy: str | Column, capacity: str | Column) -> tuple[Column, Column]:
    """Rate clamped to [0, 1] (null when capacity <= 0) and whether clamping changed it."""
    o = F.col(occupancy) if isinstance(occupancy, str) else occupancy
    c = F.col(capacity) if isinstance(capacity, str) else capacity
    raw = F.when(c > 0, o.cast("double") / c)
    rate = F.when(raw < 0, F.lit(0.0)).when(raw > 1, F.lit(1.0)).otherwise(raw)
    return rate, F.coalesce((raw < 0) | (raw > 1), F.lit(False))


def slot_panel(reads: DataFrame) -> DataFrame:
    """Per park and slot, the latest reading in the slot, with its rate and clamp flag.

    Keeps ``last_updated`` so that a later run can merge late readings.
    """
    latest = F.max(F.struct("last_updated", "capacity", "occupancy")).alias("_r")
    per_slot = reads.groupBy("system_code_number",
                             round_to_slot("last_updated").alias("slot")).agg(latest)
    rate, clamped = occupancy_rate("_r.occupancy", "_r.capacity")
    return per_slot.select("system_code_number", "slot",
                           F.col("_r.capacity").alias("capacity"),
                           F.col("_r.occupancy").alias("occupancy"), rate.alias("rate"),
                           clamped.alias("clamped"),
                           F.col("_r.last_updated").alias("last_updated"))


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The half-hour panel computed from the raw readings (nothing written)."""
    return slot_panel(readings(load(spark, data_dir, "park_occupancy")))


def merge_panel(spark: SparkSession, panel: DataFrame, path: str) -> DataFrame:
    """Merge a freshly computed panel into the stored one and rewrite it.

    For each park and slot the reading with the latest ``last_updated`` wins,
    so readings that arrived late move into their earlier slots and rerunning
    with the same input leaves the table unchanged. The merged rows are
    checkpointed before the folder is replaced, because they are read from it.
    Partitions are days; with dynamic partition overwrite only days present
    in the merge are rewritten.
    """
    merged = panel
    if path_exists(spark, path):
        stored = spark.read.schema(panel.schema).parquet(path).select(*panel.columns)
        both = stored.unionByName(panel)
        latest = F.max(F.struct("last_updated", "capacity", "occupancy", "rate", "clamped"))
        merged = both.groupBy("system_code_number", "slot").agg(latest.alias("_r")).select(
            "system_code_number", "slot", "_r.capacity", "_r.occupancy", "_r.rate",
            "_r.clamped", "_r.last_updated")
        merged = merged.checkpoint()
    (merged.withColumn("slot_date", F.to_date("slot")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("slot_date").parquet(path))
    return spark.read.schema(panel.schema).parquet(path).select(*panel.columns)


def _panel_path(spark: SparkSession, data_dir: str) -> str:
    # One stored panel per input location, so reruns over the same input merge.
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return table_folder(spark, "park_occupancy_clean", f"panel-{tag}")


def park_occupancy_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean half-hour panel of car-park readings, merged into the stored panel table."""
    panel = merge_panel(spark, clean_panel(spark, data_dir), _panel_path(spark, data_dir))
    return panel.select(*PANEL_COLUMNS)


def park_stream_hourly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming mean occupancy rate per car park and hour, late readings merged.

    The readings table is consumed as a file stream; the checkpoint and the
    upserted result live in stable folders for this input, so a rerun
    resumes where the last one stopped and counts nothing twice.
    """
    from stratum.streaming.parks import run_hourly_rate

    base = _panel_path(spark, data_dir).replace("/panel-", "/hourly-rate-")
    return run_hourly_rate(spark, load_stream(spark, data_dir, "park_occupancy"), f"{base}/table",
                           f"{base}/checkpoint")


def daily_rate(panel: DataFrame) -> DataFrame:
    """Mean rate per park and date; days without readings are absent."""
    return panel.groupBy("system_code_number", F.to_date("slot").alias("day")).agg(
        F.avg("rate").alias("y")).where(F.col("y").isNotNull())


def park_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean rate split into a 7-row centred trend, weekly season and residual."""
    y = daily_rate(clean_panel(spark, data_dir))
    return seasonal_decompose(y, ["system_code_number"], "day", "y", PERIOD)


def park_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of each park's daily rate for lags 0..20 with the 95% band."""
    y = daily_rate(clean_panel(spark, data_dir))
    return autocorrelation(y, ["system_code_number"], "day", "y", MAX_LAG)


_FORECAST_SCHEMA = T.StructType([
    T.StructField("system_code_number", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("y", T.DoubleType()), T.StructField("forecast", T.DoubleType()),
    T.StructField("fitted", T.BooleanType())])


def _trend_weekday_fit(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least-squares trend plus weekday effects on all but the last 14 days of one park."""
    pdf = pdf.sort_values("day").reset_index(drop=True)
    n = len(pdf)
    days = pd.to_datetime(pdf["day"])
    t = ((days - days.iloc[0]).dt.days.to_numpy(dtype=np.float64)) if n else np.zeros(0)
    wd = days.dt.weekday.to_numpy()
    x = np.column_stack([np.ones(n), t] + [(wd == d).astype(float) for d in range(1, 7)])
    fitted = np.arange(n) < max(n - FORECAST_DAYS, 0)
    y = pdf["y"].to_numpy(dtype=np.float64)
    if fitted.sum() >= 1:
        beta, *_ = np.linalg.lstsq(x[fitted], y[fitted], rcond=None)
        pred = x @ beta
    else:
        pred = np.full(n, np.nan)
    return pd.DataFrame({"system_code_number": pdf["system_code_number"], "day": pdf["day"],
                         "y": y, "forecast": pred, "fitted": fitted})


def park_forecast_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend and weekday forecast of each park's daily rate, with outlying errors flagged.

    The model is fitted per park (one small least-squares solve over its
    days, in pandas); errors and the mean +- 1.5 std band over the fitted
    days are window expressions.
    """
    y = daily_rate(clean_panel(spark, data_dir))
    fc = y.groupBy("system_code_number").applyInPandas(_trend_weekday_fit, _FORECAST_SCHEMA)
    errs = fc.select("*", *[e.alias(n) for n, e in forecast_errors("forecast", "y").items()])
    flagged = errs.withColumn("anomaly", residual_anomalies(errs, ["system_code_number"],
                                                            "error_abs", ANOMALY_K, "fitted"))
    return flagged.select("system_code_number", "day", "y", "forecast", "error_abs",
                          "error_rel", F.coalesce("anomaly", F.lit(False)).alias("anomaly"))


def park_occupancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees for the slot rate from park, capacity, weekday and time of day.

    Slots in ISO weeks divisible by 4 are held out for validation; the car
    park enters as an indexed categorical feature.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    panel = clean_panel(spark, data_dir).where(F.col("rate").isNotNull())
    rows = panel.select(
        "system_code_number", "slot", "rate", F.col("capacity").cast("double").alias("cap"),
        F.weekday("slot").cast("double").alias("weekday"),
        (F.hour("slot") * 60 + F.minute("slot")).cast("double").alias("minute_of_day"),
        (F.pmod(F.weekofyear("slot"), F.lit(4)) == 0).alias("is_valid")).checkpoint()
    n_parks = rows.select("system_code_number").distinct().count()
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="system_code_number", outputCol="park", handleInvalid="keep"),
        VectorAssembler(inputCols=["park", "cap", "weekday", "minute_of_day"],
                        outputCol="features"),
        GBTRegressor(labelCol="rate", maxIter=60, maxDepth=6, seed=42,
                     maxBins=max(32, n_parks + 2))])
    model = pipe.fit(rows.where(~F.col("is_valid")))
    return model.transform(rows.where(F.col("is_valid"))).select(
        "system_code_number", "slot", "rate", "prediction")


# Reference SQL (DuckDB dialect) over the raw park_occupancy view, used by the
# tests to check the DataFrame jobs row for row.
PARK_STREAM_HOURLY_RATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM park_occupancy),
r AS (SELECT system_code_number, last_updated,
        arg_max(capacity, (occupancy, capacity)) AS capacity, max(occupancy) AS occupancy
      FROM d GROUP BY ALL)
SELECT system_code_number, date_trunc('hour', last_updated) AS hour_start,
  count(*) AS n_readings, avg(least(greatest(occupancy / capacity, 0.0), 1.0)) AS mean_rate
FROM r WHERE capacity > 0 GROUP BY ALL
"""

PARK_OCCUPANCY_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM park_occupancy),
r AS (SELECT system_code_number, last_updated,
        arg_max(capacity, (occupancy, capacity)) AS capacity, max(occupancy) AS occupancy
      FROM d GROUP BY ALL),
s AS (SELECT *, make_timestamp(CAST(floor((epoch_us(last_updated) + 900000000) / 1800000000)
                                    * 1800000000 AS BIGINT)) AS slot FROM r),
l AS (SELECT system_code_number, slot,
        arg_max(capacity, (last_updated, capacity, occupancy)) AS capacity,
        arg_max(occupancy, (last_updated, capacity, occupancy)) AS occupancy
      FROM s GROUP BY ALL)
SELECT system_code_number, slot, capacity, occupancy,
  CASE WHEN capacity > 0 THEN least(greatest(occupancy / capacity, 0.0), 1.0) END AS rate,
  coalesce(capacity > 0 AND (occupancy / capacity < 0 OR occupancy / capacity > 1), false)
    AS clamped
FROM l
"""


ARIMA_ORDER = (2, 1, 0)
LB_LAGS = 10


def park_partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation of each park's daily rate for lags 0..20 (Yule-Walker).

    Built on the same daily series and autocorrelations as
    ``park_autocorrelation``; the Durbin-Levinson recursion turns each park's
    21 autocorrelations into partial ones, with the 95% band 1.96/sqrt(n).
    """
    y = daily_rate(clean_panel(spark, data_dir))
    return partial_autocorrelation(y, ["system_code_number"], "day", "y", MAX_LAG, method="yw")


def park_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(2, 1, 0) forecast of each park's daily rate for the next 14 days, with a 95% interval.

    The autoregression on first differences is fitted by conditional least
    squares from per-park aggregated moments; the forecast rolls forward from
    each park's last three days, and the interval widens with the model's
    psi weights.
    """
    y = daily_rate(clean_panel(spark, data_dir))
    fc = forecast_arima(y, ["system_code_number"], "day", "y", ARIMA_ORDER, FORECAST_DAYS)
    last = y.groupBy("system_code_number").agg(F.max("day").alias("_last"))
    return fc.join(last, "system_code_number").select(
        "system_code_number", "step", F.date_add("_last", F.col("step")).alias("day"),
        "forecast", "lower", "upper")


def park_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit summary of each park's decomposition residual: mean, std, skew, excess kurtosis,
    Ljung-Box over 10 lags and Jarque-Bera, each with its p-value."""
    y = daily_rate(clean_panel(spark, data_dir))
    parts = seasonal_decompose(y, ["system_code_number"], "day", "y", PERIOD)
    return residual_diagnostics(parts, ["system_code_number"], "day", "resid", LB_LAGS)


SEASONAL_ORDER = (1, 0, 0)
SEASONAL_TERMS = (1, 1, PERIOD)


def park_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal autoregression of each park's daily rate for the next 14 days, 95% bounds.

    The weekly difference removes the weekday pattern; what remains depends on
    its values 1, 7 and 8 days before, fitted by least squares from
    per-park aggregated moments.
    """
    y = daily_rate(clean_panel(spark, data_dir))
    fc = forecast_arima(y, ["system_code_number"], "day", "y", SEASONAL_ORDER, FORECAST_DAYS, SEASONAL_TERMS)
    last = y.groupBy("system_code_number").agg(F.max("day").alias("_last"))
    return fc.join(last, "system_code_number").select(
        "system_code_number", "step", F.date_add("_last", F.col("step")).alias("day"),
        "forecast", "lower", "upper")
