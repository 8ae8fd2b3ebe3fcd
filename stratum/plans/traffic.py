"""Carriers' yearly traffic reports turned into monthly series, and their forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.seasonal_arima import fit_seasonal, predict_seasonal, shock_diagnostics
from stratum.session import input_folder, path_exists, run_folder
from stratum.sources.tables import MONTHS, load

REPORT = ["carrier_code", "indicator", "report_year"]


def current_reports(reports: DataFrame) -> DataFrame:
    """One row per carrier, indicator and year: its latest issue, months left empty included.

    Rows of one issue are combined first, each month by its greatest value; both steps combine
    before the shuffle.
    """
    trimmed = reports.withColumn("indicator", F.regexp_replace("indicator", r"^\s+|\s+$", ""))
    issues = trimmed.groupBy(*REPORT, "published").agg(*[F.max(m).alias(m) for m in MONTHS])
    return issues.groupBy(*REPORT).agg(F.max(F.struct("published", *MONTHS)).alias("r")).select(
        *REPORT, "r.*")


def monthly_values(reports: DataFrame) -> DataFrame:
    """One row per series and month that has a value, dated at the month's last day."""
    long = current_reports(reports).select("carrier_code", "indicator", "report_year", F.explode(
        F.array(*[F.struct(F.lit(i).alias("m"), F.col(name).alias("y"))
                  for i, name in enumerate(MONTHS, 1)])).alias("v"))
    return long.where(F.col("v.y").isNotNull()).select(
        "carrier_code", "indicator",
        F.last_day(F.make_date("report_year", "v.m", F.lit(1))).alias("month"),
        F.col("v.y").alias("y"))


def traffic_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean monthly series per carrier and indicator, revised by the latest reports.

    Reports seen for the first time are appended to a store kept across runs, and the monthly
    table is written from the whole store: a rerun applies revisions and repeats no month.
    """
    reports = load(spark, data_dir, "traffic_reports").distinct()
    store = f"{input_folder(spark, 'traffic_monthly_series', data_dir)}/reports"
    if path_exists(spark, store):
        reports = reports.subtract(spark.read.parquet(store))
    reports.write.mode("append").parquet(store)
    out = f"{run_folder(spark, 'traffic_monthly_series')}/months"
    monthly_values(spark.read.parquet(store)).write.parquet(out)
    return spark.read.parquet(out)


HORIZON = 12
# Half-width of an 80% interval in standard deviations.
INTERVAL = 1.2816


def trend_and_season(months: np.ndarray, y: np.ndarray, ahead: np.ndarray,
                     stiffness: float = 3.0) -> np.ndarray:
    """A trend that may bend every half year times a yearly season, evaluated at ``ahead``.

    Both parts are fitted in turn by least squares. ``stiffness`` holds back changes of slope,
    and months far off the fit, such as a collapse, weigh less. With under two years of values
    the trend stands alone.
    """
    scale = np.abs(y).mean() or 1.0
    bends = np.arange(months[0] + 6, months[-1] - 5, 6)

    def design(t: np.ndarray) -> np.ndarray:
        years = (t - months[0])[:, None] / 12
        return np.hstack([np.ones_like(years), years,
                          np.maximum(years - (bends - months[0]) / 12, 0)])

    x, target = design(months), y / scale
    penalty = np.diag([1e-6, 1e-2, *[stiffness] * len(bends)])
    season, weight = np.ones(12), np.ones(len(y))
    for _ in range(10):
        sx = x * season[months % 12][:, None]
        trend = np.linalg.solve(sx.T @ (sx * weight[:, None]) + penalty, sx.T @ (weight * target))
        level = x @ trend
        if months[-1] - months[0] >= 23:
            # Half a month's weight at 1 keeps the factor of a rarely seen month near the trend.
            for m in range(12):
                at = months % 12 == m
                w = weight[at] * level[at]
                season[m] = (w @ target[at] + 0.1) / (w @ level[at] + 0.1)
            season /= season.mean() or 1.0
        miss = np.abs(target - level * season[months % 12])
        weight = 1 / np.maximum(miss, max(1.5 * np.median(miss), 1e-6))
        weight /= weight.max()
    return design(ahead) @ trend * season[ahead % 12] * scale


def forecast_series(group: pd.DataFrame) -> pd.DataFrame:
    """One series from its first value to a year past its last, with forecast, band and anomalies."""
    group = group.sort_values("month")
    date = pd.to_datetime(group["month"])
    months, y = (date.dt.year * 12 + date.dt.month - 1).to_numpy(), group["y"].to_numpy(float)
    span = np.arange(months[0], months[-1] + HORIZON + 1)
    forecast = trend_and_season(months, y, span)
    actual = np.full(len(span), np.nan)
    actual[months - months[0]] = y
    spread = INTERVAL * np.sqrt(np.mean((forecast[months - months[0]] - y) ** 2))
    reach = spread * np.sqrt(1 + np.maximum(span - months[-1], 0) / HORIZON)
    error = pd.Series(np.where(actual == 0, np.nan, forecast / np.where(actual == 0, 1, actual) - 1))
    anomaly = (error - error.mean()).abs() > 1.5 * error.std()
    ends = [(pd.Timestamp(m // 12, m % 12 + 1, 1) + pd.offsets.MonthEnd(0)).date() for m in span]
    return pd.DataFrame({
        "carrier_code": group["carrier_code"].iloc[0], "indicator": group["indicator"].iloc[0],
        "month": ends, "y": actual, "forecast": forecast, "lower": forecast - reach,
        "upper": forecast + reach, "error_rel": error, "anomaly": anomaly})


def forecast_traffic(series: DataFrame) -> DataFrame:
    """Forecast every series a year ahead; a group holds one series, a row per month."""
    out = series.groupBy("carrier_code", "indicator").applyInPandas(
        forecast_series, "carrier_code string, indicator string, month date, y double, "
        "forecast double, lower double, upper double, error_rel double, anomaly boolean")
    return out.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("y", "error_rel")})


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's monthly traffic with a year's forecast and its anomalous months."""
    return forecast_traffic(monthly_values(load(spark, data_dir, "traffic_reports")))


SEASONAL_MODEL = ("carrier_code string, indicator string, first_month int, n_months int, near double, seasonal double, sigma double, "
                  "ljung_box double, p_value double, forecast array<double>, half_width array<double>")


def fit_seasonal_series(group: pd.DataFrame) -> pd.DataFrame:
    """Model and forecast of one series; a series of under three years has neither."""
    date = pd.to_datetime(group["month"])
    at = (date.dt.year * 12 + date.dt.month - 1).to_numpy()
    first, n = int(at.min()), int(at.max() - at.min()) + 1
    row = dict.fromkeys(c.split()[0] for c in SEASONAL_MODEL.split(", "))
    row |= {"carrier_code": group["carrier_code"].iloc[0], "indicator": group["indicator"].iloc[0], "first_month": first, "n_months": n}
    if n >= 36:
        y = np.full(n, np.nan)
        y[at - first] = group["y"]
        model = fit_seasonal(y)
        forecast, half_width = predict_seasonal(y, model, HORIZON)
        statistic, p_value = shock_diagnostics(model.shocks)
        row |= {"near": model.near, "seasonal": model.seasonal, "sigma": model.sigma, "ljung_box": statistic, "p_value": p_value,
                "forecast": forecast, "half_width": half_width}
    return pd.DataFrame([row], dtype=object)


def seasonal_models(series: DataFrame) -> DataFrame:
    """Seasonal ARIMA model, its diagnostics and its forecast per series; a group holds one series, a row per month."""
    return series.groupBy("carrier_code", "indicator").applyInPandas(fit_seasonal_series, SEASONAL_MODEL)


def seasonal_forecast(models: DataFrame) -> DataFrame:
    """The year after each series' last value, with a 95% interval; null for series without a model."""
    step = F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1)))
    month = F.col("first_month") + F.col("n_months") + F.col("step")
    value, width = F.col("forecast")[F.col("step")], F.col("half_width")[F.col("step")]
    return models.withColumn("step", step).select(
        "carrier_code", "indicator", F.last_day(F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))).alias("month"),
        value.alias("forecast"), (value - width).alias("lower"), (value + width).alias("upper"))


def traffic_sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's monthly traffic a year ahead by its own seasonal ARIMA model; the fitted models are written."""
    models = f"{run_folder(spark, 'traffic_sarima_forecast')}/models"
    seasonal_models(monthly_values(load(spark, data_dir, "traffic_reports"))).write.parquet(models)
    return seasonal_forecast(spark.read.parquet(models))


# Reference SQL (DuckDB dialect) over the raw traffic_reports view.
TRAFFIC_MONTHLY_SERIES_SQL = r"""
WITH t AS (SELECT * REPLACE (regexp_replace(indicator, '^\s+|\s+$', '', 'g') AS indicator)
           FROM traffic_reports),
l AS (SELECT * FROM t QUALIFY published IS NOT DISTINCT FROM
        max(published) OVER (PARTITION BY carrier_code, indicator, report_year)),
u AS (UNPIVOT l ON jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, dec
      INTO NAME m VALUE y)
SELECT carrier_code, indicator,
  last_day(strptime(report_year || ' ' || m || ' 1', '%Y %b %d')::DATE) AS month, max(y) AS y
FROM u GROUP BY ALL
"""
