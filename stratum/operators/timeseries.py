"""Operators over many time series at once, each keyed by columns and ordered by a time column.

Lags, rolling statistics, centred means, phase means and autocorrelation are
window functions over ``Window.partitionBy(keys).orderBy(ts)``: they run in
the JVM and each window partition holds one series. Exponential means and the
unit-root regression are recurrences or small least-squares solves; those go
through ``groupBy(keys).applyInPandas``, one series per call. A series has
one row per period (day, trading day), so its size is bounded by its
calendar, not by the volume of raw data behind it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _w(keys: Sequence[str], ts: str):
    return Window.partitionBy(*keys).orderBy(ts)


def row_position(keys: Sequence[str], ts: str) -> Column:
    """0-based position of the row within its series."""
    return (F.row_number().over(_w(keys, ts)) - 1).cast("int")


def rolling_mean_std(col: str, keys: Sequence[str], ts: str, n: int) -> tuple[Column, Column]:
    """Mean and sample std of the last ``n`` rows including this one; null before ``n`` rows."""
    w = _w(keys, ts).rowsBetween(-(n - 1), 0)
    full = F.count(F.col(col)).over(w) == n
    return (F.when(full, F.avg(col).over(w)), F.when(full, F.stddev_samp(col).over(w)))


def lookback_arrays(col: str, keys: Sequence[str], ts: str, length: int) -> Column:
    """Array of the ``length`` values ending at this row, oldest first; null if incomplete."""
    w = _w(keys, ts).rowsBetween(-(length - 1), 0)
    vals = F.collect_list(col).over(w)
    return F.when(F.size(vals) == length, vals)


def centred_mean(col: str, keys: Sequence[str], ts: str, period: int) -> Column:
    """Centred moving average over ``period`` rows; null where the window is incomplete.

    Odd periods use a plain centred mean; even periods use the 2 x period
    average (half weights at both ends), as in classical decomposition.
    """
    half = period // 2
    w = _w(keys, ts).rowsBetween(-half, half)
    n = F.count(F.col(col)).over(w)
    if period % 2 == 1:
        return F.when(n == period, F.avg(col).over(w))
    ends = (F.first(col).over(w) + F.last(col).over(w)) / 2.0
    inner = F.sum(col).over(w) - F.first(col).over(w) - F.last(col).over(w)
    return F.when(n == period + 1, (inner + ends) / period)


def seasonal_decompose(df: DataFrame, keys: Sequence[str], ts: str, y: str,
                       period: int) -> DataFrame:
    """Additive decomposition into trend, season and residual, per series.

    trend: centred mean of ``period`` rows. season: for each phase (row
    position mod period from the series' first row), the mean of y - trend
    over rows where the trend exists, then centred so the phase means sum to
    zero. resid = y - trend - season.
    """
    keys = list(keys)
    base = df.select(*keys, ts, y).withColumn("_pos", row_position(keys, ts)).withColumn(
        "trend", centred_mean(y, keys, ts, period)).withColumn(
        "_phase", F.pmod("_pos", F.lit(period)))
    detr = F.col(y) - F.col("trend")
    phased = base.withColumn("_pm", F.avg(detr).over(Window.partitionBy(*keys, "_phase")))
    # Centre on the mean of the phase means: one representative row per phase.
    rep = F.row_number().over(Window.partitionBy(*keys, "_phase").orderBy(ts)) == 1
    pick = F.when(rep & F.col("_pm").isNotNull(), F.col("_pm"))
    wall = Window.partitionBy(*keys)
    centre = F.sum(pick).over(wall) / F.count(pick).over(wall)
    out = phased.withColumn("season", F.col("_pm") - centre)
    return out.select(*keys, ts, y, "trend", "season",
                      (F.col(y) - F.col("trend") - F.col("season")).alias("resid"))


def autocorrelation(df: DataFrame, keys: Sequence[str], ts: str, y: str,
                    nlags: int = 20) -> DataFrame:
    """acf(k) for k = 0..min(nlags, n-1) per series, with the band 1.96/sqrt(n).

    acf(k) = sum_t (y_t - m)(y_{t+k} - m) / sum_t (y_t - m)^2 with m the series
    mean; null when the series is constant. Lagged products come from ``lead``
    columns and one grouped aggregate, so each series is read once.
    """
    keys = list(keys)
    w = _w(keys, ts)
    wall = Window.partitionBy(*keys)
    dev = F.col(y) - F.avg(y).over(wall)
    base = df.select(*keys, ts, y).withColumn("_d", dev)
    leads = [F.lead("_d", k).over(w).alias(f"_l{k}") for k in range(nlags + 1)]
    lagged = base.select(*keys, "_d", *leads)
    sums = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(nlags + 1)])
    return _acf_rows(sums, keys, nlags)


def _acf_rows(sums: DataFrame, keys: list[str], nlags: int) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_s{k}").alias("s"))
                        for k in range(nlags + 1)])
    exploded = sums.select(*keys, "_n", "_s0", F.explode(entries).alias("_e")).where(
        F.col("_e.lag") <= F.col("_n") - 1)
    # A constant series has a zero sum of squares: its acf is undefined.
    constant = F.abs(F.col("_s0")) <= F.lit(1e-12) * F.greatest(F.lit(1.0), F.col("_n"))
    return exploded.select(
        *keys, F.col("_e.lag").cast("int").alias("lag"),
        F.when(constant, F.lit(None).cast("double")).otherwise(
            F.col("_e.s") / F.col("_s0")).alias("acf"),
        (F.lit(1.96) / F.sqrt(F.col("_n").cast("double"))).alias("band"))


def ewm_mean(values: np.ndarray, *, alpha: float | None = None, span: float | None = None,
             adjust: bool = True) -> np.ndarray:
    """Exponentially weighted mean of a 1-d array (NaN-free input).

    ``adjust=True`` weighs x_{t-i} by (1-alpha)^i over the weights present;
    ``adjust=False`` is the recursion s_t = (1-alpha) s_{t-1} + alpha x_t
    seeded by the first value. ``span`` gives alpha = 2 / (span + 1).
    """
    a = alpha if alpha is not None else 2.0 / (float(span) + 1.0)
    out = np.empty(len(values), dtype=np.float64)
    if len(values) == 0:
        return out
    if adjust:
        num = den = 0.0
        for i, x in enumerate(values):
            num = num * (1 - a) + x
            den = den * (1 - a) + 1.0
            out[i] = num / den
    else:
        s = float(values[0])
        out[0] = s
        for i in range(1, len(values)):
            s = (1 - a) * s + a * values[i]
            out[i] = s
    return out


# Approximate p-values of the Dickey-Fuller statistic for a regression with a
# constant and one series (MacKinnon 1994): below ``tau_star`` the small-p
# polynomial applies, above it the large-p one; the result is the normal CDF of
# the polynomial in the statistic. Bounds give p-values of 0 and 1.
ADF_TAU_MIN, ADF_TAU_MAX, ADF_TAU_STAR = -18.83, 2.74, -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
# Critical values for the same regression (MacKinnon 2010): c0 + c1/T + c2/T^2 + c3/T^3.
ADF_CRITICAL = {"1%": (-3.43035, -6.5393, -16.786, -79.433),
                "5%": (-2.86154, -2.8903, -4.234, -40.040),
                "10%": (-2.56677, -1.5384, -2.809, 0.0)}


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    """MacKinnon's approximate p-value for the constant-only Dickey-Fuller test."""
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _norm_cdf(sum(c * stat ** i for i, c in enumerate(coefs)))


def adf_test(y: np.ndarray, max_lag: int | None = None) -> dict:
    """Augmented Dickey-Fuller test with a constant; the lag is chosen by least AIC.

    dy_t = a + b y_{t-1} + sum_{j=1..p} c_j dy_{t-j} + e_t. Every candidate p
    in 0..max_lag is fitted on the same rows (those with max_lag lags
    available), the one with least AIC is refitted on all rows it allows,
    and the statistic is b over its standard error.
    """
    y = np.asarray(y, dtype=np.float64)
    n = len(y)
    out = {"adf_stat": None, "p_value": None, "used_lag": None, "n_obs": None,
           "crit_1": None, "crit_5": None, "crit_10": None, "aic": None}
    if n < 6:
        return out
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(max_lag, n // 2 - 2))
    dy = np.diff(y)

    def design(p: int, start: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(start, len(dy))
        cols = [np.ones(len(rows)), y[rows]]
        cols += [dy[rows - j] for j in range(1, p + 1)]
        return np.column_stack(cols), dy[rows]

    def fit(x: np.ndarray, t: np.ndarray):
        beta, *_ = np.linalg.lstsq(x, t, rcond=None)
        resid = t - x @ beta
        nobs, k = x.shape
        ssr = float(resid @ resid)
        sigma2 = ssr / nobs if nobs else float("nan")
        llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(max(sigma2, 1e-300)) + 1)
        return beta, ssr, nobs, k, -2 * llf + 2 * k

    best_p, best_aic = 0, math.inf
    for p in range(max_lag + 1):
        x, t = design(p, max_lag)
        if len(t) <= x.shape[1]:
            continue
        _, _, _, _, aic = fit(x, t)
        if aic < best_aic - 1e-12:
            best_p, best_aic = p, aic
    x, t = design(best_p, best_p)
    if len(t) <= x.shape[1]:
        return out
    beta, ssr, nobs, k, aic = fit(x, t)
    dof = nobs - k
    if dof <= 0 or ssr <= 0:
        return out
    cov = (ssr / dof) * np.linalg.pinv(x.T @ x)
    se = math.sqrt(max(cov[1, 1], 0.0))
    if se == 0:
        return out
    stat = float(beta[1] / se)
    crit = {lvl: c[0] + c[1] / nobs + c[2] / nobs ** 2 + c[3] / nobs ** 3
            for lvl, c in ADF_CRITICAL.items()}
    out.update(adf_stat=stat, p_value=adf_pvalue(stat), used_lag=best_p, n_obs=nobs,
               crit_1=crit["1%"], crit_5=crit["5%"], crit_10=crit["10%"], aic=aic)
    return out


ADF_SCHEMA = ("adf_stat double, p_value double, used_lag int, n_obs int, crit_1 double, "
              "crit_5 double, crit_10 double, aic double")


def stationarity_report(df: DataFrame, keys: Sequence[str], ts: str, y: str,
                        max_lag: int | None = None) -> DataFrame:
    """One ADF test per series: statistic, p-value, chosen lag, rows used, critical values."""
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + list(T._parse_datatype_string(ADF_SCHEMA).fields))

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        vals = pdf[y].to_numpy(dtype=np.float64)
        vals = vals[np.isfinite(vals)]
        res = adf_test(vals, max_lag)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(res)
        return pd.DataFrame([row])[[f.name for f in schema.fields]]

    return df.select(*keys, ts, y).groupBy(*keys).applyInPandas(one, schema)


def forecast_errors(forecast: str | Column, actual: str | Column) -> dict[str, Column]:
    """Signed absolute error (forecast - y) and relative error (forecast / y - 1)."""
    f = F.col(forecast) if isinstance(forecast, str) else forecast
    a = F.col(actual) if isinstance(actual, str) else actual
    return {"error_abs": f - a, "error_rel": F.try_divide(f, a) - 1}


def residual_anomalies(df: DataFrame, keys: Sequence[str], error: str, k: float,
                       fitted_flag: str | None = None) -> Column:
    """True when ``error`` lies strictly outside mean +- k sample std of the series.

    With ``fitted_flag``, the mean and std come only from rows where that
    boolean column is true (for example the in-sample days).
    """
    w = Window.partitionBy(*keys)
    e = F.col(error)
    base = F.when(F.col(fitted_flag), e) if fitted_flag else e
    m, s = F.avg(base).over(w), F.stddev_samp(base).over(w)
    return (e < m - k * s) | (e > m + k * s)
