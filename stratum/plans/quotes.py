"""Share quotes: technical indicators, look-back samples, next-close forecasts, unit-root tests.

A ticker's series has one row per trading day, so every per-ticker window
or grouped pandas call holds at most a few thousand rows, however many
tickers the table carries. All indicators of one ticker are computed in one
pass: the window columns and the exponential means share the ticker
partitioning, so the plan shuffles the quotes once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.timeseries import (ewm_mean, lookback_arrays, rolling_mean_std,
                                          stationarity_report)
from stratum.sources.tables import load

# Indicator settings: RSI smoothing 1/15, Bollinger 15 rows +- 2 std,
# MACD spans 12 and 26 with a signal span of 9, and the last 50 rows as test.
RSI_ALPHA = 1.0 / 15.0
BB_ROWS, BB_WIDTH = 15, 2.0
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
TEST_ROWS = 50
LOOKBACK = 7


def daily_quotes(raw: DataFrame) -> DataFrame:
    """One row per ticker and trading day; where rows differ, the greatest close counts."""
    best = F.max(F.struct("close", "open", "high", "low", "vol")).alias("_r")
    return (raw.groupBy("ticker", "trade_date").agg(best)
            .select("ticker", F.to_date("trade_date", "yyyyMMdd").alias("trade_date"),
                    *[F.col(f"_r.{c}").alias(c) for c in ("open", "high", "low", "close", "vol")]))


_EWM_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("rsi", T.DoubleType()), T.StructField("dif", T.DoubleType()),
    T.StructField("signal", T.DoubleType())])


def _ewm_indicators(pdf: pd.DataFrame) -> pd.DataFrame:
    """RSI and MACD lines of one ticker (its rows in any order)."""
    pdf = pdf.sort_values("trade_date").reset_index(drop=True)
    close = pdf["close"].to_numpy(dtype=np.float64)
    n = len(close)
    rsi = np.full(n, np.nan)
    if n > 1:
        change = np.diff(close)
        gain = ewm_mean(np.where(change > 0, change, 0.0), alpha=RSI_ALPHA, adjust=False)
        loss = ewm_mean(np.where(change < 0, -change, 0.0), alpha=RSI_ALPHA, adjust=False)
        tot = gain + loss
        with np.errstate(invalid="ignore", divide="ignore"):
            rsi[1:] = np.where(tot > 0, 100.0 * gain / tot, np.nan)
    dif = np.full(n, np.nan)
    signal = np.full(n, np.nan)
    if n >= MACD_SLOW:
        full = ewm_mean(close, span=MACD_FAST) - ewm_mean(close, span=MACD_SLOW)
        dif[MACD_SLOW - 1:] = full[MACD_SLOW - 1:]
        sig = ewm_mean(full[MACD_SLOW - 1:], span=MACD_SIGNAL)
        sig[:MACD_SIGNAL - 1] = np.nan
        signal[MACD_SLOW - 1:] = sig
    return pd.DataFrame({"ticker": pdf["ticker"], "trade_date": pdf["trade_date"],
                         "rsi": rsi, "dif": dif, "signal": signal})


def indicators(quotes: DataFrame) -> DataFrame:
    """Return, RSI, Bollinger bands, MACD lines, next close and the time split per ticker-day.

    The exponential means are recurrences and run per ticker in pandas on the
    (ticker, date, close) columns only; everything else is a window function.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    prev = F.lag("close").over(w)
    mid, sd = rolling_mean_std("close", ["ticker"], "trade_date", BB_ROWS)
    rows_after = F.count(F.lit(1)).over(Window.partitionBy("ticker")) - F.row_number().over(w)
    win = quotes.select(
        "ticker", "trade_date", "close",
        F.when(prev != 0, F.col("close") / prev - 1).alias("ret"),
        mid.alias("bb_mid"), (mid + BB_WIDTH * sd).alias("bb_up"),
        (mid - BB_WIDTH * sd).alias("bb_low"),
        F.lead("close").over(w).alias("next_close"),
        (rows_after < TEST_ROWS).alias("is_test"), "vol")
    ewm = quotes.select("ticker", "trade_date", "close").groupBy("ticker").applyInPandas(
        _ewm_indicators, _EWM_SCHEMA)
    return win.join(ewm, ["ticker", "trade_date"], "left")


MARKET_COLUMNS = ["ticker", "trade_date", "close", "ret", "rsi", "bb_mid", "bb_up", "bb_low",
                  "dif", "signal", "next_close", "is_test"]


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and trading day: return, RSI, Bollinger bands, MACD, next close, test flag."""
    return indicators(daily_quotes(load(spark, data_dir, "share_quotes"))).select(*MARKET_COLUMNS)


def lookback_windows(quotes: DataFrame, length: int = LOOKBACK) -> DataFrame:
    """The ``length`` closes and volumes ending at each row, oldest first, and the next close."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    return quotes.select(
        "ticker", "trade_date",
        lookback_arrays("close", ["ticker"], "trade_date", length).alias("closes"),
        lookback_arrays("vol", ["ticker"], "trade_date", length).alias("vols"),
        F.lead("close").over(w).alias("target")).where(
        F.col("closes").isNotNull() & F.col("target").isNotNull())


def quote_lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of the previous 7 closes and volumes with the next close as target."""
    return lookback_windows(daily_quotes(load(spark, data_dir, "share_quotes")))


def quote_next_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model across tickers predicting the next close from a window and indicators.

    Prices (closes, Bollinger bands, target) are min-max scaled per ticker by
    the training rows' close range, volumes by their training range, MACD
    lines by the close range too; the scaling statistics come from training
    rows only and reach the rows through a join on the ticker. A ticker without
    training rows takes the mean range of all others, relative to its own last
    close and volume. The model fits the scaled move from today's close, and
    predictions are unscaled back to price units.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    quotes = daily_quotes(load(spark, data_dir, "share_quotes"))
    ind = indicators(quotes)
    win = lookback_windows(quotes)
    rows = win.join(ind.select("ticker", "trade_date", "close", "rsi", "bb_mid", "bb_up",
                               "bb_low", "dif", "signal", "is_test"), ["ticker", "trade_date"])
    train_rows = rows.where(~F.col("is_test"))
    last = F.element_at("closes", -1)
    scale = train_rows.groupBy("ticker").agg(
        F.min(F.array_min("closes")).alias("c_lo"), F.max(F.array_max("closes")).alias("c_hi"),
        F.min(F.array_min("vols")).alias("v_lo"), F.max(F.array_max("vols")).alias("v_hi"),
        F.avg(F.col("target") - last).alias("_drift"))
    last_vol = F.element_at("vols", -1)
    usual = scale.agg(F.avg(F.try_divide(F.col("c_hi") - F.col("c_lo"), F.col("c_hi"))).alias("close"),
                      F.avg(F.try_divide(F.col("v_hi") - F.col("v_lo"), F.col("v_hi"))).alias("vol")).first()
    rng_c = F.greatest(F.coalesce(F.col("c_hi") - F.col("c_lo"), last * F.lit(usual.close)), F.lit(1e-9))
    rng_v = F.greatest(F.coalesce((F.col("v_hi") - F.col("v_lo")).cast("double"), last_vol * F.lit(usual.vol)), F.lit(1.0))

    def sc(c):
        return (c - F.coalesce("c_lo", F.lit(0.0))) / rng_c

    feats = {f"c{i}": sc(F.col("closes")[i]) - sc(last) for i in range(LOOKBACK - 1)}
    feats.update({f"v{i}": (F.col("vols")[i] - last_vol) / rng_v for i in range(LOOKBACK - 1)})
    feats.update({
        "rsi_f": F.coalesce(F.col("rsi") / 100.0 - 0.5, F.lit(0.0)),
        "bb_f": F.coalesce(sc(F.col("bb_mid")) - sc(last), F.lit(0.0)),
        "bb_w": F.coalesce((F.col("bb_up") - F.col("bb_low")) / rng_c, F.lit(0.0)),
        "dif_f": F.coalesce(F.col("dif") / rng_c, F.lit(0.0)),
        "sig_f": F.coalesce(F.col("signal") / rng_c, F.lit(0.0)),
        "drift": F.coalesce("_drift", F.lit(0.0)) / rng_c})
    data = rows.join(scale, "ticker", "left").select(
        "ticker", "trade_date", "target", "is_test", last.alias("today"),
        rng_c.alias("rng"), *[e.alias(n) for n, e in feats.items()],
        (sc(F.col("target")) - sc(last)).alias("move"))
    asm = VectorAssembler(inputCols=list(feats), outputCol="features", handleInvalid="keep")
    model = LinearRegression(labelCol="move", regParam=0.01, elasticNetParam=0.5).fit(
        asm.transform(data.where(~F.col("is_test"))))
    scored = model.transform(asm.transform(data.where(F.col("is_test"))))
    return scored.select("ticker", "trade_date", "target",
                         (F.col("today") + F.col("prediction") * F.col("rng")).alias("prediction"))


def quote_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each ticker's log close, lag chosen by AIC."""
    quotes = daily_quotes(load(spark, data_dir, "share_quotes")).where(F.col("close") > 0)
    logc = quotes.select("ticker", "trade_date", F.log("close").alias("log_close"))
    return stationarity_report(logc, ["ticker"], "trade_date", "log_close")


# Reference SQL (DuckDB dialect) over the raw share_quotes view, used by the
# tests to check the DataFrame jobs row for row.
QUOTE_LOOKBACK_WINDOWS_SQL = """
WITH d AS (
  SELECT ticker, strptime(trade_date, '%Y%m%d')::DATE AS trade_date,
    max(close) AS close, arg_max(vol, (close, open, high, low, vol)) AS vol
  FROM share_quotes GROUP BY ticker, trade_date),
w AS (
  SELECT ticker, trade_date,
    list(close) OVER (PARTITION BY ticker ORDER BY trade_date
                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS closes,
    list(vol) OVER (PARTITION BY ticker ORDER BY trade_date
                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS vols,
    lead(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS target
  FROM d)
SELECT ticker, trade_date, CAST(closes AS DOUBLE[]) AS closes, CAST(vols AS BIGINT[]) AS vols,
  target
FROM w WHERE len(closes) = 7 AND target IS NOT NULL
"""


ARIMA_ORDER = (0, 1, 1)
FORECAST_STEPS = 12


def quote_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(0, 1, 1) forecast of each ticker's close for the next 12 trading days, 95% interval.

    The moving-average coefficient minimises each ticker's conditional sum
    of squares on daily close changes; one ticker's daily series is one
    group. ``step`` counts trading days after the ticker's last quote.
    """
    from stratum.operators.forecast import forecast_arima

    q = daily_quotes(load(spark, data_dir, "share_quotes"))
    fc = forecast_arima(q, ["ticker"], "trade_date", "close", ARIMA_ORDER, FORECAST_STEPS)
    return fc.select("ticker", "step", "forecast", "lower", "upper")


def quote_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: ADF test of the log close, the share of days outside the trend plus
    weekday-of-trading-week band, and the ARIMA(0,1,1) close 1 and 12 trading days ahead."""
    from stratum.operators.forecast import indicator_outlook

    q = daily_quotes(load(spark, data_dir, "share_quotes"))
    return indicator_outlook(q, ["ticker"], "trade_date", "close", period=5,
                             horizon=FORECAST_STEPS, order=ARIMA_ORDER)
