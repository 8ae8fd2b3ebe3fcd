"""Series operators (differences, exponential means, indicators, partial autocorrelation,
ARIMA forecasts, trend-season fits, residual diagnostics) against NumPy and pandas."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratum.operators import forecast as fc

D0 = dt.date(2024, 1, 1)


def _series(spark, data: dict[str, list[float | None]]):
    rows = [(k, D0 + dt.timedelta(days=i), v) for k, vals in data.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "k string, d date, y double")


@pytest.fixture(scope="module")
def walk():
    rng = np.random.default_rng(3)
    a = np.cumsum(rng.normal(0, 1, 120)) + 50
    b = 10 + 0.5 * np.arange(60) + rng.normal(0, 0.3, 60)
    return {"a": [float(v) for v in a], "b": [float(v) for v in b], "flat": [4.0] * 30}


def _by_key(df, key, col):
    return df.where(F.col("k") == key).orderBy("d").select(col).toPandas()[col].to_numpy(dtype=float)


def test_differences_lead_rolling_and_bands(spark, walk):
    df = _series(spark, walk)
    mid, up, low = fc.bollinger_bands("y", ["k"], "d", 15)
    out = df.select("k", "d", fc.differences("y", ["k"], "d").alias("ret"),
                    fc.differences("y", ["k"], "d", "log").alias("lr"),
                    fc.lead_target("y", ["k"], "d").alias("nxt"), mid.alias("mid"), up.alias("up"))
    p = pd.Series(walk["a"])
    np.testing.assert_allclose(_by_key(out, "a", "ret")[1:], (p / p.shift(1) - 1)[1:].to_numpy())
    np.testing.assert_allclose(_by_key(out, "a", "lr")[1:], np.diff(np.log(p.to_numpy())))
    np.testing.assert_allclose(_by_key(out, "a", "nxt")[:-1], p.shift(-1)[:-1].to_numpy())
    roll = p.rolling(15)
    np.testing.assert_allclose(_by_key(out, "a", "mid")[14:], roll.mean()[14:].to_numpy())
    np.testing.assert_allclose(_by_key(out, "a", "up")[14:], (roll.mean() + 2 * roll.std())[14:].to_numpy())
    assert np.isnan(_by_key(out, "a", "mid")[:14]).all()


@pytest.mark.parametrize("kw", [{"span": 12}, {"halflife": 5}, {"com": 3, "adjust": False},
                                {"alpha": 0.2, "adjust": False, "min_periods": 4}])
def test_ewma_matches_pandas(spark, walk, kw):
    vals = list(walk["a"][:40])
    vals[7] = None
    df = _series(spark, {"a": vals})
    got = _by_key(fc.ewma(df, ["k"], "d", "y", **kw), "a", "ewma")
    exp = pd.Series(vals, dtype=float).ewm(**kw).mean().to_numpy()
    np.testing.assert_allclose(got, exp, equal_nan=True)


def test_rsi_and_macd(spark, walk):
    df = _series(spark, walk)
    p = pd.Series(walk["a"])
    ch = p.diff()
    gain = ch.clip(lower=0).fillna(0)[1:].ewm(alpha=1 / 15, adjust=False).mean()
    loss = (-ch).clip(lower=0).fillna(0)[1:].ewm(alpha=1 / 15, adjust=False).mean()
    got = _by_key(fc.rsi(df, ["k"], "d", "y"), "a", "rsi")
    exp = (100 * gain / (gain + loss)).to_numpy()
    assert np.isnan(got[0])
    np.testing.assert_allclose(got[1:], exp)
    flat = _by_key(fc.rsi(df, ["k"], "d", "y"), "flat", "rsi")
    assert np.isnan(flat).all()
    m = fc.macd(df, ["k"], "d", "y")
    line = (p.ewm(span=12).mean() - p.ewm(span=26).mean()).to_numpy()
    got_line = _by_key(m, "a", "macd")
    np.testing.assert_allclose(got_line[25:], line[25:])
    assert np.isnan(got_line[:25]).all()
    sig = pd.Series(line[25:]).ewm(span=9, min_periods=9).mean().to_numpy()
    np.testing.assert_allclose(_by_key(m, "a", "macd_signal")[25:], sig, equal_nan=True)


def test_detrend_and_undifference_round_trip(spark, walk):
    df = _series(spark, {"a": walk["a"]})
    first = Window.partitionBy("k").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn("dl", fc.detrend("y", ["k"], "d", "diff")).withColumn(
        "first", F.first("y").over(first))
    back = d.withColumn("rebuilt", fc.undifference("dl", ["k"], "d", "first"))
    np.testing.assert_allclose(_by_key(back, "a", "rebuilt"), walk["a"])
    m = _by_key(df.withColumn("m", fc.detrend("y", ["k"], "d", "mean", 4)), "a", "m")
    lg = np.log(np.array(walk["a"]))
    exp = lg - pd.Series(lg).rolling(4).mean().to_numpy()
    np.testing.assert_allclose(m[3:], exp[3:])


def _yule_walker_pacf(y: np.ndarray, k_max: int) -> np.ndarray:
    d = y - y.mean()
    acov = np.array([np.sum(d[: len(d) - k] * d[k:]) for k in range(k_max + 1)]) / len(d)
    out = [1.0]
    for k in range(1, k_max + 1):
        r = np.array([[acov[abs(i - j)] for j in range(k)] for i in range(k)])
        out.append(np.linalg.solve(r, acov[1:k + 1])[-1])
    return np.array(out)


def test_partial_autocorrelation_yw_and_ols(spark, walk):
    df = _series(spark, {"a": walk["a"], "b": walk["b"], "short": [1.0, 3.0, 2.0]})
    yw = df.transform(lambda t: fc.partial_autocorrelation(t, ["k"], "d", "y", 10, "yw"))
    got = yw.where("k = 'a'").orderBy("lag").toPandas()
    np.testing.assert_allclose(got["pacf"], _yule_walker_pacf(np.array(walk["a"]), 10), atol=1e-9)
    assert math.isclose(got["band"][0], 1.96 / math.sqrt(120))
    assert yw.where("k = 'short'").count() == 3
    ols = fc.partial_autocorrelation(df, ["k"], "d", "y", 5, "ols").where("k = 'b'").orderBy("lag").toPandas()
    y = np.array(walk["b"])
    for k in range(1, 6):
        rows = np.arange(k, len(y))
        x = np.column_stack([np.ones(len(rows))] + [y[rows - j] for j in range(1, k + 1)])
        beta = np.linalg.solve(x.T @ x, x.T @ y[rows])
        assert math.isclose(ols["pacf"][k], beta[-1], rel_tol=1e-7, abs_tol=1e-9)


def test_arima_forecast_ar_on_differences(spark, walk):
    df = _series(spark, {"a": walk["a"], "b": walk["b"]})
    out = fc.forecast_arima(df, ["k"], "d", "y", (2, 1, 0), 5).where("k = 'a'").orderBy("step").toPandas()
    y = np.array(walk["a"])
    x = np.diff(y)
    rows = np.arange(2, len(x))
    design = np.column_stack([np.ones(len(rows)), x[rows - 1], x[rows - 2]])
    beta = np.linalg.lstsq(design, x[rows], rcond=None)[0]
    hist, lev, exp = list(x), y[-1], []
    for _ in range(5):
        nxt = beta[0] + beta[1] * hist[-1] + beta[2] * hist[-2]
        hist.append(nxt)
        lev += nxt
        exp.append(lev)
    np.testing.assert_allclose(out["forecast"], exp)
    width = out["upper"] - out["lower"]
    assert (np.diff(width) > 0).all()
    resid = x[rows] - design @ beta
    sigma = math.sqrt(resid @ resid / (len(rows) - 3))
    assert math.isclose(width[0], 2 * fc.Z_95 * sigma, rel_tol=1e-9)


def test_arima_forecast_moving_average(spark, walk):
    df = _series(spark, {"b": walk["b"], "tiny": [1.0, 2.0]})
    out = fc.forecast_arima(df, ["k"], "d", "y", (0, 1, 1), 4).orderBy("k", "step").toPandas()
    b = out[out.k == "b"]
    steps = np.diff(b["forecast"].to_numpy())
    mu = np.diff(np.array(walk["b"])).mean()
    np.testing.assert_allclose(steps, mu)
    assert (out.k == "tiny").sum() == 0


def test_trend_season_recovers_exact_components(spark):
    season = [0.5, -0.2, 0.1, -0.4, 0.0, 0.3, -0.3]
    y = [2.0 + 0.1 * t + season[t % 7] for t in range(35)]
    df = _series(spark, {"s": y})
    out = fc.forecast_trend_season(df, ["k"], "d", "y", 7, 7).orderBy("t").toPandas()
    exp = [2.0 + 0.1 * t + season[t % 7] for t in range(42)]
    np.testing.assert_allclose(out["yhat"], exp, atol=1e-9)
    assert out["is_future"].sum() == 7


def test_chi2_tail_known_values():
    assert math.isclose(fc.chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(fc.chi2_sf(5.991464547107979, 2), 0.05, rel_tol=1e-9)
    assert math.isclose(fc.chi2_sf(18.307038053275146, 10), 0.05, rel_tol=1e-9)
    assert math.isclose(fc.chi2_sf(11.070497693516351, 5), 0.05, rel_tol=1e-9)
    assert fc.chi2_sf(0.0, 3) == 1.0


def test_residual_diagnostics(spark, walk):
    r = [float(v) for v in np.diff(walk["a"])]
    df = _series(spark, {"a": r + [None]})
    got = fc.residual_diagnostics(df, ["k"], "d", "y", 10).first()
    x = np.array(r)
    n = len(x)
    d = x - x.mean()
    skew = np.mean(d ** 3) / np.mean(d ** 2) ** 1.5
    kurt = np.mean(d ** 4) / np.mean(d ** 2) ** 2 - 3
    acf = np.array([np.sum(d[: n - k] * d[k:]) for k in range(11)]) / np.sum(d * d)
    lb = n * (n + 2) * np.sum(acf[1:] ** 2 / (n - np.arange(1, 11)))
    assert got["n"] == n
    assert math.isclose(got["skew"], skew, rel_tol=1e-9)
    assert math.isclose(got["kurtosis"], kurt, rel_tol=1e-9)
    assert math.isclose(got["ljung_box"], lb, rel_tol=1e-9)
    assert math.isclose(got["jarque_bera"], n / 6 * (skew ** 2 + kurt ** 2 / 4), rel_tol=1e-9)
    assert math.isclose(got["lb_p_value"], fc.chi2_sf(lb, 10), rel_tol=1e-12)


def test_forecast_recursive_matches_python_loop(spark):
    state = spark.createDataFrame([("a", [1.0, 2.0, 4.0]), ("b", [0.0, 0.0, 1.0])],
                                  "k string, win array<double>")
    coef, icpt = [0.2, -0.1, 0.7], 0.5
    got = fc.forecast_recursive(state, ["k"], "win", coef, icpt, 4).orderBy("k", "step").toPandas()
    for k, start in (("a", [1.0, 2.0, 4.0]), ("b", [0.0, 0.0, 1.0])):
        win, exp = list(start), []
        for _ in range(4):
            nxt = icpt + sum(c * v for c, v in zip(coef, win))
            exp.append(nxt)
            win = win[1:] + [nxt]
        np.testing.assert_allclose(got[got.k == k]["forecast"], exp)
        assert list(got[got.k == k]["step"]) == [1, 2, 3, 4]


def test_forecast_next_step_learns_a_linear_rule(spark):
    from pyspark.ml.regression import LinearRegression

    rows = []
    for k, base in (("a", 1.0), ("b", 5.0)):
        v = [base, base + 1.0]
        for _ in range(40):
            v.append(0.5 * v[-1] + 0.3 * v[-2] + 1.0)
        rows += [(k, D0 + dt.timedelta(days=i), x) for i, x in enumerate(v)]
    df = spark.createDataFrame(rows, "k string, d date, y double")
    scored, model = fc.forecast_next_step(
        df, ["k"], "d", ["y"], "y", 2, lambda x, t: LinearRegression(featuresCol=x, labelCol=t),
        F.lit(True))
    pdf = scored.where(F.col("_target").isNotNull()).toPandas()
    np.testing.assert_allclose(pdf["prediction"], pdf["_target"], atol=1e-6)
    np.testing.assert_allclose(sorted(model.coefficients), [0.3, 0.5], atol=1e-6)


def test_seasonal_arima_continues_an_exact_recursion(spark):
    rng = np.random.default_rng(11)
    n, s, ahead = 70, 7, 10
    w = list(rng.normal(0, 1, s + 1))
    while len(w) < n + ahead:
        w.append(0.02 + 0.5 * w[-1] - 0.6 * w[-s] + 0.3 * w[-s - 1])
    y = list(rng.normal(5, 1, s))
    for change in w:
        y.append(y[-s] + change)
    known = len(y) - ahead
    rows = [("p", D0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(y[:known])] + \
           [("short", D0 + dt.timedelta(days=i), 1.0) for i in range(5)]
    out = fc.forecast_arima(spark.createDataFrame(rows, "k string, d date, y double"),
                            ["k"], "d", "y", (1, 0, 0), ahead, (1, 1, s)).toPandas()
    np.testing.assert_allclose(out[out.k == "p"].sort_values("step")["forecast"], y[known:], rtol=1e-5)
    assert (out.k == "short").sum() == 0
