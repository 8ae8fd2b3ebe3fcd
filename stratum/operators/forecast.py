"""Forecasting and residual analysis over many series at once.

The heavy part of every fit here is a grouped aggregate: least-squares
moments (sums of products of lagged values) are summed per series with
``groupBy(keys).agg``, which combines map-side like any other aggregate.
Only the small solve (a (p+1) x (p+1) system per series) and the recursion
that rolls a forecast forward run in pandas, through ``applyInPandas`` on
one row of moments or a handful of trailing values per series.

Conventions: ``keys`` name the series, ``ts`` orders it, ``y`` is the value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.timeseries import autocorrelation

Z_95 = 1.959963984540054


def _w(keys: Sequence[str], ts: str) -> Window:
    return Window.partitionBy(*keys).orderBy(ts)


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


# ---------------------------------------------------------------- transforms


def differences(col: str, keys: Sequence[str], ts: str, kind: str = "ratio",
                lag: int = 1) -> Column:
    """Change against the value ``lag`` rows earlier: ``ratio`` x/prev - 1, ``diff`` or ``log``.

    A zero or missing previous value gives null, never an error.
    """
    prev = F.lag(col, lag).over(_w(keys, ts))
    x = F.col(col)
    if kind == "ratio":
        return F.try_divide(x, prev) - 1
    if kind == "diff":
        return x - prev
    if kind == "log":
        return F.when((x > 0) & (prev > 0), F.log(x) - F.log(prev))
    raise ValueError(f"unknown difference kind {kind!r}")


def lead_target(col: str, keys: Sequence[str], ts: str, horizon: int = 1) -> Column:
    """The value ``horizon`` rows later in the same series: the label of a next-step model."""
    return F.lead(col, horizon).over(_w(keys, ts))


def rolling_stats(col: str, keys: Sequence[str], ts: str, n: int,
                  shift: int = 0) -> tuple[Column, Column]:
    """Trailing mean and sample std of ``n`` rows ending ``shift`` rows back; null until n exist."""
    w = _w(keys, ts).rowsBetween(1 - n - shift, -shift)
    full = F.count(F.col(col)).over(w) == n
    return F.when(full, F.avg(col).over(w)), F.when(full, F.stddev_samp(col).over(w))


def bollinger_bands(col: str, keys: Sequence[str], ts: str, n: int = 15,
                    k: float = 2.0) -> tuple[Column, Column, Column]:
    """Moving mean of ``n`` rows and the bands mean +- k sample std."""
    mid, sd = rolling_stats(col, keys, ts, n)
    return mid, mid + k * sd, mid - k * sd


def ewm_alpha(span: float | None = None, com: float | None = None,
              halflife: float | None = None, alpha: float | None = None) -> float:
    """Smoothing factor from exactly one of span, centre of mass, half-life or alpha."""
    given = [v is not None for v in (span, com, halflife, alpha)]
    if sum(given) != 1:
        raise ValueError("pass exactly one of span, com, halflife, alpha")
    if span is not None:
        return 2.0 / (span + 1.0)
    if com is not None:
        return 1.0 / (1.0 + com)
    if halflife is not None:
        return 1.0 - math.exp(math.log(0.5) / halflife)
    return float(alpha)


def _ewm(x: np.ndarray, alpha: float, adjust: bool, min_periods: int) -> np.ndarray:
    """Exponentially weighted mean with weights by absolute position: a missing value
    adds no observation but still ages the earlier ones."""
    out = np.full(len(x), np.nan)
    decay, new_wt = 1.0 - alpha, (1.0 if adjust else alpha)
    mean, old_wt, seen = np.nan, 1.0, 0
    for i, v in enumerate(x):
        obs = not np.isnan(v)
        seen += obs
        if np.isnan(mean):
            mean = v if obs else mean
        else:
            old_wt *= decay
            if obs:
                mean = (old_wt * mean + new_wt * v) / (old_wt + new_wt)
                old_wt = old_wt + new_wt if adjust else 1.0
        out[i] = mean if seen >= max(1, min_periods) else np.nan
    return out


def ewma(df: DataFrame, keys: Sequence[str], ts: str, col: str, out: str = "ewma", *,
         span: float | None = None, com: float | None = None, halflife: float | None = None,
         alpha: float | None = None, adjust: bool = True, min_periods: int = 0) -> DataFrame:
    """Exponentially weighted mean of ``col`` per series, added as ``out``.

    Adjusted: sum (1-a)^i x[t-i] / sum (1-a)^i; unadjusted: y[t] = (1-a) y[t-1] + a x[t]
    seeded by the first value. The recursion runs once per series in
    ``applyInPandas`` on (keys, ts, col) only; a series is one row per period,
    so (keys, ts) must be unique: the result is joined back on it.
    """
    a = ewm_alpha(span, com, halflife, alpha)
    keys = list(keys)
    schema = T.StructType([*_key_fields(df, keys), df.schema[ts], T.StructField(out, T.DoubleType())])

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        vals = pdf[col].astype("float64").to_numpy()
        res = pdf[keys + [ts]].copy()
        res[out] = _ewm(vals, a, adjust, min_periods)
        return res

    fitted = df.select(*keys, ts, F.col(col).cast("double").alias(col)).groupBy(*keys).applyInPandas(
        one, schema)
    return df.join(fitted, [*keys, ts], "left")


def rsi(df: DataFrame, keys: Sequence[str], ts: str, col: str, periods: int = 14,
        out: str = "rsi") -> DataFrame:
    """Relative strength index: 100 * gain / (gain + loss), unadjusted EWMAs with alpha 1/(periods+1).

    No losses gives 100; a flat stretch (no gains and no losses) gives null.
    """
    change = differences(col, keys, ts, kind="diff")
    # The first row has no change: both stay null so the means start at the first change.
    base = df.withColumns({"_gain": F.when(change.isNotNull(), F.greatest(change, F.lit(0.0))),
                           "_loss": F.when(change.isNotNull(), F.greatest(-change, F.lit(0.0)))})
    a = 1.0 / (periods + 1)
    g = ewma(base, keys, ts, "_gain", "_eg", alpha=a, adjust=False)
    g = ewma(g, keys, ts, "_loss", "_el", alpha=a, adjust=False)
    tot = F.col("_eg") + F.col("_el")
    return g.withColumn(out, F.when(tot > 0, 100.0 * F.col("_eg") / tot)).drop(
        "_gain", "_loss", "_eg", "_el")


def macd(df: DataFrame, keys: Sequence[str], ts: str, col: str, slow: int = 26, fast: int = 12,
         signal: int = 9) -> DataFrame:
    """MACD line (fast minus slow adjusted EWMA) and its signal line (EWMA of the MACD line).

    The MACD line needs ``slow`` values and the signal ``signal`` MACD values.
    """
    out = ewma(df, keys, ts, col, "_fast", span=fast)
    out = ewma(out, keys, ts, col, "_slow", span=slow)
    pos = F.row_number().over(_w(keys, ts))
    out = out.withColumn("macd", F.when(pos >= slow, F.col("_fast") - F.col("_slow")))
    out = ewma(out, keys, ts, "macd", "macd_signal", span=signal, min_periods=signal)
    return out.drop("_fast", "_slow")


def detrend(col: str, keys: Sequence[str], ts: str, method: str = "mean", n: int = 4) -> Column:
    """log(y) minus its trailing ``n``-row mean (``mean``) or its previous value (``diff``)."""
    ly = F.when(F.col(col) > 0, F.log(col))
    w = _w(keys, ts)
    if method == "mean":
        wn = w.rowsBetween(1 - n, 0)
        return F.when(F.count(ly).over(wn) == n, ly - F.avg(ly).over(wn))
    if method == "diff":
        return ly - F.lag(ly, 1).over(w)
    raise ValueError(f"unknown detrend method {method!r}")


def undifference(diff: str, keys: Sequence[str], ts: str, first: str) -> Column:
    """exp(first log value + running sum of log differences): undoes ``detrend(method='diff')``.

    ``first`` holds the series' first level; the first row's difference is null.
    """
    w = _w(keys, ts).rowsBetween(Window.unboundedPreceding, 0)
    return F.exp(F.log(F.col(first)) + F.coalesce(F.sum(diff).over(w), F.lit(0.0)))


# ------------------------------------------------------- partial autocorrelation


def _durbin_levinson(acf: np.ndarray) -> np.ndarray:
    """Partial autocorrelations 0..K from autocorrelations 0..K (Yule-Walker)."""
    k_max = len(acf) - 1
    pacf = np.full(k_max + 1, np.nan)
    if k_max < 0 or not np.isfinite(acf).all():
        return pacf
    pacf[0] = 1.0
    phi = np.zeros(0)
    v = acf[0]
    for k in range(1, k_max + 1):
        if v <= 0:
            break
        a = (acf[k] - phi @ acf[k - 1:0:-1]) / v if k > 1 else acf[1] / v
        phi = np.append(phi - a * phi[::-1], a)
        v *= 1.0 - a * a
        pacf[k] = a
    return pacf


def _pacf_ols(y: np.ndarray, k_max: int) -> np.ndarray:
    """Last coefficient of each order-k autoregression with intercept, by least squares."""
    pacf = np.full(k_max + 1, np.nan)
    pacf[0] = 1.0
    n = len(y)
    for k in range(1, k_max + 1):
        if n - k < k + 2:
            break
        rows = np.arange(k, n)
        x = np.column_stack([np.ones(len(rows))] + [y[rows - j] for j in range(1, k + 1)])
        coef, *_ = np.linalg.lstsq(x, y[rows], rcond=None)
        pacf[k] = coef[-1]
    return pacf


def partial_autocorrelation(df: DataFrame, keys: Sequence[str], ts: str, y: str,
                            nlags: int = 20, method: str = "yw") -> DataFrame:
    """pacf(k) for k = 0..min(nlags, n-1) per series, with the band 1.96/sqrt(n).

    ``yw``: Durbin-Levinson on the autocorrelations, which are themselves a
    grouped aggregate of lagged products; only nlags + 1 numbers per series
    reach pandas. ``ols``: the last coefficient of an order-k least-squares
    autoregression with intercept, fitted per series in pandas (a series is
    one row per period).
    """
    keys = list(keys)
    schema = T.StructType([*_key_fields(df, keys), T.StructField("lag", T.IntegerType()),
                           T.StructField("pacf", T.DoubleType()),
                           T.StructField("band", T.DoubleType())])
    if method == "yw":
        acf = autocorrelation(df, keys, ts, y, nlags)

        def from_acf(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("lag")
            vals = _durbin_levinson(pdf["acf"].astype("float64").to_numpy())
            res = pdf[keys + ["lag", "band"]].copy()
            res["pacf"] = vals
            return res[keys + ["lag", "pacf", "band"]]

        return acf.groupBy(*keys).applyInPandas(from_acf, schema)
    if method != "ols":
        raise ValueError(f"unknown method {method!r}")

    def from_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        vals = pdf[y].astype("float64").to_numpy()
        k_max = min(nlags, len(vals) - 1)
        pacf = _pacf_ols(vals, k_max)
        out = pd.DataFrame({"lag": np.arange(k_max + 1, dtype="int32"), "pacf": pacf,
                            "band": 1.96 / math.sqrt(len(vals))})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[keys + ["lag", "pacf", "band"]]

    return df.select(*keys, ts, F.col(y).cast("double").alias(y)).where(
        F.col(y).isNotNull()).groupBy(*keys).applyInPandas(from_series, schema)


# ------------------------------------------------------------ ARIMA-family fits


def _differenced(df: DataFrame, keys: list[str], ts: str, y: str, d: int, season: int = 0) -> DataFrame:
    """Series with its value ``_x``, differenced over ``season`` rows (if any) and then d times
    (null on the first rows)."""
    w = _w(keys, ts)
    out = df.select(*keys, ts, F.col(y).cast("double").alias("_y")).withColumn("_x", F.col("_y"))
    if season:
        out = out.withColumn("_x", F.col("_x") - F.lag("_x", season).over(w))
    for _ in range(d):
        out = out.withColumn("_x", F.col("_x") - F.lag("_x", 1).over(w))
    return out


def _psi_weights(ar: np.ndarray, ma: np.ndarray, d: int, h: int, season: int = 0) -> np.ndarray:
    """MA(infinity) weights of an ARIMA model, differencing folded into the AR side."""
    poly = np.array([1.0] + [-c for c in ar])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    if season:
        poly = np.convolve(poly, [1.0, *[0.0] * (season - 1), -1.0])
    phi = -poly[1:]
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        s = ma[j - 1] if j - 1 < len(ma) else 0.0
        for i in range(1, min(j, len(phi)) + 1):
            s += phi[i - 1] * psi[j - i]
        psi[j] = s
    return psi


def _roll_forward(levels: np.ndarray, const: float, ar: np.ndarray, ma: float,
                  last_err: float, d: int, h: int) -> np.ndarray:
    """Forecast ``h`` levels ahead: the differenced series by the fitted recursion, then
    cumulative sums back to levels."""
    hist = [np.asarray(levels, dtype=np.float64)]
    for _ in range(d):
        hist.append(np.diff(hist[-1]))
    x = list(hist[-1])
    p = len(ar)
    fut = []
    for step in range(h):
        val = const + sum(ar[i] * x[-1 - i] for i in range(p))
        if step == 0:
            val += ma * last_err
        x.append(val)
        fut.append(val)
    out = np.array(fut)
    for level in range(d, 0, -1):
        out = hist[level - 1][-1] + np.cumsum(out)
    return out


def forecast_arima(df: DataFrame, keys: Sequence[str], ts: str, y: str,
                   order: tuple[int, int, int] = (2, 1, 0), horizon: int = 12,
                   seasonal: tuple[int, int, int] = (0, 0, 0)) -> DataFrame:
    """Forecast each series ``horizon`` steps with an ARIMA(p, d, q) fit, q in {0, 1}.

    Output: keys, ``step`` 1..horizon, ``forecast`` and the 95% interval
    (``lower``, ``upper``) from the model's psi weights.

    q = 0: conditional least squares of x_t on (1, x_{t-1}, ..., x_{t-p}) on
    the d-times differenced series. The normal equations are summed per
    series by one grouped aggregate; pandas only solves them.
    ``seasonal`` = (P, D, s) with D in {0, 1} takes the difference over s rows
    and adds the lags of P seasons, together with their neighbours up to p
    rows before; each lag has a coefficient of its own.
    q = 1 (p = 0): the MA(1) coefficient minimises the conditional sum of
    squares, found per series in pandas by a grid over (-0.99, 0.99) refined
    by golden-section search.
    """
    p, d, q = order
    seasons, seasonal_d, s = seasonal
    if seasonal_d not in (0, 1) or (q == 1 and seasonal != (0, 0, 0)):
        raise ValueError("seasonal terms need q = 0 and at most one seasonal difference")
    if q not in (0, 1) or (q == 1 and p != 0):
        raise ValueError("supported orders are (p, d, 0) and (0, d, 1)")
    keys = list(keys)
    lagged = sorted({i + j * s for i in range(p + 1) for j in range(seasons + 1)} - {0})
    season = s * seasonal_d
    tail = max([0, *lagged]) + d + season + 1
    w = _w(keys, ts)
    series = _differenced(df, keys, ts, y, d, season)
    out_schema = T.StructType([*_key_fields(df, keys), T.StructField("step", T.IntegerType()),
                               T.StructField("forecast", T.DoubleType()),
                               T.StructField("lower", T.DoubleType()),
                               T.StructField("upper", T.DoubleType())])
    if q == 0:
        lags = series.withColumns({f"_x{i}": F.lag("_x", i).over(w) for i in lagged})
        regs = ["_one"] + [f"_x{i}" for i in lagged]
        lags = lags.withColumn("_one", F.lit(1.0))
        complete = F.lit(True)
        for c in ["_x", *regs]:
            complete = complete & F.col(c).isNotNull()
        rows = lags.where(complete)
        moments = rows.groupBy(*keys).agg(
            *[F.sum(F.col(a) * F.col(b)).alias(f"_m_{i}_{j}")
              for i, a in enumerate(regs) for j, b in enumerate(regs) if j >= i],
            *[F.sum(F.col(a) * F.col("_x")).alias(f"_r_{i}") for i, a in enumerate(regs)],
            F.sum(F.col("_x") * F.col("_x")).alias("_yy"))
        # The last levels of each series seed the recursion.
        pos_from_end = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(ts)))
        tails = (series.withColumn("_e", pos_from_end).where(F.col("_e") <= tail)
                 .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(ts, "_y"))).alias("_tail")))
        state = moments.join(tails, keys)
        m = len(regs)

        def solve(pdf: pd.DataFrame) -> pd.DataFrame:
            out = []
            for _, r in pdf.iterrows():
                xtx = np.zeros((m, m))
                for i in range(m):
                    for j in range(i, m):
                        xtx[i, j] = xtx[j, i] = r[f"_m_{i}_{j}"]
                xty = np.array([r[f"_r_{i}"] for i in range(m)])
                n = xtx[0, 0]
                if n <= m:
                    continue
                coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
                sse = max(r["_yy"] - coef @ xty, 0.0)
                sigma = math.sqrt(sse / max(n - m, 1))
                levels = np.array([e["_y"] for e in r["_tail"]], dtype=np.float64)
                ar = np.zeros(max([0, *lagged]))
                ar[[i - 1 for i in lagged]] = coef[1:]
                base = levels[season:] - levels[:-season] if season else levels
                fc = _roll_forward(base, coef[0], ar, 0.0, 0.0, d, horizon)
                if season:
                    path = list(levels)
                    for change in fc:
                        path.append(path[-season] + change)
                    fc = np.array(path[len(levels):])
                se = sigma * np.sqrt(np.cumsum(_psi_weights(ar, np.zeros(0), d, horizon, season) ** 2))
                for h in range(horizon):
                    out.append({**{k: r[k] for k in keys}, "step": h + 1, "forecast": fc[h],
                                "lower": fc[h] - Z_95 * se[h], "upper": fc[h] + Z_95 * se[h]})
            return pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

        return state.groupBy(*keys).applyInPandas(solve, out_schema)

    def ma_fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        levels = pdf["_y"].to_numpy(dtype=np.float64)
        x = levels.copy()
        for _ in range(d):
            x = np.diff(x)
        cols = [f.name for f in out_schema.fields]
        if len(x) < 3:
            return pd.DataFrame([], columns=cols)
        mu = float(x.mean())

        def errors(theta: float) -> np.ndarray:
            e = np.zeros(len(x))
            prev = 0.0
            for t, v in enumerate(x):
                prev = v - mu - theta * prev
                e[t] = prev
            return e

        # A coarse grid over (-0.99, 0.99), all candidates at once, then golden-section
        # search around the best one: the sum of squares can have several local minima.
        grid = np.linspace(-0.99, 0.99, 199)
        e_grid, sse = np.zeros(len(grid)), np.zeros(len(grid))
        for v in x:
            e_grid = v - mu - grid * e_grid
            sse += e_grid ** 2
        best = grid[int(np.argmin(sse))]
        lo, hi = max(-0.99, best - 0.01), min(0.99, best + 0.01)
        g = (math.sqrt(5) - 1) / 2
        a, b = hi - g * (hi - lo), lo + g * (hi - lo)
        fa, fb = (errors(a) ** 2).sum(), (errors(b) ** 2).sum()
        for _ in range(40):
            if fa < fb:
                hi, b, fb = b, a, fa
                a = hi - g * (hi - lo)
                fa = (errors(a) ** 2).sum()
            else:
                lo, a, fa = a, b, fb
                b = lo + g * (hi - lo)
                fb = (errors(b) ** 2).sum()
        theta = (lo + hi) / 2
        e = errors(theta)
        sigma = math.sqrt((e ** 2).sum() / max(len(x) - 2, 1))
        fc = _roll_forward(levels, mu, np.zeros(0), theta, e[-1], d, horizon)
        se = sigma * np.sqrt(np.cumsum(_psi_weights(np.zeros(0), np.array([theta]), d, horizon) ** 2))
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        return pd.DataFrame([{**key_vals, "step": s + 1, "forecast": fc[s],
                              "lower": fc[s] - Z_95 * se[s], "upper": fc[s] + Z_95 * se[s]}
                             for s in range(horizon)], columns=cols)

    return (series.where(F.col("_y").isNotNull()).select(*keys, ts, "_y")
            .groupBy(*keys).applyInPandas(ma_fit, out_schema))


def forecast_trend_season(df: DataFrame, keys: Sequence[str], ts: str, y: str, period: int = 7,
                          horizon: int = 14) -> DataFrame:
    """Per-series least-squares trend plus one effect per phase of ``period``, projected ahead.

    y_t = a + b t + s[t mod period], the phase effects centred to sum to
    zero. The normal equations need only per-(series, phase) sums of 1, t,
    t^2, y and t y: one grouped aggregate. Each series' at most ``period``
    rows of sums are solved in pandas. ``yhat`` is returned for every
    observed row and for ``horizon`` future steps (``is_future``).
    """
    keys = list(keys)
    w = _w(keys, ts)
    base = df.select(*keys, ts, F.col(y).cast("double").alias("_y")).withColumn(
        "_t", (F.row_number().over(w) - 1).cast("double")).withColumn(
        "_ph", F.pmod(F.col("_t").cast("int"), F.lit(period)))
    obs = base.where(F.col("_y").isNotNull())
    sums = obs.groupBy(*keys, "_ph").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("_t").alias("st"),
        F.sum(F.col("_t") ** 2).alias("stt"), F.sum("_y").alias("sy"),
        F.sum(F.col("_t") * F.col("_y")).alias("sty"))
    tmax = base.groupBy(*keys).agg(F.max("_t").alias("_tmax"))
    coef_schema = T.StructType([*_key_fields(df, keys), T.StructField("_ph", T.IntegerType()),
                                T.StructField("_a", T.DoubleType()), T.StructField("_b", T.DoubleType()),
                                T.StructField("_s", T.DoubleType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_ph").reset_index(drop=True)
        phases = pdf["_ph"].to_numpy()
        m = 2 + len(phases) - 1
        xtx, xty = np.zeros((m, m)), np.zeros(m)
        xtx[0, 0], xtx[0, 1], xtx[1, 1] = pdf["n"].sum(), pdf["st"].sum(), pdf["stt"].sum()
        xty[0], xty[1] = pdf["sy"].sum(), pdf["sty"].sum()
        for j in range(1, len(phases)):
            r = pdf.iloc[j]
            xtx[0, 1 + j] = r["n"]
            xtx[1, 1 + j] = r["st"]
            xtx[1 + j, 1 + j] = r["n"]
            xty[1 + j] = r["sy"]
        xtx = np.triu(xtx) + np.triu(xtx, 1).T
        beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
        effects = np.concatenate([[0.0], beta[2:]])
        centre = effects.mean()
        out = pd.DataFrame({"_ph": phases.astype("int32"), "_a": beta[0] + centre, "_b": beta[1],
                            "_s": effects - centre})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[f.name for f in coef_schema.fields]]

    coef = sums.groupBy(*keys).applyInPandas(solve, coef_schema)
    future = tmax.select(*keys, "_tmax", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    future = future.select(*keys, (F.col("_tmax") + F.col("_k")).alias("_t"),
                           F.lit(None).cast("double").alias("_y"),
                           F.lit(None).cast(df.schema[ts].dataType).alias(ts))
    future = future.withColumn("_ph", F.pmod(F.col("_t").cast("int"), F.lit(period)))
    allrows = base.select(*keys, ts, "_t", "_y", "_ph").unionByName(future)
    j = allrows.join(tmax, keys).join(coef, [*keys, "_ph"], "left")
    level = F.first("_a", ignorenulls=True).over(Window.partitionBy(*keys))
    slope = F.first("_b", ignorenulls=True).over(Window.partitionBy(*keys))
    yhat = level + slope * F.col("_t") + F.coalesce("_s", F.lit(0.0))
    return j.select(*keys, F.col(ts), F.col("_t").cast("int").alias("t"), F.col("_y").alias(y),
                    yhat.alias("yhat"), (F.col("_t") > F.col("_tmax")).alias("is_future"))


# --------------------------------------------------------- residual diagnostics


def chi2_sf(x: float, k: int) -> float:
    """Upper tail of the chi-square distribution with integer ``k`` degrees of freedom."""
    if x is None or k <= 0 or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    h = x / 2.0
    if k % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, k // 2):
            term *= h / i
            total += term
        return min(1.0, math.exp(-h) * total)
    total = math.erfc(math.sqrt(h))
    term = math.exp(-h) / math.sqrt(math.pi * h)
    for i in range(1, (k + 1) // 2):
        term *= h / (i - 0.5)
        total += term
    return min(1.0, total)


def residual_diagnostics(df: DataFrame, keys: Sequence[str], ts: str, resid: str,
                         lags: int = 10) -> DataFrame:
    """Per series: residual mean and std, skewness, excess kurtosis, Jarque-Bera and Ljung-Box.

    Moments are one grouped aggregate; the Ljung-Box statistic
    n(n+2) sum acf(k)^2 / (n-k) uses the aggregate autocorrelations, and
    the chi-square tail probabilities are evaluated per series by a vectorised
    pandas UDF on the one summary row.
    """
    keys = list(keys)
    clean = df.select(*keys, ts, F.col(resid).cast("double").alias("_r")).where(F.col("_r").isNotNull())
    mom = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("_r").alias("mean"),
                                   F.stddev_samp("_r").alias("std"),
                                   F.skewness("_r").alias("skew"), F.kurtosis("_r").alias("kurtosis"))
    acf = autocorrelation(clean, keys, ts, "_r", lags).where(F.col("lag").between(1, lags))
    acf = acf.join(mom.select(*keys, "n"), keys)
    lb = acf.groupBy(*keys).agg(
        F.sum(F.col("acf") ** 2 / (F.col("n") - F.col("lag"))).alias("_q"),
        F.max("lag").alias("lb_lags"))
    out = mom.join(lb, keys, "left").withColumns({
        "ljung_box": F.col("n") * (F.col("n") + 2) * F.col("_q"),
        "jarque_bera": F.col("n") / 6.0 * (F.col("skew") ** 2 + F.col("kurtosis") ** 2 / 4.0)})

    @F.pandas_udf("double")
    def tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series([chi2_sf(float(s), int(k)) if pd.notna(s) and pd.notna(k) else np.nan
                          for s, k in zip(stat, dof)])

    return out.select(*keys, "n", "mean", "std", "skew", "kurtosis", "ljung_box", "lb_lags",
                      tail(F.col("ljung_box"), F.col("lb_lags")).alias("lb_p_value"),
                      "jarque_bera", F.exp(-F.col("jarque_bera") / 2.0).alias("jb_p_value"))


# ------------------------------------------------------- multi-step forecasts


def forecast_next_step(df: DataFrame, keys: Sequence[str], ts: str, features: Sequence[str],
                       y: str, lookback: int, make_regressor, train_rows: Column):
    """Predict each series' next value from the last ``lookback`` rows of ``features``.

    Samples are built by window lags (no collect), one regressor is fitted
    over all series on ``train_rows``, and every row gets ``prediction`` for
    its next value. Returns (scored rows, fitted model).
    """
    from pyspark.ml.feature import VectorAssembler

    keys = list(keys)
    w = _w(keys, ts)
    lagged = {f"_{f}_{i}": F.lag(f, i).over(w) for f in features for i in range(lookback)}
    samples = df.withColumns(lagged).withColumn("_target", F.lead(y, 1).over(w))
    names = list(lagged)
    complete = F.lit(True)
    for n in names:
        complete = complete & F.col(n).isNotNull()
    samples = samples.where(complete)
    asm = VectorAssembler(inputCols=names, outputCol="_x")
    data = asm.transform(samples)
    model = make_regressor("_x", "_target").fit(data.where(train_rows & F.col("_target").isNotNull()))
    return model.transform(data).drop("_x", *names), model


def forecast_recursive(state: DataFrame, keys: Sequence[str], window: str, coef: Sequence[float],
                       intercept: float, horizon: int, least: float = float("-inf")) -> DataFrame:
    """Roll a linear autoregression forward ``horizon`` steps per series.

    ``window`` holds each series' last len(coef) values, oldest first; each
    step predicts intercept + coef . window, but no less than ``least``, appends
    the prediction and drops the oldest value. The loop is a SQL ``aggregate`` over
    ``sequence(1, horizon)``, so it runs per row inside the JVM.
    """
    keys = list(keys)
    p = len(coef)
    coefs = F.array(*[F.lit(float(c)) for c in coef])

    def step(acc, _):
        win = acc["win"]
        dot = F.aggregate(F.zip_with(win, coefs, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        pred = F.greatest(F.lit(float(intercept)) + dot, F.lit(least))
        return F.struct(F.slice(F.concat(win, F.array(pred)), 2, p).alias("win"),
                        F.concat(acc["out"], F.array(pred)).alias("out"))

    init = F.struct(F.col(window).cast("array<double>").alias("win"),
                    F.array().cast("array<double>").alias("out"))
    rolled = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)
    return state.select(*keys, F.posexplode(rolled["out"]).alias("_i", "forecast")).select(
        *keys, (F.col("_i") + 1).alias("step"), "forecast")


# ----------------------------------------------------------------- outlook


def indicator_outlook(df: DataFrame, keys: Sequence[str], ts: str, y: str, period: int = 5,
                      horizon: int = 12, order: tuple[int, int, int] = (0, 1, 1),
                      k: float = 1.5) -> DataFrame:
    """One report row per series: unit-root test, trend-season fit quality, anomalies and
    the ARIMA outlook ``horizon`` steps ahead.

    Columns: keys, n, last value, ADF statistic and p-value of log(y) (the
    level when any value is non-positive), the share of rows whose
    trend-season error lies strictly outside mean +- k sample std, the
    ARIMA forecast at step 1 and at ``horizon`` with the 95% interval at
    ``horizon``. Each part is a per-series job of this module; they meet
    in joins on the keys.
    """
    from stratum.operators.timeseries import stationarity_report

    keys = list(keys)
    base = df.select(*keys, ts, F.col(y).cast("double").alias(y)).where(F.col(y).isNotNull())
    positive = F.min(F.col(y)).over(Window.partitionBy(*keys)) > 0
    logged = base.withColumn("_ly", F.when(positive, F.log(y)).otherwise(F.col(y)))
    adf = stationarity_report(logged, keys, ts, "_ly").select(
        *keys, F.col("adf_stat"), F.col("p_value").alias("adf_p_value"))
    fit = forecast_trend_season(base, keys, ts, y, period, 1).where(~F.col("is_future"))
    err = fit.withColumn("_e", F.col("yhat") - F.col(y))
    w = Window.partitionBy(*keys)
    m, s = F.avg("_e").over(w), F.stddev_samp("_e").over(w)
    flagged = err.withColumn("_out", ((F.col("_e") < m - k * s) | (F.col("_e") > m + k * s)))
    quality = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.col(y), F.col(ts)).alias("last"),
        F.avg(F.coalesce(F.col("_out"), F.lit(False)).cast("double")).alias("anomaly_share"))
    fc = forecast_arima(base, keys, ts, y, order, horizon)
    ahead = fc.groupBy(*keys).agg(
        F.max(F.when(F.col("step") == 1, F.col("forecast"))).alias("forecast_1"),
        F.max(F.when(F.col("step") == horizon, F.col("forecast"))).alias("forecast_h"),
        F.max(F.when(F.col("step") == horizon, F.col("lower"))).alias("lower_h"),
        F.max(F.when(F.col("step") == horizon, F.col("upper"))).alias("upper_h"))
    return (quality.join(adf, keys, "left").join(ahead, keys, "left")
            .select(*keys, "n", "last", "adf_stat", "adf_p_value", "anomaly_share",
                    "forecast_1", "forecast_h", "lower_h", "upper_h"))
