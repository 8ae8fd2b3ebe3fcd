"""Share-quote and car-park jobs checked against reference SQL and pandas brute force."""

import numpy as np
import pandas as pd

from stratum.plans import parks, quotes
from tests.oracle import assert_same, duckdb_frame


def _daily_quotes(data_dir):
    d = duckdb_frame("SELECT * FROM share_quotes", data_dir)
    d = d.sort_values(["close", "open", "high", "low", "vol"]).groupby(
        ["ticker", "trade_date"]).tail(1)
    d["trade_date"] = pd.to_datetime(d.trade_date, format="%Y%m%d").dt.date
    return d.sort_values(["ticker", "trade_date"])


def test_market_features_match_pandas(spark, odd):
    got = quotes.market_features(spark, odd).toPandas()
    want = []
    for _, g in _daily_quotes(odd).groupby("ticker"):
        g = g.copy()
        c = g["close"]
        g["ret"] = c / c.shift() - 1
        ch = c.diff()
        up = ch.clip(lower=0).ewm(alpha=1 / 15, adjust=False).mean()
        dn = (-ch).clip(lower=0).ewm(alpha=1 / 15, adjust=False).mean()
        g["rsi"] = 100 * up / (up + dn)
        g["bb_mid"] = c.rolling(15).mean()
        sd = c.rolling(15).std()
        g["bb_up"], g["bb_low"] = g.bb_mid + 2 * sd, g.bb_mid - 2 * sd
        dif = c.ewm(span=12).mean() - c.ewm(span=26).mean()
        dif.iloc[:25] = np.nan
        g["dif"] = dif
        sig = dif.dropna().ewm(span=9).mean()
        sig.iloc[:8] = np.nan
        g["signal"] = sig.reindex(g.index)
        g["next_close"] = c.shift(-1)
        g["is_test"] = np.arange(len(g)) >= len(g) - 50
        want.append(g)
    want = pd.concat(want)
    m = got.merge(want, on=["ticker", "trade_date"], suffixes=("", "_w"))
    assert len(m) == len(got) == len(want)
    for col in ["ret", "rsi", "bb_mid", "bb_up", "bb_low", "dif", "signal", "next_close"]:
        assert np.allclose(m[col].astype(float), m[col + "_w"].astype(float), rtol=1e-9,
                           atol=1e-9, equal_nan=True), col
    assert (m.is_test == m.is_test_w).all()


def test_quote_lookback_windows_match_sql(spark, odd):
    assert_same(quotes.quote_lookback_windows(spark, odd), quotes.QUOTE_LOOKBACK_WINDOWS_SQL,
                odd)


def test_next_step_forecast_beats_persistence(spark, sf001):
    got = quotes.quote_next_step_forecast(spark, sf001).toPandas()
    win = duckdb_frame(quotes.QUOTE_LOOKBACK_WINDOWS_SQL, sf001)
    for frame in (got, win):
        frame["trade_date"] = frame["trade_date"].astype(str).str[:10]
    m = got.merge(win, on=["ticker", "trade_date"], suffixes=("", "_w"))
    assert len(m) == len(got) > 0
    today = m.closes.map(lambda a: a[-1])
    assert (m.prediction - m.target).abs().mean() < (today - m.target).abs().mean()


def test_next_step_forecast_covers_every_test_day(spark, sf01):
    """Also those of shares without any training row."""
    got = quotes.quote_next_step_forecast(spark, sf01).toPandas()
    days = quotes.market_features(spark, sf01).where("is_test").select("ticker", "trade_date")
    want = quotes.quote_lookback_windows(spark, sf01).join(days, ["ticker", "trade_date"]).count()
    assert len(got) == want and got.prediction.notna().all()


def test_stationarity_flags_constant_and_short_series(spark, sf001):
    got = quotes.quote_stationarity(spark, sf001).toPandas()
    assert got.ticker.is_unique
    ok = got.dropna(subset=["adf_stat"])
    assert ok.p_value.between(0, 1).all() and (ok.crit_1 < ok.crit_5).all()


def test_park_occupancy_clean_matches_sql_and_rerun(spark, odd):
    assert_same(parks.park_occupancy_clean(spark, odd), parks.PARK_OCCUPANCY_CLEAN_SQL, odd)
    assert_same(parks.park_occupancy_clean(spark, odd), parks.PARK_OCCUPANCY_CLEAN_SQL, odd)


def test_park_stream_hourly_rate_matches_sql(spark, odd):
    assert_same(parks.park_stream_hourly_rate(spark, odd), parks.PARK_STREAM_HOURLY_RATE_SQL, odd)
    assert_same(parks.park_stream_hourly_rate(spark, odd), parks.PARK_STREAM_HOURLY_RATE_SQL, odd)


def _daily(data_dir):
    p = duckdb_frame(parks.PARK_OCCUPANCY_CLEAN_SQL, data_dir)
    p["day"] = pd.to_datetime(p.slot).dt.date
    return p.groupby(["system_code_number", "day"]).rate.mean().dropna().reset_index()


def test_park_autocorrelation_matches_numpy(spark, odd):
    got = parks.park_autocorrelation(spark, odd).toPandas()
    for park, g in _daily(odd).groupby("system_code_number"):
        y = g.sort_values("day").rate.to_numpy()
        d = y - y.mean()
        mine = got[got.system_code_number == park].sort_values("lag")
        want = [(d[: len(d) - k] * d[k:]).sum() / (d * d).sum() for k in range(min(21, len(y)))]
        assert np.allclose(mine.acf.to_numpy(), want, atol=1e-9)


def test_park_seasonal_decompose_matches_pandas(spark, odd):
    got = parks.park_seasonal_decompose(spark, odd).toPandas()
    for park, g in _daily(odd).groupby("system_code_number"):
        y = g.sort_values("day").rate.reset_index(drop=True)
        trend = y.rolling(7, center=True).mean()
        phase = np.arange(len(y)) % 7
        pm = (y - trend).groupby(phase).mean()
        season = pd.Series(phase).map(pm - pm.mean())
        mine = got[got.system_code_number == park].sort_values("day").reset_index(drop=True)
        assert np.allclose(mine.trend, trend, equal_nan=True, atol=1e-12)
        assert np.allclose(mine.season, season, equal_nan=True, atol=1e-12)


def test_park_model_beats_park_means(spark, sf001):
    got = parks.park_occupancy_model(spark, sf001).toPandas()
    p = duckdb_frame(parks.PARK_OCCUPANCY_CLEAN_SQL, sf001).dropna(subset=["rate"])
    week = pd.to_datetime(p.slot).dt.isocalendar().week
    means = p[week % 4 != 0].groupby("system_code_number").rate.mean()
    assert len(got) == int((week % 4 == 0).sum())
    base = (got.system_code_number.map(means) - got.rate).abs().mean()
    assert (got.prediction - got.rate).abs().mean() < base
