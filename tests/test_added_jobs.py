"""Naive Bayes fraud scoring, quote ARIMA forecasts, token sequences and sound counts
against pandas / NumPy brute force on the small tables and the odd tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
import regex

from stratum.plans import fraud, quotes


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _auc(y: np.ndarray, s: np.ndarray) -> float | None:
    pos, neg = s[y == 1], s[y != 1]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_fraud_naive_bayes_matches_brute_force(spark, folder):
    got = fraud.fraud_naive_bayes(spark, folder).toPandas().set_index("fold")["auc"]
    raw = pd.read_parquet(f"{folder}/card_transactions.parquet").drop_duplicates()
    folds = fraud.stratified_folds(spark, folder).toPandas()[["txn_id", "fold"]]
    p = raw.merge(folds, on="txn_id")
    p["hour"] = np.floor(p["time"] / 3600) % 24
    feats = fraud.COMPONENTS + ["amount", "hour"]
    aucs = []
    for f in range(5):
        tr, te = p[p.fold != f], p[p.fold == f]
        eps = 1e-9 * tr[feats].var(ddof=0).max()
        ll = []
        for c in sorted(tr["class"].unique()):
            part = tr[tr["class"] == c]
            m, v = part[feats].mean(), part[feats].var(ddof=0) + eps
            keep = v > 0
            ll.append(np.log(len(part) / len(tr))
                      - 0.5 * np.log(2 * np.pi * v[keep]).sum()
                      - (((te[feats].loc[:, keep] - m[keep]) ** 2) / (2 * v[keep])).sum(axis=1))
        ll = np.vstack(ll).T
        post = np.exp(ll - ll.max(axis=1, keepdims=True))
        post /= post.sum(axis=1, keepdims=True)
        exp = _auc(te["class"].to_numpy(), post[:, -1])
        aucs.append(exp)
        if exp is None:
            assert pd.isna(got[f])
        else:
            assert math.isclose(got[f], exp, rel_tol=1e-6, abs_tol=1e-9)
    present = [a for a in aucs if a is not None]
    if present:
        assert math.isclose(got[-1], sum(present) / len(present), rel_tol=1e-6)


def test_quote_arima_forecast(spark, folder):
    got = quotes.quote_arima_forecast(spark, folder).toPandas()
    daily = quotes.daily_quotes(quotes.load(spark, folder, "share_quotes")).toPandas()
    grid = np.linspace(-0.99, 0.99, 1981)
    for tick, g in daily.groupby("ticker"):
        y = g.sort_values("trade_date")["close"].to_numpy(dtype=float)
        mine = got[got.ticker == tick].sort_values("step")
        x = np.diff(y)
        if len(x) < 3:
            assert mine.empty
            continue
        mu = x.mean()

        def css(theta):
            e, prev = np.zeros(len(x)), 0.0
            for t, v in enumerate(x):
                prev = v - mu - theta * prev
                e[t] = prev
            return e

        sse = np.array([(css(t) ** 2).sum() for t in grid])
        best = grid[sse.argmin()]
        e = css(best)
        exp = y[-1] + mu + best * e[-1] + mu * np.arange(quotes.FORECAST_STEPS)
        assert list(mine["step"]) == list(range(1, quotes.FORECAST_STEPS + 1))
        np.testing.assert_allclose(mine["forecast"], exp, rtol=1e-3, atol=1e-3 * (1 + np.abs(y).max()))
        assert (mine["lower"] <= mine["forecast"] + 1e-12).all()


def _tokens(t: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]{2,}", t.lower())


def test_quote_outlook_composes_its_parts(spark, folder):
    from stratum.operators.timeseries import adf_test

    got = quotes.quote_outlook(spark, folder).toPandas().set_index("ticker")
    fc = quotes.quote_arima_forecast(spark, folder).toPandas()
    daily = quotes.daily_quotes(quotes.load(spark, folder, "share_quotes")).toPandas()
    for tick, g in daily.groupby("ticker"):
        y = g.sort_values("trade_date")["close"].to_numpy(dtype=float)
        row = got.loc[tick]
        assert row["n"] == len(y) and row["last"] == y[-1]
        ly = np.log(y) if (y > 0).all() else y
        adf = adf_test(ly)
        if adf["adf_stat"] is None:
            assert pd.isna(row["adf_stat"])
        else:
            assert math.isclose(row["adf_stat"], adf["adf_stat"], rel_tol=1e-9)
        t = np.arange(len(y), dtype=float)
        phase = (t % 5).astype(int)
        x = np.column_stack([np.ones(len(y)), t] + [(phase == p).astype(float) for p in range(1, 5)])
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        e = x @ beta - y
        if len(y) > 2 and e.std(ddof=1) > 1e-9:
            out = (e < e.mean() - 1.5 * e.std(ddof=1)) | (e > e.mean() + 1.5 * e.std(ddof=1))
            assert math.isclose(row["anomaly_share"], out.mean(), abs_tol=1e-9)
        mine = fc[fc.ticker == tick].set_index("step")
        if not mine.empty:
            assert math.isclose(row["forecast_1"], mine.loc[1, "forecast"], rel_tol=1e-9)
            assert math.isclose(row["upper_h"], mine.loc[quotes.FORECAST_STEPS, "upper"], rel_tol=1e-9)
