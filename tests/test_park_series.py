"""Car-park series jobs (partial autocorrelation, ARIMA forecast, residual diagnostics)
against NumPy on the same daily series."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stratum.operators import forecast as fc
from stratum.plans import parks


@pytest.fixture(scope="module", params=["sf001", "odd"])
def daily(request, spark):
    folder = request.getfixturevalue(request.param)
    y = parks.daily_rate(parks.clean_panel(spark, folder)).toPandas()
    return folder, {k: g.sort_values("day")["y"].to_numpy(dtype=float)
                    for k, g in y.groupby("system_code_number")}


def _yw(y: np.ndarray, k_max: int) -> np.ndarray:
    d = y - y.mean()
    acov = np.array([np.sum(d[: len(d) - k] * d[k:]) for k in range(k_max + 1)])
    out = [1.0]
    for k in range(1, k_max + 1):
        r = np.array([[acov[abs(i - j)] for j in range(k)] for i in range(k)])
        out.append(np.linalg.solve(r, acov[1:k + 1])[-1])
    return np.array(out)


def test_partial_autocorrelation(spark, daily):
    folder, series = daily
    got = parks.park_partial_autocorrelation(spark, folder).toPandas()
    assert list(got.columns) == ["system_code_number", "lag", "pacf", "band"]
    for park, y in series.items():
        g = got[got.system_code_number == park].sort_values("lag")
        k_max = min(parks.MAX_LAG, len(y) - 1)
        assert list(g["lag"]) == list(range(k_max + 1))
        if np.ptp(y) > 0:
            np.testing.assert_allclose(g["pacf"], _yw(y, k_max), atol=1e-8)
        assert np.allclose(g["band"], 1.96 / math.sqrt(len(y)))


def test_arima_forecast(spark, daily):
    folder, series = daily
    got = parks.park_arima_forecast(spark, folder).toPandas()
    for park, y in series.items():
        g = got[got.system_code_number == park].sort_values("step")
        x = np.diff(y)
        rows = np.arange(2, len(x))
        if len(rows) <= 3:
            assert g.empty
            continue
        design = np.column_stack([np.ones(len(rows)), x[rows - 1], x[rows - 2]])
        beta = np.linalg.lstsq(design, x[rows], rcond=None)[0]
        hist, level, exp = list(x), y[-1], []
        for _ in range(parks.FORECAST_DAYS):
            step = beta[0] + beta[1] * hist[-1] + beta[2] * hist[-2]
            hist.append(step)
            level += step
            exp.append(level)
        np.testing.assert_allclose(g["forecast"], exp, rtol=1e-7, atol=1e-9)
        assert (g["lower"] <= g["forecast"]).all() and (g["forecast"] <= g["upper"]).all()


def test_residual_diagnostics(spark, daily):
    folder, _ = daily
    parts = parks.park_seasonal_decompose(spark, folder).toPandas()
    got = parks.park_residual_diagnostics(spark, folder).toPandas().set_index("system_code_number")
    for park, g in parts.groupby("system_code_number"):
        r = g.sort_values("day")["resid"].dropna().to_numpy(dtype=float)
        if len(r) < 3:
            continue
        n, d = len(r), r - r.mean()
        row = got.loc[park]
        assert row["n"] == n
        if np.sum(d * d) > 0:
            skew = np.mean(d ** 3) / np.mean(d ** 2) ** 1.5
            assert math.isclose(row["skew"], skew, rel_tol=1e-7, abs_tol=1e-9)
            lags = min(parks.LB_LAGS, n - 1)
            acf = np.array([np.sum(d[: n - k] * d[k:]) for k in range(lags + 1)]) / np.sum(d * d)
            lb = n * (n + 2) * np.sum(acf[1:] ** 2 / (n - np.arange(1, lags + 1)))
            assert math.isclose(row["ljung_box"], lb, rel_tol=1e-7)
            assert math.isclose(row["lb_p_value"], fc.chi2_sf(lb, lags), rel_tol=1e-7, abs_tol=1e-12)


def test_seasonal_forecast(spark, daily):
    folder, series = daily
    got = parks.park_seasonal_forecast(spark, folder).toPandas()
    for park, y in series.items():
        g = got[got.system_code_number == park].sort_values("step")
        x = y[7:] - y[:-7]
        rows = np.arange(8, len(x))
        if len(rows) <= 4:
            assert g.empty
            continue
        design = np.column_stack([np.ones(len(rows)), x[rows - 1], x[rows - 7], x[rows - 8]])
        beta = np.linalg.lstsq(design, x[rows], rcond=None)[0]
        change, level = list(x), list(y)
        for _ in range(parks.FORECAST_DAYS):
            change.append(beta @ [1.0, change[-1], change[-7], change[-8]])
            level.append(level[-7] + change[-1])
        np.testing.assert_allclose(g["forecast"], level[len(y):], rtol=1e-6, atol=1e-8)
        width = (g["upper"] - g["lower"]).to_numpy()
        assert (width >= 0).all() and (np.diff(width) >= -1e-12).all()
