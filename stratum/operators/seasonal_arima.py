"""Seasonal ARIMA models of order (0,1,1)(0,1,1): each series' level and season follow its own recent shocks.

With the value expected from the month and the year before, less a share of the
shocks since, the model predicts one step at a time. Both shares, the moving-average
terms, are those with the least squared error of these predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stratum.operators.forecast import chi2_sf

#: Half-width of a 95% interval in standard deviations.
INTERVAL = 1.96


def one_step_errors(y: np.ndarray, near: np.ndarray, seasonal: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Errors of one-step predictions and the values behind them, by time and pair of terms.

    A missing value is taken as predicted, without an error. The first ``period`` + 1 values only start the series.
    """
    shape = (len(y), *np.broadcast(near, seasonal).shape)
    values, errors = np.zeros(shape), np.zeros(shape)
    start = y[:period + 1]
    known = np.flatnonzero(~np.isnan(start))
    column = np.interp(np.arange(len(start)), known, start[known])
    values[:len(start)] = column.reshape(-1, *[1] * (len(shape) - 1))
    for t in range(period + 1, len(y)):
        expected = (values[t - 1] + values[t - period] - values[t - period - 1]
                    - near * errors[t - 1] - seasonal * errors[t - period] + near * seasonal * errors[t - period - 1])
        missing = np.isnan(y[t])
        values[t] = expected if missing else y[t]
        errors[t] = 0 if missing else y[t] - expected
    return errors, values


@dataclass
class SeasonalModel:
    """Terms, spread of the shocks, and the shocks themselves where a value is known."""

    near: float
    seasonal: float
    sigma: float
    shocks: np.ndarray


def fit_seasonal(y: np.ndarray, period: int = 12) -> SeasonalModel:
    """The moving-average terms between -1 and 1 with the least squared error, by ever finer grids."""
    near, seasonal, reach = 0.0, 0.0, 0.98
    for _ in range(6):
        steps = np.linspace(-reach, reach, 15)
        a, b = np.meshgrid(np.clip(near + steps, -0.98, 0.98), np.clip(seasonal + steps, -0.98, 0.98))
        cost = (one_step_errors(y, a, b, period)[0] ** 2).sum(axis=0)
        best = np.unravel_index(cost.argmin(), cost.shape)
        near, seasonal, reach = float(a[best]), float(b[best]), reach / 5
    errors = one_step_errors(y, np.float64(near), np.float64(seasonal), period)[0]
    shocks = errors[period + 1:][~np.isnan(y[period + 1:])]
    return SeasonalModel(near, seasonal, float(np.sqrt((shocks ** 2).sum() / max(1, len(shocks) - 2))), shocks)


def predict_seasonal(y: np.ndarray, model: SeasonalModel, ahead: int, period: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of the next ``ahead`` values and half the width of their 95% intervals."""
    longer = np.append(y, np.full(ahead, np.nan))
    forecast = one_step_errors(longer, np.float64(model.near), np.float64(model.seasonal), period)[1][len(y):]
    # What a shock leaves behind after each number of steps.
    echo = np.zeros(ahead + period + 1)  # the first period + 1 places come before the shock
    own = {0: 1.0, 1: -model.near, period: -model.seasonal, period + 1: model.near * model.seasonal}
    for i in range(ahead):
        t = i + period + 1
        echo[t] = echo[t - 1] + echo[t - period] - echo[t - period - 1] + own.get(i, 0.0)
    return forecast, INTERVAL * model.sigma * np.sqrt(np.cumsum(echo[period + 1:] ** 2))


def shock_diagnostics(shocks: np.ndarray, lags: int = 12) -> tuple[float, float]:
    """Ljung-Box statistic of the shocks up to ``lags`` and its p-value; a small one means that they are not independent."""
    n, centred = len(shocks), shocks - shocks.mean()
    total = (centred ** 2).sum()
    lags = min(lags, n - 1)
    if not total or lags < 1:
        return 0.0, 1.0
    correlations = np.array([(centred[k:] * centred[:-k]).sum() / total for k in range(1, lags + 1)])
    statistic = float(n * (n + 2) * (correlations ** 2 / (n - np.arange(1, lags + 1))).sum())
    return statistic, float(chi2_sf(statistic, lags))
