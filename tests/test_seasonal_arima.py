"""Seasonal ARIMA: terms of made-up series, missing values, and a year withheld from the traffic reports."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.operators.seasonal_arima import fit_seasonal, one_step_errors, predict_seasonal
from stratum.plans import traffic
from stratum.sources.tables import load


def simulated(near, seasonal, n=600, seed=2):
    """A made-up series whose shocks leave the given terms behind."""
    shocks, y = np.random.default_rng(seed).normal(0, 1, n), np.zeros(n)
    for t in range(13, n):
        y[t] = (y[t - 1] + y[t - 12] - y[t - 13] + shocks[t] - near * shocks[t - 1] - seasonal * shocks[t - 12]
                + near * seasonal * shocks[t - 13])
    return y


def test_terms_are_found_despite_gaps():
    y = simulated(0.4, 0.7)
    model = fit_seasonal(y)
    assert (model.near, model.seasonal, model.sigma) == pytest.approx((0.4, 0.7, 1), abs=0.1)
    y[[50, 51, 300]] = np.nan
    assert fit_seasonal(y).near == pytest.approx(0.4, abs=0.1)


def test_interval_covers_most_futures():
    inside = []
    for seed in range(60):
        y = simulated(0.4, 0.7, n=160, seed=seed)
        forecast, width = predict_seasonal(y[:-12], fit_seasonal(y[:-12]), 12)
        inside += list(np.abs(forecast - y[-12:]) <= width)
    assert 0.88 < np.mean(inside) < 0.99


def test_steady_season_goes_on():
    t = np.arange(60)
    y = 5 + 2.0 * t + np.tile(np.arange(12) ** 2, 5)
    forecast, width = predict_seasonal(y, fit_seasonal(y), 12)
    assert forecast == pytest.approx(y[-12:] + 24) and width == pytest.approx(np.zeros(12), abs=1e-9)
    assert one_step_errors(y, np.float64(0), np.float64(0), 12)[0] == pytest.approx(np.zeros(60))


def test_withheld_year_beats_the_year_before(spark, sf01):
    series = traffic.monthly_values(load(spark, sf01, "traffic_reports"))
    last = series.groupBy("carrier_code", "indicator").agg(F.max("month").alias("last"))
    known = series.join(last, ["carrier_code", "indicator"]).where(F.col("month") <= F.add_months("last", -12)).drop("last")
    key = ["carrier_code", "indicator", "month"]
    before = series.select(*key[:2], F.last_day(F.add_months("month", 12)).alias("month"), F.col("y").alias("before"))
    found = traffic.seasonal_forecast(traffic.seasonal_models(known)).dropna().join(series.where("y > 0"), key).join(before, key)
    rows = found.toPandas()
    assert len(rows) > 50 and (rows.lower <= rows.forecast).all() and (rows.forecast <= rows.upper).all()
    assert (rows.forecast / rows.y - 1).abs().mean() < (rows.before / rows.y - 1).abs().mean()


def test_short_series_keeps_its_rows(spark):
    months = [(f"c{n}", "Flights", 2020 * 12 + i, float(i % 12)) for n in (20, 40) for i in range(n)]
    table = spark.createDataFrame(months, "carrier_code string, indicator string, m int, y double").select(
        "carrier_code", "indicator", F.last_day(F.make_date((F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1))).alias("month"), "y")
    found = traffic.seasonal_forecast(traffic.seasonal_models(table)).toPandas()
    assert found.groupby("carrier_code").forecast.agg(["size", "count"]).to_numpy().tolist() == [[12, 0], [12, 12]]
    assert str(found[found.carrier_code == "c20"].month.min()) == "2021-09-30"
