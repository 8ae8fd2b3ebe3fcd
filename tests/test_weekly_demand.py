"""The shared weekly demand model: its own forecasts as input, and weeks withheld from it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.plans import weekly
from stratum.sources.tables import load


def products(spark, folder, weeks):
    units = F.array(*[F.col(f"w{i}").cast("double") for i in range(weeks)])
    return load(spark, folder, "weekly_units").select("product_code", units.alias("units"))


def test_withheld_weeks_beat_the_last_known_one(spark, sf01):
    known = products(spark, sf01, 40)
    found = weekly.forecast_demand(known, weekly.fit_demand(known))
    sold = weekly.unpivot_weeks(load(spark, sf01, "weekly_units"))
    last = sold.where("week = 39").select("product_code", F.col("units").alias("last"))
    rows = found.join(sold, ["product_code", "week"]).join(last, "product_code")
    error, naive, n = rows.agg(F.avg(F.abs(F.col("forecast") - F.col("units"))), F.avg(F.abs(F.col("last") - F.col("units"))), F.count("*")).first()
    assert n == 12 * known.count() and error < naive


def test_forecast_goes_on_from_its_own_values(spark, sf0001):
    known = products(spark, sf0001, 52)
    model = weekly.fit_demand(known)
    found = {(r.product_code, r.week): r.forecast for r in weekly.forecast_demand(known, model).collect()}
    next_week = weekly.forecast_demand(known, model).where("week = 52").select("product_code", "forecast")
    longer = known.join(next_week, "product_code").select("product_code", F.concat("units", F.array("forecast")).alias("units"))
    later = {(r.product_code, r.week): r.forecast for r in weekly.forecast_demand(longer, model).where("week < 64").collect()}
    assert len(later) == 11 * known.count() and min(found.values()) >= 0
    assert later == pytest.approx({key: found[key] for key in later})
