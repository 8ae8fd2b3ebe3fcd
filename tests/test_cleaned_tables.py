"""Cleaning and merging jobs: removed adverts, carrier traffic, garments and repeated rides."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.plans import garments, listings, traffic
from stratum.sources.tables import SCHEMAS, load
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_traffic_series_match_sql_and_rerun(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(traffic.traffic_monthly_series(spark, path), traffic.TRAFFIC_MONTHLY_SERIES_SQL, path)
    assert_same(traffic.traffic_monthly_series(spark, path), traffic.TRAFFIC_MONTHLY_SERIES_SQL, path)


def test_later_issue_empties_a_month(spark):
    months = [None] * 12
    rows = [("A", "Flights\n", "n", 2020, dt.date(2020, 5, 1), 1.0, 2.0, *months[2:]),
            ("A", "Flights", "n", 2020, dt.date(2020, 6, 1), 3.0, None, *months[2:]),
            ("A", "Flights", "n", 2020, dt.date(2020, 6, 1), 0.0, None, *months[2:])]
    got = traffic.monthly_values(spark.createDataFrame(rows, SCHEMAS["traffic_reports"])).collect()
    assert [tuple(r) for r in got] == [("A", "Flights", dt.date(2020, 1, 31), 3.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_garment_season_sales_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(garments.garment_season_sales(spark, path), garments.GARMENT_SEASON_SALES_SQL, path)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_removed_and_kept_adverts_make_up_the_table(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = load(spark, path, "apartment_listings")
    removed = listings.listing_removed_reasons(spark, path).toPandas()
    assert len(removed) + listings.listing_clean(spark, path).count() == raw.count()
    copies = raw.groupBy("listing_id").count().where(F.col("count") > 1).toPandas()
    repeats = removed[removed.reason == "repeat"]
    assert len(repeats) == (copies["count"] - 1).sum() > 0
    assert not removed[removed.reason == "area"].area.between(20, 200).any()
    assert not removed[removed.reason == "price"].price.abs().between(1_500_000, 50_000_000).any()
