"""Physical plans keep the properties the operators promise: pruned scans, pushed filters,
and a per-partition limit before the shuffle of a per-group top-k."""

from __future__ import annotations

import contextlib
import io

from stratum.operators.clean import filter_rows
from stratum.operators.ordering import top_k_by_group
from stratum.sources.tables import load


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_literal_filters_reach_the_scan(spark, sf001):
    df = filter_rows(load(spark, sf001, "bike_trips"), equal={"member_casual": "member"})
    plan = _plan(df.select("ride_id"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "EqualTo(member_casual,member)" in pushed


def test_top_k_per_group_limits_each_partition_before_the_shuffle(spark, sf001):
    trips = load(spark, sf001, "bike_trips")
    plan = _plan(top_k_by_group(trips, ["start_station_id"], ["started_at"], 3, ["ride_id"]))
    assert plan.count("WindowGroupLimit") >= 2 and "Partial" in plan


def test_small_lookup_is_broadcast(spark, sf001):
    from stratum.operators.joins import join_lookup

    trips = load(spark, sf001, "bike_trips").select("ride_id", "member_casual")
    kinds = spark.createDataFrame([("member", 1), ("casual", 2)], "member_casual string, code int")
    assert "BroadcastExchange" in _plan(join_lookup(trips, kinds, "member_casual", max_rows=10))


def test_row_normalisation_divides_each_element_once(spark):
    from stratum.operators.neighbours import divide_elements

    df = spark.createDataFrame([([3.0, 4.0], 5.0), ([1.0, 0.0, 2.0], 2.0)], "v array<double>, n double")
    got = [r[0] for r in df.select(divide_elements("v", "n")).collect()]
    assert got == [[0.6, 0.8], [0.5, 0.0, 1.0]]
    plan = _plan(df.select(divide_elements("v", "n")))
    assert "array_repeat" in plan
