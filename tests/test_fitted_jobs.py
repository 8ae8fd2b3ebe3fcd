"""Model jobs: held-out accuracy against simple baselines, and hand-computed parts."""

from __future__ import annotations

import duckdb
import pytest

from stratum.plans import fraud, traffic, vehicles
from stratum.sources.tables import SCHEMAS, load
from stratum.streaming import payments


def test_vehicle_prices_halve_the_brand_median_error(spark, sf001):
    got = vehicles.vehicle_price_model(spark, sf001).toPandas()
    rows = vehicles.clean_adverts(load(spark, sf001, "vehicle_adverts")).toPandas()
    train, test = rows[~rows.is_test], rows[rows.is_test]
    assert sorted(got.advert_id) == sorted(test.advert_id)
    base = test.brand.map(train.groupby("brand").price.median()).fillna(train.price.median())
    assert (got.prediction / got.price - 1).abs().mean() < (base / test.price - 1).abs().mean() / 2


def test_traffic_forecast_beats_last_year(spark, sf001):
    series = traffic.monthly_values(load(spark, sf001, "traffic_reports")).toPandas()
    keys = ["carrier_code", "indicator"]
    series["age"] = series.sort_values("month").groupby(keys).cumcount(ascending=False)
    past, held = series[series.age >= 12], series[series.age < 12]
    got = traffic.forecast_traffic(spark.createDataFrame(past[[*keys, "month", "y"]])).toPandas()
    assert (got.lower <= got.forecast).all() and (got.forecast <= got.upper).all()
    last_year = past.assign(month=[m.replace(year=m.year + 1, day=28) for m in past.month])
    held = held.merge(got[[*keys, "month", "forecast"]], on=[*keys, "month"])
    held["month"] = [m.replace(day=28) for m in held.month]
    held = held.merge(last_year[[*keys, "month", "y"]], on=[*keys, "month"], suffixes=("", "_before"))
    held = held[held.y != 0]
    assert len(held) > 100
    assert (held.forecast / held.y - 1).abs().mean() < (held.y_before / held.y - 1).abs().mean()


def test_traffic_forecast_of_one_month(spark):
    one = spark.sql("SELECT 'A' carrier_code, 'Flights' indicator, DATE'2020-12-31' month, 0D y")
    got = traffic.forecast_traffic(one).orderBy("month").toPandas()
    assert len(got) == 13 and str(got.month[1]) == "2021-01-31"
    assert got.forecast.notna().all() and not got.anomaly.any()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_payments_are_scored_once(spark, request, folder):
    path = request.getfixturevalue(folder)
    first = fraud.fraud_stream_scoring(spark, path).toPandas()
    want = duckdb.sql(f"""SELECT txn_id, min(time) AS time, arg_min(class, time) AS class
        FROM '{path}/card_transactions.parquet' GROUP BY txn_id HAVING min(time) >= 86400""").df()
    assert len(first) == len(want) and set(first.txn_id) == set(want.txn_id)
    again = fraud.fraud_stream_scoring(spark, path).toPandas()
    assert sorted(again.itertuples(index=False)) == sorted(first.itertuples(index=False))
    if folder == "sf01":
        both = first.merge(want[["txn_id", "class"]], on="txn_id")
        ranks = both.score.rank()
        bad = both["class"] == 1
        assert bad.any()
        auc = (ranks[bad].mean() - (bad.sum() + 1) / 2) / (~bad).sum()
        assert auc > 0.9


def test_earlier_copy_of_a_payment_takes_its_place(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame([(i, t, *[0.0] * 28, a, 0) for i, t, a in rows],
                                     SCHEMAS["card_transactions"])

    table = str(tmp_path / "scored")
    payments.score_batch(batch((1, 90000.0, 5.0), (2, 90000.0, 6.0)), 0, None, table)
    for _ in range(2):  # the second pass replays the batch
        payments.score_batch(batch((1, 89000.0, 7.0), (2, 91000.0, 8.0)), 1, None, table)
    got = {(r.txn_id, r.time, r.batch_id) for r in spark.read.parquet(table).collect()}
    assert got == {(1, 90000.0, 0), (2, 90000.0, 0), (1, 89000.0, 1)}
