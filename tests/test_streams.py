"""Jobs that read tables as streams take a table that is one file, or a folder of files."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest

from stratum.plans import fraud, parks
from stratum.sources.tables import SCHEMAS, load, load_stream
from stratum.streaming.parks import hourly_rate, run_hourly_rate


@pytest.mark.parametrize("job, table", [
                                        (parks.park_stream_hourly_rate, "park_occupancy"), (fraud.fraud_stream_scoring, "card_transactions")])
def test_folder_gives_the_rows_of_a_single_file(spark, sf0001, tmp_path, job, table):
    one, many = tmp_path / "one", tmp_path / "many"
    one.mkdir()
    many.mkdir()
    shutil.copy(f"{sf0001}/{table}.parquet", one)
    load(spark, sf0001, table).repartition(3).write.parquet(f"{many}/{table}.parquet")
    rows = sorted(map(repr, job(spark, str(one)).collect()))
    assert rows and rows == sorted(map(repr, job(spark, str(many)).collect()))


def test_late_readings_join_their_hour_without_python_per_hour(spark, tmp_path):
    """Readings made up for this test: a copy with more cars, one above capacity, one without capacity and a late one."""
    table, readings = f"{tmp_path}/park_occupancy.parquet", SCHEMAS["park_occupancy"]

    def rates(*rows):
        found = [("A", capacity, cars, datetime(2022, 9, day, 8, minute)) for capacity, cars, day, minute in rows]
        spark.createDataFrame(found, readings).coalesce(1).write.mode("append").parquet(table)
        got = run_hourly_rate(spark, load_stream(spark, str(tmp_path), "park_occupancy"), f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        return {row.hour_start.day: (row.n_readings, row.mean_rate) for row in got.collect()}

    assert rates((100, 20, 1, 5), (100, 40, 1, 5), (100, 150, 1, 35), (0, 10, 2, 5), (100, 30, 5, 5)) == {1: (2, 0.7), 5: (1, 0.3)}
    assert rates((100, 10, 1, 50)) == {1: (3, 0.5), 5: (1, 0.3)}
    plan = hourly_rate(load_stream(spark, str(tmp_path), "park_occupancy"))._jdf.queryExecution().analyzed().toString()
    assert "Pandas" not in plan and "Python" not in plan
