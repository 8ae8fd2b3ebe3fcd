"""The ride profile from stored sketches against exact figures, with files that arrive over several runs."""

from __future__ import annotations

import numpy as np
import pytest
from stratum.sources.tables import load
from stratum.streaming import profile


def assert_close(found, trips):
    trips = trips.assign(month=trips.started_at.dt.to_period("M").dt.start_time.dt.date, minutes=(trips.ended_at - trips.started_at).dt.total_seconds() / 60)
    assert len(found) == trips.month.nunique() + 1
    for row in found:
        of = trips if row.ride_month is None else trips[trips.month == row.ride_month]
        assert row.n_rows == len(of)
        assert row.approx_rides == pytest.approx(of.ride_id.nunique(), rel=0.05)
        assert row.approx_stations == pytest.approx(of.start_station_id.nunique(), rel=0.05)
        minutes = np.sort(of.minutes[of.minutes > 0])
        for rank, value in ((0.5, row.p50), (0.9, row.p90)):
            low, high = np.searchsorted(minutes, value, "left"), np.searchsorted(minutes, value, "right")
            assert low - 0.01 * len(minutes) - 1 <= rank * len(minutes) <= high + 0.01 * len(minutes) + 1


def test_rides_without_duration(spark):
    rows = spark.createDataFrame([("a", None, 0), ("b", None, -1)], "ride_id string, start_station_id string, m int").selectExpr(
        "ride_id", "start_station_id", "timestamp_ntz'2021-01-05 10:00:00' AS started_at",
        "timestamp_ntz'2021-01-05 10:00:00' + make_dt_interval(0, 0, m) AS ended_at")
    month, total = sorted(profile.combined(profile.summarise(rows)).collect(), key=lambda r: r.ride_month is None)
    assert tuple(month)[1:] == tuple(total)[1:] == (2, 2, 0, None, None) and total.ride_month is None
