"""Neighbours of sparse vectors against all pairs, in one block and in many."""

from __future__ import annotations

import numpy as np
import pytest

from stratum.operators import sparse_neighbours


def plain(rows, k):
    vectors = {}
    for i, feature, value in rows:
        vectors.setdefault(i, {})[feature] = value
    norm = {i: sum(x * x for x in v.values()) ** 0.5 for i, v in vectors.items()}
    for i, v in vectors.items():
        scored = sorted((-round(sum(x * w.get(f, 0) for f, x in v.items()) / norm[i] / norm[j], 10), j) for j, w in vectors.items() if i != j)
        for rank, (_, j) in enumerate(scored[:k], 1):
            yield i, rank, j


@pytest.fixture(scope="module")
def profiles():
    """Made-up readers of a few countries, each with some authors; one shares nothing with anybody."""
    rng = np.random.default_rng(6)
    rows = [(999, "alone", 2.0)]
    for i in range(300):
        rows.append((i, f"country:{int(rng.integers(0, 5)) // 2}", 1.0))
        authors = rng.choice(40, size=int(rng.integers(1, 5)), replace=False, p=np.arange(40, 0, -1) / 820)
        rows += [(i, f"author:{a}", 1 / len(authors)) for a in authors]
    return rows


@pytest.mark.parametrize("block_rows", [8_192, 25])
def test_neighbours_match_all_pairs(spark, profiles, block_rows):
    table = spark.createDataFrame(profiles, "id long, feature string, value double")
    found = sparse_neighbours.sparse_knn(table, 5, block_rows).collect()
    assert sorted((r.query_id, r["rank"], r.neighbour_id) for r in found) == sorted(plain(profiles, 5))


def test_bounds_spare_blocks(spark, profiles, monkeypatch):
    visits, best = [], sparse_neighbours._best_in_blocks

    def counted(rows, visitors, k):
        visits.append(visitors.count())
        return best(rows, visitors, k)

    monkeypatch.setattr(sparse_neighbours, "_best_in_blocks", counted)
    table = spark.createDataFrame(profiles, "id long, feature string, value double")
    assert sparse_neighbours.sparse_knn(table, 5, 25).count() == 301 * 5
    assert visits[0] == 301 and visits[1] < 0.7 * 301 * 12


def test_no_vectors(spark):
    assert sparse_neighbours.sparse_knn(spark.createDataFrame([], "id long, feature string, value double"), 5).count() == 0
