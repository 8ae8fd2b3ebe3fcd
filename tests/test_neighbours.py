"""Exact neighbour and radius joins against all pairs, and the blocks they are spared."""

from __future__ import annotations

import numpy as np
import pytest

from stratum.operators import neighbours
from stratum.operators.approx import ivf_knn


def clustered(spark, n=600, dims=6, seed=3):
    """Points around 12 far centres, with repeated and missing vectors."""
    rng = np.random.default_rng(seed)
    points = rng.normal(0, 20, (12, dims))[rng.integers(0, 12, n)] + rng.normal(0, 1, (n, dims))
    points[n // 2:n // 2 + 20] = points[0]
    rows = [(f"p{i:04d}", int(i % 3), None if i % 50 == 7 else p.tolist()) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "id string, kind int, vec array<double>"), rows


def plain_knn(rows, k, metric, by=False):
    known = [(i, g, np.array(v)) for i, g, v in rows if v is not None]
    for i, g, v in known:
        others = []
        for j, h, w in known:
            if i != j and (not by or g == h):
                score = -(v @ w) / np.sqrt((v @ v) * (w @ w)) if metric == "cosine" else np.sqrt(((v - w) ** 2).sum())
                others.append((round(score, 9), j))
        for rank, (_, j) in enumerate(sorted(others)[:k], 1):
            yield i, rank, j


@pytest.mark.parametrize("metric, by", [("cosine", False), ("l2", False), ("l2", True)])
def test_knn_matches_all_pairs(spark, metric, by):
    table, rows = clustered(spark)
    found = neighbours.knn_blocked(table, table, 4, metric=metric, by=["kind"] if by else [], block_rows=40)
    assert sorted((r.query_id, r["rank"], r.neighbour_id) for r in found.collect()) == sorted(plain_knn(rows, 4, metric, by))


def test_most_blocks_are_never_read(spark, monkeypatch):
    table, rows = clustered(spark)
    met = []
    meet = neighbours.meet

    def counted(block_rows, visits, *rest):
        met.append(visits.count())
        return meet(block_rows, visits, *rest)

    monkeypatch.setattr(neighbours, "meet", counted)
    neighbours.knn_blocked(table, table, 4, metric="l2", block_rows=20).count()
    vectors = sum(v is not None for *_, v in rows)
    assert met[0] == vectors
    assert sum(met) < vectors * (vectors / 20) / 4


def test_crowded_block_meets_visitors_in_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VISITORS", 7)
    table, rows = clustered(spark, n=120)
    found = neighbours.knn_blocked(table, table, 3, metric="l2", block_rows=50)
    assert sorted((r.query_id, r["rank"], r.neighbour_id) for r in found.collect()) == sorted(plain_knn(rows, 3, "l2"))


def test_radius_pairs_match_all_pairs(spark):
    table, rows = clustered(spark, n=300)
    known = [(i, np.array(v)) for i, _, v in rows if v is not None]
    wanted = {(i, j) for i, v in known for j, w in known if i < j and np.sqrt(((v - w) ** 2).sum()) <= 2.5}
    found = [(r.id_a, r.id_b) for r in neighbours.radius_pairs(table, 2.5, block_rows=30).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted


def test_empty_sides(spark):
    table, _ = clustered(spark, n=30)
    assert neighbours.knn_blocked(table, table.limit(0), 3).count() == 0
    assert neighbours.knn_blocked(table.limit(0), table, 3).count() == 0
    assert neighbours.radius_pairs(table.limit(0), 1.0).count() == 0


def test_approximate_search_holds_its_recall(spark):
    """Vectors in all directions (made up for this test), where neighbours are spread over many cells."""
    x = np.random.default_rng(5).normal(size=(3_000, 24))
    got = ivf_knn(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vec array<double>"), k=10).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosines = unit @ unit.T
    assert np.allclose(got.score, cosines[got.query_id, got.neighbour_id]) and len(got) == 30_000
    np.fill_diagonal(cosines, -2)
    true = {(i, j) for i, row in enumerate(np.argsort(-cosines, axis=1)[:, :10]) for j in row}
    assert len(true & set(zip(got.query_id, got.neighbour_id))) >= 0.9 * len(true)
