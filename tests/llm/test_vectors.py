"""Whitening, hard negatives and near-duplicate vectors against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stratum.llm import copies, jobs, negatives, whitening

NAN, INF = float("nan"), float("inf")


def clustered(n, dims=20, spread=0.02, seed=5):
    """Rows of id, label and vector: half of them around a few centres, the rest anywhere."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (6, dims))
    points = np.where(rng.random((n, 1)) < 0.5, centres[rng.integers(0, 6, n)] + rng.normal(0, spread, (n, dims)), rng.normal(0, 1, (n, dims)))
    points[n // 2] = points[n // 3]
    return [(i, int(rng.integers(0, 3)), np.float32(p).tolist()) for i, p in enumerate(points)]


def table_of(spark, rows, label="int"):
    return spark.createDataFrame(rows, f"vec_id long, label {label}, embedding array<float>")


@pytest.mark.parametrize("matrix", [np.eye(6), np.diag([5.0, 5, 5, 1, 1, 0, 0]), np.ones((9, 9)), np.array([[2.0, 1], [1, 2]]), np.array([[3.0]]),
                                    np.cov(np.random.default_rng(1).normal(0, 1, (40, 30)).T), np.zeros((4, 4))])
def test_eigenpairs(matrix):
    count = min(8, len(matrix))
    values, vectors = whitening.leading_eigenpairs(matrix, count)
    size = max(1, np.abs(matrix).max())
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:count], abs=1e-13 * size)
    assert vectors @ vectors.T == pytest.approx(np.eye(count), abs=1e-13)
    assert matrix @ vectors.T == pytest.approx(vectors.T * values, abs=1e-13 * size)


def test_whitened_vectors(spark, sf001):
    rows = jobs.read(spark, sf001, "embeddings").collect()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in r.embedding] for r in rows])
    n, centred = len(x), x - x.mean(axis=0)
    variance = centred.T @ centred / n
    found = jobs.whitened_vectors(spark, sf001).toPandas()
    assert len(found) == 8 * n and (found.n == n).all() and found.identity_error.max() < 1e-9
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert found.groupby("vec_id").deviation.first().to_dict() == {r.vec_id: d for r, d in zip(rows, deviation)}
    values, axes = np.linalg.eigh(variance)
    wide = found.pivot(index="vec_id", columns="component", values="whitened").loc[[r.vec_id for r in rows]].to_numpy()
    plain = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(wide) == pytest.approx(np.abs(plain), abs=1e-8)
    shares = found.groupby("component").explained.first().to_numpy()
    assert shares == pytest.approx(values[::-1][:8] / values.sum())


def test_whitening_of_odd_rows(spark):
    rows = [(1, 0, [1.0, 2.0, 0.0]), (1, 0, [3.0, 2.0, 0.0]), (None, 0, [1.0, 2.0, 0.0]), (2, 0, None), (3, 0, []), (4, 0, [NAN, 1.0, 1.0]), (5, 0, [INF, 1.0, 1.0]),
            (6, 0, [None, 1.0, 1.0]), (7, 0, [1.0, 2.0])]
    table = table_of(spark, rows).withColumnRenamed("label", "vector")
    model = whitening.fit_whitening(table)
    found = whitening.whiten(table, model).collect()
    assert model.n == 3 and model.spread == 1 and len(found) == len(rows)
    usable = [r.whitened for r in found if r.whitened is not None]
    assert len(usable) == 3 and all(row[1:] == [None, None] for row in usable)
    assert np.var([row[0] for row in usable]) == pytest.approx(1)
    nothing = table.limit(0)
    assert whitening.fit_whitening(nothing) is None and whitening.whiten(nothing, None).count() == 0
    assert whitening.identity_error(nothing, None) is None


def plain_negatives(rows, every):
    vectors = {i: (label, np.array([math.floor(256 * c) for c in v])) for i, label, v in rows}
    for anchor in (i for i in vectors if i % every == 0):
        label, a = vectors[anchor]
        scored = sorted((-int(a @ v), i, other) for i, (other, v) in vectors.items() if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            for rank, (negative, found) in enumerate(fits[:3], 1):
                yield anchor, positive, rank, negative, -score, found


@pytest.mark.parametrize("block", [negatives.BLOCK_ROWS, 40])
def test_hard_negatives_match_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    rows = clustered(400)
    found = negatives.hard_negatives(table_of(spark, rows), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, 10))


def test_score_intervals_hold():
    rng = np.random.default_rng(4)
    a, b = rng.normal(0, 9, (30, 5)), np.vstack([rng.normal(0, 9, (40, 5)), np.zeros((1, 5))])
    directions = negatives.unit(np.vstack([a[:2], b[:2]]))
    seen, norms = negatives.angles_to(directions, b), np.linalg.norm(b, axis=1)
    for row, angles in zip(a, negatives.angles_to(directions, a)):
        low, high = negatives.score_intervals(np.linalg.norm(row), angles, (norms, norms), (seen, seen))
        assert (low <= b @ row).all() and (b @ row <= high).all()
        low, high = negatives.score_intervals(np.linalg.norm(row), angles, (norms.min(keepdims=True), norms.max(keepdims=True)),
                                              (seen.min(axis=0, keepdims=True), seen.max(axis=0, keepdims=True)))
        assert low[0] <= (b @ row).min() and (b @ row).max() <= high[0]


def test_hard_negatives_of_odd_rows(spark):
    rows = [(0, "a", [1.0, 0.0]), (0, "a", [1.0, 0.0]), (1, "a", [1.0, 0.0]), (2, "b", [0.7, 0.0]), (3, "b", [0.7, 0.0]), (4, "b", [0.99, 0.0]), (5, None, [0.7, 0.0]),
            (None, "b", [0.7, 0.0]), (6, "b", [NAN, 0.0]), (7, "b", None), (8, "b", []), (9, "b", [0.7]), (10, "c", [0.0, 0.0]), (20, "a", [-1.0, 0.0])]
    table = table_of(spark, rows, "string").withColumnRenamed("extra", "rank")
    found = sorted(map(tuple, negatives.hard_negatives(table, "vec_id = 0").collect()))
    assert found == [(0, 1, 1, 2, 65_536, 256 * 179), (0, 1, 2, 3, 65_536, 256 * 179)]
    assert negatives.hard_negatives(table.limit(0), "vec_id = 0").count() == 0


def plain_copies(rows, cosine):
    units = {i: (label, np.array(v) / np.linalg.norm(v)) for i, label, v in rows}
    near = {i: {j for j, (other, w) in units.items() if i != j and label == other and v @ w >= cosine} for i, (label, v) in units.items()}
    for i in near:
        reached, queue = {i}, [i]
        while queue:
            new = near[queue.pop()] - reached
            reached |= new
            queue.extend(new)
        yield i, len(near[i]), min(reached), min(reached) == i


@pytest.mark.parametrize("part, axes", [(copies.PART, copies.AXES), (7, 3)])
def test_near_duplicate_vectors_match_all_pairs(spark, monkeypatch, part, axes):
    monkeypatch.setattr(copies, "PART", part)
    monkeypatch.setattr(copies, "AXES", axes)
    rows = clustered(400, spread=0.13)
    wanted = sorted(plain_copies(rows, 0.98))
    assert 50 < sum(n > 0 for _, n, *_ in wanted) < 350
    assert sorted(map(tuple, copies.near_duplicate_vectors(table_of(spark, rows)).collect())) == wanted


def test_near_duplicate_vectors_of_odd_rows(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(1, "a", v), (2, "a", v), (2, "a", v), (3, "b", v), (4, None, v), (5, "a", None), (6, "a", [0.0, 0.0, 0.0]), (7, "a", [NAN, 1.0, 1.0]), (8, "a", [None, 1.0, 1.0]),
            (9, "a", [2.0, 4.0, 6.0]), (None, "a", v), (None, "a", v), (10, "a", []), (11, "a", [1.0, 2.0]), (12, "a", [-1.0, -2.0, -3.0])]
    table = table_of(spark, rows, "string")
    found = sorted(map(tuple, copies.near_duplicate_vectors(table).collect()), key=str)
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 10, 11, 12)]
    assert found == sorted([(1, 2, 1, True), (2, 2, 1, False), (9, 2, 1, False), *alone, (None, 0, None, True), (None, 0, None, True)], key=str)
    assert copies.near_duplicate_vectors(table.limit(0)).count() == 0
