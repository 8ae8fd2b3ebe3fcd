"""Jobs whose memory, disk and work have to stay in proportion to their tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stratum.operators import neighbours
from stratum.operators.text import word_numbers


def test_learned_words_stay_bounded(spark):
    texts = spark.range(400).select(F.array(F.lit("the"), F.concat(F.lit("word"), "id")).alias("tokens"))
    got = texts.select(word_numbers("tokens", 50).alias("t")).collect()
    assert all(len(row.t) == 2 for row in got)
    assert len({row.t[0] for row in got}) == 1
    assert 40 < len({word for row in got for word in row.t}) <= 50


def test_only_pairs_among_the_best_are_carried_on(spark):
    rng = np.random.default_rng(3)
    rows = [(f"p{i:03d}", point.tolist()) for i, point in enumerate(rng.normal(size=(400, 6)))]
    table = spark.createDataFrame(rows, "id string, vec array<double>")
    pair = [F.least("query_id", "neighbour_id").alias("a"), F.greatest("query_id", "neighbour_id").alias("b"), F.round("score", 9).alias("score")]

    def best(found):
        return [tuple(row) for row in found.select(*pair).distinct().orderBy(F.desc("score"), "a", "b").limit(50).collect()]

    every = neighbours.knn_blocked(table, table, 20, block_rows=60).checkpoint()
    some = neighbours.knn_blocked(table, table, 20, block_rows=60, best_pairs=50).checkpoint()
    assert best(some) == best(every)
    assert some.count() < every.count() / 10


def test_short_vectors_meet_few_rows(monkeypatch):
    points = np.random.default_rng(4).uniform(size=(6_000, 2))
    ids, met, near = np.arange(6_000), [], neighbours.Comparison.near

    def counted(self, part, rows, *rest):
        met.append((part.stop - part.start) * len(self.rows[rows]))
        return near(self, part, rows, *rest)

    monkeypatch.setattr(neighbours.Comparison, "near", counted)
    asking, found, _ = map(np.concatenate, zip(*neighbours.nearest_rows(points, ids, points, ids, np.full(6_000, np.inf), 3, "l2", True)))
    assert sum(met) < 6_000 ** 2 / 3
    got = found[np.argsort(asking, kind="stable")].reshape(-1, 3)
    for i in range(0, 6_000, 97):
        apart = np.round(np.sqrt(((points - points[i]) ** 2).sum(axis=1)), 12)
        assert got[i].tolist() == [j for j in np.lexsort((ids, apart)) if j != i][:3]


def test_best_pairs_are_found_from_few_neighbours_each(spark, monkeypatch):
    rng, asked, nearest = np.random.default_rng(5), [], neighbours._nearest

    def counted(rows, visits, by, k, *rest):
        found = nearest(rows, visits, by, k, *rest).checkpoint()
        asked.append(found.count())
        return found

    monkeypatch.setattr(neighbours, "_nearest", counted)
    table = spark.createDataFrame([(f"p{i:03d}", p.tolist()) for i, p in enumerate(rng.normal(size=(400, 6)))], "id string, vec array<double>")
    neighbours.knn_blocked(table, table, 20, block_rows=60, best_pairs=50).count()
    assert sum(asked) < 400 * 20 / 4
