"""Approximate nearest neighbours over cosine: an inverted file of k-means cells.

Vectors are normalised and dealt into cells around k-means centres, which are
learned from a bounded sample; every vector is indexed. Every query first
searches its own cell, then the cells next nearest to it for anything better.
How many cells that takes is measured: a sample of queries is also answered
exactly. Reported scores are true cosines; only the candidate set is
approximate.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.neighbours import BLOCK_NUMBERS, BLOCKS, VISITORS, _nearest, divide_elements, knn_blocked, matrix
from stratum.session import ensure_checkpoint_dir, ship_code

#: Cells of an index at most: the learning of more centres sends the driver a number for each pair of them in every round.
MOST_CELLS = 200

#: Vectors from which the centres are learned, and queries that are also answered exactly.
LEARNED_FROM, MEASURED = 50_000, 500

#: Share of the measured queries' true neighbours that the searched cells hold.
RECALL = 0.93


def nearest_cells(centres: np.ndarray, count: int) -> Callable[..., Column]:
    """A function that gives the ``count`` cells nearest to each unit vector, the nearest first."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def cells(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        order = np.argsort(-(matrix(vectors) @ centres.T), axis=1, kind="stable")[:, :count]
        return pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))

    return cells


def cells_to_search(unit: DataFrame, centres: np.ndarray, k: int, recall: float = RECALL) -> int:
    """How many of its nearest cells a query has to search to find ``recall`` of its true neighbours, by a sample of queries."""
    asked = unit.orderBy(F.xxhash64("id"), "id").limit(MEASURED).checkpoint()
    own = unit.select(F.col("id").alias("neighbour_id"), nearest_cells(centres, 1)("vec")[0].alias("cell"))
    order = asked.select(F.col("id").alias("query_id"), nearest_cells(centres, len(centres))("vec").alias("cells"))
    places = (own.join(F.broadcast(knn_blocked(asked, unit, k=k)), "neighbour_id").join(F.broadcast(order), "query_id")
              .select(F.array_position("cells", F.col("cell")).alias("place")))
    return math.ceil(places.agg(F.percentile("place", F.lit(recall))).first()[0] or 1)


def ivf_knn(vectors: DataFrame, k: int = 10, n_probe: int | None = None, cells: int | None = None,
            id_col: str = "id", vec_col: str = "vec", seed: int = 42) -> DataFrame:
    """Approximate k nearest rows by cosine for every row of ``vectors``.

    Every query searches its ``n_probe`` nearest cells; by default as many as ``RECALL`` takes.
    Returns (query_id, rank, neighbour_id, score).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    ensure_checkpoint_dir(vectors.sparkSession)
    ship_code(vectors.sparkSession)
    vec = F.col(vec_col).cast("array<double>")
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    unit = (vectors.select(F.col(id_col).alias("id"), vec.alias("v"), norm.alias("n"))
            .where(F.col("v").isNotNull() & (F.col("n") > 0))
            .select("id", divide_elements("v", "n").alias("vec"))).checkpoint()
    n = unit.count()
    if n == 0:
        return knn_blocked(unit, unit, k=k)
    sample = unit.orderBy(F.xxhash64("id"), "id").limit(LEARNED_FROM) if n > LEARNED_FROM else unit
    model = KMeans(k=cells or min(MOST_CELLS, max(1, int(math.sqrt(n)))), seed=seed, featuresCol="f", maxIter=20).fit(
        sample.select(array_to_vector("vec").alias("f")))
    centres = np.array([c for c in model.clusterCenters()], dtype=float)
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    probes = min(n_probe or cells_to_search(unit, centres, k), len(centres))

    rows = unit.select(F.col("id").alias("_id"), F.col("vec").alias("_v"), F.lit(0).cast("long").alias("_group"),
                       nearest_cells(centres, probes)("vec").alias("_cells")).checkpoint()
    # A crowded cell is cut into blocks that fit a task.
    most = max(1, BLOCK_NUMBERS // centres.shape[1])
    sizes = dict(rows.groupBy(F.col("_cells")[0]).count().collect())
    parts = [-(-sizes.get(cell, 0) // most) for cell in range(len(centres))]
    first = np.cumsum([0, *parts]).tolist()
    blocks = F.array(*[F.array(*map(F.lit, range(a, b))).cast("array<int>") for a, b in zip(first, first[1:])])
    own = blocks[F.col("_cells")[0]]
    corpus = rows.select("_id", "_v", "_group", own[F.pmod(F.xxhash64("_id"), F.size(own)).cast("int")].alias("_block"))

    def search(asked: DataFrame, searched: Column) -> DataFrame:
        visits = asked.withColumn("_cell", F.explode(searched)).withColumn("_block", F.explode(blocks[F.col("_cell")]))
        return _nearest(corpus, visits.select("_id", "_v", "_group", "_block", "_limit"), [], k, "cosine", True,
                        min(most, max(VISITORS, n // BLOCKS)))

    found = search(rows.withColumn("_limit", F.lit(float("inf"))), F.slice("_cells", 1, 1)).checkpoint()
    if probes > 1:
        reached = found.groupBy("_id").agg(F.count("*").alias("_n"), F.max("score").alias("_worst"))
        limit = F.when(F.col("_n") >= k, F.sqrt(F.greatest(F.lit(0.0), 2 + 2 * F.col("_worst")))).otherwise(float("inf"))
        found = found.unionByName(search(rows.join(reached, "_id", "left").withColumn("_limit", limit), F.slice("_cells", 2, probes - 1)))
    best = Window.partitionBy("_id").orderBy("score", "_found")
    return (found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
            .select(F.col("_id").alias("query_id"), "rank", F.col("_found").alias("neighbour_id"), (-F.col("score")).alias("score")))
