"""Exact top-k search by inner product, with bounds from segment means and deviations.

A vector is cut into equal segments. By the Cauchy-Schwarz inequality, the inner
product of two segments is at most the product of their means times the length
plus the product of their deviations' norms. The sums over all segments bound the
score from above, and so the distance of two vectors from below. Bounds are taken
from one segment to many, each for the candidates that the coarser one left, and
only survivors are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import ensure_checkpoint_dir, ship_code

#: Segments of each level, coarse to fine.
SEGMENTS = (1, 4, 16)

#: Vectors that meet in one task: a block of queries and a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 2_048, 8_192

FOUND_SCHEMA = "query_id long, vec_id long, score long"


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviation norms of each segment, whose products bound the inner product."""
    length = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), segments * length))
    padded[:, :vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, length)
    means = parts.mean(axis=2)
    return np.hstack([means * length ** 0.5, np.linalg.norm(parts - means[:, :, None], axis=2)])


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best candidates of a block for each query, ties to the smaller id."""
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    found = []
    for q, query_id in enumerate(query_ids):
        query, alive = queries[q], np.flatnonzero(ids != query_id)
        least = -np.inf
        for of_queries, of_vectors in levels:
            bound = of_vectors[alive] @ of_queries[q]
            bound += 1e-9 * np.abs(bound) + 1e-6  # rounding must not cut off a tie
            if len(alive) > k:
                likely = alive[np.argpartition(-bound, k - 1)[:k]]
                least = max(least, (vectors[likely] @ query).min())
            alive = alive[bound >= least]
        scores = vectors[alive] @ query
        best = np.lexsort((ids[alive], -scores))[:k]
        found += zip([int(query_id)] * len(best), ids[alive[best]].tolist(), scores[best].tolist())
    return found


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``. Each component x
    counts as floor(scale * x). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer ranks
    if there are fewer candidates. Vectors that are null, empty or hold null or
    non-finite components take no part, nor do rows without an id. Vectors are compared
    with those of equal length only. Of rows that share an id, the vector that sorts
    first counts. Extra columns are ignored.

    Blocks of queries meet blocks of candidates in separate tasks, so memory
    does not depend on the number of either.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("size", F.size("v")).checkpoint())
    queries = rows.filter(is_query)
    candidate_blocks = rows.count() // CANDIDATE_BLOCK + 1
    query_blocks = queries.count() // QUERY_BLOCK + 1

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .groupBy("size", "candidates", "queries"))

    def search(candidates: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(block):
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            found = search_block(block["vec_id"].to_numpy(), matrix(block), candidates["vec_id"].to_numpy(), matrix(candidates), k)
        columns = list(zip(*found)) or [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = (dealt(rows, "candidates", candidate_blocks, "queries", query_blocks)
             .cogroup(dealt(queries, "queries", query_blocks, "candidates", candidate_blocks)).applyInArrow(search, FOUND_SCHEMA))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
