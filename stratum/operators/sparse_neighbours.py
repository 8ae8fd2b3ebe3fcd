"""Exact nearest neighbours by cosine over sparse vectors, given as (id, feature, value) rows.

Vectors that share their most common features are dealt into the same blocks. An
index holds, per feature and block, the greatest weight any vector there gives it. Its
products with a query's own weights add up to the most that any cosine in the block can
reach, so a query visits only blocks that may beat what it found in its own. Inside a
block, postings per feature give the cosines. No vector is ever spread out over all features.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.neighbours import SCORE_DIGITS, SLACK, found_schema, meet
from stratum.session import ensure_checkpoint_dir, ship_code

#: Vectors of a block.
BLOCK_ROWS = 8_192


def sparse_rows(vectors: DataFrame) -> DataFrame:
    """One row per id: its features' hashes ``_f``, the most common first, and their weights ``_x`` in the unit vector."""
    common = vectors.groupBy("feature").agg(F.count("*").alias("_n"))
    entry = F.struct("_n", F.xxhash64("feature").alias("f"), F.col("value").cast("double").alias("x"))
    rows = (vectors.where("value <> 0").join(common, "feature").groupBy(F.col("id").alias("_id"))
            .agg(F.sort_array(F.collect_list(entry), asc=False).alias("_e"), F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("_norm")))
    unit = F.zip_with("_e", F.array_repeat("_norm", F.size("_e")), lambda e, norm: e["x"] / norm)
    return rows.select("_id", F.col("_e.f").alias("_f"), unit.alias("_x"))


def _best_in_blocks(rows: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """The k highest cosines of each visited block for every visitor, none below its ``_limit``, rounded to its ``_digits``."""

    def task(block: pa.Table, visitors: pa.Table) -> pa.Table:
        ids = np.unique(np.concatenate([block["_id"].to_numpy(), visitors["_id"].to_numpy()]), return_inverse=True)[1]
        ids, asking_ids, limits = ids[:len(block)], ids[len(block):], visitors["_limit"].to_numpy()
        digits = visitors["_digits"][0].as_py() if len(visitors) else SCORE_DIGITS
        features, weights = block["_f"].combine_chunks(), block["_x"].combine_chunks()
        holders = np.repeat(np.arange(len(block)), np.diff(features.offsets.to_numpy()))
        codes = features.flatten().to_numpy()
        order = np.argsort(codes, kind="stable")
        names, starts = np.unique(codes[order], return_index=True)
        ends = np.append(starts[1:], len(codes))
        holders, weights = holders[order], weights.flatten().to_numpy()[order]
        postings = {name: slice(a, b) for name, a, b in zip(names.tolist(), starts, ends)}
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for i, (own, values) in enumerate(zip(visitors["_f"].to_pylist(), visitors["_x"].to_pylist())):
            cosines = np.zeros(len(block))
            for name, value in zip(own, values):
                if name in postings:
                    cosines[holders[postings[name]]] += value * weights[postings[name]]
            cosines = np.round(cosines, digits)
            found = np.flatnonzero((cosines >= limits[i]) & (ids != asking_ids[i]))
            if len(found) > k:
                found = found[cosines[found] >= np.partition(cosines[found], -k)[-k]]
            found = found[np.lexsort((ids[found], -cosines[found]))[:k]]
            best.append((np.full(len(found), i), found, cosines[found]))
        asking, found, score = map(np.concatenate, zip(*best))
        return pa.table([visitors["_id"].take(asking), block["_id"].take(found), pa.array(score)], names=["_id", "_found", "score"])

    return meet(rows, visits, task, found_schema(visits, ["_id"]))


def sparse_knn(vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS, digits: int = SCORE_DIGITS) -> DataFrame:
    """The k other vectors with the highest cosine for every vector; ties go to the smaller id.

    Cosines are compared after rounding to ``digits`` decimals.

    ``vectors`` holds ``id``, ``feature`` and ``value``, one row per feature that is not zero. Returns ``query_id``, ``rank``,
    ``neighbour_id`` and ``score``.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    ship_code(vectors.sparkSession)
    rows = sparse_rows(vectors).checkpoint()
    blocks = -(-rows.count() // block_rows)
    if blocks > 1:
        rows = (rows.withColumn("_place", F.slice("_f", 1, 3)).repartitionByRange(blocks, "_place", "_id").drop("_place")
                .withColumn("_block", F.spark_partition_id()).checkpoint())
    else:
        rows = rows.withColumn("_block", F.lit(0))
    found = _best_in_blocks(rows, rows.withColumns({"_limit": F.lit(0.0), "_digits": F.lit(digits)}), k)
    if blocks > 1:
        found = found.checkpoint()
        reached = found.groupBy("_id").agg(F.count("*").alias("_n"), F.min("score").alias("_least"))
        asked = rows.join(reached, "_id", "left").withColumn("_limit", F.when(F.col("_n") >= k, F.col("_least")).otherwise(0.0)).drop("_n", "_least")
        entries = F.explode(F.arrays_zip("_f", "_x")).alias("e")
        index = rows.select("_block", entries).groupBy(F.col("e._f").alias("_feature"), "_block").agg(F.max("e._x").alias("_most"))
        bounds = (asked.select("_id", "_limit", F.col("_block").alias("_own"), entries)
                  .select("_id", "_limit", "_own", F.col("e._f").alias("_feature"), F.col("e._x").alias("_weight"))
                  .join(index, "_feature").groupBy("_id", "_block").agg(F.sum(F.col("_weight") * F.col("_most")).alias("_bound"),
                                                                        F.first("_limit").alias("_limit"), F.first("_own").alias("_own")))
        overlapping = bounds.where((F.col("_bound") >= F.col("_limit") - SLACK) & (F.col("_block") != F.col("_own"))).select("_id", "_block")
        # Below any cosine above 0, unrelated vectors count as well, wherever they are.
        everywhere = (asked.where("_limit <= 0").select("_id", F.col("_block").alias("_own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
                      .where("_block <> _own").select("_id", "_block"))
        visits = asked.drop("_block").withColumn("_digits", F.lit(digits)).join(overlapping.union(everywhere).distinct(), "_id")
        found = found.unionByName(_best_in_blocks(rows, visits, k))
    best = Window.partitionBy("_id").orderBy(F.desc("score"), "_found")
    return (found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
            .select(F.col("_id").alias("query_id"), "rank", F.col("_found").alias("neighbour_id"), "score"))
