"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives.

Every vector's angles to a few reference directions are stored once. Two vectors
whose angles to one direction are a and b stand at an angle between |a - b| and
a + b; with their norms, that bounds their inner product from both sides. The
same holds for a whole block of vectors. So an anchor is sent only to blocks, and
scored only with rows, whose interval overlaps the window of scores it looks for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from stratum.llm.vectors import common_length, matrix_of, usable
from stratum.operators.neighbours import MOST_BLOCKS, SAMPLE, meet, spread_out
from stratum.session import ensure_checkpoint_dir, ship_code

#: Directions to which angles are stored, and vectors of a block.
DIRECTIONS, BLOCK_ROWS = 16, 8_192

WINDOWS = "array<struct<positive_id: long, positive_score: long, low: double, high: double>>"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; those without length stay as they are."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def angles_to(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Angles between vectors and unit directions, by row and column."""
    return np.arccos(np.clip(unit(vectors) @ directions.T, -1, 1))


def score_intervals(norm: float, angles: np.ndarray, norms: tuple[np.ndarray, np.ndarray],
                    seen: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of a vector with others, with room for rounding.

    ``norms`` and ``seen`` hold the least and greatest norm and angles of each other
    vector, or of each block of them.
    """
    apart = np.maximum(np.maximum(seen[0] - angles, angles - seen[1]).max(axis=1), 0)
    furthest = np.minimum(np.minimum(seen[1] + angles, 2 * np.pi - seen[0] - angles).min(axis=1), np.pi)
    room = 1e-6 * (1 + norm * norms[1])
    low, high = np.cos(np.maximum(furthest, apart)), np.cos(apart)
    return (norm * np.where(low > 0, norms[0], norms[1]) * low - room,
            norm * np.where(high > 0, norms[1], norms[0]) * high + room)


@dataclass
class Blocks:
    """Number of each block, and the least and greatest norm and angles in it."""

    numbers: np.ndarray
    norms: tuple[np.ndarray, np.ndarray]
    angles: tuple[np.ndarray, np.ndarray]

    def overlapping(self) -> Column:
        """A function of norm, angles and windows: the blocks that may hold scores in one of the windows."""

        @F.arrow_udf(ArrayType(IntegerType()))
        def overlapping(norms: pa.Array, angles: pa.Array, windows: pa.Array) -> pa.Array:
            found = []
            for norm, seen, wanted in zip(norms.to_pylist(), matrix_of(angles), windows.to_pylist()):
                low, high = score_intervals(norm, seen, self.norms, self.angles)
                found.append(self.numbers[np.any([(high >= w["low"]) & (low <= w["high"]) for w in wanted], axis=0)])
            return pa.array(found, pa.list_(pa.int32()))

        return overlapping


def with_angles(vectors: DataFrame) -> DataFrame:
    """``vectors`` with the norm of ``v`` and its angles to directions that lie far apart among them."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("v").toArrow()
    directions = spread_out(unit(matrix_of(sample["v"]).astype(float)), DIRECTIONS)

    @F.arrow_udf(StructType([StructField("norm", DoubleType()), StructField("angles", ArrayType(DoubleType()))]))
    def describe(rows: pa.Array) -> pa.Array:
        v = matrix_of(rows).astype(float)
        angles = list(angles_to(directions, v)) if len(rows) else []
        norms = np.linalg.norm(v, axis=1)[:len(rows)]
        return pa.StructArray.from_arrays([pa.array(norms), pa.array(angles, pa.list_(pa.float64()))], ["norm", "angles"])

    return vectors.withColumn("_d", describe("v")).select("*", "_d.*").drop("_d")


def into_blocks(rows: DataFrame, count: int) -> tuple[DataFrame, Blocks]:
    """Rows dealt into blocks that see the directions at similar angles, and the bounds of each block.

    Crowded directions are cut like any other, since ids break ties. The bounds
    take 300 bytes a block and are those of ``MOST_BLOCKS`` blocks at most; larger tables
    get larger blocks.
    """
    ranked = F.array_sort(F.transform("angles", lambda a, i: F.struct(a.alias("a"), i.alias("i"))))
    rows = (rows.withColumn("_ranked", ranked)
            .withColumns({"_place": F.slice(F.col("_ranked.i"), 1, 3), "_nearest": F.col("_ranked")[0]["a"]})
            .repartitionByRange(min(MOST_BLOCKS, -(-count // BLOCK_ROWS)), "_place", "_nearest", "vec_id")
            .drop("_ranked", "_place", "_nearest").withColumn("_block", F.spark_partition_id()).checkpoint())
    seen = len(rows.select("angles").first()[0])
    of_angles = [end(F.col("angles")[i]) for end in (F.min, F.max) for i in range(seen)]
    found = rows.groupBy("_block").agg(F.min("norm"), F.max("norm"), *of_angles).collect()
    ends = np.array([row[1:] for row in found])
    return rows, Blocks(np.array([row[0] for row in found], np.int32), (ends[:, 0], ends[:, 1]), (ends[:, 2:2 + seen], ends[:, 2 + seen:]))


def best_in_windows(rows: DataFrame, visits: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each visitor, window and visited block, the ``k`` highest scores in the window, ties to the smaller id.

    Only rows of the same label count, or only those of others.
    """

    def task(block: pa.Table, visitors: pa.Table) -> pa.Table:
        ids, labels, norms = (block[c].to_numpy() for c in ("vec_id", "label", "norm"))
        vectors, angles = matrix_of(block["v"]).astype(float), matrix_of(block["angles"])
        found: list[tuple] = []
        for row in visitors.to_pylist() if len(ids) else ():
            low, high = score_intervals(row["norm"], np.array(row["angles"]), (norms, norms), (angles, angles))
            counts = ((labels == row["label"]) == same_label) & (ids != row["anchor_id"])
            overlaps = np.any([(high >= w["low"]) & (low <= w["high"]) for w in row["windows"]], axis=0)
            at = np.flatnonzero(counts & overlaps)
            scores = vectors[at] @ np.array(row["v"], float)
            for window in row["windows"]:
                inside = np.flatnonzero((scores >= window["low"]) & (scores <= window["high"]))
                if len(inside) > k:
                    inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
                best = inside[np.lexsort((ids[at[inside]], -scores[inside]))[:k]]
                found += [(row["anchor_id"], window["positive_id"], window["positive_score"], int(ids[at[i]]), int(scores[i])) for i in best]
        columns = list(zip(*found)) or [()] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    return meet(rows, visits, task, "anchor_id long, positive_id long, positive_score long, vec_id long, score long", visitor="anchor_id")


def highest(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` highest scores of each key with their ``rank``, ties to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
                   scale: int = 256) -> DataFrame:
    """The ``negatives`` best rows of other labels that score within a share of each positive's score.

    ``vectors`` holds ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``. Scores are
    inner products of floor(scale * x), exact below 2^53. An anchor's positives are
    its ``positives`` highest-scoring other rows of the same label. A negative's score lies
    between ``least_percent`` and ``most_percent`` percent of the positive's, so positives
    that score below 0 have none. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; ties go to the smaller id, and
    fewer rows come where fewer exist.

    Rows with a null id or label take no part, nor do vectors that are null, empty,
    hold null or non-finite components or have another length than the most common
    one. Of rows that share an id, the one whose label and vector sort first counts. Extra columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct("label", scaled.alias("v")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").checkpoint())
    rows = rows.filter(F.size("v") == common_length(rows, "v"))
    count = rows.count()
    if not count:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows, blocks = into_blocks(with_angles(rows), count)
    anchors = rows.filter(is_anchor).withColumnRenamed("vec_id", "anchor_id").withColumnRenamed("_block", "_home")

    def any_from(low: Column) -> Column:
        """A single window without an upper end."""
        return F.array(F.struct(F.lit(None), F.lit(None), low, F.lit(float("inf")))).cast(WINDOWS)

    # The anchor's own block gives most positives, and a score that those of other blocks must reach.
    at_home = anchors.withColumn("windows", any_from(F.lit(float("-inf")))).withColumnRenamed("_home", "_block")
    near = highest(best_in_windows(rows, at_home, positives, True), positives, "anchor_id").drop("rank").checkpoint()
    reached = near.groupBy("anchor_id").agg(F.count("*").alias("_n"), F.min("score").alias("_least"))
    least = F.when(F.col("_n") >= positives, F.col("_least").cast("double")).otherwise(float("-inf"))
    elsewhere = (anchors.join(reached, "anchor_id", "left").withColumn("windows", any_from(least)).drop("_n", "_least")
                 .withColumn("_block", F.explode(blocks.overlapping()("norm", "angles", "windows"))).filter("_block <> _home"))
    chosen = highest(near.unionByName(best_in_windows(rows, elsewhere, positives, True)), positives, "anchor_id")

    window = F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                      F.ceil(F.col("score") * least_percent / 100).cast("double").alias("low"),
                      F.floor(F.col("score") * most_percent / 100).cast("double").alias("high"))
    windows = (chosen.select("anchor_id", window.alias("window")).filter("window.low <= window.high")
               .groupBy("anchor_id").agg(F.collect_list("window").cast(WINDOWS).alias("windows")))
    visits = anchors.join(windows, "anchor_id").withColumn("_block", F.explode(blocks.overlapping()("norm", "angles", "windows")))
    return (highest(best_in_windows(rows, visits, negatives, False), negatives, "anchor_id", "positive_id")
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
