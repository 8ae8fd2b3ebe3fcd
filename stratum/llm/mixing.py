"""Mixing sources to target weights by balanced sampling with the cube method.

A source that must shrink or grow by a ratio r gives each of its documents
floor(r) copies for certain and one more with probability r - floor(r). The cube
method decides on the extra copies: it moves the probabilities along directions
that change neither the expected number of documents nor the expected number of
words, until each is 0 or 1. Up to two probabilities per group stay between, too
few to move on; they meet those of other groups in the next pass. The last two of
a source are rounded, and an exchange of documents makes up for it (the landing).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import ensure_checkpoint_dir, ship_code

WORD = r"[^\x20\x09-\x0D]+"

#: Documents whose probabilities one task moves at a time.
FLIGHT_ROWS = 8192

UNIT_SCHEMA = "doc_id long, source string, size double, p double, copies double"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` holds ``source`` and ``size``. Sources ordered by code point, null
    last, take ``weights`` in turn, repeating. They share the total of all sizes
    by weight; no source gives more than ``most`` times its size, and what that
    leaves is shared again among the others. The result has one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everywhere = Window.partitionBy(F.lit(0))  # one row per source
    by_name = everywhere.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    cap = F.lit(most) * F.col("source_size")
    # Sources reach their cap in the order of cap per weight. With those before a
    # source capped, the rest share what is left; the first level that does not
    # exceed its own source's cap holds for all sources from there on.
    by_cap = everywhere.orderBy("cap_per_weight", F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.sum("source_size").over(everywhere) - capped
    return (totals.withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
            .withColumn("level", left / open_weight)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("cap_per_weight"), F.col("level"))).over(everywhere))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def fly(size: np.ndarray, p: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities ``p`` to 0 or 1, up to two of them apart, keeping sum(p) and sum(p * size)."""
    p, size = p.tolist(), size.tolist()
    chance = iter(rng.random(len(p) + 1).tolist())
    active: list[int] = []
    for i in range(len(p)):
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if move == (0, 0, 0):
            move = (1.0, -1.0, 0.0)
        forth = min((1 - p[k]) / m if m > 0 else p[k] / -m for k, m in zip(active, move) if m)
        back = min(p[k] / m if m > 0 else (1 - p[k]) / -m for k, m in zip(active, move) if m)
        step = forth if next(chance) * (forth + back) < back else -back
        for k, m in zip(active, move):
            p[k] += step * m
            if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                p[k] = float(round(p[k]))
        active = [k for k in active if 0 < p[k] < 1]
    return np.array(p)


def land(size: np.ndarray, p: np.ndarray, aim: float) -> np.ndarray:
    """Round the last probabilities, then exchange taken units for others while that brings sum(p * size) nearer to ``aim``."""
    rest = np.flatnonzero((p > 0) & (p < 1))
    choices = [np.array([(k >> i) & 1 for i in range(len(rest))], float) for k in range(1 << len(rest))]
    p, count = p.copy(), p.sum()
    p[rest] = 0
    p[rest] = min(choices, key=lambda c: (abs(p.sum() + c.sum() - count) >= 1, abs((p * size).sum() + (c * size[rest]).sum() - aim)))
    while (excess := (p * size).sum() - aim):
        taken, left = np.flatnonzero(p == 1), np.flatnonzero(p == 0)
        left = left[np.argsort(size[left], kind="stable")]
        at = np.searchsorted(size[left], size[taken] - excess)
        # The nearest sizes on either side of the wanted one.
        pairs = [(abs(size[i] - size[left[k]] - excess), i, left[k])
                 for i, right in zip(taken, at) for k in (right - 1, right) if 0 <= k < len(left)]
        if not pairs or min(pairs)[0] >= abs(excess):
            break
        _, i, j = min(pairs)
        p[i], p[j] = 0, 1
    return p


def cube_sample(units: DataFrame, seed: int = 7) -> DataFrame:
    """Decide ``p`` of every unit (``doc_id``, ``source``, ``size``, ``p``, ``copies``) to 0 or 1, balanced within each source.

    Large sources are split into groups of about ``FLIGHT_ROWS`` by a hash of the
    id, so each task holds a bounded group, and the undecided of all groups meet
    in the next pass. Runs agree: order and chances depend on ids alone.
    """
    done, pending = None, units
    while True:
        groups = (pending.groupBy("source").count()
                  .select(F.col("source").alias("of"), F.ceil(F.col("count") / FLIGHT_ROWS).alias("groups")))
        grouped = (pending.join(groups, F.col("source").eqNullSafe(F.col("of")))
                   .withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "groups"))
                   .select("doc_id", "source", "size", "p", "copies", "bucket", (F.col("groups") == 1).alias("last")))

        def decide(group: pa.Table) -> pa.Table:
            # Large documents first: the undecided at the end are then small.
            group = group.sort_by([("size", "descending"), ("doc_id", "ascending")])
            rng = np.random.default_rng([seed, group["bucket"][0].as_py(), len(group)])
            size, p = group["size"].to_numpy(), group["p"].to_numpy().copy()
            open_ = (p > 0) & (p < 1)
            aim = (size * p).sum()
            p[open_] = fly(size[open_], p[open_], rng)
            if group["last"][0].as_py():
                p[open_] = land(size[open_], p[open_], aim - (size * p)[~open_].sum())
            return group.select(["doc_id", "source", "size"]).append_column("p", pa.array(p)).append_column("copies", group["copies"])

        decided = grouped.groupBy("source", "bucket").applyInArrow(decide, UNIT_SCHEMA).checkpoint()
        open_now = (F.col("p") > 0) & (F.col("p") < 1)
        settled = decided.filter(~open_now)
        done = settled if done is None else done.unionByName(settled)
        pending = decided.filter(open_now)
        if pending.isEmpty():
            return done


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words
    of the whole text, null: 0), ``source_size``, ``target`` and ``copies``. A null
    source is a source of its own. Rows that share an id within a source are
    taken equally often, as one unit. Documents of a source without any words
    are taken once. Extra columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(rows, weights, most).checkpoint()
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    units = (rows.groupBy("doc_id", "source").agg(F.sum("size").cast("double").alias("size"))
             .join(targets.select(F.col("source").alias("of"), ratio.alias("ratio")), F.col("source").eqNullSafe(F.col("of")))
             .select("doc_id", "source", "size", (F.col("ratio") - F.floor("ratio")).alias("p"),
                     F.floor("ratio").cast("double").alias("copies")))
    taken = cube_sample(units).select(F.col("doc_id").alias("id"), F.col("source").alias("of"),
                                      (F.col("copies") + F.col("p")).cast("int").alias("copies"))
    targets = targets.withColumnRenamed("source", "named")
    return (rows.join(taken, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of")))
            .join(targets, F.col("source").eqNullSafe(F.col("named")))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as ``mix_sources`` takes them, with their columns."""
    copies = (mix_sources(docs, weights, most).groupBy("doc_id", "source").agg(F.first("copies").alias("copies"))
              .filter("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_of"), F.col("copies").alias("_copies")))
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_of")))
    return joined.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")


def source_mix(docs: DataFrame) -> DataFrame:
    """Words taken from each document under the default weights, beside its source's size and target."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
