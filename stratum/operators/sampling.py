"""Seeded, partitioning-independent sampling, splits, folds and class balancing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.core import HASH_SPACE, hash_bucket, hash_unit


def global_rank(df: DataFrame, order: str, tiebreak: str, part: Sequence[str] = (),
                buckets: int = 1024, lo: int = 0, hi: int = HASH_SPACE, out: str = "_rank") -> DataFrame:
    """0-based rank of each row by (order, tiebreak) within ``part``, without a global sort task.

    ``order`` is a long column in [lo, hi) (such as ``hash_bucket``). Rows are
    cut into ``buckets`` contiguous ranges of that value; only the per-range
    row counts (partitions x buckets numbers) reach the driver as offsets, and
    each range is ranked by its own window. Unlike
    ``row_number().over(Window.orderBy(...))``, no single task holds all rows.
    ``part`` is meant for low-cardinality strata such as class labels: the
    offsets table holds one row per (stratum, range) and is broadcast.
    """
    part = list(part)
    width = max(1, (hi - lo + buckets - 1) // buckets)
    tagged = df.withColumn("_rb", F.floor((F.col(order) - lo) / width).cast("int"))
    counts = tagged.groupBy(*part, "_rb").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets: dict[tuple, int] = {}
    running: dict[tuple, int] = {}
    for r in sorted(counts, key=lambda r: (tuple(str(r[p]) for p in part), r["_rb"])):
        key = tuple(r[p] for p in part)
        offsets[key + (r["_rb"],)] = running.get(key, 0)
        running[key] = running.get(key, 0) + r["_n"]
    names = [f"_part{i}" for i in range(len(part))]
    offs = df.sparkSession.createDataFrame(
        [tuple(list(k) + [o]) for k, o in offsets.items()],
        ", ".join([f"{n} {df.schema[p].dataType.simpleString()}" for n, p in zip(names, part)]
                  + ["_rb_off int", "_off long"]))
    # Null-safe keys: rows with a null stratum or order value are ranked, never dropped.
    cond = [F.col(p).eqNullSafe(F.col(n)) for p, n in zip(part, names)]
    cond.append(F.col("_rb").eqNullSafe(F.col("_rb_off")))
    w = Window.partitionBy(*part, "_rb").orderBy(order, tiebreak)
    return (tagged.join(F.broadcast(offs), cond)
            .withColumn(out, F.col("_off") + F.row_number().over(w) - 1)
            .drop("_rb", "_off", "_rb_off", *names))


def stratified_folds(df: DataFrame, id_col: str, strata: str, k: int = 5, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Within each stratum, rows ordered by a seeded id hash are dealt to folds 0..k-1 in turn."""
    h = df.withColumn("_h", hash_bucket(seed, id_col))
    ranked = global_rank(h, "_h", id_col, part=[strata])
    return ranked.withColumn(out, F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_h", "_rank")


def balance_by_hash(df: DataFrame, label: str, id_col: str, seed: int = 42) -> DataFrame:
    """Keep, in every class, the m rows with least seeded hash; m is the smallest class size.

    Ranks come from ``global_rank``, so a class holding most of the rows is
    ranked in hash ranges by many tasks rather than sorted by one.
    """
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    m = sizes.agg(F.min("_n")).first()[0]
    h = df.withColumn("_h", hash_bucket(seed, id_col))
    ranked = global_rank(h, "_h", id_col, part=[label])
    return ranked.where(F.col("_rank") < m).drop("_h", "_rank")


def hash_fraction(id_cols: Sequence[str | Column], seed: int, share: float) -> Column:
    """True for the seeded-hash share of rows (md5 of 'seed:id...')."""
    return hash_bucket(seed, *id_cols) < int(share * HASH_SPACE)


def sample_rows(df: DataFrame, id_cols: Sequence[str], fraction: float | None = None,
                n: int | None = None, seed: int = 42) -> DataFrame:
    """A seeded sample: the hash share ``fraction`` of rows, or exactly the ``n`` least hashes.

    ``n`` ranks through ``global_rank`` so no single task sorts the table; the
    sample is repeatable because it depends only on the seed and the ids.
    """
    if (fraction is None) == (n is None):
        raise ValueError("pass exactly one of fraction, n")
    if fraction is not None:
        return df.where(hash_fraction(list(id_cols), seed, fraction))
    h = df.withColumn("_h", hash_bucket(seed, *id_cols))
    ranked = global_rank(h, "_h", id_cols[0])
    return ranked.where(F.col("_rank") < n).drop("_h", "_rank")


def random_split(df: DataFrame, id_cols: Sequence[str], fractions: Sequence[float],
                 names: Sequence[str] = ("train", "valid", "test"), seed: int = 42,
                 out: str = "split") -> DataFrame:
    """Disjoint sets by consecutive ranges of a seeded id hash; shares sum to at most 1."""
    u = hash_unit(seed, *id_cols)
    edges = np.cumsum(list(fractions))
    label = F.lit(None).cast("string")
    for name, hi in reversed(list(zip(names, edges))):
        label = F.when(u < float(hi), F.lit(name)).otherwise(label)
    return df.withColumn(out, label)


def stratified_split(df: DataFrame, id_col: str, strata: str, fractions: Sequence[float],
                     names: Sequence[str] = ("train", "valid", "test"), seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Per stratum, rows ordered by seeded hash; the first floor(f1 n) rows go to the first set,
    up to floor((f1 + f2) n) to the second, the rest to the last.

    Stratum sizes are a grouped count joined back; ranks come from
    ``global_rank``, so a stratum holding most rows is not sorted by one task.
    """
    h = df.withColumn("_h", hash_bucket(seed, id_col))
    ranked = global_rank(h, "_h", id_col, part=[strata])
    sizes = df.groupBy(strata).agg(F.count(F.lit(1)).alias("_n"))
    label = F.lit(names[len(fractions) - 1] if len(names) >= len(fractions) else None)
    cum = np.cumsum(list(fractions))
    for name, c in reversed(list(zip(names[:-1], cum[:-1]))):
        label = F.when(F.col("_rank") < F.floor(F.lit(float(c)) * F.col("_n")), F.lit(name)).otherwise(label)
    sizes = sizes.withColumnRenamed(strata, "_stratum")
    return (ranked.join(sizes, F.col(strata).eqNullSafe(F.col("_stratum")))
            .withColumn(out, label).drop("_h", "_rank", "_n", "_stratum"))


def temporal_split(df: DataFrame, keys: Sequence[str], ts: str, n_valid: int = 70,
                   n_test: int = 50, out: str = "split") -> DataFrame:
    """Hold out the last rows of each series: the final ``n_test`` as test, the ``n_valid``
    before them as validation, the rest as train."""
    from_end = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(ts))) - 1
    return df.withColumn(out, F.when(from_end < n_test, "test")
                         .when(from_end < n_test + n_valid, "valid").otherwise("train"))


def periodic_holdout(ts: str | Column, every: int = 4) -> Column:
    """True for rows whose ISO week number is divisible by ``every`` (validation weeks)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.weekofyear(c), F.lit(every)) == 0


def assign_folds(df: DataFrame, id_col: str, k: int = 5, strata: str | None = None,
                 seed: int = 42, out: str = "fold") -> DataFrame:
    """Shuffled k-fold labels: by hash modulo k, or dealt in hash order within each stratum."""
    if strata:
        return stratified_folds(df, id_col, strata, k, seed, out)
    return df.withColumn(out, F.pmod(hash_bucket(seed, id_col), F.lit(k)).cast("int"))


def balance_classes(df: DataFrame, label: str, id_col: str, seed: int = 42) -> DataFrame:
    """Downsample every class to the smallest class size, keeping the least seeded hashes."""
    return balance_by_hash(df, label, id_col, seed)


def class_weight_column(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Balanced weight n / (classes x class size) per row, for a model's ``weightCol``."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    tot = sizes.agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_k")).first()
    w = sizes.select(label, (F.lit(float(tot["_n"])) / (tot["_k"] * F.col("_c"))).alias(out))
    return df.join(w, label, "left")
