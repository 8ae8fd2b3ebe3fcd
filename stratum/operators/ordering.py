"""Sorts, top-k lists, first and last rows, and the rows holding extremes.

Global ``orderBy(...).limit(n)`` is planned by Spark as a per-partition
top-n followed by one merge of n rows per partition, so it never sorts the
whole table in one task. Per-group top-k filters ``row_number() <= k``,
which Spark turns into a partial per-partition limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: Sequence[str], ascending: bool | Sequence[bool]) -> list[Column]:
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, asc)]


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Multi-column sort with nulls last in both directions."""
    return df.orderBy(*_order(by, ascending))


def top_k(df: DataFrame, by: Sequence[str], k: int, tiebreak: Sequence[str],
          ascending: bool = False) -> DataFrame:
    """The k first rows by ``by`` (largest first by default), ties broken by ``tiebreak`` ascending."""
    return df.orderBy(*_order(by, ascending), *[F.col(t).asc() for t in tiebreak]).limit(k)


def top_k_by_group(df: DataFrame, group: Sequence[str], by: Sequence[str], k: int,
                   tiebreak: Sequence[str], ascending: bool = False, rank_col: str = "rank") -> DataFrame:
    """The k first rows per group, numbered 1..k, ties broken by ``tiebreak``.

    ``row_number() <= k`` lets Spark plan a partial ``WindowGroupLimit`` before
    the shuffle: each partition keeps only its k best rows per group, so the
    exchange and the final sort carry at most k x partitions rows per group,
    however large the group is.
    """
    w = Window.partitionBy(*group).orderBy(*_order(by, ascending), *[F.col(t).asc() for t in tiebreak])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def head_tail(df: DataFrame, order: Sequence[str], n: int, end: str = "head") -> DataFrame:
    """First (``head``) or last (``tail``) n rows by ``order``."""
    asc = end == "head"
    return df.orderBy(*[F.col(c).asc() if asc else F.col(c).desc() for c in order]).limit(n)


def extreme_rows(df: DataFrame, col: str, tiebreak: str) -> DataFrame:
    """The first row (least ``tiebreak``) holding the minimum of numeric ``col``, and the
    first holding the maximum.

    One aggregate of ``min`` over structs led by (value, tiebreak) and
    (-value, tiebreak): no sort, and partial aggregation map-side.
    """
    row = F.struct(*df.columns)
    present = F.col(col).isNotNull()
    lo = F.min(F.when(present, F.struct(F.col(col).alias("_v"), F.col(tiebreak).alias("_t"),
                                        row.alias("_r"))))
    hi = F.min(F.when(present, F.struct((-F.col(col)).alias("_v"), F.col(tiebreak).alias("_t"),
                                        row.alias("_r"))))
    return df.agg(lo.alias("lo"), hi.alias("hi")).select(
        F.explode(F.array(F.struct(F.lit("min").alias("which"), F.col("lo._r").alias("row")),
                          F.struct(F.lit("max").alias("which"), F.col("hi._r").alias("row"))))
        .alias("e")).select("e.which", "e.row.*")
