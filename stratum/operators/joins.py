"""Joins and set operations: lookups with a checked broadcast, full grids, pair attributes.

Equi-joins are left to Catalyst and adaptive execution. The one place this
module decides a strategy is ``join_lookup``: a lookup is broadcast only after
a bounded row count proves it small; beyond the bound the same join runs as
a shuffle join, so a lookup that grows with the data never lands whole in
every executor's memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_lookup(df: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                how: str = "left", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Enrich rows from a dictionary table, broadcasting it only when proven small."""
    side = F.broadcast(lookup) if row_count_at_most(lookup, max_rows) else lookup
    return df.join(side, on, how)


def join_inner(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Chain of inner equi-joins: ``fact`` joined to each (dimension, keys) in turn."""
    out = fact
    for dim, on in dims:
        out = out.join(dim, on, "inner")
    return out


def join_outer(a: DataFrame, b: DataFrame, on: str | Sequence[str] | None = None) -> DataFrame:
    """Full outer join on the given keys, or on every column the two tables share."""
    keys = on if on is not None else [c for c in a.columns if c in set(b.columns)]
    return a.join(b, keys, "full")


def join_semi(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys``; never multiplies rows."""
    return df.join(keys, on, "left_semi")


def join_anti(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not appear in ``keys``."""
    return df.join(keys, on, "left_anti")


def join_pair_attributes(pairs: DataFrame, items: DataFrame, id_col: str,
                         cols: Sequence[str], left: str = "id_a", right: str = "id_b",
                         suffixes: tuple[str, str] = ("_a", "_b")) -> DataFrame:
    """Attributes for both ends of every pair, fetched by two equi-joins on the item id."""
    def side(end: str, sfx: str) -> DataFrame:
        return items.select(F.col(id_col).alias(end), *[F.col(c).alias(f"{c}{sfx}") for c in cols])

    return (pairs.join(side(left, suffixes[0]), left, "left")
            .join(side(right, suffixes[1]), right, "left"))


def complete_grid(df: DataFrame, keys: Sequence[str], day_col: str, start: dt.date,
                  end: dt.date, fill: dict[str, object] | None = None) -> DataFrame:
    """Every key with every day from ``start`` to ``end``; missing rows get ``fill`` values.

    The grid is generated per key with ``explode(sequence(start, end))``, a
    narrow operation on the distinct keys, and then left-joined with the
    observed rows on (keys, day). Its size is keys x days, which is the
    output size, so nothing larger than the result is materialised.
    """
    days = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day")))
    grid = df.select(*keys).distinct().select(*keys, days.alias(day_col))
    # Null-safe on the keys, so a null key gets its observed days too.
    obs = df.select(*[F.col(k).alias(f"_obs_{k}") for k in keys],
                    F.col(day_col).alias(f"_obs_{day_col}"),
                    *[c for c in df.columns if c not in set(keys) | {day_col}])
    cond = [F.col(k).eqNullSafe(F.col(f"_obs_{k}")) for k in keys]
    cond.append(F.col(day_col) == F.col(f"_obs_{day_col}"))
    out = grid.join(obs, cond, "left").drop(*[f"_obs_{k}" for k in [*keys, day_col]])
    return out.fillna(fill) if fill else out


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name; columns missing from a table become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_distinct(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union without repeated keys: for each key the row from the earliest source wins.

    Rows are tagged with their source position and reduced per key by the
    least (position, row) struct, which aggregates map-side before the shuffle.
    """
    from stratum.operators.clean import first_per_key

    tagged = union_all([d.withColumn("_src", F.lit(i)) for i, d in enumerate(dfs)])
    return first_per_key(tagged, keys, ["_src"]).drop("_src")


def set_difference(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``a`` absent from ``b`` (compared on ``on`` or on all columns), repeats kept."""
    keys = list(on) if on else a.columns
    seen = b.select(*[F.col(k).alias(f"_seen{i}") for i, k in enumerate(keys)]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"_seen{i}")) for i, k in enumerate(keys)]
    return a.join(seen, cond, "left_anti")


def set_intersection(a: str | Column, b: str | Column) -> Column:
    """Distinct values present in both arrays of the same row."""
    return F.array_intersect(F.col(a) if isinstance(a, str) else a,
                             F.col(b) if isinstance(b, str) else b)


def array_difference(a: str | Column, b: str | Column) -> Column:
    """Distinct values of array ``a`` missing from array ``b`` within a row."""
    return F.array_except(F.col(a) if isinstance(a, str) else a,
                          F.col(b) if isinstance(b, str) else b)
