"""Cleaning operators: projection and filters, de-duplication, repeated keys, sparse columns,
recoding, ranges, repairs, rare values and imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.quantiles import table_quantiles


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  descending: bool = False) -> DataFrame:
    """One row per key: the row whose ``order`` columns are least (or greatest).

    Implemented as ``min``/``max`` of a struct that leads with the ordering
    columns and carries every other column, so ties are broken by the
    remaining values and the result is deterministic. Being an aggregate it
    combines map-side before the shuffle; a key with millions of copies costs
    one partial row per task, never a whole group in memory.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[oc.alias(f"_o{i}") for i, oc in enumerate(order_cols)],
                      *[F.col(c) for c in rest])
    agg = F.max(packed) if descending else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c)
                                                                  for c in rest])


def dedupe(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or one arbitrary-but-deterministic row per key."""
    if not keys:
        return df.distinct()
    return first_per_key(df, keys, [c for c in df.columns if c not in keys])


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_col: str = "n_copies") -> DataFrame:
    """Every row whose key occurs on two or more rows, with the number of such rows.

    Counts are aggregated per key and joined back, rather than a window over
    the raw rows, so a hot key is counted map-side before the shuffle.
    """
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
              .where(F.col(count_col) > 1))
    return df.join(counts, list(keys), "inner")


def drop_sparse_columns(df: DataFrame, max_nulls: int) -> tuple[DataFrame, list[str]]:
    """Drop columns holding more than ``max_nulls`` nulls; returns the dropped names.

    One aggregate pass counts the nulls of every column; the list can be
    reused on other rows so training and scoring tables keep the same columns.
    """
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    dropped = [c for c in df.columns if row[c] > max_nulls]
    return df.drop(*dropped), dropped


def recode(col: str | Column, mapping: Mapping[str, str | int | float],
           default: Column | None = None) -> Column:
    """Map values through a literal lookup; unmatched values keep ``default`` (else themselves)."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, c), default if default is not None else c)


def filter_ranges(df: DataFrame, bounds: Mapping[str | Column, tuple[float, float]]) -> DataFrame:
    """Keep rows with every expression inside its inclusive [lo, hi]."""
    cond = F.lit(True)
    for expr, (lo, hi) in bounds.items():
        e = F.expr(expr) if isinstance(expr, str) else expr
        cond = cond & e.between(lo, hi)
    return df.where(cond)


def content_ids(df: DataFrame, id_col: str, keys: Sequence[str | Column],
                out: str = "content_id") -> DataFrame:
    """One surrogate id (the least ``id_col``) for all rows sharing ``keys``.

    The least id per key is a grouped aggregate (combined map-side) joined
    back on the key, so a key shared by a third of the rows is never held
    whole by one task; adaptive execution splits a skewed join partition.
    Null key parts match each other, as in a window partition.
    """
    key_cols = [(F.col(k) if isinstance(k, str) else k).alias(f"_key{i}") for i, k in enumerate(keys)]
    names = [f"_key{i}" for i in range(len(key_cols))]
    tagged = df.select("*", *key_cols)
    ids = tagged.groupBy(*names).agg(F.min(id_col).alias(out)).select(
        *[F.col(n).alias(f"{n}_r") for n in names], out)
    cond = [F.col(n).eqNullSafe(F.col(f"{n}_r")) for n in names]
    return tagged.join(ids, cond, "inner").drop(*names, *[f"{n}_r" for n in names])


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                   contains: str | None = None, dtype: str | None = None,
                   rename: Mapping[str, str] | None = None) -> DataFrame:
    """Project by names, by a substring of the name or by type; drop, then rename.

    Selection is driven by ``df.schema`` only, so it costs no job; the
    projection reaches the scan and prunes the columns read.
    """
    cols = list(keep) if keep is not None else list(df.columns)
    if contains is not None:
        cols = [c for c in cols if contains in c]
    if dtype is not None:
        types = dict(df.dtypes)
        cols = [c for c in cols if types[c] == dtype]
    cols = [c for c in cols if c not in set(drop)]
    out = df.select(*cols)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def filter_rows(df: DataFrame, equal: Mapping[str, object] | None = None,
                isin: Mapping[str, Sequence] | None = None, before: tuple[str, str] | None = None,
                after: tuple[str, str] | None = None, negate: bool = False) -> DataFrame:
    """Rows matching every given condition: equality, membership and date cut-offs
    (``(column, 'yyyy-MM-dd')``, ``before`` exclusive, ``after`` inclusive); ``negate``
    keeps the rest. Literal predicates push down into the parquet scan."""
    cond = F.lit(True)
    for c, v in (equal or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (isin or {}).items():
        cond = cond & F.col(c).isin(list(vs))
    if before:
        cond = cond & (F.col(before[0]) < F.to_date(F.lit(before[1])))
    if after:
        cond = cond & (F.col(after[0]) >= F.to_date(F.lit(after[1])))
    return df.where(~cond if negate else cond)


def trim_quantile(df: DataFrame, col: str, q: float = 0.97, digits: int = 2) -> DataFrame:
    """Keep positive values up to their exact q-quantile rounded to ``digits`` places.

    A single number reaches the driver; the filter is then a literal comparison.
    """
    pos = df.where(F.col(col) > 0)
    [cut] = table_quantiles(pos, [col], [q])[col]
    if cut is None:
        return pos.limit(0)
    return pos.where(F.col(col) <= F.lit(round(float(cut), digits)))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column, or in any of ``subset``."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def assign_where(df: DataFrame, col: str, rules: Sequence[tuple[Column, Column | object]]) -> DataFrame:
    """Ordered conditional updates of ``col``: later rules win where conditions overlap."""
    expr = F.col(col)
    for cond, value in rules:
        expr = F.when(cond, value if isinstance(value, Column) else F.lit(value)).otherwise(expr)
    return df.withColumn(col, expr)


def coerce_numeric(col: str | Column, tokens: Mapping[str, float] | None = None,
                   dtype: str = "double") -> Column:
    """Replace whole-value tokens (``'Zero KM'`` -> 2021), then cast; bad values become null."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.trim(c.cast("string"))
    if tokens:
        s = recode(s, {k: str(v) for k, v in tokens.items()})
    return s.try_cast(dtype)


def repair_shifted_rows(df: DataFrame, when: Column, columns: Sequence[str], split_col: str,
                        sep: str = ";") -> DataFrame:
    """Where ``when`` holds, shift ``columns`` one place right and split ``split_col``
    (``'title;author'``) into itself and the next column. One ``select`` of ``when`` expressions.

    ``columns`` lists the fields in order, starting with ``split_col``; the
    last column's old value falls off.
    """
    cols = list(columns)
    i0 = cols.index(split_col)
    exprs = {}
    for i, c in enumerate(cols):
        if i < i0:
            continue
        if i == i0:
            new = F.split_part(F.col(c), F.lit(sep), F.lit(1))
        elif i == i0 + 1:
            new = F.split_part(F.col(split_col), F.lit(sep), F.lit(2))
        else:
            new = F.col(cols[i - 1])
        exprs[c] = F.when(when, new).otherwise(F.col(c))
    return df.withColumns(exprs)


def repair_year(col: str | Column, max_year: int = 2020, default: int = 2000) -> Column:
    """A year above ``max_year`` loses a century; 0 becomes ``default``."""
    c = (F.col(col) if isinstance(col, str) else col).cast("int")
    return F.when(c > max_year, c - 100).when(c == 0, F.lit(default)).otherwise(c)


def collapse_rare(df: DataFrame, col: str, min_count: int | None = None, top_n: int | None = None,
                  other: str = "other", out: str | None = None) -> DataFrame:
    """Values seen fewer than ``min_count`` times, or outside the ``top_n`` most frequent
    (ties by value), become ``other``.

    The kept values come from one grouped count; with ``top_n`` the list is
    bounded and broadcast, otherwise it is a plain join left to the planner.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col(col).isNotNull())
    if min_count is not None:
        counts = counts.where(F.col("_n") >= min_count)
    kept = counts.select(col, F.lit(True).alias("_keep"))
    if top_n is not None:
        kept = (counts.orderBy(F.desc("_n"), F.asc(col)).limit(top_n)
                .select(col, F.lit(True).alias("_keep")))
        kept = F.broadcast(kept)
    j = df.join(kept, col, "left")
    target = out or col
    return j.withColumn(target, F.when(F.col("_keep"), F.col(col)).otherwise(F.lit(other))).drop("_keep")


def impute(df: DataFrame, cols: Sequence[str], strategy: str = "median", value=None,
           fit_on: Column | None = None) -> DataFrame:
    """Fill nulls with a constant, or the median or most frequent value of the fitting rows.

    Statistics are one number per column, applied as literals.
    """
    if strategy == "constant":
        return df.fillna({c: value for c in cols})
    src = df.where(fit_on) if fit_on is not None else df
    if strategy == "median":
        row = {c: q[0] for c, q in table_quantiles(src, cols, [0.5]).items()}
    elif strategy == "mode":
        row = src.agg(*[F.mode(c, True).alias(c) for c in cols]).first()
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(row[c]).cast(df.schema[c].dataType))
                           for c in cols})


def impute_by_ratio(df: DataFrame, target: str, basis: str, method: str = "median",
                    fit_on: Column | None = None, digits: int = 2) -> DataFrame:
    """Fill ``target`` with basis x median(target) / median(basis), or with basis x
    mean(target / basis) rounded to ``digits`` places."""
    src = df.where(fit_on) if fit_on is not None else df
    if method == "median":
        medians = table_quantiles(src, [target, basis], [0.5])
        [t], [b] = medians[target], medians[basis]
        ratio = (t / b) if t is not None and b else None
    elif method == "mean_ratio":
        ratio = src.agg(F.avg(F.try_divide(F.col(target), F.col(basis)))).first()[0]
        ratio = round(ratio, digits) if ratio is not None else None
    else:
        raise ValueError(f"unknown method {method!r}")
    return df.withColumn(target, F.coalesce(F.col(target), F.col(basis) * F.lit(ratio)))


def clamp_columns(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]],
                  absolute: Sequence[str] = ()) -> DataFrame:
    """Clip columns into [lo, hi] keeping nulls null; ``absolute`` columns take abs first."""
    from stratum.functions.core import clamp

    exprs = {}
    for c in set(bounds) | set(absolute):
        e = F.abs(F.col(c)) if c in absolute else F.col(c)
        lo, hi = bounds.get(c, (None, None))
        exprs[c] = clamp(e, lo, hi)
    return df.withColumns(exprs)
