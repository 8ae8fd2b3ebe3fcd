"""Grouped aggregates: counts and shares, premiums and spreads, period statistics, pivots.

Every operator here is a ``groupBy().agg()``, so Spark combines partial
aggregates map-side before the shuffle: a group holding a third of the rows
costs one partial row per task. Shares divide by totals computed as a second
aggregate and joined back (one row per outer group), never by a window over
raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.profile import equal_width_bin


def _scalar(one_row: DataFrame):
    """The single value of a one-row, one-column aggregate, fetched to the driver."""
    return one_row.first()[0]


_FUNCS = {
    "count": lambda c: F.count(c), "sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max,
    "median": F.median, "std": F.stddev_samp, "var": F.var_samp, "nunique": F.count_distinct,
}


def group_aggregate(df: DataFrame, keys: Sequence[str],
                    specs: Mapping[str, Sequence[str]]) -> DataFrame:
    """count, sum, mean, median, min, max, std, var or nunique of columns by zero or more keys.

    Output columns are named ``<column>_<func>``; with no keys, one row.
    """
    aggs = [_FUNCS[f](F.col(c)).alias(f"{c}_{f}") for c, fs in specs.items() for f in fs]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def groups_having(df: DataFrame, keys: Sequence[str], min_count: int,
                  count_col: str = "n") -> DataFrame:
    """Group keys with at least ``min_count`` rows, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) >= min_count))


def distinct_profile(df: DataFrame, cols: Sequence[str], count_null: bool = False,
                     approximate: bool = False) -> DataFrame:
    """Number of distinct values per column; ``count_null`` counts null as one more value.

    Exact counts use one ``count_distinct`` per column in one aggregate;
    ``approximate`` switches to HyperLogLog++ sketches, whose memory does not
    grow with the number of distinct values.
    """
    aggs = []
    for i, c in enumerate(cols):
        base = F.approx_count_distinct(c) if approximate else F.count_distinct(c)
        if count_null:
            base = base + F.max(F.col(c).isNull().cast("int"))
        aggs.append(base.cast("long").alias(f"d{i}"))
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"d{i}").alias("n_distinct"))
        for i, c in enumerate(cols)])).alias("p")).select("p.*")


def value_counts(df: DataFrame, col: str | Sequence[str], by: Sequence[str] = (),
                 normalize: bool = False) -> DataFrame:
    """Frequency of each value (or value tuple), overall or within ``by`` groups.

    With ``normalize`` a ``share`` column divides by the group total.
    """
    cols = [col] if isinstance(col, str) else list(col)
    by = list(by)
    counts = df.groupBy(*by, *cols).agg(F.count(F.lit(1)).alias("count"))
    if not normalize:
        return counts
    if by:
        totals = counts.groupBy(*by).agg(F.sum("count").alias("_tot"))
        return counts.join(totals, by).withColumn("share", F.col("count") / F.col("_tot")).drop("_tot")
    return counts.withColumn("share", F.col("count") / F.lit(_scalar(counts.agg(F.sum("count")))))


def histogram(df: DataFrame, col: str, bins: int | Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Counts per bin: equal-width over the (group's) range, or explicit edges.

    Bins are left-closed and the last bin is closed. Equal-width ranges come
    from one min/max aggregate per group, joined back; explicit edges bin
    with a ``when`` chain. Empty bins are listed with count 0.
    """
    by = list(by)
    x = F.col(col).cast("double")
    vals = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull())
    if isinstance(bins, int):
        n = bins
        rng = vals.groupBy(*by).agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"))
        if not by:
            lo, hi = rng.first()
            rng = rng.sparkSession.createDataFrame([(lo, hi)], "lo double, hi double")
            j = vals.withColumns({"lo": F.lit(lo).cast("double"), "hi": F.lit(hi).cast("double")})
        else:
            j = vals.join(rng, by)
        width = (F.col("hi") - F.col("lo")) / n
        b = F.when(width == 0, 0).otherwise(
            F.least(F.floor((F.col("_x") - F.col("lo")) / width), F.lit(n - 1))).cast("int")
        counted = j.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
        grid = rng.select(*by, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bin"))
        return (grid.join(counted, [*by, "bin"], "left")
                .select(*by, "bin",
                        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / n).alias("left"),
                        (F.col("lo") + (F.col("bin") + 1) * (F.col("hi") - F.col("lo")) / n).alias("right"),
                        F.coalesce("count", F.lit(0)).cast("long").alias("count")))
    edges = [float(e) for e in bins]
    n = len(edges) - 1
    b = F.lit(None).cast("int")
    for i in range(n - 1, -1, -1):
        upper = F.col("_x") <= edges[i + 1] if i == n - 1 else F.col("_x") < edges[i + 1]
        b = F.when((F.col("_x") >= edges[i]) & upper, F.lit(i)).otherwise(b)
    counted = (vals.select(*by, b.alias("bin")).where(F.col("bin").isNotNull())
               .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count")))
    edge_rows = F.array(*[F.struct(F.lit(i).alias("bin"), F.lit(edges[i]).alias("left"),
                                   F.lit(edges[i + 1]).alias("right")) for i in range(n)])
    keys = vals.select(*by).distinct() if by else df.sparkSession.range(1).select()
    grid = keys.select(*by, F.inline(edge_rows))
    return (grid.join(counted, [*by, "bin"], "left")
            .select(*by, "bin", "left", "right",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def target_correlation(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Pearson r of each column against the target over rows where both are present."""
    aggs = []
    for i, c in enumerate(cols):
        y, x = F.col(target).cast("double"), F.col(c).cast("double")
        sxx, syy = F.regr_sxx(y, x), F.regr_syy(y, x)
        r = F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
                   F.regr_sxy(y, x) / F.sqrt(sxx * syy))
        aggs.append(F.struct(F.lit(c).alias("column"), r.alias("r")))
    return df.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("p")).select("p.*")


def calendar_profile(df: DataFrame, part: Column, value: str | None = None,
                     by: Sequence[str] = (), name: str = "part") -> DataFrame:
    """Rows (or total and mean of ``value``) per calendar part, with its share of the total.

    ``part`` is any calendar expression (hour, weekday, month, season);
    shares are within each ``by`` group.
    """
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("n")]
    if value:
        aggs += [F.sum(value).alias("total"), F.avg(value).alias("mean")]
    g = df.groupBy(*by, part.alias(name)).agg(*aggs)
    basis = "total" if value else "n"
    if not by:
        return g.withColumn("share", F.col(basis) / F.lit(_scalar(g.agg(F.sum(basis)))))
    tot = g.groupBy(*by).agg(F.sum(basis).alias("_t"))
    return g.join(tot, by).withColumn("share", F.col(basis) / F.col("_t")).drop("_t")


def group_premium(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mean of ``value`` per group divided by the lowest group mean."""
    means = df.groupBy(*keys).agg(F.avg(value).alias("mean"), F.count(F.lit(1)).alias("n"))
    return means.withColumn("premium", F.col("mean") / F.lit(_scalar(means.agg(F.min("mean")))))


def group_spread(df: DataFrame, key: str, value: str, wide: float = 50.0,
                 narrow: float = 5.0) -> tuple[DataFrame, DataFrame]:
    """Per group max/min of ``value``, flagged wide (>= ``wide``) or narrow (<= ``narrow``),
    and a one-row summary of the spreads across groups."""
    per = (df.groupBy(key).agg(F.min(value).alias("min"), F.max(value).alias("max"))
           .withColumn("spread", F.try_divide(F.col("max"), F.col("min")))
           .withColumn("kind", F.when(F.col("spread") >= wide, "wide")
                       .when(F.col("spread") <= narrow, "narrow").otherwise("middle")))
    summary = per.agg(F.count("spread").alias("n_groups"), F.avg("spread").alias("mean"),
                      F.median("spread").alias("median"), F.min("spread").alias("min"),
                      F.max("spread").alias("max"),
                      F.count_if(F.col("kind") == "wide").alias("n_wide"),
                      F.count_if(F.col("kind") == "narrow").alias("n_narrow"))
    return per, summary


def period_statistics(long: DataFrame, key: str, period_col: str, value: str,
                      periods: Mapping[str, Sequence[int]]) -> DataFrame:
    """Sum, mean, median, min, max, sample std and variance of ``value`` per key and named period.

    ``long`` has one row per (key, period index). Each period is a set of
    indices; rows are tagged with every period they belong to by one
    ``explode`` and aggregated once.
    """
    tags = F.filter(F.array(*[F.when(F.col(period_col).isin(list(ix)), F.lit(name))
                              for name, ix in periods.items()]), lambda t: t.isNotNull())
    x = F.col(value).cast("double")
    return (long.select(key, F.explode(tags).alias("period"), x.alias("_v"))
            .groupBy(key, "period")
            .agg(F.sum("_v").alias("sum"), F.avg("_v").alias("mean"), F.median("_v").alias("median"),
                 F.min("_v").alias("min"), F.max("_v").alias("max"),
                 F.stddev_samp("_v").alias("std"), F.var_samp("_v").alias("var")))


def lifecycle_shift(long: DataFrame, key: str, period_col: str, value: str,
                    before: Sequence[int], after: Sequence[int]) -> DataFrame:
    """Mean after minus mean before, and whether the item sold before, after or both.

    An item with no sales in either span is labelled ``after``.
    """
    x = F.col(value).cast("double")
    in_b, in_a = F.col(period_col).isin(list(before)), F.col(period_col).isin(list(after))
    g = long.groupBy(key).agg(
        F.avg(F.when(in_b, x)).alias("mean_before"), F.avg(F.when(in_a, x)).alias("mean_after"),
        F.sum(F.when(in_b, x)).alias("_sb"), F.sum(F.when(in_a, x)).alias("_sa"))
    sold_b, sold_a = F.coalesce(F.col("_sb"), F.lit(0.0)) > 0, F.coalesce(F.col("_sa"), F.lit(0.0)) > 0
    return g.select(key, "mean_before", "mean_after",
                    (F.col("mean_after") - F.col("mean_before")).alias("shift"),
                    F.when(sold_b & sold_a, "both").when(sold_b, "before").otherwise("after")
                    .alias("sold"))


def pair_count(df: DataFrame, group: str) -> DataFrame:
    """Number of unordered pairs inside each group, n(n-1)/2, and the total in one extra row."""
    per = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("pairs", (F.col("n") * (F.col("n") - 1) / 2).cast("long"))
    total = per.agg(F.lit(None).cast(df.schema[group].dataType).alias(group),
                    F.sum("n").alias("n"), F.sum("pairs").alias("pairs"))
    return per.unionByName(total)


def pivot(df: DataFrame, index: Sequence[str], column: str, value: str, agg: str = "mean",
          values: Sequence | None = None) -> DataFrame:
    """Long to wide: one column per value of ``column``, aggregated by sum, count or mean.

    Pass ``values`` whenever they are known: Spark then skips the extra job
    that collects the distinct values, and the output schema is fixed.
    """
    g = df.groupBy(*index)
    g = g.pivot(column, list(values)) if values is not None else g.pivot(column)
    return g.agg(_FUNCS[agg](F.col(value)))


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "variable",
            value: str = "value") -> DataFrame:
    """Wide to long; null values are kept as rows."""
    return df.unpivot(list(ids), list(columns), name, value)


def binned_counts(df: DataFrame, col: str, lo: float, hi: float, bins: int,
                  by: Sequence[str] = ()) -> DataFrame:
    """Counts per equal-width bin over a fixed range [lo, hi]; values outside are dropped."""
    x = F.col(col).cast("double")
    return (df.where(x.between(lo, hi)).groupBy(*by, equal_width_bin(x, lo, hi, bins).alias("bin"))
            .agg(F.count(F.lit(1)).alias("count")))
