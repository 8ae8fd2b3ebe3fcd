"""Profiling operators: summary statistics, null profiles, correlations, histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.quantiles import exact_quantiles


def _stack(n: int, triples: str, cols: str) -> str:
    return f"stack({n}, {triples}) as ({cols})"


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs)
    triples = ", ".join(f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
    stats = row.selectExpr(_stack(len(cols), triples, "column, count, mean, std, min, max"))
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    return stats.join(quartiles, "column", "left").select(
        "column", F.col("count").cast("long"), "mean", "std", "min",
        *[F.col("quantiles")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])], "max")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: lower-case Spark type name, table row count and null count."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    triples = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', n{i}"
                        for i, f in enumerate(fields))
    return row.selectExpr("_n", _stack(len(fields), triples, "column, type, n_null")).select(
        "column", "type", F.col("_n").cast("long").alias("n_rows"),
        F.col("n_null").cast("long"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns over rows where both are present.

    Uses the null-aware ``regr_*`` aggregates in one pass; r is null with
    fewer than two rows or a constant column, exactly symmetric, and 1 on the
    diagonal unless null.
    """
    cols = list(cols)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            y, x = F.col(b).cast("double"), F.col(a).cast("double")
            aggs += [F.regr_count(y, x).alias(f"c{i}_{j}"), F.regr_sxy(y, x).alias(f"xy{i}_{j}"),
                     F.regr_sxx(y, x).alias(f"xx{i}_{j}"), F.regr_syy(y, x).alias(f"yy{i}_{j}")]
            pairs.append((i, j))
    row = df.agg(*aggs)
    exprs = []
    for i, j in pairs:
        n, sxy, sxx, syy = (F.col(f"c{i}_{j}"), F.col(f"xy{i}_{j}"), F.col(f"xx{i}_{j}"),
                            F.col(f"yy{i}_{j}"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        r = F.when(defined, F.lit(1.0) if i == j else
                   F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
        exprs.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                              n.cast("long").alias("n_pairs"), r.alias("r")))
        if i != j:
            exprs.append(F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"),
                                  n.cast("long").alias("n_pairs"), r.alias("r")))
    return row.select(F.explode(F.array(*exprs)).alias("p")).select("p.*")


def equal_width_bin(x, lo: float, hi: float, bins: int):
    """Bin 0..bins-1 of equal width on [lo, hi]; left-closed, the last bin closed."""
    width = (float(hi) - float(lo)) / bins
    b = F.lit(0)
    for i in range(1, bins):
        b = b + F.when(x >= F.lit(float(lo)) + F.lit(float(i)) * F.lit(width), 1).otherwise(0)
    return b.cast("int")
