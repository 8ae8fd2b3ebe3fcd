"""Model evaluation: ROC AUC with ties, confusion matrices and classification reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def roc_auc(df: DataFrame, label: str, score: str, groups: tuple[str, ...] = (),
            buckets: int = 64) -> DataFrame:
    """Exact AUC per group: share of (positive, negative) pairs ranked right, ties half.

    Rows are first reduced to per-score class counts. The running count of
    negatives below each score is a prefix sum computed per score range:
    range totals (groups x buckets numbers) become offsets, and each range
    is summed by its own window, so no task needs every distinct score.
    Returns (groups..., auc, n_pos, n_neg); auc is null when a class is absent.
    """
    g = list(groups)
    per = df.groupBy(*g, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) != 1).alias("_q"))
    qs = [i / buckets for i in range(1, buckets)]
    edges = per.agg(F.percentile_approx("_s", F.array(*[F.lit(q) for q in qs]),
                                        10000).alias("e")).first()["e"] or []
    edges = sorted(set(e for e in edges if e is not None))
    b = F.lit(0)
    for e in edges:
        b = b + F.when(F.col("_s") > F.lit(e), 1).otherwise(0)
    per = per.withColumn("_b", b)
    tot = per.groupBy(*g, "_b").agg(F.sum("_q").alias("_bq"))
    wb = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.withColumn("_off", F.coalesce(F.sum("_bq").over(wb), F.lit(0))).drop("_bq")
    w = Window.partitionBy(*g, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    scored = (per.join(F.broadcast(offs), [*g, "_b"])
              .withColumn("_below", F.col("_off") + F.coalesce(F.sum("_q").over(w), F.lit(0))))
    agg = scored.groupBy(*g).agg(
        F.sum(F.col("_p") * (F.col("_below") + 0.5 * F.col("_q"))).alias("_num"),
        F.sum("_p").cast("long").alias("n_pos"), F.sum("_q").cast("long").alias("n_neg"))
    return agg.select(*g, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                                 F.col("_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
                      "n_pos", "n_neg")


def classification_report(df: DataFrame, actual: str, pred: str,
                          groups: tuple[str, ...] = ()) -> DataFrame:
    """Per class precision, recall, F1 and support, plus 'macro' and 'weighted' rows."""
    g = list(groups)
    tp = df.where(F.col(actual) == F.col(pred)).groupBy(*g, F.col(actual).alias("class")).agg(
        F.count(F.lit(1)).alias("tp"))
    sup = df.groupBy(*g, F.col(actual).alias("class")).agg(F.count(F.lit(1)).alias("support"))
    npred = df.groupBy(*g, F.col(pred).alias("class")).agg(F.count(F.lit(1)).alias("npred"))
    classes = sup.select(*g, "class").unionByName(npred.select(*g, "class")).distinct()
    per = (classes.join(sup, [*g, "class"], "left").join(npred, [*g, "class"], "left")
           .join(tp, [*g, "class"], "left").fillna(0, ["tp", "support", "npred"]))
    per = per.select(
        *g, "class", F.try_divide(F.col("tp").cast("double"), F.col("npred")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("support")).alias("recall"),
        F.col("support").cast("long").alias("support"))
    per = per.withColumn("f1", F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
        .when(F.col("precision").isNotNull() & F.col("recall").isNotNull(), F.lit(0.0)))
    per = per.select(*g, "class", "precision", "recall", "f1", "support")
    filled = per.select(*g, "support", *[F.coalesce(c, F.lit(0.0)).alias(c)
                                         for c in ("precision", "recall", "f1")])
    sums = filled.groupBy(*g) if g else filled.groupBy()
    macro = sums.agg(*[F.avg(c).alias(c) for c in ("precision", "recall", "f1")],
                     F.sum("support").cast("long").alias("support")).withColumn("class", F.lit("macro"))
    weighted = sums.agg(*[(F.sum(F.col(c) * F.col("support")) / F.sum("support")).alias(c)
                          for c in ("precision", "recall", "f1")],
                        F.sum("support").cast("long").alias("support")).withColumn(
        "class", F.lit("weighted"))
    cols = [*g, "class", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))
