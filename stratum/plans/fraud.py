"""Card payments: folds, class weights, scaling, principal components and fraud models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.core import elapsed_hour
from stratum.operators.boosting import boost, boosted_model, draw_settings, halving_search
from stratum.operators.clean import first_per_key
from stratum.operators.metrics import roc_auc
from stratum.operators.models import fit_concurrently
from stratum.operators.quantiles import table_quantiles
from stratum.operators.sampling import stratified_folds as deal_folds
from stratum.session import input_folder, run_folder
from stratum.sources.tables import load, load_stream

COMPONENTS = [f"v{i}" for i in range(1, 29)]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "card_transactions")


def distinct_payments(raw: DataFrame) -> DataFrame:
    """One row per txn_id; the least time where copies differ."""
    return first_per_key(raw, ["txn_id"], ["time"])


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five folds keeping each class's share: seeded-hash order dealt in turn per class."""
    p = distinct_payments(_raw(spark, data_dir)).select("txn_id", "class")
    return deal_folds(p, "txn_id", "class", k=k).select("txn_id", "class", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights: total rows / (classes x class rows)."""
    p = distinct_payments(_raw(spark, data_dir)).select("class")
    counts = p.groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    tot = counts.agg(F.sum("n").alias("t"), F.count(F.lit(1)).alias("c")).first()
    return counts.withColumn("weight", F.lit(float(tot["t"] or 0)) / (F.lit(float(tot["c"])) * F.col("n")))


def standard_scale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of amount, v1 and v2, and the robust (median / IQR) amount."""
    p = distinct_payments(_raw(spark, data_dir)).select("txn_id", "amount", "v1", "v2")
    cols = ["amount", "v1", "v2"]
    st = p.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
               *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()

    def z(c):
        s = st[f"s_{c}"]
        return (F.lit(0.0) if not s else (F.col(c) - F.lit(st[f"m_{c}"])) / F.lit(s)).alias(f"z_{c}")

    q25, q50, q75 = table_quantiles(p, ["amount"], [0.25, 0.5, 0.75])["amount"]
    iqr = q75 - q25 if q50 is not None else None
    robust = (F.col("amount") - F.lit(q50)) / F.lit(iqr) if iqr else F.lit(None).cast("double")
    return p.select("txn_id", z("amount"), z("v1"), z("v2"), robust.alias("robust_amount"))


def fraud_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained variance ratios of the principal components of standardised features.

    The covariance of standardised columns is their correlation matrix: one
    pass of MLlib's correlation (29 x 29 numbers) reaches the driver, where
    NumPy takes its eigenvalues. Constant columns are left out.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    p = distinct_payments(_raw(spark, data_dir)).checkpoint()
    cols = COMPONENTS + ["amount"]
    sds = p.agg(*[F.stddev_pop(c).alias(c) for c in cols]).first()
    keep = [c for c in cols if sds[c]]
    if keep:
        # One pass of BLAS outer products (MLlib's row matrix), not one aggregate per pair.
        vec = VectorAssembler(inputCols=keep, outputCol="_f").transform(p.select(*keep))
        m = Correlation.corr(vec, "_f").first()[0].toArray()
    else:
        m = np.eye(0)
    eig = np.sort(np.clip(np.linalg.eigvalsh(m), 0.0, None))[::-1]
    ratio = eig / eig.sum()
    rows = [(k + 1, float(r), float(c)) for k, (r, c) in enumerate(zip(ratio, np.cumsum(ratio)))]
    return spark.createDataFrame(rows, "k int, ratio double, cumulative double")


def roc_auc_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the payment amount as a fraud score, ties counting half."""
    p = distinct_payments(_raw(spark, data_dir)).select("class", "amount")
    return roc_auc(p, "class", "amount")


def fraud_scoring(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cross-validated AUC of logistic regression, random forest and boosted trees.

    Features: v1..v28, amount and the hour of day. Folds are stratified by
    class through seeded-hash dealing; each fold's AUC is exact with ties.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                           RandomForestClassifier)
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = _raw(spark, data_dir).distinct().withColumn("hour", elapsed_hour("time"))
    rows = deal_folds(rows, "txn_id", "class", k=k).withColumn(
        "label", F.col("class").cast("double")).checkpoint()
    feats = COMPONENTS + ["amount", "hour"]
    models = {
        "logistic_regression": [StandardScaler(inputCol="raw", outputCol="features"),
                                LogisticRegression(maxIter=100, regParam=0.001)],
        "random_forest": [RandomForestClassifier(featuresCol="raw", numTrees=100, maxDepth=8,
                                                 seed=42)],
        "boosted_trees": [GBTClassifier(featuresCol="raw", maxIter=40, maxDepth=4, seed=42)],
    }
    tasks = [(name, f) for name in models for f in range(k)]

    def fit_and_score(name: str, f: int) -> DataFrame:
        train, held = rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)
        pipe = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="raw")] + models[name])
        scored = pipe.fit(train).transform(held).select(
            "class", F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)),
                     F.lit(0.0)).alias("p"))
        return roc_auc(scored, "class", "p").select(
            F.lit(name).alias("model"), F.lit(f).alias("fold"), "auc")

    # Fold fits are independent: they run as concurrent Spark jobs.
    out = fit_concurrently([lambda t=t: fit_and_score(*t) for t in tasks])
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    res = res.checkpoint()
    mean = res.groupBy("model").agg(F.avg("auc").alias("auc")).select(
        "model", F.lit(-1).alias("fold"), "auc")
    return res.unionByName(mean).select("model", F.col("fold").cast("int"), "auc")


# Reference SQL (DuckDB dialect) over the raw card_transactions view, used by
# the tests to check the DataFrame jobs row for row.
_DISTINCT_PAYMENTS_SQL = """
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY time NULLS FIRST,
      COLUMNS('^v[0-9]+$') NULLS FIRST, amount NULLS FIRST, class NULLS FIRST) AS rn
    FROM card_transactions) WHERE rn = 1)"""

STRATIFIED_FOLDS_SQL = f"""
WITH {_DISTINCT_PAYMENTS_SQL}
SELECT txn_id, class,
  CAST((row_number() OVER (PARTITION BY class ORDER BY
     CAST(('0x' || substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 8)) AS UBIGINT), txn_id) - 1)
     % 5 AS INTEGER) AS fold
FROM p
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_DISTINCT_PAYMENTS_SQL},
c AS (SELECT class, count(*) AS n FROM p GROUP BY class)
SELECT class, n, (SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n) AS weight FROM c
"""

ROC_AUC_SQL = f"""
WITH {_DISTINCT_PAYMENTS_SQL},
s AS (SELECT amount AS score, class FROM p),
g AS (SELECT score, sum(CASE WHEN class = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN class = 1 THEN 0 ELSE 1 END) AS neg FROM s GROUP BY score),
r AS (SELECT pos, neg,
        coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                AND 1 PRECEDING), 0) AS neg_below FROM g),
t AS (SELECT sum(pos) AS n_pos, sum(neg) AS n_neg,
             sum(pos * neg_below + 0.5 * pos * neg) AS wins FROM r)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc,
       CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg
FROM t
"""

STANDARD_SCALE_AMOUNTS_SQL = f"""
WITH {_DISTINCT_PAYMENTS_SQL},
st AS (SELECT avg(amount) AS ma, stddev_pop(amount) AS sa, avg(v1) AS m1, stddev_pop(v1) AS s1,
              avg(v2) AS m2, stddev_pop(v2) AS s2, quantile_cont(amount, 0.25) AS q25,
              quantile_cont(amount, 0.5) AS q50, quantile_cont(amount, 0.75) AS q75 FROM p)
SELECT txn_id,
  CASE WHEN sa = 0 THEN 0.0 ELSE (amount - ma) / sa END AS z_amount,
  CASE WHEN s1 = 0 THEN 0.0 ELSE (v1 - m1) / s1 END AS z_v1,
  CASE WHEN s2 = 0 THEN 0.0 ELSE (v2 - m2) / s2 END AS z_v2,
  CASE WHEN q75 - q25 = 0 THEN NULL ELSE (amount - q50) / (q75 - q25) END AS robust_amount
FROM p, st
"""


def fraud_naive_bayes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cross-validated AUC of Gaussian naive Bayes on v1..v28, amount and hour of day.

    Per fold the model is a grouped aggregate (class counts, means and
    variances: two rows), and scoring is a column expression, so the fit
    costs one pass over the training rows whatever their number. Folds are
    the same stratified seeded-hash folds as ``fraud_scoring``; fold -1
    holds the mean AUC.
    """
    from stratum.operators.models import gaussian_nb

    rows = _raw(spark, data_dir).distinct().withColumn("hour", elapsed_hour("time").cast("double"))
    rows = deal_folds(rows, "txn_id", "class", k=k).checkpoint()
    feats = COMPONENTS + ["amount", "hour"]
    def fold_auc(f: int) -> DataFrame:
        score = gaussian_nb(rows.where(F.col("fold") != f), feats, "class")
        scored = score(rows.where(F.col("fold") == f)).select(
            "class", F.element_at("probability", -1).alias("p"))
        return roc_auc(scored, "class", "p").select(F.lit(f).alias("fold"), "auc")

    out = fit_concurrently([lambda f=f: fold_auc(f) for f in range(k)])
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    res = res.checkpoint()
    mean = res.agg(F.lit(-1).alias("fold"), F.avg("auc").alias("auc"))
    return res.unionByName(mean).select(F.col("fold").cast("int"), "auc")


def fraud_random_search(spark: SparkSession, data_dir: str, trials: int = 100, seed: int = 42) -> DataFrame:
    """Random settings of boosted trees, ranked by their AUC on the first fold; refits and saves the best.

    Trials that fall behind stop early. Inputs are v1..v28, amount and the hour of day; a missing value counts as 0.
    """
    from pyspark.ml.feature import VectorAssembler

    rows = distinct_payments(_raw(spark, data_dir)).where(F.col("class").isNotNull())
    folds = deal_folds(rows.select("txn_id", "class"), "txn_id", "class", k=5).select("txn_id", "fold")
    inputs = COMPONENTS + ["amount", "hour"]
    rows = (rows.join(folds, "txn_id").withColumn("hour", elapsed_hour("time").cast("double")).fillna(0, inputs)
            .select(F.col("txn_id").alias("id"), F.col("class").cast("double").alias("label"), "fold", *inputs))
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows).select("id", "label", "fold", "features").checkpoint()
    found = halving_search(rows.where("fold <> 0"), rows.where("fold = 0"), draw_settings(trials, seed))
    ranked = sorted(found, key=lambda t: (t.auc is None, -(t.auc or 0), t.setting.trial))
    best = ranked[0]
    if best.auc is not None:
        trees = boost(rows, best.setting, len(best.trees))
        boosted_model(trees, best.setting.learning_rate).save(f"{run_folder(spark, 'fraud_random_search')}/model")
    return spark.createDataFrame(
        [(t.setting.trial, t.setting.max_depth, t.setting.learning_rate, t.setting.subsample, t.auc, t.pruned, rank)
         for rank, t in enumerate(ranked, 1)],
        "trial int, max_depth int, learning_rate double, subsample double, auc double, pruned boolean, rank int")


def fraud_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud scores of the payments after the first day, read as a stream; writes the alerts.

    Model, scores and checkpoint stay in one folder per input, so a rerun goes on where the last
    one stopped.
    """
    from stratum.streaming.payments import first_day_model, run_scoring

    folder = input_folder(spark, "fraud_stream_scoring", data_dir)
    model = first_day_model(_raw(spark, data_dir), f"{folder}/model")
    scored = run_scoring(spark, load_stream(spark, data_dir, "card_transactions"), model, folder)
    scored.where("alert").write.parquet(f"{run_folder(spark, 'fraud_stream_scoring')}/alerts")
    return scored
