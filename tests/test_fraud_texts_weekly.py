"""Payment, text and weekly-sales jobs checked against reference SQL and brute force."""

import math

import numpy as np
import pytest

from stratum.plans import fraud, weekly
from tests.oracle import assert_same, duckdb_frame


def test_stratified_folds_matches_sql(spark, odd):
    assert_same(fraud.stratified_folds(spark, odd), fraud.STRATIFIED_FOLDS_SQL, odd)


def test_folds_are_balanced(spark, sf001):
    got = fraud.stratified_folds(spark, sf001).toPandas()
    sizes = got.groupby(["class", "fold"]).size().groupby("class")
    assert (sizes.max() - sizes.min()).max() <= 1


def test_class_weights_matches_sql(spark, odd):
    assert_same(fraud.class_weights(spark, odd), fraud.CLASS_WEIGHTS_SQL, odd)


def test_roc_auc_matches_sql_and_pairs(spark, odd):
    got = fraud.roc_auc_amount(spark, odd)
    assert_same(got, fraud.ROC_AUC_SQL, odd)
    p = duckdb_frame("SELECT DISTINCT ON (txn_id) class, amount FROM card_transactions "
                     "ORDER BY txn_id, time", odd)
    pos, neg = p[p["class"] == 1].amount.to_numpy(), p[p["class"] != 1].amount.to_numpy()
    pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert math.isclose(got.first()["auc"], pairs / (len(pos) * len(neg)), rel_tol=1e-9)


def test_standard_scale_amounts_matches_sql(spark, odd):
    assert_same(fraud.standard_scale_amounts(spark, odd), fraud.STANDARD_SCALE_AMOUNTS_SQL, odd)


def test_fraud_pca_matches_numpy(spark, sf001):
    got = fraud.fraud_pca(spark, sf001).toPandas().sort_values("k")
    p = duckdb_frame("SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY "
                     "txn_id ORDER BY time) rn FROM card_transactions) WHERE rn = 1", sf001)
    x = p[[f"v{i}" for i in range(1, 29)] + ["amount"]].to_numpy(dtype=float)
    x = x[:, x.std(axis=0) > 0]
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    eig = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False, bias=True)))[::-1]
    assert np.allclose(got.ratio.to_numpy(), eig / eig.sum(), atol=1e-8)
    assert math.isclose(got.cumulative.iloc[-1], 1.0, rel_tol=1e-9)


def test_weekly_period_stats_matches_sql(spark, odd):
    assert_same(weekly.weekly_period_stats(spark, odd), weekly.WEEKLY_PERIOD_STATS_SQL, odd)


def test_weekly_lifecycle_matches_sql(spark, odd):
    assert_same(weekly.weekly_lifecycle(spark, odd), weekly.WEEKLY_LIFECYCLE_SQL, odd)


def test_weekly_unpivot_cumulative_matches_sql(spark, odd):
    assert_same(weekly.weekly_unpivot_cumulative(spark, odd),
                weekly.WEEKLY_UNPIVOT_CUMULATIVE_SQL, odd)


def test_assortment_hierarchy_totals_match_numpy(spark, sf001, odd):
    for folder in (sf001, odd):
        got = weekly.assortment_hierarchy(spark, folder).toPandas()
        prof = weekly.weekly_profiles(spark, folder).toPandas()
        x = np.vstack(prof["features"].map(lambda v: v.toArray()))
        n = len(x)
        total_ss = float(((x - x.mean(axis=0)) ** 2).sum())
        overall_mean = float(prof["mean_units"].mean())
        assert set(got["method"]) == {"bisecting", "two_stage"}
        for _, g in got.groupby("method"):
            assert g["n_products"].sum() == n and len(g) <= 5
            assert math.isclose(g["share"].sum(), 1.0)
            assert (g["wss"] >= 0).all() and g["wss"].sum() <= total_ss * (1 + 1e-9)
            weighted = float((g["n_products"] * g["mean_weekly_units"]).sum() / n)
            assert math.isclose(weighted, overall_mean, rel_tol=1e-9)
            if n >= 5 and len(g) > 1:
                assert g["wss"].sum() < total_ss
