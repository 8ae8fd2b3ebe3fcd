"""Table operators (joins, sets, aggregates, ordering, sampling, cleaning) against
pandas brute force on small hand-built rows that include nulls, ties and repeated keys."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratum.functions import core
from stratum.operators import aggregates as ag
from stratum.operators import clean, joins, ordering, sampling


@pytest.fixture(scope="module")
def sales(spark):
    rows = [(1, "a", "x", 10.0, dt.date(2024, 1, 1)), (2, "a", "y", 5.0, dt.date(2024, 1, 3)),
            (3, "b", "x", None, dt.date(2024, 1, 2)), (4, "b", "x", 7.0, dt.date(2024, 1, 2)),
            (5, "c", None, 7.0, dt.date(2024, 1, 5)), (6, "a", "x", 1.0, dt.date(2024, 1, 4)),
            (7, "a", "x", 1.0, dt.date(2024, 1, 4))]
    return spark.createDataFrame(rows, "id long, shop string, kind string, amount double, day date")


def _pd(df):
    return df.toPandas()


def test_join_lookup_broadcasts_only_small_tables(spark, sales):
    lookup = spark.createDataFrame([("a", "North"), ("b", "South")], "shop string, area string")
    small = joins.join_lookup(sales, lookup, "shop", max_rows=10)
    big = joins.join_lookup(sales, lookup, "shop", max_rows=1)
    for out in (small, big):
        got = dict((r["id"], r["area"]) for r in out.collect())
        assert got == {1: "North", 2: "North", 3: "South", 4: "South", 5: None, 6: "North", 7: "North"}
    assert joins.row_count_at_most(lookup, 2) and not joins.row_count_at_most(lookup, 1)


def test_complete_grid_fills_missing_days(spark):
    obs = spark.createDataFrame([("s1", dt.date(2024, 1, 1), 3), ("s1", dt.date(2024, 1, 3), 1),
                                 ("s2", dt.date(2024, 1, 2), 2)], "k string, d date, n int")
    grid = joins.complete_grid(obs, ["k"], "d", dt.date(2024, 1, 1), dt.date(2024, 1, 3), {"n": 0})
    got = sorted((r["k"], r["d"].day, r["n"]) for r in grid.collect())
    assert got == [("s1", 1, 3), ("s1", 2, 0), ("s1", 3, 1), ("s2", 1, 0), ("s2", 2, 2), ("s2", 3, 0)]


def test_union_distinct_earlier_source_wins(spark):
    a = spark.createDataFrame([(1, "first"), (2, "first")], "id int, v string")
    b = spark.createDataFrame([(2, "second"), (3, "second"), (3, "second-dup")], "id int, v string")
    got = dict((r["id"], r["v"]) for r in joins.union_distinct([a, b], ["id"]).collect())
    assert got[1] == "first" and got[2] == "first" and got[3] in {"second", "second-dup"}


def test_set_difference_and_intersection(spark):
    a = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (3, "y")], "id int, t string")
    b = spark.createDataFrame([(1, None), (3, "z")], "id int, t string")
    got = sorted(tuple(r) for r in joins.set_difference(a, b).collect())
    assert got == [(2, "x"), (2, "x"), (3, "y")]
    row = spark.createDataFrame([(["a", "b", "b"], ["b", "c"])], "x array<string>, y array<string>")
    r = row.select(joins.set_intersection("x", "y").alias("i"),
                   joins.array_difference("x", "y").alias("d")).first()
    assert r["i"] == ["b"] and r["d"] == ["a"]


def test_group_aggregate_matches_pandas(sales):
    got = _pd(ag.group_aggregate(sales, ["shop"], {"amount": ["count", "sum", "mean", "median",
                                                              "min", "max", "std"]}))
    p = _pd(sales).groupby("shop")["amount"]
    exp = pd.DataFrame({"amount_count": p.count(), "amount_sum": p.sum(min_count=1),
                        "amount_mean": p.mean(), "amount_median": p.median(),
                        "amount_min": p.min(), "amount_max": p.max(), "amount_std": p.std()})
    got = got.set_index("shop").sort_index()
    pd.testing.assert_frame_equal(got[exp.columns].astype(float), exp.sort_index().astype(float),
                                  check_names=False)


def test_value_counts_histogram_and_distinct(sales):
    vc = _pd(ag.value_counts(sales, "kind", normalize=True))
    assert dict(zip(vc["kind"].fillna("<null>"), vc["count"])) == {"x": 5, "y": 1, "<null>": 1}
    assert math.isclose(vc["share"].sum(), 1.0)
    h = _pd(ag.histogram(sales, "amount", 3)).sort_values("bin")
    vals = _pd(sales)["amount"].dropna()
    counts, _ = np.histogram(vals, bins=3)
    assert list(h["count"]) == list(counts)
    h2 = _pd(ag.histogram(sales, "amount", [0, 5, 10], by=["shop"]))
    a = h2[h2.shop == "a"].sort_values("bin")
    assert list(a["count"]) == [2, 2]
    d = dict((r["column"], r["n_distinct"]) for r in ag.distinct_profile(sales, ["kind", "amount"]).collect())
    dn = dict((r["column"], r["n_distinct"])
              for r in ag.distinct_profile(sales, ["kind", "amount"], count_null=True).collect())
    assert d == {"kind": 2, "amount": 4} and dn == {"kind": 3, "amount": 5}


def test_premium_spread_and_target_correlation(spark, sales):
    prem = _pd(ag.group_premium(sales, ["shop"], "amount")).set_index("shop")
    means = _pd(sales).groupby("shop")["amount"].mean()
    assert np.allclose(prem.loc[means.index, "premium"], means / means.min())
    per, summary = ag.group_spread(sales, "shop", "amount", wide=5, narrow=1)
    got = dict((r["shop"], r["kind"]) for r in per.collect())
    assert got == {"a": "wide", "b": "narrow", "c": "narrow"}
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, None, 2.0), (3.0, 6.0, 3.5), (4.0, 8.0, 3.0)],
                               "x double, y double, t double")
    r = dict((row["column"], row["r"]) for row in ag.target_correlation(df, ["x", "y"], "t").collect())
    p = df.toPandas()
    assert math.isclose(r["x"], p["x"].corr(p["t"]))
    assert math.isclose(r["y"], p["y"].corr(p["t"]))


def test_period_statistics_lifecycle_and_pivot(spark):
    rows = [("p1", w, float(w)) for w in range(6)] + [("p2", w, 0.0) for w in range(3)] + \
           [("p2", w, 2.0) for w in range(3, 6)] + [("p3", w, 0.0) for w in range(6)]
    long = spark.createDataFrame(rows, "item string, week int, units double")
    stats = _pd(ag.period_statistics(long, "item", "week", "units", {"early": [0, 1, 2], "all": range(6)}))
    p1 = stats[(stats.item == "p1") & (stats.period == "early")].iloc[0]
    assert (p1["sum"], p1["mean"], p1["median"], p1["min"], p1["max"]) == (3.0, 1.0, 1.0, 0.0, 2.0)
    assert math.isclose(p1["std"], 1.0) and math.isclose(p1["var"], 1.0)
    life = dict((r["item"], (r["shift"], r["sold"])) for r in
                ag.lifecycle_shift(long, "item", "week", "units", [0, 1, 2], [3, 4, 5]).collect())
    assert life["p1"] == (3.0, "both") and life["p2"] == (2.0, "after") and life["p3"] == (0.0, "after")
    wide = ag.pivot(long, ["item"], "week", "units", "sum", values=list(range(6)))
    assert wide.where("item = 'p1'").first()["5"] == 5.0
    back = ag.unpivot(wide, ["item"], [str(w) for w in range(6)], "week", "units")
    assert back.count() == 18


def test_pair_count(spark):
    df = spark.createDataFrame([("g1",), ("g1",), ("g1",), ("g2",), ("g3",), ("g3",)], "g string")
    got = dict((r["g"], r["pairs"]) for r in ag.pair_count(df, "g").collect())
    assert got == {"g1": 3, "g2": 0, "g3": 1, None: 4}


def test_top_k_by_group_and_extremes(spark, sales):
    top = ordering.top_k_by_group(sales, ["shop"], ["amount"], 2, ["id"])
    got = sorted((r["shop"], r["rank"], r["id"]) for r in top.collect())
    assert got == [("a", 1, 1), ("a", 2, 2), ("b", 1, 4), ("b", 2, 3), ("c", 1, 5)]
    ext = dict((r["which"], r["id"]) for r in ordering.extreme_rows(sales, "amount", "id").collect())
    assert ext == {"min": 6, "max": 1}
    assert [r["id"] for r in ordering.top_k(sales, ["amount"], 3, ["id"]).collect()] == [1, 4, 5]
    assert [r["id"] for r in ordering.head_tail(sales, ["day", "id"], 2, "tail").collect()] == [5, 7]
    srt = [r["amount"] for r in ordering.sort_rows(sales, ["amount"], False).collect()]
    assert srt[-1] is None and srt[0] == 10.0


def test_splits_folds_and_balance(spark):
    rows = [(i, "pos" if i % 5 == 0 else "neg") for i in range(1, 201)]
    df = spark.createDataFrame(rows, "id int, label string")
    split = _pd(sampling.random_split(df, ["id"], [0.6, 0.2, 0.2]))
    assert split["split"].notna().all() and set(split["split"]) == {"train", "valid", "test"}
    strat = _pd(sampling.stratified_split(df, "id", "label", [0.75, 0.15, 0.10]))
    for lab, n in (("pos", 40), ("neg", 160)):
        part = strat[strat.label == lab]["split"].value_counts()
        assert part["train"] == math.floor(0.75 * n)
        assert part["train"] + part["valid"] == math.floor(0.9 * n)
    folds = _pd(sampling.assign_folds(df, "id", 5, strata="label"))
    per = folds.groupby(["label", "fold"]).size().unstack()
    assert (per.loc["pos"] == 8).all() and (per.loc["neg"] == 32).all()
    bal = _pd(sampling.balance_classes(df, "label", "id"))
    assert bal["label"].value_counts().to_dict() == {"pos": 40, "neg": 40}
    s = sampling.sample_rows(df, ["id"], n=17)
    assert s.count() == 17 and sampling.sample_rows(df, ["id"], n=17).collect() == s.collect()
    w = _pd(sampling.class_weight_column(df, "label"))
    assert math.isclose(w[w.label == "pos"]["weight"].iloc[0], 200 / (2 * 40))


def test_temporal_split_and_periodic_holdout(spark):
    rows = [("t", dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, d date")
    got = [r["split"] for r in sampling.temporal_split(df, ["k"], "d", 3, 2).orderBy("d").collect()]
    assert got == ["train"] * 5 + ["valid"] * 3 + ["test"] * 2
    flags = df.select("d", sampling.periodic_holdout("d").alias("h")).collect()
    assert all(r["h"] == (r["d"].isocalendar()[1] % 4 == 0) for r in flags)


def test_cleaning_operators(spark, sales):
    assert clean.select_columns(sales, contains="a", dtype="double").columns == ["amount"]
    assert clean.filter_rows(sales, isin={"shop": ["a"]}, after=("day", "2024-01-03")).count() == 3
    trimmed = clean.trim_quantile(sales, "amount", 0.5)
    cut = round(float(np.percentile([10, 5, 7, 7, 1, 1], 50)), 2)
    assert sorted(r["amount"] for r in trimmed.collect()) == sorted(
        v for v in [10, 5, 7, 7, 1, 1] if v <= cut)
    assert clean.drop_missing(sales).count() == 5
    upd = clean.assign_where(sales, "kind", [(F.col("amount") > 6, "big"), (F.col("id") == 1, "first")])
    assert dict((r["id"], r["kind"]) for r in upd.collect())[1] == "first"
    num = spark.createDataFrame([("Zero KM",), (" 12 ",), ("abc",), (None,)], "v string")
    assert [r[0] for r in num.select(clean.coerce_numeric("v", {"Zero KM": 2021})).collect()] == \
        [2021.0, 12.0, None, None]
    years = spark.createDataFrame([(2030,), (0,), (1999,), (None,)], "y int")
    assert [r[0] for r in years.select(clean.repair_year("y")).collect()] == [1930, 2000, 1999, None]
    books = spark.createDataFrame([("T;A", "2001", "P", "img"), ("T2", "A2", "1999", "P2")],
                                  "title string, author string, year string, publisher string")
    fixed = clean.repair_shifted_rows(books, F.length("author") == 4,
                                      ["title", "author", "year", "publisher"], "title")
    assert tuple(fixed.first()) == ("T", "A", "2001", "P")
    rare = clean.collapse_rare(sales, "shop", min_count=2)
    assert sorted(set(r["shop"] for r in rare.collect())) == ["a", "b", "other"]
    top1 = clean.collapse_rare(sales, "shop", top_n=1)
    assert sorted(set(r["shop"] for r in top1.collect())) == ["a", "other"]
    imp = clean.impute(sales, ["amount"], "median")
    assert imp.where("id = 3").first()["amount"] == float(np.median([10, 5, 7, 7, 1, 1]))
    mode = clean.impute(sales, ["kind"], "mode")
    assert mode.where("id = 5").first()["kind"] == "x"
    ratio = spark.createDataFrame([(10.0, 2.0), (None, 4.0), (30.0, 6.0)], "t double, b double")
    filled = clean.impute_by_ratio(ratio, "t", "b", "median").orderBy("b").collect()
    assert math.isclose(filled[1]["t"], 4.0 * (20.0 / 4.0))


def test_scalar_functions(spark):
    df = spark.createDataFrame([(2023, "march", 3.0, 0.0, 2.0), (2024, "feb", -1.0, 2.0, None)],
                               "y int, m string, a double, b double, c double")
    months = {"january": 1, "feb": 2, "march": 3}
    ends = [r[0] for r in df.select(core.period_end("y", "m", months)).collect()]
    assert ends == [dt.date(2023, 3, 31), dt.date(2024, 2, 29)]
    r = df.select(*[v.alias(k) for k, v in core.ratio_features({"ab": ("a", "b", 10.0)}).items()],
                  *[v.alias(k) for k, v in core.row_totals(["a", "b", "c"]).items()],
                  core.math_transform("a", "log").alias("lg"),
                  core.concat_vectors([F.array("a"), F.array("b", "c")]).alias("v")).collect()
    assert r[0]["ab"] is None and r[1]["ab"] == -5.0
    assert r[0]["row_sum"] == 5.0 and r[1]["row_mean"] == 0.5 and r[1]["row_min"] == -1.0
    assert math.isclose(r[0]["lg"], math.log(3.0)) and r[1]["lg"] is None
    assert r[1]["v"] == [-1.0, 2.0, None]


def test_volume_tiers_match_brute_force(spark):
    rows = [("s1", 1), ("s1", 2), ("s2", 10), ("s3", 0), ("s4", 5), ("s4", 5), ("s5", 7)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = dict((r["k"], r["tier"]) for r in core.volume_tiers(df, "k", "v", 4).collect())
    totals = {"s1": 3, "s2": 10, "s3": 0, "s4": 10, "s5": 7}
    lo, hi = 0, 10
    exp = {k: min(i for i in range(4) if t <= lo + (i + 1) * (hi - lo) / 4) for k, t in totals.items()}
    assert got == exp


def test_global_rank_keeps_null_strata(spark):
    rows = [(i, None if i % 7 == 0 else ("a" if i % 2 else "b")) for i in range(1, 50)]
    df = spark.createDataFrame(rows, "id int, label string").withColumn("_h", core.hash_bucket(3, "id"))
    ranked = sampling.global_rank(df, "_h", "id", part=["label"]).toPandas()
    assert len(ranked) == 49
    for _, g in ranked.groupby(ranked["label"].fillna("<null>")):
        assert sorted(g["_rank"]) == list(range(len(g)))
        assert list(g.sort_values(["_h", "id"])["_rank"]) == list(range(len(g)))
    folds = sampling.stratified_folds(df.drop("_h"), "id", "label", k=3).toPandas()
    assert len(folds) == 49 and folds["fold"].notna().all()


def test_null_keys_are_kept_by_grids_and_splits(spark):
    obs = spark.createDataFrame([(None, dt.date(2024, 1, 2), 5), ("s", dt.date(2024, 1, 1), 1)],
                                "k string, d date, n int")
    grid = joins.complete_grid(obs, ["k"], "d", dt.date(2024, 1, 1), dt.date(2024, 1, 2), {"n": 0})
    got = sorted(((r["k"] or "<null>"), r["d"].day, r["n"]) for r in grid.collect())
    assert got == [("<null>", 1, 0), ("<null>", 2, 5), ("s", 1, 1), ("s", 2, 0)]
    rows = [(i, None if i % 5 == 0 else "x") for i in range(1, 41)]
    split = sampling.stratified_split(spark.createDataFrame(rows, "id int, g string"), "id", "g",
                                      [0.5, 0.25, 0.25]).toPandas()
    assert len(split) == 40
    nulls = split[split.g.isna()]["split"].value_counts()
    assert nulls["train"] == 4 and nulls["train"] + nulls["valid"] == 6
