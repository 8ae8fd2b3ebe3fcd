"""Pair scores, feature encoders, hand-built models, clustering, metrics and text operators
against NumPy brute force on small hand-built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from stratum.operators import pairs as pr
from stratum.operators import text as tx


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, "red shoe 42", [1.0, 0.0], "h1", "42"), (2, "red shoe 43", [0.9, 0.1], "h1", "43"),
            (3, "blue hat", [0.0, 1.0], "h2", ""), (4, "", None, "h3", ""),
            (5, "red shoe 42", [0.0, 0.0], "h1", "42")]
    return spark.createDataFrame(rows, "id int, title string, vec array<double>, phash string, nums string")


@pytest.fixture(scope="module")
def pair_list(spark):
    return spark.createDataFrame([(1, 2), (1, 3), (1, 4), (3, 4), (1, 5)], "id_a int, id_b int")


def _cos(a, b):
    if a is None or b is None:
        return None
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return None if na == 0 or nb == 0 else float(np.dot(a, b) / (na * nb))


def test_pair_scores(items, pair_list):
    it = {r["id"]: r for r in items.collect()}
    cos = {(r["id_a"], r["id_b"]): r["cosine"] for r in pr.pair_cosine(pair_list, items, "id", "vec").collect()}
    jac = {(r["id_a"], r["id_b"]): r["jaccard"] for r in pr.pair_jaccard(pair_list, items, "id", "title").collect()}
    eq = {(r["id_a"], r["id_b"]): (r["same_phash"], r["same_nums"])
          for r in pr.pair_equality(pair_list, items, "id", ["phash", "nums"]).collect()}
    for a, b in [(1, 2), (1, 3), (1, 4), (3, 4), (1, 5)]:
        exp = _cos(it[a]["vec"], it[b]["vec"])
        assert (cos[(a, b)] is None and exp is None) or math.isclose(cos[(a, b)], exp)
        wa, wb = set(it[a]["title"].split()), set(it[b]["title"].split())
        assert jac[(a, b)] == (len(wa & wb) / len(wa | wb) if wa | wb else 0.0)
        assert eq[(a, b)] == (int(it[a]["phash"] == it[b]["phash"]), int(it[a]["nums"] == it[b]["nums"]))


def test_tfidf_cosine_and_match_lists(spark, pair_list, items):
    weights = spark.createDataFrame([(1, "red", 0.6), (1, "shoe", 0.8), (2, "red", 1.0), (3, "hat", 1.0)],
                                    "id int, term string, weight double")
    got = {(r["id_a"], r["id_b"]): r["tfidf_cos"] for r in pr.pair_tfidf_cosine(pair_list, weights, "id").collect()}
    assert math.isclose(got[(1, 2)], 0.6) and got[(1, 3)] == 0.0 and got[(3, 4)] == 0.0
    accepted = spark.createDataFrame([(1, 2), (2, 3), (5, 5)], "id_a int, id_b int")
    lists = {r["id"]: r["matches"] for r in pr.match_lists(items, accepted, "id").collect()}
    assert lists == {1: "1 2", 2: "2 1 3", 3: "3 2", 4: "4", 5: "5"}


def test_fused_scores_and_distances(spark):
    df = spark.createDataFrame([(0.8, 0.5, 0, 1, 0.1, 0.5, 0.4)],
                               "text_cos double, image_cos double, same_hash int, same_numbers int, "
                               "color_diff double, tfidf_cos double, jaccard double")
    r = pr.fuse_pair_scores(df, color_diff="color_diff").first()
    assert math.isclose(r["score_product"], 0.4)
    assert math.isclose(r["score_combined"], 0.4 * 0.9 * 0.6)
    assert math.isclose(r["score_jaccard"], 0.16)
    pts = spark.createDataFrame([("g", 1, [0.0, 0.0]), ("g", 2, [3.0, 4.0]), ("h", 3, [1.0, 1.0])],
                                "g string, id int, v array<double>")
    d = {(r["id_a"], r["id_b"]): r["distance"] for r in pr.distance_matrix(pts, "id", "v", ["g"]).collect()}
    assert d == {(1, 1): 0.0, (1, 2): 5.0, (2, 1): 5.0, (2, 2): 0.0, (3, 3): 0.0}


def test_text_operators(spark):
    # Short made-up sentences for the test.
    docs = spark.createDataFrame([(1, "the cat sat"), (2, "the dog ran to the cat"), (3, "")],
                                 "id int, text string")
    toks = docs.withColumn("tokens", F.filter(F.split("text", " "), lambda w: w != ""))
    seq = {r["id"]: r["sequence"] for r in tx.token_sequences(toks, "id", "tokens", 4).collect()}
    # Frequencies: the 3, cat 2, then dog, ran, sat, to once each (ties by token).
    assert seq[1] == [1, 2, 5, 0] and seq[2] == [1, 3, 4, 6] and seq[3] == [0, 0, 0, 0]
    short = {r["id"]: r["sequence"] for r in tx.token_sequences(toks, "id", "tokens", 3, vocab_size=2).collect()}
    assert short[2] == [1, 1, 2]
    snd = spark.createDataFrame([("Beautiful strengths thither",)], "t string").select(
        *[v.alias(k) for k, v in tx.difficult_sounds("t").items()]).first()
    assert (snd["vowel_runs"], snd["th_count"]) == (1, 3)
    assert snd["consonant_runs"] == 2 and snd["difficult_sounds"] == 6
    vecs, _ = tx.pooled_text_vectors(toks, "tokens", dim=4)
    assert len(vecs.first()["text_vec"]) == 4
    lab = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate(
        [("win free prize now", "spam"), ("free win cash", "spam"), ("see you at lunch", "ham"),
         ("lunch at noon", "ham")] * 5)], "id int, text string, label string")
    scored, _ = tx.classify_text(lab, lab, "text", "label", model="nb")
    assert scored.where(F.col("prediction") != F.col("_label")).count() == 0
