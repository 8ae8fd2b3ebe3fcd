"""Product assignment and disputed labels: quality on held-out rows, and odd rows."""

from __future__ import annotations

import hashlib

import numpy as np

from stratum.plans import label_check
from tests.oracle import duckdb_frame


def test_disputed_labels(spark, sf01):
    got = label_check.disputed_labels(spark, sf01).toPandas()
    texts = duckdb_frame("""SELECT text_id, min(text) AS text FROM labelled_texts
                            WHERE corpus <> 'excerpts' AND trim(label) <> '' GROUP BY text_id""", sf01).set_index("text_id").text
    assert sorted(got.text_id) == sorted(texts.index)
    assert list(got.fold) == [int(hashlib.md5(f"42:{texts[i]}".encode()).hexdigest()[:8], 16) % 5 for i in got.text_id]
    assert ((0 <= got.p_label) & (got.p_label <= got.p_predicted) & (got.p_predicted <= 1)).all()
    assert (got.disputed == (got.predicted != got.label)).all()
    for _, rows in got.groupby("corpus"):
        assert rows.disputed.mean() < 0.5 * (1 - rows.label.value_counts(normalize=True).max())


def test_labels_that_training_lacks(spark):
    """Made-up texts: with one label to learn from it is certain, with none nothing is predicted."""
    rows = spark.createDataFrame([("c", 1, "a", 0, ["x"]), ("c", 2, "b", 0, [])], "corpus string, text_id long, label string, fold int, tokens array<string>")
    found = label_check.classify(rows.where("label = 'a'"), rows).orderBy("text_id").collect()
    assert [tuple(r)[4:] for r in found] == [("a", 1.0, 1.0), ("a", 1.0, 0.0)]
    assert [tuple(r)[4:] for r in label_check.classify(rows.limit(0), rows).collect()] == [(None, 0.0, 0.0)] * 2
