"""Boosting in rounds, and a random search that stops weak trials."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from stratum.operators import boosting


@pytest.fixture(scope="module")
def noisy(spark):
    """Two of three inputs decide the class together, with a tenth of the labels wrong."""
    rng = np.random.default_rng(8)
    x = rng.normal(0, 1, (1_500, 3))
    label = ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(len(x)) < 0.1)).astype(float)
    rows = spark.createDataFrame([(i, float(y), *map(float, v)) for i, (y, v) in enumerate(zip(label, x))], "id long, label double, a double, b double, c double")
    rows = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows).checkpoint()
    return rows.where("id % 4 > 0"), rows.where("id % 4 = 0")


def test_more_rounds_extend_a_model(spark, noisy, tmp_path):
    train, held = noisy
    setting = boosting.Setting(0, 3, 0.5, 0.9)
    few = boosting.boost(train, setting, 2)
    many = boosting.boost(train, setting, 8, few)
    assert many[:2] == few and len(many) == 8
    few, many = boosting.Trial(setting, few), boosting.Trial(boosting.Setting(1, 3, 0.5, 0.9), many)
    scores = boosting.trial_scores(held, [few, many], "label")
    assert scores[1] > max(scores[0], 0.8)
    model = boosting.boosted_model(many.trees, 0.5)
    model.save(f"{tmp_path}/model")
    reread = type(model).load(f"{tmp_path}/model").transform(held).select("id", "score")
    assert sorted(reread.collect()) == sorted(model.transform(held).select("id", "score").collect())


def test_search_stops_weak_trials(noisy):
    settings = boosting.draw_settings(9)
    assert settings == boosting.draw_settings(9) and len(set(settings)) == 9
    found = boosting.halving_search(*noisy, settings, rungs=(1, 2, 4))
    assert [len(t.trees) for t in found].count(4) == 1
    assert sum(t.pruned for t in found) == 8 and all(len(t.trees) < 4 for t in found if t.pruned)
    assert max(found, key=lambda t: t.auc).auc > 0.7


def test_search_without_both_classes(noisy):
    train, held = noisy
    found = boosting.halving_search(train.where("label = 1"), held, boosting.draw_settings(2))
    assert all(t.auc is None and not t.trees and not t.pruned for t in found)
