"""Boosted trees for two classes, grown round by round, so that a search can stop weak settings early.

A round is one regression tree on the log loss: each row's target is its
gradient over its curvature, weighted by the curvature, so a leaf holds one Newton step. A
model is a list of such trees; more rounds extend it without refitting those before.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.core import hash_unit
from stratum.operators.metrics import roc_auc
from stratum.operators.models import fit_concurrently

#: Rounds after which a search compares its trials, and the share that goes on each time.
RUNGS, GO_ON = (1, 3, 9, 27), 1 / 3

#: Longest step of a leaf on the log-odds scale, before the learning rate.
LONGEST_STEP = 4.0


@dataclass(frozen=True)
class Setting:
    """What one trial tries."""

    trial: int
    max_depth: int
    learning_rate: float
    subsample: float


def draw_settings(trials: int, seed: int = 42, depths: tuple[int, int] = (3, 16), rates: tuple[float, float] = (0.001, 0.97),
                  subsamples: Sequence[float] = (0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)) -> list[Setting]:
    """Random settings; the same seed draws the same ones."""
    rng = random.Random(seed)
    return [Setting(i, rng.randint(*depths), rng.uniform(*rates), rng.choice(subsamples)) for i in range(trials)]


def boosted_model(trees: Sequence[DecisionTreeRegressionModel], learning_rate: float) -> PipelineModel:
    """The trees as one model that adds ``score``, the probability of class 1."""
    total = " + ".join([t.getPredictionCol() for t in trees] or ["0D"])
    score = SQLTransformer(statement=f"SELECT *, 1 / (1 + exp(-{learning_rate!r} * ({total}))) AS score FROM __THIS__")
    return PipelineModel([*trees, score])


def boost(rows: DataFrame, setting: Setting, rounds: int, trees: Sequence[DecisionTreeRegressionModel] = (), id_col: str = "id",
          label: str = "label", features: str = "features") -> list[DecisionTreeRegressionModel]:
    """Extend ``trees`` to ``rounds`` trees; each sees a new sample of the rows, drawn by a hash of their id."""
    trees = list(trees)
    for number in range(len(trees), rounds):
        curvature = F.greatest(F.col("score") * (1 - F.col("score")), F.lit(1e-6))
        step = F.least(F.greatest((F.col(label) - F.col("score")) / curvature, F.lit(-LONGEST_STEP)), F.lit(LONGEST_STEP))
        sample = rows.where(hash_unit(setting.trial * 10_000 + number, id_col) < setting.subsample)
        scored = boosted_model(trees, setting.learning_rate).transform(sample).select(features, curvature.alias("_w"), step.alias("_step"))
        trees.append(DecisionTreeRegressor(featuresCol=features, labelCol="_step", weightCol="_w", maxDepth=setting.max_depth,
                                           predictionCol=f"_tree{number}", seed=setting.trial).fit(scored))
    return trees


@dataclass
class Trial:
    """A setting with its trees so far, the area under the ROC curve they reach, and whether it was stopped early."""

    setting: Setting
    trees: list[DecisionTreeRegressionModel]
    auc: float | None = None
    pruned: bool = False


def trial_scores(held: DataFrame, trials: Sequence[Trial], label: str) -> Mapping[int, float | None]:
    """Area under the ROC curve of each trial on the held-out rows, ties counting half."""
    scored = [boosted_model(t.trees, t.setting.learning_rate).transform(held).select(F.lit(t.setting.trial).alias("trial"), label, "score")
              for t in trials]
    return {row.trial: row.auc for row in roc_auc(reduce(DataFrame.unionAll, scored), label, "score", groups=("trial",)).collect()}


def halving_search(train: DataFrame, held: DataFrame, settings: Sequence[Setting], rungs: Sequence[int] = RUNGS, go_on: float = GO_ON,
                   id_col: str = "id", label: str = "label", features: str = "features") -> list[Trial]:
    """Boost all settings on all training rows, and stop those that fall behind.

    After each number of rounds in ``rungs``, the best ``go_on`` of the running trials
    continue; the rest keep the score they had reached. Equal scores prefer the
    smaller trial. The search ends once a trial ranks every pair right, as more rounds cannot better that. Without both classes in ``train`` and ``held`` nothing can be compared:
    all trials return without trees or score.
    """
    trials = [Trial(setting, []) for setting in settings]
    if any(part.select(label).distinct().count() < 2 for part in (train, held)):
        return trials
    running = trials
    for rung, rounds in enumerate(rungs):
        grown = fit_concurrently([lambda t=t: boost(train, t.setting, rounds, t.trees, id_col, label, features) for t in running])
        for trial, trees in zip(running, grown):
            trial.trees = trees
        scores = trial_scores(held, running, label)
        for trial in running:
            trial.auc = scores[trial.setting.trial]
        if rung + 1 == len(rungs):
            break
        ranked = sorted(running, key=lambda t: (-t.auc, t.setting.trial))
        perfect = [t for t in ranked if t.auc == 1]
        running = perfect or ranked[:max(1, int(len(ranked) * go_on))]
        for trial in ranked[len(running):]:
            trial.pruned = True
        if perfect:
            break
    return trials
