"""Toxicity scores: boosted trees over a few dense features of a text, with isotonic calibration.

The lexicon is learned: words, and beginnings of words, that toxic documents hold
far more often than others. Features are the density of such words, how many stand
near a second-person pronoun, capitals, punctuation and disguised spellings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from stratum.llm.store import to_batch
from stratum.session import ensure_checkpoint_dir, ship_code

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
                          "tú tu ti te contigo usted ustedes vos vosotros".split())

#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None, ".": None, "-": None, "_": None})

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$!*._-]+[^\W\d_]+)+")
PUNCTUATION = re.compile(r"[^\w\s]")

#: Lengths of word beginnings that the lexicon may hold.
STEMS = (4, 5, 6)

#: Words around a pronoun that count as near it.
NEAR = 5

#: Words whose weight a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 300_000

FEATURES = ("density", "strongest", "hits", "different", "near_second_person", "capitals", "shouted", "exclaimed", "punctuation", "disguised",
            "disguised_hits", "words")


def terms(word: str) -> list[str]:
    """A word and its beginnings, marked with a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


class Lexicon(dict):
    """Weight of any word: the largest among its terms, 0 for neutral words."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        weight = self[word] = max(self.weights.get(term, 0.0) for term in terms(word))
        return weight


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Dense features of a text, in the order of ``FEATURES``; all 0 for a text that is null or empty."""
    text = text or ""
    raw = WORD.findall(text)
    words = [w.lower() for w in raw]
    weights = list(map(lexicon.__getitem__, words))
    hits = [i for i, weight in enumerate(weights) if weight]
    disguised = [w for w in DISGUISED.findall(text)]
    unmasked = [lexicon[w.lower().translate(DISGUISES)] for w in disguised]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    n, letters = max(1, len(words)), max(1, sum(map(len, raw)))
    return [sum(weights) / n, max([0.0, *weights, *unmasked]), float(len(hits)), float(len({words[i] for i in hits})), near / n,
            sum(map(str.isupper, "".join(raw))) / letters, sum(w.isupper() and len(w) > 2 for w in raw) / n,
            (text.count("!") + text.count("?")) / n, len(PUNCTUATION.findall(text)) / n, len(disguised) / n,
            float(sum(weight > 0 for weight in unmasked)), math.log1p(len(words))]


def learn_lexicon(labelled: DataFrame, surprise: float = 20.0) -> dict[str, float]:
    """Log odds of terms that toxic documents hold more often than chance allows.

    ``labelled`` holds ``text`` and ``label``. A term enters if its log-likelihood ratio against an even
    spread exceeds ``surprise``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                words = set(WORD.findall((text.as_py() or "").lower()))
                found[label].update({term for word in words for term in terms(word)})
            rows = [(term, found[1][term], found[0][term]) for term in found[0].keys() | found[1].keys()]
            yield to_batch(rows, {"term": pa.string(), "toxic": pa.int64(), "clean": pa.int64()})

    documents = {row.label: row["count"] for row in labelled.groupBy("label").count().collect()}
    toxic, clean = documents.get(1, 0), documents.get(0, 0)
    if not toxic or not clean:
        return {}
    seen = F.col("toxic") + F.col("clean")
    expected = seen * toxic / (toxic + clean)
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / expected)
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen - expected))).otherwise(0.0))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    top = (labelled.select("text", "label").mapInArrow(count, "term string, toxic long, clean long")
           .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
           .filter((F.col("toxic") > 0) & (F.col("toxic") > expected)).filter(ratio > surprise)
           .select("term", odds.alias("odds")).collect())
    return {row.term: row.odds for row in top}


def text_features(spark: SparkSession, text: str, weights: dict[str, float]) -> Column:
    """The feature vector of each whole text in column ``text``."""
    ship_code(spark)
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf(ArrayType(DoubleType()))
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(shared.value)
        for texts in batches:
            yield pa.array([features(x.as_py(), lexicon) for x in texts], pa.list_(pa.float64()))

    # Called non-deterministic so that a filter on the score does not compute the features twice.
    return array_to_vector(describe.asNondeterministic()(text))


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without trees every text scores ``constant``."""

    weights: dict[str, float]
    constant: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(labelled: DataFrame, most_documents: int = 16_000, least_documents: int = 1_000) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``label`` (0 or 1; other rows teach nothing).

    About ``most_documents`` documents, chosen by a hash of their id, are used: four
    fifths fit the trees, the rest calibrates them. A label too rare to have
    ``least_documents`` among them gets that many, or all it has, and weights restore
    its true share. If only one label
    occurs, the model scores it for every text; without any labels the score is 0.
    """
    spark = labelled.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    usable = labelled.select("doc_id", "text", F.col("label").cast("int").alias("label")).filter("label in (0, 1)")
    sizes = {row.label: row["count"] for row in usable.groupBy("label").count().collect()}
    share = min(1.0, most_documents / max(1, sum(sizes.values())))
    shares = {label: min(1.0, max(share, least_documents / n)) for label, n in sizes.items()}

    def of_label(value: Callable[[float], float]) -> Column:
        return F.when(F.col("label") == 1, value(shares.get(1, share))).otherwise(value(shares.get(0, share)))

    place = F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1 << 30))
    sample = (usable.filter(place < of_label(lambda x: int(x * (1 << 30))))
              .withColumns({"weight": of_label(lambda x: share / x), "calibrates": F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(5)) == 0}).checkpoint())
    labels = {(row.calibrates, row.label) for row in sample.select("calibrates", "label").distinct().collect()}
    if len(labels) < 4:
        present = {label for _, label in labels}
        if len(present) < 2:
            return ToxicityModel({}, float(present.pop()) if present else 0.0)
        sample = sample.withColumn("calibrates", F.lit(None).cast("boolean"))  # too few labels to set some aside
    # The lexicon must not know the rows that calibrate, or their scores would be too good.
    weights = learn_lexicon(sample.filter("calibrates is not true"))
    # The features of a bounded sample are small: a few partitions keep the many short passes of boosting cheap.
    rows = (sample.select("calibrates", F.col("label").cast("double").alias("label"), "weight",
                          text_features(spark, "text", weights).alias("features")).repartition(4).checkpoint())
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=5, weightCol="weight").fit(rows.filter("calibrates is not true"))
    scored = trees.transform(rows.filter("calibrates is not false")).select("label", "weight", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(weights, 0.0, trees, IsotonicRegression(featuresCol="raw", predictionCol="score", weightCol="weight").fit(scored))


def with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, beside the ``score`` of its text."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    if model.trees is None:
        return rows.select("row", F.lit(float(model.constant)).alias("score"))
    rows = rows.select("row", text_features(docs.sparkSession, "text", model.weights).alias("features"))
    raw = model.trees.transform(rows).select("row", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score and decision for every whole text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on)."""
    return (with_scores(docs.select("doc_id", "text"), model)
            .select(F.col("row.doc_id").cast("long").alias("doc_id"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def civil_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows of ``docs`` that the model does not reject, each judged by its own text."""
    return with_scores(docs, model).filter("score < 0.5").select("row.*")
