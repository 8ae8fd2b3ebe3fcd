"""Texts whose label is probably wrong, by classifiers that haven't seen them."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.core import hash_bucket, word_tokens
from stratum.operators.clean import first_per_key
from stratum.operators.models import fit_concurrently
from stratum.session import run_folder
from stratum.sources.files import write_table
from stratum.sources.tables import load

CORPORA = ("reviews", "messages", "headlines")
FOLDS = 5
#: Probabilities below this count as this much in the log loss.
LEAST_PROBABILITY = 1e-15
COLUMNS = ["corpus", "text_id", "label", "fold"]


def labelled(texts: DataFrame, folds: int = FOLDS) -> DataFrame:
    """One labelled text per id with its fold; equal texts share a fold."""
    rows = (texts.where(F.col("corpus").isin(*CORPORA)).select("text_id", "corpus", "text", F.lower(F.trim("label")).alias("label"))
            .where(F.col("label") != ""))
    text = F.coalesce("text", F.lit(""))
    return (first_per_key(rows, ["text_id"], ["corpus", "text", "label"])
            .select("corpus", "text_id", "label", (hash_bucket(42, text) % folds).cast("int").alias("fold"), word_tokens(text).alias("tokens")))


def classify(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Add to ``rows`` the likeliest label (``predicted``), its probability and that of the row's own label.

    A label that ``train`` lacks has probability 0. If ``train`` has one label only, that is certain; if it is
    empty, nothing is predicted.
    """
    labels = sorted(row.label for row in train.select("label").distinct().collect())
    if len(labels) > 1:
        model = Pipeline(stages=[
            StringIndexer(inputCol="label", outputCol="class", stringOrderType="alphabetAsc", handleInvalid="keep"),
            CountVectorizer(inputCol="tokens", outputCol="counts", minDF=2.0), IDF(inputCol="counts", outputCol="features"),
            LogisticRegression(labelCol="class", regParam=0.01, maxIter=50)]).fit(train)
        rows = model.transform(rows).withColumn("p", F.slice(vector_to_array("probability"), 1, len(labels)))
    else:
        rows = rows.withColumn("p", F.array(*[F.lit(1.0) for _ in labels]).cast("array<double>"))
    names = F.array(*map(F.lit, labels)).cast("array<string>")
    own = F.array_position(names, F.col("label")).cast("int")
    best = F.array_position("p", F.array_max("p")).cast("int")
    return rows.select(*COLUMNS, F.try_element_at(names, F.nullif(best, F.lit(0))).alias("predicted"),
                       F.coalesce(F.array_max("p"), F.lit(0.0)).alias("p_predicted"),
                       F.coalesce(F.try_element_at("p", F.nullif(own, F.lit(0))), F.lit(0.0)).alias("p_label"))


def disputed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled text as classified by a model of its corpus that was fitted on the other folds.

    Also writes accuracy and log loss per corpus.
    """
    texts = labelled(load(spark, data_dir, "labelled_texts")).checkpoint()
    parts = sorted(map(tuple, texts.select("corpus", "fold").distinct().collect()))

    def part(corpus: str, fold: int) -> DataFrame:
        rows = texts.where(F.col("corpus") == corpus)
        return classify(rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold))

    found = classify(texts.limit(0), texts.limit(0))
    for scored in fit_concurrently([lambda p=p: part(*p) for p in parts]):
        found = found.unionByName(scored)
    out = run_folder(spark, "disputed_labels")
    write_table(found.withColumn("disputed", F.coalesce(F.col("predicted") != F.col("label"), F.lit(False))), f"{out}/texts")
    found = spark.read.parquet(f"{out}/texts")
    write_table(found.groupBy("corpus").agg(
        F.count("*").alias("n_texts"), F.avg((~F.col("disputed")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest("p_label", F.lit(LEAST_PROBABILITY)))).alias("log_loss")), f"{out}/quality")
    return found
