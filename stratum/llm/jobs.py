"""Jobs over the corpus tables: each takes (spark, data_dir) and runs one operator over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (copies, decontaminate, language, lines, mixing, neardup, records, search, toxicity, urls, vectors,
                         warc, whitening)

#: Vocabulary file within the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"


WHITENED_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                   "identity_error double")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the corpus tables."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file() -> str:
    """The vocabulary that the token jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as token records, read back: position, length and checksum of each."""
    return records.token_records(spark, read(spark, data_dir, "documents"), tokenizer_file())


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.source_mix(read(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85% or more."""
    return neardup.near_duplicates(read(spark, data_dir, "documents"), percent=85)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in each document."""
    found = decontaminate.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.concat_ws(",", "items"), 256)).drop("items")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def held_out_toxicity() -> Column:
    """Whether a document's label is kept for measuring the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A model fitted on those labelled rows of ``docs`` that are not held out."""
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label")).filter(~held_out_toxicity())
    return toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels of four fifths."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out_toxicity().alias("held_out"), "score", "predicted")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return search.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which URL rule covers each page, and whether it is allowed."""
    return urls.judge_urls(read(spark, data_dir, "pages"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as web archives and read back."""
    return warc.archived_pages(spark, read(spark, data_dir, "pages"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages that occur in an earlier one."""
    return lines.without_repeated_lines(read(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector along the 8 leading components of all vectors, which are whole 1024ths here.

    One row per vector and component, with the vector's squared distance from the
    mean times the squared number of vectors; null where that exceeds a long.
    """
    fixed = F.transform("embedding", lambda c: F.try_add(F.floor(1024 * c.cast("double")), F.lit(100_000)))
    table = read(spark, data_dir, "embeddings").filter(vectors.usable("embedding")).select("vec_id", fixed.alias("x"))
    model = whitening.fit_whitening(table, "x", components=8)
    if model is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    whitened = whitening.whiten(table, model, "x").filter("whitened is not null")
    centred = F.zip_with("x", F.lit(model.sums.astype("int64")), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    deviation = F.aggregate(centred, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit(model.variances / (model.total_variance or 1))
    return (whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("place")].alias("explained"),
                    F.lit(whitening.identity_error(whitened, model)).cast("double").alias("identity_error")))


def vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label that are nearly parallel."""
    return copies.near_duplicate_vectors(read(spark, data_dir, "embeddings"))
