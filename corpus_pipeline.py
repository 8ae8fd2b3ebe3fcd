"""From raw documents to token records: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.llm import decontaminate, jobs, mixing, neardup, records, toxicity
from stratum.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.civil_documents(docs, jobs.toxicity_model(spark, docs, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80% or more."""
    return neardup.distinct_documents(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages of ten words or more."""
    return decontaminate.clean_documents(docs, jobs.read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token records of the mix, read back: position, length and checksum of each document."""
    return records.token_records(spark, docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("decontamination", drop_benchmark),
    ("source mix", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read by the next stage."""
    folder = run_folder(spark, "corpus")
    docs = jobs.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
