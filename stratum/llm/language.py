"""Language identification: known words first, shorter and shorter character n-grams for the rest."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import ship_code

#: Runs of letters, in Python and in Spark.
LETTERS, SPARK_LETTERS = regex.compile(r"\p{L}+"), r"\p{L}+"

UNKNOWN = "und"

#: Lengths of character n-grams, the longest first. A mark stands at either end of a word.
GRAMS = (5, 4, 3, 2, 1)

#: Words whose evidence a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 300_000


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its marks; none if it is shorter."""
    marked = f"^{word}$"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language: a table of them, and the row of each known word and n-gram."""

    languages: list[str]
    known: dict[str, int]
    grams: dict[str, int]
    frequencies: np.ndarray

    def evidence(self, word: str) -> np.ndarray:
        """Log frequency of a word, or of its longest n-grams that are known."""
        if (found := self.known.get(word)) is not None:
            return self.frequencies[found]
        for n in GRAMS:
            parts = [self.grams[g] for g in grams(word, n) if g in self.grams]
            if parts:
                return self.frequencies[parts].mean(axis=0)
        return np.zeros(len(self.languages))


class Evidence(dict):
    """Row of each word in a growing table of evidence."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, np.empty((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
        self.rows[row] = self.model.evidence(word)
        return row

    def total(self, words: list[str]) -> np.ndarray:
        """Summed evidence of a text's words."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        rows = list(map(self.__getitem__, words))
        return self.rows[rows].sum(axis=0)


def log_frequencies(counts: DataFrame, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """Every term of ``counts`` (``term``, ``lang``, ``n``) with its smoothed log frequency in each of ``languages``."""
    in_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    found = counts.groupBy("term").agg(*in_language).toArrow()
    table = np.stack([found[f"n{i}"].to_numpy() for i in range(len(languages))], axis=1).astype(float)
    # Half a count for each unseen pair keeps a rare word from ruling a language out.
    return found["term"].to_pylist(), np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))


def fit_language_model(labelled: DataFrame, most_documents: int = 5_000) -> LanguageModel:
    """Learn from the whole texts of ``labelled`` (``doc_id``, ``text``, ``lang``).

    One documented bound keeps the model small: about ``most_documents`` documents
    of each language, but at least one, are read, chosen by a hash. All their words and
    n-grams are kept. Rows without language or without a letter teach nothing.
    """
    usable = (labelled.select("text", "lang", F.pmod(F.xxhash64("doc_id", "text", F.lit(11)), F.lit(1 << 30)).alias("place"))
              .filter(F.col("lang").isNotNull() & F.col("text").rlike(SPARK_LETTERS)))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("documents"), F.min("place").alias("least")).checkpoint()
    languages = sorted(row.lang for row in sizes.select("lang").collect())
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    sample = (usable.join(F.broadcast(sizes), "lang")
              .filter((F.col("place") < F.lit(most_documents) / F.col("documents") * (1 << 30)) | (F.col("place") == F.col("least"))))
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(SPARK_LETTERS), F.lit(0))).alias("term"))
             .groupBy("lang", "term").agg(F.count("*").alias("n")).checkpoint())
    marked = F.concat(F.lit("^"), "term", F.lit("$"))
    pieces = F.concat(*[
        F.when(F.length(marked) >= n, F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))),
                                                  lambda i, n=n: F.substring(marked, i, F.lit(n)))).otherwise(F.array().cast("array<string>"))
        for n in GRAMS])
    parts = (words.select("lang", "n", F.explode(pieces).alias("term"))
             .groupBy("lang", "term").agg(F.sum("n").alias("n")).checkpoint())
    terms, frequencies = log_frequencies(words, languages)
    known, pieces_known = {term: row for row, term in enumerate(terms)}, {}
    tables, rows = [frequencies], len(frequencies)
    for n in GRAMS:
        terms, frequencies = log_frequencies(parts.filter(F.length("term") == n), languages)
        pieces_known |= {term: row for row, term in enumerate(terms, rows)}
        tables.append(frequencies)
        rows += len(frequencies)
    return LanguageModel(languages, known, pieces_known, np.concatenate(tables).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Most likely language of every whole text: ``doc_id``, ``lang_pred`` and ``score``, its posterior probability.

    Texts that are null or hold no letter get ``und`` and 0, as do all texts if the
    model knows no language. Ties go to the language that sorts first.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, evidence = shared.value.languages, Evidence(shared.value)
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text"):
                words = LETTERS.findall((text.as_py() or "").lower())
                if words and languages:
                    total = evidence.total(words)
                    found.append(languages[int(total.argmax())])
                    scores.append(float(1 / np.exp(total - total.max()).sum()))
                else:
                    found.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))
