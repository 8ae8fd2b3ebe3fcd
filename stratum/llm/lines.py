"""Repeated passages, found by winnowing over the line hashes of each document.

A block is the shortest run of lines that holds ``NOISE`` words; shorter repeats are
left alone. Of all blocks within each run of ``GUARANTEE`` words, the one with the
smallest hash is a fingerprint. Two documents that share such a run therefore share
a fingerprint. Every fingerprint is compared with its first occurrence in the
corpus, the match is extended line by line both ways, and the later one goes.

That first occurrence may lie in a document that holds only part of a passage. So each
fingerprint also carries the hashes of the runs that selected it, and a run goes if any
earlier document holds all of it. Runs start at every line and end at every line:
together they cover each repeated passage of ``GUARANTEE`` words to its last line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratum.session import ensure_checkpoint_dir, run_folder

#: Words of the shortest repeat that can be removed, and of those that are always found.
NOISE, GUARANTEE = 25, 50

WORD = r"[^\x20\x09-\x0D]+"


def text_lines(text: str) -> Column:
    """The lines of a text; none if it is null."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Selected blocks of every document.

    ``place`` orders them over the corpus: rows without an id last, then by ``doc_id``, ``text_key`` and ``line``, the
    index among the lines that hold words. ``before`` and ``after`` are hashes of the lines around:
    upward from the block, and downward from its first line on. ``runs`` holds ``run``, the hash of each whole run that
    selected the block, and its first and last line, ``start`` and ``end``.
    """
    lines = F.filter(F.transform(text_lines("text"), lambda x: F.struct(F.xxhash64(F.trim(x)).alias("h"), F.regexp_count(x, F.lit(WORD)).alias("n"))),
                     lambda x: x["n"] > 0)
    # Rows repeated whole are one document. The lines stay together as one row until they are dealt out.
    documents = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), lines.alias("lines"))
                 .groupBy("doc_id", "text_key").agg(F.first("lines").alias("lines")))
    rows = documents.select("doc_id", "text_key", F.posexplode("lines").alias("line", "of")).select("doc_id", "text_key", "line", "of.h", "of.n")
    document = Window.partitionBy("doc_id", "text_key")
    so_far = F.coalesce(F.sum("n").over(document.orderBy("line").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_word, by_end = document.orderBy("at"), document.orderBy("until")  # every line holds a word, so no two start or end at the same

    def within(first: int, last: int):
        return by_word.rangeBetween(first, last)

    def run(frame: WindowSpec, run_end: Column, words: Column) -> Column:
        """The run that a frame spans, with the line of the smallest hash among the blocks inside; no hash if it is cut short."""
        inside = F.filter(F.collect_list(F.struct("block", "line", "block_end")).over(frame), lambda b: b["block"].isNotNull() & (b["block_end"] <= run_end))
        return F.struct(F.array_min(inside)["line"].alias("chosen"), F.when(words >= GUARANTEE, F.xxhash64(F.collect_list("h").over(frame))).alias("run"),
                        F.min("line").over(frame).alias("start"), F.max("line").over(frame).alias("end"))

    end = F.col("at") + F.col("n")
    blocks = (rows.withColumn("at", so_far).withColumn("until", end)
              .withColumn("block", F.xxhash64(F.collect_list("h").over(within(0, NOISE - 1))))
              .withColumn("block_end", F.max(end).over(within(0, NOISE - 1)))
              .withColumn("run_end", F.max(end).over(within(0, GUARANTEE - 1)))
              .withColumn("block", F.when(F.col("block_end") - F.col("at") >= NOISE, F.col("block"))))
    # A run that the end of the document cuts short still has its fingerprint: it may begin in a longer one.
    ending = by_end.rangeBetween(1 - GUARANTEE, 0)
    words = F.col("until") - F.min("at").over(ending)
    chosen = (blocks.withColumn("starting", run(within(0, GUARANTEE - 1), F.col("run_end"), F.col("run_end") - F.col("at")))
              .withColumn("before", F.reverse(F.collect_list("h").over(within(-GUARANTEE, -1))))
              .withColumn("after", F.collect_list("h").over(within(0, NOISE + GUARANTEE)))
              .withColumn("started", F.collect_list("starting").over(within(1 - GUARANTEE, 0)))
              .withColumn("ending", F.when(words >= GUARANTEE, run(ending, F.col("until"), words)))
              .withColumn("ended", F.collect_list("ending").over(by_end.rangeBetween(0, GUARANTEE - 1)))
              .withColumn("selected_by", F.filter(F.array_union("started", "ended"), lambda r: r["chosen"] == F.col("line"))))
    runs = F.transform(F.filter("selected_by", lambda r: r["run"].isNotNull()), lambda r: F.struct(r["run"].alias("run"), r["start"].alias("start"), r["end"].alias("end")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "line")
    return (chosen.filter(F.size("selected_by") > 0)
            .select("block", place.alias("place"), "before", "after", runs.alias("runs")))


def equal_start(a: str, b: str) -> Column:
    """Number of leading elements that two arrays share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of lines that occur earlier in the corpus: ``doc_id``, ``text_key`` and ``runs``, an array of first and last line."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "fingerprints")
    fingerprints(docs).write.parquet(folder)
    found = spark.read.parquet(folder)
    # Positions alone tell which blocks repeat; only those fetch their surroundings.
    first = found.groupBy("block").agg(F.min("place").alias("first"), F.count("*").alias("times")).filter("times > 1").select("block", "first")
    origin = (found.join(first, "block").filter(F.col("place") == F.col("first"))
              .select("block", "first", F.col("before").alias("first_before"), F.col("after").alias("first_after")))
    matches = found.join(origin, "block").filter(F.col("place") > F.col("first"))
    line = F.col("place.line")
    run = F.struct((line - equal_start("before", "first_before")).alias("start"), (line + equal_start("after", "first_after") - 1).alias("end"))
    extended = matches.select("place.doc_id", "place.text_key", run.alias("run")).filter("run.end >= run.start")
    # A run can only repeat where its block does.
    runs = found.join(first.select("block"), "block").select("block", "place", F.inline("runs"))
    holder = runs.groupBy("block", "run").agg(F.min("place").alias("first"), F.count("*").alias("times")).filter("times > 1").drop("times")
    whole = (runs.join(holder, ["block", "run"]).filter(F.col("place") > F.col("first"))
             .select("place.doc_id", "place.text_key", F.struct("start", "end").alias("run")))
    return (extended.unionByName(whole)
            .groupBy("doc_id", "text_key").agg(F.collect_set("run").alias("runs")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the passages that an earlier document, or an earlier part of the same one, holds.

    Returns ``doc_id``, ``text``, ``n_lines`` and ``n_removed`` for every row of ``docs``. Earlier means a smaller ``doc_id``; rows
    without one come last. Lines are compared without surrounding spaces; lines
    without words are passed over and stay. A null text stays null. Rows that are
    repeated whole count as one document and are treated alike. Extra columns are
    ignored.
    """
    runs = repeated_runs(docs).select(F.col("doc_id").alias("of"), "text_key", "runs")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("key", F.xxhash64("text"))
    lines = F.col("lines")
    everything = F.sequence(F.lit(0), F.size(lines) - 1)
    # Runs count lines with words; this finds their places among all lines.
    worded = F.filter(everything, lambda i: F.get(lines, i).rlike(WORD))
    removed = F.flatten(F.transform("runs", lambda r: F.slice(F.col("worded"), r["start"] + 1, r["end"] - r["start"] + 1)))
    kept = F.array_except(everything, F.col("removed"))
    return (rows.join(runs, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("text_key")), "left")
            .withColumn("lines", text_lines("text"))
            .withColumn("worded", F.when(F.col("runs").isNotNull(), worded))
            .withColumn("removed", F.array_distinct(removed))
            .select("doc_id", F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")).alias("text"),
                    F.size("lines").alias("n_lines"), F.when(F.col("runs").isNull(), 0).otherwise(F.size("removed")).alias("n_removed")))
