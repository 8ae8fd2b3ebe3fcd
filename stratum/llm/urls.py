"""URL rules as Bloom filter cascades: exact membership without joins.

The first filter of a cascade holds the listed keys. Some other keys of the corpus
pass it too; the second filter holds those, the third the listed keys that pass the
second, and so on until nothing passes by mistake. For every key of the corpus that
the cascade was built over, the first filter that rejects it tells whether it is
listed. The filters together take a few bits per listed key.
"""

from __future__ import annotations

import json
import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.session import ensure_checkpoint_dir

#: (host, path) and verdict of each rule. A rule covers the host's subdomains and all longer paths.
RULES = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
         ("com", "/fr/"): "allow", ("com", "/de/"): "block"}

URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def host(url: str | Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A-Z lower-cased; empty without a scheme."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path(url: str | Column) -> Column:
    """What follows the host, up to the query or fragment; empty without a scheme."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def candidate_keys(host_: str, path_: str, lengths: list[int]) -> Column:
    """All rules that could cover a URL: each ending of the host at a dot with each beginning of the path that has a listed length.

    An array of structs, ordered like the preference among rules: ``size``, ``host_size``, ``key``.
    """
    labels = F.split(F.col(host_), r"\.", -1)
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path_))
    return F.flatten(F.transform(endings, lambda e: F.transform(starts, lambda n: F.struct(
        (F.length(e) + n).alias("size"), F.length(e).alias("host_size"), F.concat(e, F.substring(F.col(path_), F.lit(1), n)).alias("key")))))


class BloomFilter:
    """Bits of a set of keys, built by Spark and small enough to stand in an expression."""

    def __init__(self, keys: DataFrame, count: int, error: float, seed: int):
        bits = max(64, math.ceil(-count * math.log(error) / math.log(2) ** 2))
        self.bits, self.seed = -(-bits // 64) * 64, seed
        self.hashes = max(1, round(self.bits / max(1, count) * math.log(2))) if count * 16 > bits else 8
        place = F.explode(F.array(*self._places(F.col("key"))))
        words = (keys.select(place.alias("p")).groupBy(F.floor(F.col("p") / 64).alias("word"))
                 .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("p") % 64).cast("int"))).alias("bits")).collect())
        table = dict.fromkeys(range(self.bits // 64), 0) | {row.word: row.bits for row in words}
        # One constant that the optimizer evaluates once, however long it is.
        self.table = F.from_json(F.lit(json.dumps(list(table.values()))), "array<bigint>")

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed * 64 + i)), F.lit(self.bits)) for i in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        """Whether a key may be in the set."""
        found = F.lit(True)
        for p in self._places(key):
            found = found & (F.getbit(F.get(self.table, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1)
        return found


class Cascade:
    """Exact membership of ``listed`` among the keys of ``universe`` (both with one column ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.filters: list[BloomFilter] = []
        inside = listed.distinct().checkpoint()
        count = inside.count()
        # So few other keys pass the first filter that their number stays near that of the listed ones.
        error = min(0.5, max(1, count) / max(1, universe.agg(F.approx_count_distinct("key")).first()[0]))
        outside = None
        while count:
            level = BloomFilter(inside, count, error, len(self.filters))
            self.filters.append(level)
            if outside is None:
                passed = universe.filter(level.passes(F.col("key"))).distinct().join(inside, "key", "left_anti")
            else:
                passed = outside.filter(level.passes(F.col("key")))
            inside, outside, error = passed.checkpoint(), inside, 0.5
            count = inside.count()

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        found = F.lit(len(self.filters) % 2 == 1)
        for i in reversed(range(len(self.filters))):
            found = F.when(self.filters[i].passes(key), found).otherwise(F.lit(i % 2 == 1))
        return found


def judge_urls(pages: DataFrame, rules: dict[tuple[str, str], str] = RULES) -> DataFrame:
    """The rule that covers each URL, and its verdict.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the longest rule that fits; null if none does)
    and ``verdict`` (``allow`` or ``block``; a URL that no rule covers is not listed and hence allowed). A null
    URL and one without ``://`` have an empty host and path. Rows are judged each for
    itself, repeated ones alike. Extra columns are ignored.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    lengths = sorted({len(rule_path) for _, rule_path in rules})
    parts = pages.select("page_id", host("url").alias("host"), path("url").alias("path"))
    keyed = parts.withColumn("keys", candidate_keys("host", "path", lengths))
    universe = keyed.select(F.explode("keys.key").alias("key"))
    cascades = {}
    for verdict in ("allow", "block"):
        listed = [(h + p,) for (h, p), v in rules.items() if v == verdict]
        cascades[verdict] = Cascade(spark.createDataFrame(listed, "key string"), universe)
    judged = F.transform("keys", lambda k: F.struct(
        k["size"].alias("size"), k["host_size"].alias("host_size"), k["key"].alias("key"),
        F.when(cascades["block"].contains(k["key"]), "block").when(cascades["allow"].contains(k["key"]), "allow").alias("verdict")))
    best = F.array_max(F.filter(judged, lambda k: k["verdict"].isNotNull()))
    return (keyed.withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
