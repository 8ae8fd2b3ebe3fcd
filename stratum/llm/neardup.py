"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

1. Every text becomes its set of distinct word shingles. Equal sets form one
   class, represented by its smallest document id.
2. Two permutations of the 32-bit universe give the whole signature: the first is
   applied once, the second to circular shifts of its result, one shift per
   coordinate. Bands of coordinates put likely pairs into common buckets.
3. Within buckets, signatures are compared, and each group of similar ones yields
   a spanning tree of links instead of all pairs. Their components are clusters.
4. Within clusters, full shingle sets are compared in the same way. Components of
   these confirmed links are the result.

Buckets and clusters beyond a task's share are cut into tiles, pairs of parts, so
that all pairs meet in some task and none holds the whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.graph import connected_components
from stratum.llm.store import to_batch
from stratum.llm.wordhash import mix, shingles, word_hashes
from stratum.session import ensure_checkpoint_dir, run_folder, ship_code

#: At a similarity of 0.8, 32 bands of 6 coordinates miss one pair in 17,000; at 0.85 one in four million.
BANDS, ROWS = 32, 6
COORDINATES = BANDS * ROWS

#: Signatures are compared on one byte a coordinate. A pair goes on unless its
#: estimate lies this many standard errors below the threshold.
ERRORS = 5

#: What a part of a bucket (in signatures) or of a cluster (in shingles) may hold, and a task's share of either.
SIGNATURE_PART, SIGNATURE_SHARE = 1_000, 20_000
SHINGLE_PART, SHINGLE_SHARE = 300_000, 1_500_000

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"
SKETCH_TYPES = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_key": pa.binary(), "bands": pa.list_(pa.int64()),
                "sketch": pa.binary()}


def permute(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit integers, applied in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def signature(elements: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty set of 64-bit hashes."""
    universe = permute((elements & np.uint64(0xFFFFFFFF)).astype(np.uint32), 0x21F0AAAD, 0xD35A2D97)
    shifts = np.arange(COORDINATES, dtype=np.uint32)
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(universe), 512):
        shifted = universe[start:start + 512, None] + shifts
        np.minimum(least, permute(shifted, 0x7FEB352D, 0x846CA68B).min(axis=0), out=least)
    return least


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One bucket key per band of a signature."""
    rows = coordinates.astype(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys ^ rows[:, i]) + np.uint64(i)
    return keys.astype(np.int64)


def sketch(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Size, key, buckets and one-byte coordinates of each text's shingle set."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            found = shingles(word_hashes(text.as_py()), n)
            if len(found):
                least = signature(found)
                key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(found), key, band_keys(least), least.astype(np.uint8).tobytes()))
            else:
                rows.append((doc_id, 0, None, None, None))
        yield to_batch(rows, SKETCH_TYPES)


def spanning_links(nodes: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links from one node of each group to its others, over everything that ``similar`` connects.

    ``similar(i, rest)`` tells which of the positions ``rest`` are similar to
    position i. Each node is compared with those not yet reached only.
    """
    links, rest = [], np.argsort(nodes, kind="stable")
    while len(rest):
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and len(rest):
            hit = similar(queue.pop(), rest)
            found, rest = rest[hit], rest[~hit]
            queue.extend(found)
            links.extend((int(nodes[root]), int(nodes[i])) for i in found)
    return links


def by_signature(group: pd.DataFrame, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Similarity of sketches, with room for the error of the estimate and for equal bytes by chance."""
    coordinates = np.frombuffer(b"".join(group.content), np.uint8).reshape(-1, COORDINATES)
    t = percent / 100
    least = COORDINATES * (t - ERRORS * (t * (1 - t) / COORDINATES) ** 0.5)
    return lambda i, rest: (coordinates[rest] == coordinates[i]).sum(axis=1) >= least


def by_shingles(group: pd.DataFrame, percent: int, n: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Exact Jaccard similarity of the texts' shingle sets."""
    sets = [shingles(word_hashes(text), n) for text in group.content]
    sizes = np.array([len(s) for s in sets])
    ids = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    marked = np.zeros(int(max((x.max() for x in ids if len(x)), default=0)) + 1, bool)

    def similar(i: int, rest: np.ndarray) -> np.ndarray:
        marked[ids[i]] = True
        # Sets of very different sizes cannot reach the threshold.
        near = np.minimum(sizes[rest], sizes[i]) * 100 >= percent * np.maximum(sizes[rest], sizes[i])
        common = np.array([np.count_nonzero(marked[ids[j]]) if ok else 0 for j, ok in zip(rest, near)])
        marked[ids[i]] = False
        return near & (100 * common >= percent * (sizes[rest] + sizes[i] - common)) & (common > 0)

    return similar


def links_within(members: DataFrame, contents: DataFrame, part: int, share: int,
                 similarity: Callable[[pd.DataFrame], Callable]) -> DataFrame:
    """Spanning links (``a``, ``b``) between similar members of each group.

    ``members`` holds ``group``, ``node`` and ``weight``; ``contents`` maps ``node`` to the ``content``
    that ``similarity`` compares. A group heavier than ``part`` is cut into parts by a
    hash of the node, and every pair of parts is one tile. Small groups share
    tasks, at a weight of about ``share`` each.
    """
    parts = members.groupBy("group").agg(F.ceil(F.sum("weight") / part).alias("parts"), F.sum("weight").alias("total")).checkpoint()
    total = parts.agg(F.sum(F.col("parts") * F.col("total"))).first()[0] or 0
    tasks = int(total // share) + 1
    own, other = F.pmod(F.xxhash64("node"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiles = (members.join(parts, "group").select("group", "node", own.alias("own"), other.alias("other"))
             .select("group", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .withColumn("task", F.pmod(F.xxhash64("group", "i", "j"), F.lit(tasks))))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, tile in rows.groupby(["group", "i", "j"], sort=False):
            if len(tile) > 1:
                links += spanning_links(tile.node.to_numpy(), similarity(tile))
        return pd.DataFrame(links, columns=["a", "b"])

    return tiles.join(contents, "node").groupBy("task").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, n: int = 5) -> DataFrame:
    """Groups of documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether that
    is its own). Words are split at ASCII white space, with A-Z lower-cased. A
    text of fewer than ``n`` words is one shingle. Null texts and texts without
    words have none and link with nothing. A row without an id cannot be
    named by others: it stays alone, with a null component, and is kept. Rows
    that share an id count as one document with the links of all its texts.
    Extra columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    folder = run_folder(spark, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(lambda batches: sketch(batches, n), SKETCH_SCHEMA).write.parquet(folder)
    rows = spark.read.schema(SKETCH_SCHEMA).parquet(folder)

    classes = (rows.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("node")).checkpoint())
    nodes = (rows.join(classes.select(F.col("node").alias("doc_id"), "set_key"), ["doc_id", "set_key"])
             .select(F.col("doc_id").alias("node"), "n_shingles", "bands", "sketch"))

    buckets = nodes.select(F.explode("bands").alias("group"), "node")
    # Bands that gather the same documents repeat each other: one of them is enough.
    crowded = (buckets.groupBy("group").agg(F.count("*").alias("n"), F.min("node").alias("first"), F.bit_xor(F.xxhash64("node")).alias("all"))
               .filter("n > 1").groupBy("n", "first", "all").agg(F.min("group").alias("group")).select("group"))
    shared = buckets.join(crowded, "group").withColumn("weight", F.lit(1)).checkpoint()
    likely = links_within(shared, nodes.select("node", F.col("sketch").alias("content")), SIGNATURE_PART, SIGNATURE_SHARE,
                          lambda tile: by_signature(tile, percent))
    clusters = connected_components(likely).withColumnRenamed("component", "group").checkpoint()

    weighed = clusters.join(nodes.select("node", F.col("n_shingles").alias("weight")), "node").checkpoint()
    links = links_within(weighed, texts.withColumnsRenamed({"doc_id": "node", "text": "content"}), SHINGLE_PART, SHINGLE_SHARE,
                         lambda tile: by_shingles(tile, percent, n))
    components = connected_components(links)

    # Several classes may hold one id, hence the least over each class.
    named = (classes.join(components, "node", "left")
             .select("set_key", F.coalesce("component", "node").alias("component_id")))
    return (rows.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def distinct_documents(docs: DataFrame, percent: int = 80, n: int = 5) -> DataFrame:
    """Rows of ``docs`` without those that repeat another row's text; one of each group stays.

    Rows are told apart by their place, not by id, so that repeated rows and copies without an id go as
    well, and different texts under one id stay. Rows without words all stay.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "numbered_documents")
    # Places hold for stored rows only: a plan that runs again may deal them out anew.
    (docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("row"))
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    repeated = near_duplicates(rows.select("doc_id", "row.text"), percent, n).filter("not kept").select("doc_id")
    return rows.select("doc_id", "row").join(repeated, "doc_id", "left_anti").select("row.*")
