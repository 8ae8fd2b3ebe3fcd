"""Benchmark passages in training documents, found with suffix arrays.

The words of a shard of training documents are sorted by all their suffixes.
Every suffix of every benchmark text is then looked up by binary search, which
gives each place where its next words occur verbatim. Neighbouring places join to
the longest matches. Shards are built where the documents lie, so nothing of them
is shuffled, and a passage that very many documents share costs no more than others.

The benchmark is written to the shared folder in blocks of bounded size. A task
holds one block at a time, and looks up equal windows once, so neither a large
benchmark nor a text that repeats one word fills its memory.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.store import open_store, to_batch
from stratum.llm.wordhash import ALPHANUMERIC, mix, shingles_in_order, word_hashes
from stratum.session import run_folder, ship_code

#: Words that one shard's suffix array holds at least, unless the documents end; one more document may follow.
SHARD_WORDS = 500_000

#: Benchmark words in one block, on average, and in one row of it; longer texts are cut into overlapping rows.
BLOCK_WORDS = 2_000_000
PIECE_WORDS = 20_000

PIECES = {"item_id": pa.int64(), "piece": pa.int64(), "n": pa.int64(), "words": pa.binary()}
PIECES_SCHEMA = "item_id long, piece long, n long, words binary"

SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])
MATCH = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(SPAN)), ("matches", pa.list_(MATCH))])
FOUND_SCHEMA = ("struct<n_words: long, spans: array<struct<start: long, length: long>>, "
                "matches: array<struct<item_id: long, start: long, length: long>>>")


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` (integers from 0) ordered by their next ``depth`` words or more."""
    rank, reach = words, 1
    while True:
        bits = int(rank.max()).bit_length() + 1
        fan = min(63 // bits, -(-depth // reach))
        key = np.zeros(len(rank), np.int64)
        for i in range(fan):
            key <<= bits
            key[:max(0, len(rank) - i * reach)] |= rank[i * reach:] + 1
        reach *= fan
        if reach >= depth:
            return np.argsort(key)
        rank = np.unique(key, return_inverse=True)[1]


def search(words: np.ndarray, order: np.ndarray, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``queries``, the range of ``order`` whose suffixes start with its first ``lengths`` words."""
    ends = []
    for upper in (False, True):
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order), np.int64)
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            at, compared = order[middle], np.zeros(len(busy), np.int64)
            for j in range(queries.shape[1]):
                here = at + j
                word = np.where(here < len(words), words[np.minimum(here, len(words) - 1)], -1)
                step = np.where(j < lengths[busy], np.sign(word - queries[busy, j]), 0)
                compared = np.where(compared == 0, step, compared)
            before = compared <= 0 if upper else compared < 0
            low[busy[before]] = middle[before] + 1
            high[busy[~before]] = middle[~before]
        ends.append(low)
    return ends[0], ends[1]


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The integers from each ``low`` up to its ``high``, one range after the other."""
    times = high - low
    return np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())


def cut_items(batches: Iterator[pa.RecordBatch], window: int, most: int) -> Iterator[pa.RecordBatch]:
    """Word hashes of each benchmark text, in rows of ``most`` windows that overlap by all but one word of a window."""
    for batch in batches:
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text")):
            words = word_hashes(text.as_py(), ALPHANUMERIC)
            starts = range(0, max(1, len(words) - window + 1), most) if len(words) else ()
            pieces = [words[i:i + most + window - 1] for i in starts]
            yield to_batch([(item, i, len(p), p.tobytes()) for i, p in enumerate(pieces)], PIECES)


class Block:
    """Windows of some benchmark texts."""

    def __init__(self, rows: pa.Table, window: int):
        pieces = [np.frombuffer(p.as_py(), np.uint64) for p in rows.column("words")]
        sizes = np.array([len(p) for p in pieces], np.int64)
        counts = np.maximum(1, sizes - window + 1)
        self.words = np.concatenate([*pieces, np.empty(0, np.uint64)])
        first = np.cumsum(sizes) - sizes
        self.start = ranges(first, first + counts)
        self.length = np.repeat(np.minimum(sizes, window), counts)
        self.key = np.concatenate([*(shingles_in_order(p, window) for p in pieces), np.empty(0, np.uint64)])
        ids = rows.column("item_id")
        self.item = np.repeat(ids.fill_null(0).to_numpy(), counts)
        self.named = np.repeat(ids.is_valid().to_numpy(), counts)


class Blocks:
    """The benchmark in the shared folder, read one block at a time; the last one read stays in memory."""

    def __init__(self, folder: str, window: int):
        self.fs, path = open_store(folder)
        files = self.fs.get_file_info(pafs.FileSelector(path))
        self.paths = sorted(f.path for f in files if posixpath.basename(f.path).startswith("part-"))
        self.window, self.held, self.block = window, None, None

    def __iter__(self) -> Iterator[Block]:
        # The block in memory comes first, so that a benchmark of one block is read once a task.
        for path in sorted(self.paths, key=lambda p: p != self.held):
            if path != self.held:
                self.held = self.block = None
                self.block = Block(pq.read_table(path, filesystem=self.fs, partitioning=None), self.window)
                self.held = path
            yield self.block


def longest_stretches(at: np.ndarray, length: np.ndarray, document: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """For each document, the longest stretch in which every position starts an occurrence: document, start, length."""
    by = np.argsort(at, kind="stable")
    at, end, document = at[by], at[by] + length[by], document[by]
    begin = np.flatnonzero(np.append(True, np.diff(at) > 1))
    size = np.maximum.reduceat(end, begin) - at[begin]
    by = np.lexsort((at[begin], -size, document[begin]))
    of = document[begin][by]
    for i in by[np.append(True, np.diff(of) != 0)]:
        yield int(document[begin[i]]), int(at[begin[i]]), int(size[i])


def find_matches(documents: list[np.ndarray], blocks: Blocks) -> list[dict]:
    """Size, covered spans and longest match of each item for the documents of a shard, given as word hashes."""
    found = [{"n_words": len(words), "spans": [], "matches": []} for words in documents]
    sizes = np.array([len(words) for words in documents], np.int64)
    if not sizes.sum():
        return found
    # Word 0 ends each document, so that no match crosses into the next.
    starts = np.cumsum([0, *(sizes + 1)])
    vocabulary, inverse = np.unique(np.concatenate(documents), return_inverse=True)
    words = np.zeros(starts[-1], np.int64)
    words[np.arange(len(inverse)) + np.repeat(np.arange(len(documents)), sizes)] = inverse + 1
    order, reach, owners = None, np.zeros(len(words), np.int64), []
    for block in blocks:
        place = np.minimum(np.searchsorted(vocabulary, block.words), len(vocabulary) - 1)
        missing = np.append(0, np.cumsum(vocabulary[place] != block.words))
        present = np.flatnonzero(missing[block.start + block.length] == missing[block.start])
        if not len(present):
            continue
        if order is None:
            order = suffix_array(words, blocks.window)
        first, same = np.unique(block.key[present], return_index=True, return_inverse=True)[1:]
        distinct = present[first]
        length = block.length[distinct]
        query = place[np.minimum(block.start[distinct, None] + np.arange(blocks.window), len(place) - 1)] + 1
        low, high = search(words, order, query, length)
        for n in np.unique(length):
            at = order[ranges(low[length == n], high[length == n])]
            reach[at] = np.maximum(reach[at], n)
        hit = (high > low)[same] & block.named[present]
        owners.append(np.stack([block.item[present], low[same], high[same], length[same]], axis=1)[hit])
    if not reach.any():
        return found

    end = np.maximum.accumulate(np.arange(len(words)) + reach)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], end > np.arange(len(words)), [0]])))
    for begin, stop in edges.reshape(-1, 2).tolist():
        d = int(np.searchsorted(starts, begin, side="right")) - 1
        found[d]["spans"].append({"start": begin - int(starts[d]), "length": stop - begin})

    # Items that share all windows found here, such as a common preamble, are worked out together.
    owner = np.unique(np.concatenate(owners), axis=0)
    if len(owner):
        first = np.flatnonzero(np.append(True, np.diff(owner[:, 0]) != 0))
        sums = np.add.reduceat(mix(mix(owner[:, 1].astype(np.uint64) + np.uint64(1)) + owner[:, 3].astype(np.uint64)), first)
        last = np.append(first[1:], len(owner))
        _, example, group = np.unique(sums, return_index=True, return_inverse=True)
        members = np.split(owner[first, 0][np.argsort(group, kind="stable")], np.cumsum(np.bincount(group))[:-1])
        for i, items in zip(example, members):
            low, high, length = owner[first[i]:last[i], 1:].T
            at = order[ranges(low, high)]
            document = np.searchsorted(starts, at, side="right") - 1
            for d, begin, size in longest_stretches(at, np.repeat(length, high - low), document):
                found[d]["matches"] += [{"item_id": item, "start": begin - int(starts[d]), "length": size} for item in items.tolist()]
    return found


def write_blocks(benchmark: DataFrame, window: int) -> str:
    """Write the word hashes of the benchmark texts in blocks to a new shared folder, and return it."""
    spark = benchmark.sparkSession
    folder = run_folder(spark, "benchmark")
    (benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
     .mapInArrow(lambda batches: cut_items(batches, window, PIECE_WORDS), PIECES_SCHEMA).write.parquet(f"{folder}/pieces"))
    pieces = spark.read.schema(PIECES_SCHEMA).parquet(f"{folder}/pieces")
    blocks = (pieces.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS + 1
    pieces.repartition(blocks, "item_id", "piece", F.xxhash64("words")).write.parquet(f"{folder}/blocks")
    return f"{folder}/blocks"


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, beside the verbatim matches of its text.

    ``n_words`` counts the words of the text. ``spans`` holds each stretch of words that lie in an
    occurrence of ``window`` consecutive words of a benchmark text, as ``start`` (position of its first word)
    and ``length``. ``matches`` names each benchmark text found by ``item_id``, with the place and length of
    its longest match: the longest stretch whose windows all occur in that text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A benchmark
    text of fewer words matches as a whole; one without words never does. A null text has no
    words. Benchmark rows that share an id count as one item; rows without an id add to the spans but are
    not named.
    """
    ship_code(docs.sparkSession)
    folder = write_blocks(benchmark, window)

    @F.arrow_udf(FOUND_SCHEMA)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = Blocks(folder, window)
        for texts in batches:
            found, shard, held = [], [], 0
            for text in texts:
                shard.append(word_hashes(text.as_py(), ALPHANUMERIC))
                held += len(shard[-1])
                if held >= SHARD_WORDS:
                    found += find_matches(shard, blocks)
                    shard, held = [], 0
            yield pa.array(found + find_matches(shard, blocks), FOUND)

    # Called non-deterministic so that a filter on the matches does not search twice.
    return (docs.select(F.struct(*docs.columns).alias("row"), "text")
            .select("row", match.asNondeterministic()("text").alias("found")).select("row", "found.*"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside matches), ``n_items``, ``items`` (their ids, sorted as text) and ``contaminated``.

    Benchmark rows without an id count as hits but are not named.
    """
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    items = F.array_sort(F.transform("matches", lambda m: m["item_id"].cast("string")))
    return (with_matches(docs.select("doc_id", "text"), benchmark, window)
            .select(F.col("row.doc_id").cast("long").alias("doc_id"), "n_words", covered.alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                    (F.col("n_hit") > 0).alias("contaminated")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Rows of ``docs`` whose text holds no benchmark passage."""
    return with_matches(docs, benchmark, window).filter(F.size("spans") == 0).select("row.*")
