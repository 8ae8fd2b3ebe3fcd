"""Exact nearest-neighbour and radius joins over dense vectors, with bounds that spare most blocks.

The corpus is cut into blocks of vectors that see a few reference points at
similar distances. Each block's least and greatest distance to every reference
point bound, by the triangle inequality, how near a query can be to anything in
it. A query first meets the block that looks most like it; its k-th best
distance there then decides which other blocks it has to meet at all. Blocks
meet their visitors in tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.session import ensure_checkpoint_dir, ship_code

SCORE_DIGITS = 12

#: Reference points, and the sample from which they are chosen far apart.
REFERENCES, SAMPLE = 16, 1_024

#: Blocks an index has at most, so that its table of bounds stays under 20 MB; larger corpora get larger blocks.
MOST_BLOCKS = 65_536

#: Least rows of a block, and least visitors that meet it in one task.
BLOCK_ROWS, VISITORS = 16_384, 4_096

#: Larger corpora are cut into this many blocks, so that copies of rows grow no faster than the corpus, until a block holds as
#: many numbers as fit a task with ease.
BLOCKS, BLOCK_NUMBERS = 10, 8_000_000

#: Visitors and block rows that are compared at once.
STEP_VISITORS, STEP_ROWS = 256, 8_192

#: Vectors of up to this many numbers are put into boxes of near ones, as only few boxes then lie within reach of each other.
BOX_WIDTH = 8

#: Rows or visitors of a box, and how many boxes a visitor meets before its limit decides on the others.
BOX_ROWS, FIRST_BOXES = 64, 16

#: Room for rounding in distances and bounds.
SLACK = 1e-6


def divide_elements(arr: str, divisor: str) -> Column:
    """Every element of ``arr`` divided by the row's ``divisor``.

    The divisor enters through ``array_repeat`` rather than inside the
    lambda: when Catalyst collapses projections it inlines a derived column
    into its uses, and inside a lambda the (per-row) norm would then be
    recomputed for every element, turning O(d) per row into O(d^2).
    """
    return F.zip_with(arr, F.array_repeat(F.col(divisor), F.size(arr)), lambda x, n: x / n)


def _prepare(df: DataFrame, id_col: str, vec_col: str, by: Sequence[str], metric: str) -> DataFrame:
    """Group number, id and vector of each row; unit vectors for the cosine, so that distances rank alike."""
    vec = F.col(vec_col).cast("array<double>")
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    group = F.xxhash64(*by) if by else F.lit(0).cast("long")
    out = df.select(*by, group.alias("_group"), F.col(id_col).alias("_id"), vec.alias("_v"), norm.alias("_n")).where(
        F.col("_v").isNotNull())
    if metric == "cosine":
        out = out.where(F.col("_n") > 0).withColumn("_v", divide_elements("_v", "_n"))
    return out.drop("_n")


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each as far as possible from those before it."""
    chosen = [0]
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


@dataclass
class BlockBounds:
    """The reference points, and each block's number and range of groups and distances."""

    references: np.ndarray
    numbers: np.ndarray
    groups: np.ndarray  # least and greatest group number of each block
    least: np.ndarray  # distances to the reference points: blocks x references
    most: np.ndarray

    def home(self) -> Callable[..., Column]:
        """The block of a row's own group that sees the references most like the row does; -1 without such a group."""
        middle = (self.least + self.most) / 2

        @F.arrow_udf(T.IntegerType())
        def home(groups: pa.Array, near: pa.Array) -> pa.Array:
            found = []
            for group, seen in zip(groups.to_pylist(), matrix(near)):
                at = np.flatnonzero(self._holding(group))
                found.append(self.numbers[at[((middle[at] - seen) ** 2).sum(axis=1).argmin()]] if len(at) else -1)
            return pa.array(found, pa.int32())

        return home

    def within(self) -> Callable[..., Column]:
        """The blocks that may hold rows of a row's group within a distance, but for the home block."""

        @F.arrow_udf(T.ArrayType(T.IntegerType()))
        def within(groups: pa.Array, near: pa.Array, limits: pa.Array, homes: pa.Array) -> pa.Array:
            found = []
            for group, seen, limit, home in zip(groups.to_pylist(), matrix(near), limits.to_pylist(), homes.to_pylist()):
                least = np.maximum(self.least - seen, seen - self.most).max(axis=1)
                near_enough = least <= limit + SLACK * (1 + np.abs(seen).max())
                found.append(self.numbers[self._holding(group) & near_enough & (self.numbers != home)])
            return pa.array(found, pa.list_(pa.int32()))

        return within

    def _holding(self, group: int) -> np.ndarray:
        return (self.groups[:, 0] <= group) & (group <= self.groups[:, 1])


def distances_to(references: np.ndarray) -> Callable[..., Column]:
    """A function that gives each vector's distances to the reference points."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def near(vectors: pa.Array) -> pa.Array:
        v = matrix(vectors)
        found = np.stack([np.linalg.norm(v - r, axis=1) for r in references], axis=1) if len(v) else np.zeros((0, 1))
        return pa.array(list(found), pa.list_(pa.float64()))

    return near


def build_index(corpus: DataFrame, block_rows: int | None) -> tuple[DataFrame, BlockBounds | None, int]:
    """Prepared rows dealt into blocks, the blocks' bounds, and how many visitors a task takes; a single block needs no bounds.

    Rows are ordered by group, by their three nearest reference points, and by
    the distance to the nearest. Crowded places are cut like any other, since
    ids break ties.
    """
    corpus = corpus.checkpoint()  # read several times below
    size, width = corpus.agg(F.count("*"), F.max(F.size("_v"))).first()
    most = max(1, BLOCK_NUMBERS // max(1, width or 1))
    visitors = min(most, max(VISITORS, size // BLOCKS))
    block_rows = block_rows or min(most, max(BLOCK_ROWS, -(-size // BLOCKS)))
    if size <= block_rows:
        return corpus.withColumn("_block", F.lit(0)), None, visitors
    sample = corpus.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE).select("_v").toArrow()
    references = spread_out(matrix(sample["_v"]), REFERENCES)
    ranked = F.array_sort(F.transform("_near", lambda d, i: F.struct(d.alias("d"), i.alias("i"))))
    rows = (corpus.withColumn("_near", distances_to(references)("_v")).withColumn("_ranked", ranked)
            .withColumn("_place", F.slice(F.col("_ranked.i"), 1, 3)).withColumn("_first", F.col("_ranked")[0]["d"]).drop("_ranked")
            .repartitionByRange(min(MOST_BLOCKS, -(-size // block_rows)), "_group", "_place", "_first", "_id")
            .withColumn("_block", F.spark_partition_id()).drop("_place", "_first").checkpoint())
    ends = [end(F.col("_near")[i]) for end in (F.min, F.max) for i in range(len(references))]
    found = rows.groupBy("_block").agg(F.min("_group"), F.max("_group"), *ends).orderBy("_block").collect()
    bounds = np.array([row[3:] for row in found])
    return rows, BlockBounds(references, np.array([row[0] for row in found], np.int32), np.array([row[1:3] for row in found], np.int64),
                             bounds[:, :len(references)], bounds[:, len(references):]), visitors


def meet(rows: DataFrame, visits: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: T.StructType | str,
         block: str = "_block", visitor: str = "_id", most_visitors: int | None = None) -> DataFrame:
    """Run ``task`` on each block of ``rows`` with the ``visits`` to it.

    A block with many visitors meets them in several tasks, dealt by a hash of ``visitor``.
    """
    parts = visits.groupBy(block).agg(F.ceil(F.count("*") / (most_visitors or VISITORS)).cast("int").alias("_parts"))
    dealt = visits.join(parts, block).withColumn("_part", F.pmod(F.xxhash64(visitor), "_parts").cast("int")).drop("_parts")
    copies = rows.join(parts, block).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    # Fresh names: cogrouping two projections of one source lets the analyzer mix up their columns.
    left = copies.toDF(*[f"row{c}" for c in copies.columns])
    return (left.groupBy(f"row{block}", "row_part").cogroup(dealt.groupBy(block, "_part"))
            .applyInArrow(lambda a, b: task(a.rename_columns([c[3:] for c in a.column_names]), b), schema))


class Comparison:
    """Visitors and block rows in single precision, to find the few pairs whose exact distance matters.

    Both are moved to the block's middle. A visitor's product with a row, less half the row's square, then falls with
    their distance, so one product and one comparison tell near rows. Rounding never loses a pair, but may add some.
    """

    def __init__(self, vectors: np.ndarray, queries: np.ndarray):
        finite = vectors[np.isfinite(vectors).all(axis=1)]
        middle = finite.mean(axis=0) if len(finite) else 0.0
        rows, asking = vectors - middle, queries - middle
        halves = (rows ** 2).sum(axis=1) / 2
        most = np.sqrt(2 * halves[np.isfinite(halves)].max(initial=0.0))
        self.squares = (asking ** 2).sum(axis=1)
        self.room = (rows.shape[1] + 8) * 2.0 ** -23 * most * (np.sqrt(self.squares) + most) + SLACK ** 2 * (1 + self.squares)
        self.rows = np.column_stack([rows, -halves]).astype(np.float32)
        self.asking = np.column_stack([asking, np.ones(len(asking))]).astype(np.float32)

    def least(self, part: slice, distances: np.ndarray) -> np.ndarray:
        """What rows within the distances reach at least."""
        return (self.squares[part] - distances ** 2) / 2 - self.room[part]

    def near(self, part: slice, rows: slice | np.ndarray, least: np.ndarray, k: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions of visitors and rows that reach ``least`` and, with ``k``, may be among the k nearest of these rows."""
        reached = self.asking[part] @ self.rows[rows].T
        if k is not None and k < reached.shape[1]:
            reached = np.nan_to_num(reached, copy=False, nan=-np.inf, posinf=-np.inf)
            least = np.maximum(least, np.partition(reached, -k, axis=1)[:, -k] - 2 * self.room[part])
        floor = np.maximum(np.nextafter(least.astype(np.float32), np.float32(-np.inf)), np.finfo(np.float32).min)
        asking, found = np.divmod(set_places((reached >= floor[:, None]).ravel()), reached.shape[1])
        return asking + part.start, found + rows.start if isinstance(rows, slice) else rows[found]


def set_places(flags: np.ndarray) -> np.ndarray:
    """Where few of many flags are set, looking at eight at a time."""
    whole = len(flags) // 8 * 8
    places = (np.flatnonzero(flags[:whole].view(np.uint64))[:, None] * 8 + np.arange(8)).ravel()
    return np.concatenate([places[flags[places]], whole + np.flatnonzero(flags[whole:])])


def steps(size: int, step: int) -> list[slice]:
    return [slice(start, min(start + step, size)) for start in range(0, size, step)]


def compact_order(points: np.ndarray) -> np.ndarray:
    """An order in which the points of every box lie close together: halves along the widest direction, again and again."""
    order, open_parts = np.arange(len(points)), [(0, len(points))]
    while open_parts:
        start, end = open_parts.pop()
        if end - start > BOX_ROWS:
            part = order[start:end]
            held = points[part]
            middle = -(-(end - start) // (2 * BOX_ROWS)) * BOX_ROWS
            order[start:end] = part[np.argpartition(held[:, held.var(axis=0).argmax()], middle)]
            open_parts += [(start, start + middle), (start + middle, end)]
    return order


class Boxes:
    """Points in compact order, and the least and greatest coordinates of each box of them."""

    def __init__(self, points: np.ndarray):
        points = np.where(np.isfinite(points).all(axis=1)[:, None], points, 0.0)
        self.order = compact_order(points)
        starts = np.arange(0, len(points), BOX_ROWS)
        self.least, self.most = np.minimum.reduceat(points[self.order], starts), np.maximum.reduceat(points[self.order], starts)

    def near(self, least: np.ndarray, most: np.ndarray, reach: np.ndarray) -> Iterator[np.ndarray]:
        """Places of the rows that may be within ``reach`` of another box, the nearest boxes first; ``reach`` may shrink meanwhile."""
        apart = np.sqrt((np.maximum(np.maximum(self.least - most, least - self.most), 0) ** 2).sum(axis=1))
        room = SLACK * (2 + np.abs(least).max() + np.abs(most).max())
        nearest = np.flatnonzero(apart <= reach.max() + room)
        if len(nearest) > FIRST_BOXES:
            nearest = nearest[np.argpartition(apart[nearest], FIRST_BOXES)]
        if len(nearest):
            yield self._rows(nearest[:FIRST_BOXES])
        others = nearest[FIRST_BOXES:]
        others = others[apart[others] <= reach.max() + room]
        for some in steps(len(others), STEP_ROWS // BOX_ROWS):
            yield self._rows(others[some])

    def _rows(self, boxes: np.ndarray) -> np.ndarray:
        places = (boxes[:, None] * BOX_ROWS + np.arange(BOX_ROWS)).ravel()
        return places[places < len(self.order)]


def nearest_rows(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, asking_ids: np.ndarray, limits: np.ndarray, k: int,
                 metric: str, exclude_self: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of visitors and their k best rows within the limits, with scores; ties go to the smaller id."""
    boxed = vectors.shape[1] <= BOX_WIDTH and min(len(vectors), len(queries)) > 0
    if boxed:
        boxes, askers = Boxes(vectors), Boxes(queries)
        vectors, ids = vectors[boxes.order], ids[boxes.order]
        queries, asking_ids, limits = queries[askers.order], asking_ids[askers.order], limits[askers.order]
    compared = Comparison(vectors, queries)
    spare = int(np.unique(ids, return_counts=True)[1].max(initial=0)) if exclude_self else 0
    for number, part in enumerate(steps(len(queries), BOX_ROWS if boxed else STEP_VISITORS)):
        least, reach = compared.least(part, limits[part]), limits[part].copy()
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for rows in boxes.near(askers.least[number], askers.most[number], reach) if boxed else steps(len(vectors), STEP_ROWS):
            asking, found = compared.near(part, rows, least, k + spare if np.isneginf(least).any() else None)
            if exclude_self:
                other = ids[found] != asking_ids[asking]
                asking, found = asking[other], found[other]
            if not len(asking):
                continue
            if metric == "cosine":
                score = -np.einsum("ij,ij->i", queries[asking], vectors[found])
            else:
                score = np.sqrt(((queries[asking] - vectors[found]) ** 2).sum(axis=1))
            score = np.round(score, SCORE_DIGITS)  # ties must not depend on the order of summation
            asking, found, score = (np.concatenate(pair) for pair in zip(best, (asking, found, score)))
            order = np.lexsort((ids[found], score, asking))
            asking, found, score = asking[order], found[order], score[order]
            place = np.arange(len(asking)) - np.searchsorted(asking, asking)
            last = place == k - 1
            worst = np.sqrt(np.maximum(0, 2 + 2 * score[last])) if metric == "cosine" else score[last]
            reach[asking[last] - part.start] = np.minimum(reach[asking[last] - part.start], worst)
            least = np.maximum(least, compared.least(part, reach))
            best = asking[place < k], found[place < k], score[place < k]
        yield (askers.order[best[0]], boxes.order[best[1]], best[2]) if boxed else best


def found_schema(visits: DataFrame, keys: Sequence[str]) -> T.StructType:
    """The visitors' keys, the row found and its score."""
    fields = [T.StructField(c, visits.schema[c].dataType) for c in keys]
    return T.StructType([*fields, T.StructField("_found", visits.schema["_id"].dataType), T.StructField("score", T.DoubleType())])


def _nearest(rows: DataFrame, visits: DataFrame, by: Sequence[str], k: int, metric: str, exclude_self: bool, most_visitors: int) -> DataFrame:
    """The k best rows of each visited block for every visitor, none farther than its ``_limit``."""
    keys = [*by, "_group", "_id"]

    def task(block: pa.Table, visitors: pa.Table) -> pa.Table:
        vectors, queries, limits = matrix(block["_v"]), matrix(visitors["_v"]), visitors["_limit"].to_numpy()
        # Numbers in the order of the ids, for ties and to tell a row from itself.
        ids = np.unique(np.concatenate([block["_id"].to_numpy(), visitors["_id"].to_numpy()]), return_inverse=True)[1]
        ids, asking_ids = ids[:len(block)], ids[len(block):]
        best: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        members, own = by_group(block["_group"].to_numpy()), by_group(visitors["_group"].to_numpy())
        for group in own.keys() & members.keys():
            a, b = own[group], members[group]
            for asking, found, score in nearest_rows(vectors[b], ids[b], queries[a], asking_ids[a], limits[a], k, metric, exclude_self):
                best.append((a[asking], b[found], score))
        asking, found, score = map(np.concatenate, zip(*best))
        return visitors.select(keys).take(asking).append_column("_found", block["_id"].take(found)).append_column("score", pa.array(score))

    return meet(rows, visits, task, found_schema(visits, keys), "_block", "_id", most_visitors)


def by_group(groups: np.ndarray) -> dict[int, np.ndarray]:
    """The positions of each group's rows."""
    order = np.argsort(groups, kind="stable")
    names, starts = np.unique(groups[order], return_index=True)
    return dict(zip(names.tolist(), np.split(order, starts[1:])))


def score_within(found: DataFrame, best_pairs: int) -> float | None:
    """A score that at least ``best_pairs`` different unordered pairs reach, or none if too few were found.

    Better neighbours elsewhere only replace a pair by a better one, so no pair beyond this score is among the best.
    """
    size = found.count()
    if size <= 2.2 * best_pairs:
        return None
    score = found.agg(F.percentile_approx("score", F.lit(2.2 * best_pairs / size), 10_000)).first()[0]
    pairs = found.where(F.col("score") <= score).select(F.least("_id", "_found"), F.greatest("_id", "_found")).distinct()
    return score if pairs.count() >= best_pairs else None


def knn_blocked(queries: DataFrame, corpus: DataFrame, k: int, metric: str = "cosine",
                exclude_self: bool = True, by: Sequence[str] = (), id_col: str = "id",
                vec_col: str = "vec", block_rows: int | None = None, best_pairs: int | None = None) -> DataFrame:
    """Exact k nearest corpus rows for every query row.

    ``metric`` is 'cosine' (null or zero vectors are left out) or 'l2'
    (Euclidean). ``by`` restricts neighbours to rows with the same key
    values. Ties are broken by the smaller neighbour id; scores are compared
    after rounding to 12 digits so ties do not depend on summation order.
    With ``best_pairs``, neighbours may be missing whose pairs can't be among that
    many best unordered pairs of the result.
    Returns (by..., query_id, rank, neighbour_id, score) where score is the
    cosine or the distance.
    """
    spark, by = queries.sparkSession, list(by)
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    rows, bounds, most = build_index(_prepare(corpus, id_col, vec_col, by, metric), block_rows)
    asked = rows.drop("_block") if queries is corpus else _prepare(queries, id_col, vec_col, by, metric)
    if bounds is not None:
        if queries is not corpus:
            asked = asked.withColumn("_near", distances_to(bounds.references)("_v"))
        asked = asked.withColumn("_home", bounds.home()("_group", "_near"))
    rows = rows.select("_id", "_v", "_group", "_block")
    distance = lambda score: F.sqrt(F.greatest(F.lit(0.0), 2 + 2 * score)) if metric == "cosine" else score

    def at_home(k: int) -> DataFrame:
        visits = asked.select(*by, "_id", "_v", "_group", (F.lit(0) if bounds is None else F.col("_home")).alias("_block"),
                              F.lit(float("inf")).alias("_limit"))
        return _nearest(rows, visits, by, k, metric, exclude_self, most)

    def elsewhere(asked: DataFrame, homes: Column) -> DataFrame:
        visits = (asked.withColumn("_block", F.explode(bounds.within()("_group", "_near", "_limit", homes)))
                  .select(*by, "_id", "_v", "_group", "_block", "_limit"))
        return _nearest(rows, visits, by, k, metric, exclude_self, most)

    floor = None
    if bounds is not None and best_pairs is not None:
        # A few neighbours each tell how near the best pairs are at least; only pairs as near as that are then looked for.
        few = min(k, 1 + -(-5 * best_pairs // max(1, asked.count())))
        floor = score_within(at_home(few).select("_id", "_found", "score").checkpoint(), best_pairs)
    if floor is not None:
        found = elsewhere(asked.withColumn("_limit", distance(F.lit(floor))), F.lit(-1)).where(F.col("score") <= floor)
    else:
        found = at_home(k)
        if bounds is not None:
            found = found.checkpoint()
            reached = found.groupBy("_group", "_id").agg(F.count("*").alias("_n"), F.max("score").alias("_worst"))
            limit = F.when(F.col("_n") >= k, distance(F.col("_worst"))).otherwise(float("inf"))
            found = found.unionByName(elsewhere(asked.join(reached, ["_group", "_id"], "left").withColumn("_limit", limit), F.col("_home")))
    best = Window.partitionBy("_group", "_id").orderBy("score", "_found")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*by, F.col("_id").alias("query_id"), "rank", F.col("_found").alias("neighbour_id"),
                         (-F.col("score") if metric == "cosine" else F.col("score")).alias("score"))


def radius_pairs(df: DataFrame, r: float, id_col: str = "id", vec_col: str = "vec",
                 block_rows: int | None = None) -> DataFrame:
    """Unordered pairs (id_a < id_b) within Euclidean distance ``r``; null vectors never pair.

    A row visits its own block and those after it that may hold rows within
    ``r``, so each pair is examined once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ship_code(df.sparkSession)
    rows, bounds, most = build_index(_prepare(df, id_col, vec_col, [], "l2"), block_rows)
    visits = rows.withColumn("_own", F.col("_block"))
    if bounds is not None:
        near = bounds.within()("_group", "_near", F.lit(float(r)), F.lit(-1))
        visits = visits.withColumn("_block", F.explode(near)).where("_block >= _own")
    visits = visits.select("_id", "_v", "_own", "_block")

    def task(block: pa.Table, visitors: pa.Table) -> pa.Table:
        vectors, queries = matrix(block["_v"]), matrix(visitors["_v"])
        ids = np.unique(np.concatenate([block["_id"].to_numpy(), visitors["_id"].to_numpy()]), return_inverse=True)[1]
        ids, asking_ids = ids[:len(block)], ids[len(block):]
        elsewhere = visitors["_own"].to_numpy() != visitors["_block"].to_numpy()
        pairs: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        compared, limits = Comparison(vectors, queries), np.full(len(queries), float(r))
        for part in steps(len(queries), STEP_VISITORS):
            for held in steps(len(vectors), STEP_ROWS):
                asking, found = compared.near(part, held, compared.least(part, limits[part]))
                once = (ids[found] > asking_ids[asking]) | elsewhere[asking]
                asking, found = asking[once], found[once]
                apart = np.sqrt(((queries[asking] - vectors[found]) ** 2).sum(axis=1))
                near = apart <= r
                pairs.append((asking[near], found[near], apart[near]))
        asking, found, apart = map(np.concatenate, zip(*pairs))
        return pa.table([visitors["_id"].take(asking), block["_id"].take(found), pa.array(apart)], names=["_id", "_found", "score"])

    pairs = meet(rows.select("_id", "_v", "_block"), visits, task, found_schema(visits, ["_id"]), "_block", "_id", most)
    return pairs.select(F.least("_id", "_found").alias("id_a"), F.greatest("_id", "_found").alias("id_b"), F.col("score").alias("distance"))
