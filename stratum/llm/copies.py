"""Near-duplicate embeddings: vectors of one label that are nearly parallel.

Unit vectors at a small distance d are close in some part of any split: if a
rotation deals their axes to several subspaces, each with its share of d squared
as budget, the distance exceeds the budget in all subspaces only if it exceeds d.
So each subspace is joined with itself by range, on short records of its own
coordinates. What that links becomes clusters, and only their members' whole
vectors are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from stratum.llm.graph import connected_components
from stratum.llm.neardup import spanning_links
from stratum.llm.vectors import common_length, matrix_of, usable
from stratum.llm.whitening import covariance
from stratum.session import ensure_checkpoint_dir, ship_code

#: Axes of a subspace.
AXES = 16

#: Rows of a group that meet in one tile, with as many others; rows that share a task.
PART, SHARE = 2_048, 65_536

#: Steps of a stored coordinate, and room for their rounding in the distance within a subspace.
STEPS, ROOM = 32_767, 3e-4


def subspaces(matrix: np.ndarray, distance: float) -> list[tuple[np.ndarray, float]]:
    """Orthogonal axes and greatest distance of each subspace, from the unit vectors' covariance.

    The principal axes are dealt in turn, so that each subspace starts with wide ones.
    Budgets are proportional to variance. Subspaces without variance tell nothing apart and are left out.
    """
    variances, axes = np.linalg.eigh(matrix)
    variances, axes = np.maximum(variances[::-1], 0), axes[:, ::-1]
    count = -(-len(matrix) // AXES)
    shares = [variances[i::count].sum() for i in range(count)]
    used = [i for i in range(count) if shares[i] > 1e-6 * sum(shares)] or [0]
    total = sum(shares[i] for i in used)
    return [(axes[:, i::count], distance * (shares[i] / total if total else 1) ** 0.5) for i in used]


def cells_of(place: int, coordinates: np.ndarray, reach: float) -> list[list[int]]:
    """Cells that each point's neighbourhood touches, by its first two coordinates.

    Two points within ``reach`` of each other touch a common cell.
    """
    half, width = reach / 2 + ROOM, 2 * reach + 4 * ROOM
    first, last = (np.floor((coordinates[:, :2] + side * half) / width).astype(int).tolist() for side in (-1, 1))
    spans = ([range(a, b + 1) for a, b in zip(*ends)] for ends in zip(first, last))
    return [[(place << 48) + ((x + (1 << 20)) << 24) + y + (1 << 20) for x in span[0] for y in (span[1] if len(span) > 1 else (0,))]
            for span in spans]


def in_tiles(members: DataFrame, compare: Callable[[pa.Table], list[tuple]], schema: str) -> DataFrame:
    """Run ``compare`` on tiles that together hold every pair of members of each ``group``.

    A large group is cut into parts by a hash of ``node``; each part and each pair of
    parts is a tile, where ``own`` tells the parts apart. Small groups share tasks.
    """
    parts = members.groupBy("group").agg(F.ceil(F.count("*") / PART).alias("parts"), F.count("*").alias("size")).filter("size > 1").checkpoint()
    tasks = int((parts.agg(F.sum(F.col("parts") * F.col("size"))).first()[0] or 0) // SHARE) + 1
    tiles = (members.join(parts.drop("size"), "group").withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
             .withColumn("task", F.pmod(F.xxhash64("group", "i", "j"), F.lit(tasks))).drop("parts", "other"))
    names = [c.split()[0] for c in schema.split(", ")]

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("group", "ascending"), ("i", "ascending"), ("j", "ascending")])
        keys = np.stack([rows[c].to_numpy() for c in ("group", "i", "j")])
        starts = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1) if len(rows) else []
        found = []
        for start, end in zip(starts, np.append(starts[1:], len(rows))):
            if end - start > 1:
                found += compare(rows.slice(start, end - start))
        columns = list(zip(*found)) or [()] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    return tiles.groupBy("task").applyInArrow(run, schema)


def across_parts(tile: pa.Table) -> np.ndarray:
    """Pairs that a tile answers for: those of its two parts, or all within its only one."""
    own = tile["own"].to_numpy()
    pairs = own[:, None] != own if tile["i"][0] != tile["j"][0] else np.ones((len(own), len(own)), bool)
    np.fill_diagonal(pairs, False)
    return pairs


def linked(nodes: np.ndarray, pairs: np.ndarray) -> list[tuple[int, int]]:
    """Links that keep together what the matrix of pairs connects."""
    busy = np.flatnonzero(pairs.any(axis=1))
    return spanning_links(nodes[busy], lambda i, rest: pairs[busy[i], busy[rest]]) if len(busy) else []


def likely_links(units: DataFrame, distance: float) -> DataFrame:
    """Links ``a``, ``b`` whose connected components hold all pairs of ``node`` within ``distance`` and of equal ``label``.

    ``units`` holds the unit vectors ``v``.
    """
    parts = subspaces(covariance(units.select("v"))[2], distance)
    reaches = dict(enumerate(reach for _, reach in parts))

    @F.arrow_udf(ArrayType(StructType([StructField("cell", LongType()), StructField("place", LongType()), StructField("content", BinaryType())])))
    def describe(rows: pa.Array) -> pa.Array:
        found: list[list] = [[] for _ in range(len(rows))]
        for place, (axes, reach) in enumerate(parts if len(rows) else ()):
            coordinates = matrix_of(rows) @ axes
            stored = np.round(coordinates * STEPS).astype(np.int16)
            for row, cells, content in zip(found, cells_of(place, coordinates, reach), stored):
                row += [{"cell": cell, "place": place, "content": content.tobytes()} for cell in cells]
        return pa.array(found, pa.list_(pa.struct({"cell": pa.int64(), "place": pa.int64(), "content": pa.binary()})))

    records = (units.withColumn("record", F.explode(describe("v")))
               .select(F.xxhash64("label", "record.cell").alias("group"), "node", "record.place", "record.content").checkpoint())

    def compare(tile: pa.Table) -> list[tuple]:
        points = np.frombuffer(b"".join(tile["content"].to_pylist()), np.int16).reshape(len(tile), -1).astype(np.float32) / STEPS
        squares = (points ** 2).sum(axis=1)
        apart = squares + squares[:, None] - 2 * points @ points.T
        return linked(tile["node"].to_numpy(), (apart <= (reaches[tile["place"][0].as_py()] + ROOM) ** 2 + 1e-6) & across_parts(tile))

    return in_tiles(records, compare, "a long, b long")


def exact_links(members: DataFrame, cosine: float) -> DataFrame:
    """Links between the members of each ``group`` by the cosine of their unit vectors ``v``, and how many each has.

    Rows hold either a link ``a``, ``b``, or a number of links ``n`` of ``a``, where a node
    counts as often as it has ``copies``.
    """

    def compare(tile: pa.Table) -> list[tuple]:
        nodes, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
        vectors = matrix_of(tile["v"])
        labels = tile["label"].to_numpy()
        pairs = (vectors @ vectors.T >= cosine) & across_parts(tile) & (labels[:, None] == labels)
        counts = pairs @ copies
        return [(int(a), None, int(n)) for a, n in zip(nodes, counts) if n] + [(a, b, 0) for a, b in linked(nodes, pairs)]

    return in_tiles(members, compare, "a long, b long, n long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Groups of vectors of one label that are linked by a cosine of ``cosine`` or more.

    ``vectors`` holds ``vec_id``, ``label`` and ``embedding``. Returns one row per id: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable over links,
    itself included) and ``kept`` (whether that is its own).

    Rows with a null label link with nothing, nor do vectors that are null, empty,
    zero, hold null or non-finite components or have another length than the
    most common one. Of rows that share an id, the one whose label and vector sort first counts.
    A row without an id cannot be named by others: it stays alone, with a null
    component, and is kept. Extra columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    table = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    rows = (table.filter(F.col("label").isNotNull() & usable("v") & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull())
            .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*"))
    # Equal vectors are one node, which counts as often as it occurs.
    rows = rows.withColumn("key", F.struct(F.xxhash64("label", "v"), F.xxhash64("v", "label"))).checkpoint()
    classes = rows.groupBy("key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    norm = F.array_repeat(F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)), F.size("v"))
    units = (rows.withColumnRenamed("vec_id", "node").join(classes.select("node", "copies"), "node")
             .filter(F.size("v") == common_length(rows, "v")).select("node", "label", "copies", F.zip_with("v", norm, lambda x, n: x / n).alias("v"))
             .checkpoint())
    alone = F.lit(0).cast("long")
    if units.isEmpty():
        found = spark.createDataFrame([], "vec_id long, n_links long, component_id long")
    else:
        distance = (2 - 2 * cosine) ** 0.5
        clusters = connected_components(likely_links(units, distance)).withColumnRenamed("component", "group")
        links = exact_links(clusters.join(units, "node"), cosine).checkpoint()
        numbers = links.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
        components = connected_components(links.filter("b is not null").select("a", "b"))
        found = (rows.select("vec_id", "key").join(classes, "key").join(numbers, "node", "left").join(components, "node", "left")
                 .select("vec_id", (F.col("copies") - 1 + F.coalesce("others", alone)).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id")))
    named = (table.filter("vec_id is not null").select("vec_id").distinct().join(found, "vec_id", "left")
             .select("vec_id", F.coalesce("n_links", alone).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))
    nameless = table.filter("vec_id is null").select("vec_id", alone.alias("n_links"), F.col("vec_id").alias("component_id"))
    return named.unionByName(nameless).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
