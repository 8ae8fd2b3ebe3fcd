"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_minimum(edges: DataFrame) -> DataFrame:
    """Point every neighbour ``b`` of a node ``a`` at the smallest node around ``a``, itself included."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (long columns ``a`` and ``b``) with the smallest node they reach.

    Alternates two steps until nothing changes: each node first passes its
    smallest neighbour to its larger neighbours, then to its smaller ones. Both
    are an aggregate and a join, so a node with very many links is no special
    case, and the number of passes grows with the logarithm of the path length.
    Returns ``node`` and ``component``.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a <> b").distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_minimum(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a <> b").distinct()
        smaller = _to_minimum(larger)
        edges = (smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(smaller.select("a", F.col("least").alias("b")))
                 .filter("a <> b").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("b").distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component"))))
