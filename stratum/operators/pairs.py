"""Pair scoring for entity matching: cosines, word overlap, TF-IDF cosine, equality flags,
fused scores, within-group distances and match lists.

A pair table holds ``id_a, id_b`` (unordered pairs keep id_a < id_b). Every
score fetches the attributes of both ends by two equi-joins on the item id,
so the cost follows the number of pairs, never items x items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.joins import join_pair_attributes
from stratum.operators.neighbours import knn_blocked


def vector_cosine(a: Column, b: Column) -> Column:
    """Cosine of two numeric arrays of the same length; null when either norm is zero."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x))
    return F.try_divide(dot, na * nb)


def pair_cosine(pairs: DataFrame, vectors: DataFrame, id_col: str, vec_col: str,
                out: str = "cosine") -> DataFrame:
    """Cosine of the two ends' vectors for every listed pair; a missing vector gives null."""
    j = join_pair_attributes(pairs, vectors, id_col, [vec_col])
    return j.withColumn(out, vector_cosine(F.col(f"{vec_col}_a"), F.col(f"{vec_col}_b"))).drop(
        f"{vec_col}_a", f"{vec_col}_b")


def word_set(col: str | Column) -> Column:
    """Distinct non-empty space-separated words of a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_distinct(F.filter(F.split(c, " "), lambda w: w != ""))


def pair_jaccard(pairs: DataFrame, items: DataFrame, id_col: str, text_col: str,
                 out: str = "jaccard") -> DataFrame:
    """Shared distinct words over all distinct words of the two texts; 0 when both are empty."""
    j = join_pair_attributes(pairs, items, id_col, [text_col])
    wa, wb = word_set(f"{text_col}_a"), word_set(f"{text_col}_b")
    union = F.size(F.array_union(wa, wb))
    return j.withColumn(out, F.when(union == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(wa, wb)) / union)).drop(f"{text_col}_a", f"{text_col}_b")


def pair_tfidf_cosine(pairs: DataFrame, weights: DataFrame, id_col: str, term: str = "term",
                      weight: str = "weight", out: str = "tfidf_cos") -> DataFrame:
    """Cosine of unit TF-IDF vectors for every pair: sum of products over shared terms.

    ``weights`` is the long (id, term, weight) table. The pair list is joined
    to it on (id, term) for both ends, so the work follows the pairs' term
    counts, not a term's popularity. Pairs without a shared term get 0.
    """
    wa = weights.select(F.col(id_col).alias("id_a"), term, F.col(weight).alias("_wa"))
    wb = weights.select(F.col(id_col).alias("id_b"), term, F.col(weight).alias("_wb"))
    dots = (pairs.select("id_a", "id_b").join(wa, "id_a").join(wb, ["id_b", term])
            .groupBy("id_a", "id_b").agg(F.sum(F.col("_wa") * F.col("_wb")).alias(out)))
    return (pairs.join(dots, ["id_a", "id_b"], "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0.0))))


def pair_equality(pairs: DataFrame, items: DataFrame, id_col: str, cols: Sequence[str],
                  prefix: str = "same_") -> DataFrame:
    """0/1 per column: do the two ends hold the same value? Two nulls (or two empty
    strings, such as titles without digits) count as the same."""
    j = join_pair_attributes(pairs, items, id_col, cols)
    return j.withColumns({f"{prefix}{c}": F.col(f"{c}_a").eqNullSafe(F.col(f"{c}_b")).cast("int")
                          for c in cols}).drop(*[f"{c}_{s}" for c in cols for s in ("a", "b")])


def pair_color_difference(pairs: DataFrame, colors: DataFrame, id_col: str,
                          channels: Sequence[str] = ("r", "g", "b"),
                          out: str = "color_diff") -> DataFrame:
    """abs(c_a - c_b) / 255 per colour channel, and their mean as ``out``."""
    j = join_pair_attributes(pairs, colors, id_col, channels)
    diffs = {f"d_{c}": F.abs(F.col(f"{c}_a") - F.col(f"{c}_b")) / 255.0 for c in channels}
    j = j.withColumns(diffs)
    mean = sum((F.col(k) for k in diffs), F.lit(0.0)) / len(diffs)
    return j.withColumn(out, mean).drop(*[f"{c}_{s}" for c in channels for s in ("a", "b")])


def fuse_pair_scores(pairs: DataFrame, text: str = "text_cos", image: str = "image_cos",
                     same_hash: str = "same_hash", same_numbers: str = "same_numbers",
                     color_diff: str | None = None, tfidf: str | None = "tfidf_cos",
                     jaccard: str | None = "jaccard", hash_penalty: float = 0.6,
                     number_penalty: float = 0.9) -> DataFrame:
    """Fused scores: s = text x image; combined = s x (1 - colour difference), times
    ``hash_penalty`` when hashes differ and ``number_penalty`` when numbers differ;
    plus s x TF-IDF, combined x TF-IDF and s x Jaccard when those columns are given."""
    s = F.col(text) * F.col(image)
    comb = s * (1 - F.col(color_diff)) if color_diff else s
    comb = (comb * F.when(F.col(same_hash) == 0, hash_penalty).otherwise(1.0)
            * F.when(F.col(same_numbers) == 0, number_penalty).otherwise(1.0))
    out = pairs.withColumns({"score_product": s, "score_combined": comb})
    if tfidf:
        out = out.withColumns({"score_tfidf": s * F.col(tfidf),
                               "score_combined_tfidf": comb * F.col(tfidf)})
    if jaccard:
        out = out.withColumn("score_jaccard", s * F.col(jaccard))
    return out


def distance_matrix(df: DataFrame, id_col: str, vec_col: str, by: Sequence[str]) -> DataFrame:
    """Euclidean distance for every ordered pair of rows inside each group, in long form.

    The output is quadratic in the group size, so it is only offered within
    groups; each group's pairs are produced by a self equi-join on ``by``.
    """
    by = list(by)
    a = df.select(*by, F.col(id_col).alias("id_a"), F.col(vec_col).alias("_va"))
    b = df.select(*by, F.col(id_col).alias("id_b"), F.col(vec_col).alias("_vb"))
    sq = F.aggregate(F.zip_with("_va", "_vb", lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                     lambda acc, x: acc + x)
    return a.join(b, by).select(*by, "id_a", "id_b", F.sqrt(sq).alias("distance"))


def knn_join(queries: DataFrame, corpus: DataFrame, k: int, metric: str = "cosine",
             by: Sequence[str] = (), id_col: str = "id", vec_col: str = "vec",
             exclude_self: bool = True) -> DataFrame:
    """Exact k nearest corpus rows per query by cosine or L2 (block-wise, see ``knn_blocked``)."""
    return knn_blocked(queries, corpus, k, metric=metric, exclude_self=exclude_self, by=by,
                       id_col=id_col, vec_col=vec_col)


def match_lists(items: DataFrame, accepted: DataFrame, id_col: str,
                out: str = "matches") -> DataFrame:
    """Per item: its own id, then every id it was accepted with in either direction,
    sorted and space-separated. Direct matches only (not transitive)."""
    edges = accepted.select("id_a", "id_b").unionByName(
        accepted.select(F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b")))
    partners = edges.where(F.col("id_a") != F.col("id_b")).groupBy(
        F.col("id_a").alias(id_col)).agg(F.sort_array(F.collect_set("id_b")).alias("_p"))
    return items.select(id_col).join(partners, id_col, "left").select(
        id_col, F.concat_ws(" ", F.col(id_col).cast("string"),
                            F.coalesce(F.col("_p").cast("array<string>"),
                                       F.array().cast("array<string>"))).alias(out))
