"""Dense integer ids for string keys, computed without passing the vocabulary through the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, col: str, out: str, buckets: int = 256) -> DataFrame:
    """Map each distinct value of ``col`` to a dense id 0..n-1.

    Values are hashed into ``buckets``; each bucket numbers its values in
    sorted order and adds the bucket's offset. Only the per-bucket counts
    (``buckets`` numbers) reach the driver, so the id table scales with the
    data, unlike ``StringIndexer`` which collects every label.
    """
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int"))
    counts = dict(distinct.groupBy("_b").count().collect())
    offsets, run = {}, 0
    for b in range(buckets):
        offsets[b] = run
        run += counts.get(b, 0)
    offset_map = F.create_map(*[x for b, o in offsets.items() for x in (F.lit(b), F.lit(o))])
    w = Window.partitionBy("_b").orderBy(col)
    return distinct.select(col, (F.element_at(offset_map, F.col("_b")) + F.row_number().over(w)
                                 - 1).cast("int").alias(out))
