"""Garment sales by season, joined with the suppliers' cleaned attributes."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import run_folder
from stratum.sources.tables import table_path

# Suppliers' spellings and what they mean, per attribute.
SPELLINGS = {
    "season": {"summer": "Summer", "spring": "Spring", "winter": "Winter", "Automn": "Autumn"},
    "size": {"s": "S", "small": "S"},
    "price_level": {"low": "Low", "high": "High"},
    "sleeve_length": {"sleevless": "sleeveless", "sleeevless": "sleeveless",
                      "sleveless": "sleeveless", "threequater": "threequarter",
                      "thressqatar": "threequarter", "half": "halfsleeve",
                      "capsleeves": "cap-sleeves"},
}
ATTRIBUTES = ["style", "price_level", "rating", "size", "season", "sleeve_length"]
SEASONS = {"autumn": (9, 10, 11), "spring": (3, 4, 5), "summer": (6, 7, 8), "winter": (12, 1, 2)}


def respell(col: str) -> Column:
    """The attribute with known misspellings replaced; other values stay as stored."""
    out = F.col(col)
    for wrong, right in SPELLINGS.get(col, {}).items():
        out = F.when(F.col(col) == wrong, right).otherwise(out)
    return out


def season_means(sales: DataFrame) -> DataFrame:
    """Mean units per garment and season over the counting dates (columns ``dYYYYMMDD``).

    Text that is no decimal number is missing; of a garment's rows the greatest value of a
    date counts.
    """
    dates = [c for c in sales.columns if re.fullmatch(r"d\d{8}", c)]

    def units(c: str) -> Column:
        text = F.trim(F.col(c))
        return F.when(text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), text.cast("double"))

    per = sales.groupBy("garment_id").agg(*[F.max(units(c)).alias(c) for c in dates])

    def mean(months: tuple[int, ...]) -> Column:
        values = F.filter(F.array(*[F.col(c) for c in dates if int(c[5:7]) in months],
                                  F.lit(None).cast("double")), lambda v: v.isNotNull())
        return F.try_divide(F.aggregate(values, F.lit(0.0), lambda a, v: a + v), F.size(values))

    return per.select("garment_id", *[mean(m).alias(s) for s, m in SEASONS.items()])


def garment_season_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each garment's attributes with its mean sales per season; written as a table.

    Garments with attributes or sales alone stay, the other side null.
    """
    # The workbook gains a column per counting date, so its own schema is read.
    book = spark.read.parquet(table_path(data_dir, "garments"))
    attributes = book.where(F.col("sheet") == "attributes").select(
        "garment_id", *[respell(c).alias(c) for c in ATTRIBUTES]).distinct()
    sales = season_means(book.where(F.col("sheet") == "sales")).withColumnRenamed(
        "garment_id", "_id")
    out = f"{run_folder(spark, 'garment_season_sales')}/garments"
    attributes.join(sales, F.col("garment_id").eqNullSafe(F.col("_id")), "full").select(
        F.coalesce("garment_id", "_id").alias("garment_id"), "style", "price_level", "rating",
        "size", "season", "sleeve_length", *SEASONS).write.parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect) over the raw garments view.
GARMENT_SEASON_SALES_SQL = r"""
WITH u AS (UNPIVOT (SELECT garment_id, COLUMNS('^d[0-9]{8}$') FROM garments WHERE sheet = 'sales')
           ON COLUMNS('^d[0-9]{8}$') INTO NAME d VALUE v),
n AS (SELECT garment_id, d, max(CASE WHEN regexp_full_match(trim(v), '[+-]?[0-9]+([.][0-9]*)?')
        THEN CAST(trim(v) AS DOUBLE) END) AS v FROM u GROUP BY ALL),
m AS (SELECT garment_id, v, CAST(d[6:7] AS INT) % 12 // 3 AS q FROM n),
s AS (SELECT g.garment_id, avg(v) FILTER (q = 3) AS autumn, avg(v) FILTER (q = 1) AS spring,
        avg(v) FILTER (q = 2) AS summer, avg(v) FILTER (q = 0) AS winter
      FROM (SELECT DISTINCT garment_id FROM garments WHERE sheet = 'sales') g
      LEFT JOIN m USING (garment_id) GROUP BY g.garment_id),
a AS (SELECT DISTINCT garment_id, style,
  CASE price_level WHEN 'low' THEN 'Low' WHEN 'high' THEN 'High' ELSE price_level END AS price_level,
  rating, CASE WHEN size IN ('s', 'small') THEN 'S' ELSE size END AS size,
  CASE WHEN season IN ('summer', 'spring', 'winter') THEN upper(season[1]) || season[2:]
       WHEN season = 'Automn' THEN 'Autumn' ELSE season END AS season,
  CASE WHEN sleeve_length IN ('sleevless', 'sleeevless', 'sleveless') THEN 'sleeveless'
       WHEN sleeve_length IN ('threequater', 'thressqatar') THEN 'threequarter'
       WHEN sleeve_length = 'half' THEN 'halfsleeve'
       WHEN sleeve_length = 'capsleeves' THEN 'cap-sleeves' ELSE sleeve_length END AS sleeve_length
  FROM garments WHERE sheet = 'attributes')
SELECT coalesce(a.garment_id, s.garment_id) AS garment_id, style, price_level, rating, size, season,
  sleeve_length, autumn, spring, summer, winter
FROM a FULL JOIN s ON a.garment_id = s.garment_id
"""
