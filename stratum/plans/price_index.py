"""Monthly price per square metre of each region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.quantiles import exact_quantiles
from stratum.plans.listings import clean_listings
from stratum.session import ensure_checkpoint_dir
from stratum.sources.tables import load


def price_index(clean: DataFrame) -> DataFrame:
    """Listings, median unit price and its change over a year, per region and month.

    Every region has a row for each month between the first and the last of all regions. Months
    without listings keep the region's last price. Adverts without a date are left out.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    prices = (clean.where(F.col("date").isNotNull())
              .groupBy("region", F.trunc("date", "month").alias("month"), (F.col("price_abs") / F.col("area")).alias("unit"))
              .agg(F.count("*").alias("n")).checkpoint())
    first, last = prices.agg(F.min("month"), F.max("month")).first()
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
    medians = exact_quantiles(prices, ["unit"], [0.5], by=["region", "month"], weight="n")
    none, zero = F.lit(None).cast("double").alias("median"), F.lit(0).cast("long").alias("n")
    monthly = (prices.select("region", "month", "n", none)
               .unionByName(medians.select("region", "month", zero, F.col("quantiles")[0].alias("median")))
               .unionByName(prices.select("region").distinct().select("region", months.alias("month"), zero, none))
               .groupBy("region", "month").agg(F.sum("n").alias("n_listings"), F.max("median").alias("median_price")))
    series = Window.partitionBy("region").orderBy("month")
    return (monthly.withColumn("price", F.last("median_price", ignorenulls=True).over(series))
            .withColumn("change_year", F.col("price") / F.lag("price", 12).over(series) - 1))


def listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per square metre of clean adverts, month by month and region by region."""
    return price_index(clean_listings(load(spark, data_dir, "apartment_listings")))
