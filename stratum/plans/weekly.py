"""Weekly product sales: period statistics, lifecycle shifts, long form and segments.

Each product's 52 weeks sit on one row, so per-product statistics are
computed row-locally on arrays (no shuffle) wherever possible.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.forecast import forecast_recursive
from stratum.session import run_folder
from stratum.sources.tables import load

WEEKS = 52
# Week ranges of the two halves of the year, as the sales analysis uses them.
PERIODS = {"first": range(0, 25), "second": range(26, 52), "all": range(0, 52)}
BEFORE, AFTER = range(0, 26), range(26, 52)


def _weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "weekly_units")


def unpivot_weeks(df: DataFrame) -> DataFrame:
    """(product_code, week, units) long form; nulls kept."""
    return df.select("product_code", F.posexplode(F.array(*[F.col(f"w{i}") for i in range(WEEKS)]))
                     .alias("week", "units")).withColumn("week", F.col("week").cast("int"))


def weekly_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, median, min, max, sample std and variance per product and period."""
    long = unpivot_weeks(_weeks(spark, data_dir))
    tagged = long.select("product_code", "units", F.explode(F.array(*[
        F.when(F.col("week").between(r.start, r.stop - 1), F.lit(name))
        for name, r in PERIODS.items()])).alias("period")).where(F.col("period").isNotNull())
    return tagged.groupBy("product_code", "period").agg(
        F.sum("units").cast("long").alias("sum"), F.avg("units").alias("mean"),
        F.percentile("units", F.lit(0.5)).alias("median"), F.min("units").cast("long").alias("min"),
        F.max("units").cast("long").alias("max"), F.stddev_samp("units").alias("std"),
        F.var_samp("units").alias("var"))


def _mean(cols: list[Column]) -> Column:
    total = cols[0].cast("double")
    for c in cols[1:]:
        total = total + c
    return total / len(cols)


def weekly_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean after week 25 minus mean before, and whether the product sold before, after or both."""
    w = _weeks(spark, data_dir)
    before = [F.col(f"w{i}") for i in BEFORE]
    after = [F.col(f"w{i}") for i in AFTER]
    sb = F.aggregate(F.array(*before), F.lit(0).cast("long"), lambda a, x: a + x)
    sa = F.aggregate(F.array(*after), F.lit(0).cast("long"), lambda a, x: a + x)
    return w.select("product_code", (_mean(after) - _mean(before)).alias("shift"),
                    F.when((sb > 0) & (sa > 0), "both").when(sb > 0, "before")
                    .otherwise("after").alias("sold"))


def weekly_unpivot_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units in long form with the running total per product (computed on the row)."""
    w = _weeks(spark, data_dir)
    units = F.array(*[F.col(f"w{i}") for i in range(WEEKS)])
    cum = F.transform(units, lambda x, i: F.aggregate(
        F.slice(units, 1, i + 1), F.lit(0).cast("long"),
        lambda a, y: a + F.coalesce(y, F.lit(0)).cast("long")))
    return w.select("product_code", F.posexplode(F.arrays_zip(units.alias("u"), cum.alias("c")))
                    .alias("week", "z")).select(
        "product_code", F.col("week").cast("int"), F.col("z.u").cast("int").alias("units"),
        F.col("z.c").cast("long").alias("cum_units"))


def weekly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product: standardised weekly units as a vector, and mean weekly units.

    Weeks are standardised across products (population std, constant weeks
    give 0); missing weeks count as 0.
    """
    from pyspark.ml.functions import array_to_vector

    from stratum.operators.features import standard_scale

    w = _weeks(spark, data_dir)
    cols = [f"w{i}" for i in range(WEEKS)]
    z = standard_scale(w.withColumns({c: F.col(c).cast("double") for c in cols}), cols,
                       suffix="_z")
    return z.select("product_code", array_to_vector(F.array(
        *[F.coalesce(F.col(f"{c}_z"), F.lit(0.0)) for c in cols])).alias("features"),
        _mean([F.coalesce(F.col(c), F.lit(0.0)) for c in cols]).alias("mean_units"))


LOOKBACK, HORIZON = 12, 12


def demand_samples(products: DataFrame) -> DataFrame:
    """Every run of ``LOOKBACK`` weeks with the week after it; ``products`` holds ``units``, an array of weeks."""
    starts = F.sequence(F.lit(1), F.size("units") - LOOKBACK)
    runs = F.transform(starts, lambda i: F.struct(F.slice("units", i, LOOKBACK).alias("window"), F.get("units", i + LOOKBACK - 1).alias("label")))
    return products.where(F.size("units") > LOOKBACK).select(F.inline(runs))


def fit_demand(products: DataFrame) -> PipelineModel:
    """One model for all products: next week's units by ridge regression on the standardised weeks before it."""
    vectors = SQLTransformer(statement="SELECT *, " + ", ".join(f"window[{i}] AS _w{i}" for i in range(LOOKBACK)) + " FROM __THIS__")
    return Pipeline(stages=[
        vectors, VectorAssembler(inputCols=[f"_w{i}" for i in range(LOOKBACK)], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LinearRegression(regParam=0.01, elasticNetParam=0.0)]).fit(demand_samples(products))


def forecast_demand(products: DataFrame, model: PipelineModel) -> DataFrame:
    """Units of the ``HORIZON`` weeks after the known ones, each made from the forecasts before it; never below 0."""
    scaler, line = model.stages[-2], model.stages[-1]
    spread = scaler.std.toArray()
    weights = np.divide(line.coefficients.toArray(), spread, out=np.zeros(LOOKBACK), where=spread > 0)
    start = line.intercept - float(weights @ scaler.mean.toArray())
    latest = products.select("product_code", F.size("units").alias("known"), F.slice("units", -LOOKBACK, LOOKBACK).alias("window"))
    rolled = forecast_recursive(latest, ["product_code", "known"], "window", weights.tolist(), start, HORIZON, least=0.0)
    return rolled.select("product_code", (F.col("known") + F.col("step") - 1).cast("int").alias("week"), "forecast")


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's sales in the next twelve weeks by one shared model, which is saved with its scaling."""
    units = F.array(*[F.coalesce(F.col(f"w{i}"), F.lit(0)).cast("double") for i in range(WEEKS)])
    products = _weeks(spark, data_dir).select("product_code", units.alias("units"))
    if products.isEmpty():
        return spark.createDataFrame([], "product_code string, week int, forecast double")
    folder = f"{run_folder(spark, 'weekly_demand_forecast')}/model"
    fit_demand(products).save(folder)
    return forecast_demand(products, PipelineModel.load(folder))


def assortment_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster products by standardised weekly profile; report cluster sizes and mean units.

    Weeks are standardised across products (population std, constant weeks
    give 0), clustered with k-means, and summarised per cluster.
    """
    from pyspark.ml.clustering import KMeans

    feats = weekly_profiles(spark, data_dir)
    n = feats.count()
    model = KMeans(k=max(1, min(k, n)), seed=42).fit(feats)
    assigned = model.transform(feats)
    sizes = assigned.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("n_products"), F.avg("mean_units").alias("mean_weekly_units"))
    return sizes.withColumn("share", F.col("n_products") / F.lit(float(n)))


# Reference SQL (DuckDB dialect) over the raw weekly_units view, used by the
# tests to check the DataFrame jobs row for row.
_LONG_WEEKS_SQL = """
long AS (
  SELECT product_code, CAST(substr(week, 2) AS INTEGER) AS week, units
  FROM (UNPIVOT weekly_units ON COLUMNS('^w[0-9]+$') INTO NAME week VALUE units))"""

WEEKLY_PERIOD_STATS_SQL = f"""
WITH {_LONG_WEEKS_SQL},
tagged AS (
  SELECT product_code, 'first' AS period, units FROM long WHERE week BETWEEN 0 AND 24
  UNION ALL SELECT product_code, 'second', units FROM long WHERE week BETWEEN 26 AND 51
  UNION ALL SELECT product_code, 'all', units FROM long)
SELECT product_code, period, CAST(sum(units) AS BIGINT) AS sum, avg(units) AS mean,
  quantile_cont(units, 0.5) AS median, CAST(min(units) AS BIGINT) AS min,
  CAST(max(units) AS BIGINT) AS max, stddev_samp(units) AS std, var_samp(units) AS var
FROM tagged GROUP BY ALL
"""

WEEKLY_LIFECYCLE_SQL = f"""
WITH {_LONG_WEEKS_SQL},
s AS (SELECT product_code,
        sum(CASE WHEN week < 26 THEN units END) AS sb, sum(CASE WHEN week >= 26 THEN units END) AS sa
      FROM long GROUP BY product_code)
SELECT product_code, sa / 26.0 - sb / 26.0 AS shift,
  CASE WHEN sb > 0 AND sa > 0 THEN 'both' WHEN sb > 0 THEN 'before' ELSE 'after' END AS sold
FROM s
"""

WEEKLY_UNPIVOT_CUMULATIVE_SQL = f"""
WITH {_LONG_WEEKS_SQL}
SELECT product_code, week, units,
  CAST(coalesce(sum(units) OVER (PARTITION BY product_code ORDER BY week), 0) AS BIGINT)
    AS cum_units
FROM long
"""


def assortment_hierarchy(spark: SparkSession, data_dir: str, k: int = 5, micro: int = 20) -> DataFrame:
    """Products segmented two ways on their standardised weekly profiles, with sizes and spread.

    ``bisecting``: top-down nested segments (bisecting k-means), the
    distributed stand-in for Ward linkage. ``two_stage``: products are first
    summarised into ``micro`` small k-means clusters, whose centres are then
    grouped into k by size-weighted k-means, the stand-in for a BIRCH tree.
    Per method and cluster: products, share, mean weekly units and the
    within-cluster sum of squared distances to the cluster mean.
    """
    from pyspark.ml.functions import vector_to_array

    from stratum.operators.models import fit_concurrently, hierarchical_clusters, two_stage_clusters

    feats = weekly_profiles(spark, data_dir).checkpoint()
    n = feats.count()
    if n == 0:
        return spark.createDataFrame([], "method string, cluster int, n_products long, share double, "
                                         "mean_weekly_units double, wss double")
    kk = max(1, min(k, n))
    # The two clusterings are independent fits: they run as concurrent Spark jobs.
    fitted = fit_concurrently([
        lambda: hierarchical_clusters(feats, "features", kk),
        lambda: two_stage_clusters(feats, "features", kk, micro=max(kk, min(micro, n)))])
    parts = dict(zip(["bisecting", "two_stage"], fitted))
    out = None
    for method, assigned in parts.items():
        x = assigned.select(F.col("cluster").cast("int").alias("cluster"), "mean_units",
                            vector_to_array("features").alias("_x"))
        dims = len(feats.first()["features"])
        sums = x.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n_products"), F.avg("mean_units").alias("mean_weekly_units"),
            *[F.sum(F.col("_x")[i]).alias(f"_s{i}") for i in range(dims)],
            F.sum(F.aggregate("_x", F.lit(0.0), lambda acc, v: acc + v * v)).alias("_ss"))
        # Sum of squares about the mean: sum |x|^2 - |sum x|^2 / n, per cluster.
        centre_sq = sum(F.col(f"_s{i}") * F.col(f"_s{i}") for i in range(dims)) / F.col("n_products")
        rows = sums.select(F.lit(method).alias("method"), "cluster", "n_products",
                           (F.col("n_products") / F.lit(float(n))).alias("share"),
                           "mean_weekly_units",
                           F.greatest(F.col("_ss") - centre_sq, F.lit(0.0)).alias("wss"))
        out = rows if out is None else out.unionByName(rows)
    return out
