"""Property adverts: cleaning, profiles, price models, comparables and feature tables."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.core import hash_bucket, hash_unit
from stratum.operators.clean import duplicate_rows, first_per_key
from stratum.operators.features import standard_scale
from stratum.operators.models import fit_concurrently
from stratum.operators.neighbours import knn_blocked
from stratum.operators.profile import correlation_matrix, describe, equal_width_bin, null_profile
from stratum.operators.quantiles import exact_quantiles, table_quantiles
from stratum.session import run_folder
from stratum.sources.files import write_table
from stratum.sources.tables import load

# Validity bounds for adverts, inclusive: area in m2, absolute price, price per m2.
AREA_RANGE = (20, 200)
PRICE_RANGE = (1_500_000, 50_000_000)
UNIT_PRICE_RANGE = (75_000, 250_000)

NUMERIC_COLUMNS = ["geo_lat", "geo_lon", "region", "building_type", "level", "levels", "rooms",
                   "area", "kitchen_area", "object_type", "price"]
CORRELATION_COLUMNS = ["area", "kitchen_area", "level", "levels", "rooms", "geo_lat", "geo_lon",
                       "price"]
MODEL_FEATURES = ["region", "building_type", "object_type", "level", "levels", "rooms", "area",
                  "kitchen_area", "geo_lat", "geo_lon", "year", "month"]
COMPARABLE_FEATURES = ["area", "kitchen_area", "level", "levels", "geo_lat", "geo_lon"]
CLEAN_COLUMNS = ["listing_id", "region", "rooms", "area", "kitchen_area", "kitchen_filled",
                 "floor_ratio", "area_per_room", "price_abs"]
TEST_SHARE = 0.2


def latest_copy(raw: DataFrame) -> DataFrame:
    """One row per listing_id: the copy with the latest date, then time."""
    return first_per_key(raw, ["listing_id"], ["date", "time"], descending=True)


def _in_range(df: DataFrame) -> Column:
    unit = F.col("price_abs") / F.col("area")
    return (F.col("area").between(*AREA_RANGE) & F.col("price_abs").between(*PRICE_RANGE)
            & unit.between(*UNIT_PRICE_RANGE))


def clean_listings(raw: DataFrame) -> DataFrame:
    """Deduplicated, in-range adverts with kitchen placeholders filled and ratios derived.

    kitchen_area is valid when 0 < kitchen_area < area; otherwise it becomes
    area x median(valid kitchen_area) / median(area of the same rows). The two
    medians are exact, over the kept rows.
    """
    rows = latest_copy(raw).withColumn("price_abs", F.abs("price"))
    kept = rows.where(_in_range(rows)).withColumn(
        "rooms", F.when(F.col("rooms") < 0, F.lit(0)).otherwise(F.col("rooms")))
    valid = (F.col("kitchen_area") > 0) & (F.col("kitchen_area") < F.col("area"))
    med = table_quantiles(kept.where(valid), ["kitchen_area", "area"], [0.5])
    ratio = (med["kitchen_area"][0] / med["area"][0]) if med["area"][0] else None
    filled = F.coalesce(valid, F.lit(False))
    return kept.select(
        "*", (~filled).alias("kitchen_filled"),
        F.when(filled, F.col("kitchen_area")).otherwise(F.col("area") * F.lit(ratio))
        .alias("_k"),
        F.try_divide(F.col("level").cast("double"), F.col("levels").cast("double"))
        .alias("floor_ratio"),
        F.when(F.col("rooms") == 0, F.col("area")).otherwise(F.col("area") / F.col("rooms"))
        .alias("area_per_room")).drop("kitchen_area").withColumnRenamed("_k", "kitchen_area")


def removed_listings(raw: DataFrame) -> DataFrame:
    """Every stored row that cleaning drops, one row each, with the first reason that applies.

    ``repeat`` marks all copies of an advert but the preferred one. A preferred copy goes for
    its ``area``, ``price`` or ``unit_price``; a missing value counts as out of range.
    """
    preferred = latest_copy(raw)
    stored = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    same = [stored[c].eqNullSafe(preferred[c]) for c in raw.columns]
    spare = (F.col("_n") - F.when(F.col("_preferred"), 1).otherwise(0)).cast("int")
    repeats = (stored.join(preferred.withColumn("_preferred", F.lit(True)), same, "left")
               .select(*[stored[c] for c in raw.columns], F.lit("repeat").alias("reason"),
                       F.explode(F.array_repeat(F.lit(1), spare)).alias("_copy")).drop("_copy"))
    price = F.abs("price")

    def outside(value: Column, bounds: tuple[int, int]) -> Column:
        return ~F.coalesce(value.between(*bounds), F.lit(False))

    reason = (F.when(outside(F.col("area"), AREA_RANGE), "area")
              .when(outside(price, PRICE_RANGE), "price")
              .when(outside(price / F.col("area"), UNIT_PRICE_RANGE), "unit_price"))
    out_of_range = preferred.select(*raw.columns, reason.alias("reason")).where(
        F.col("reason").isNotNull())
    return repeats.unionByName(out_of_range)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(load(spark, data_dir, "apartment_listings"))


def listing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned adverts; writes the clean table and the removed rows with their reason."""
    raw = load(spark, data_dir, "apartment_listings")
    out = run_folder(spark, "listing_clean")
    clean = clean_listings(raw).select(*CLEAN_COLUMNS, "building_type", "object_type",
                                       "level", "levels", "geo_lat", "geo_lon", "date")
    write_table(clean, f"{out}/clean", partition_by=["region"])
    write_table(removed_listings(raw), f"{out}/removed")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean").select(*CLEAN_COLUMNS)


def listing_removed_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw advert rows that cleaning removed, each with its reason; written as a table."""
    out = f"{run_folder(spark, 'listing_removed_reasons')}/removed"
    write_table(removed_listings(load(spark, data_dir, "apartment_listings")).select(
        "listing_id", "date", "time", "area", "price", "reason"), out)
    return spark.read.parquet(out)


def listing_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric listing column."""
    return describe(load(spark, data_dir, "apartment_listings"), NUMERIC_COLUMNS)


def listing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric listing columns."""
    return correlation_matrix(load(spark, data_dir, "apartment_listings"), CORRELATION_COLUMNS)


def listing_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and null count per listing column."""
    return null_profile(load(spark, data_dir, "apartment_listings"))


def listing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row whose listing_id occurs on two or more rows."""
    raw = load(spark, data_dir, "apartment_listings").select(
        "listing_id", "date", "time", "price", "area")
    return duplicate_rows(raw, ["listing_id"]).select(
        "listing_id", "date", "time", "price", "area", "n_copies")


def hash_split(spark: SparkSession, data_dir: str, seed: int = 7,
               fractions: tuple[float, float, float] = (0.7, 0.15, 0.15)) -> DataFrame:
    """Seeded train / valid / test assignment by a hash of listing_id."""
    ids = load(spark, data_dir, "apartment_listings").select("listing_id").distinct()
    h = hash_unit(seed, "listing_id")
    train, valid = fractions[0], fractions[0] + fractions[1]
    return ids.select("listing_id", h.alias("h")).withColumn(
        "split", F.when(F.col("h") < train, "train").when(F.col("h") < valid, "valid")
        .otherwise("test"))


def listing_region_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price per region and building type relative to the cheapest group."""
    clean = _clean(spark, data_dir).withColumn("unit", F.col("price_abs") / F.col("area"))
    groups = clean.groupBy("region", "building_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("unit").alias("mean_unit"))
    cheapest = groups.agg(F.min("mean_unit")).first()[0]
    spread = clean.groupBy("region").agg((F.max("unit") / F.min("unit")).alias("spread"))
    return (groups.join(spread, "region")
            .select("region", "building_type", "n", "mean_unit",
                    (F.col("mean_unit") / F.lit(cheapest)).alias("premium"), "spread",
                    F.when(F.col("spread") >= 50, "wide").when(F.col("spread") <= 5, "narrow")
                    .otherwise("normal").alias("spread_class")))


def listing_price_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of unit prices per object type, empty bins included."""
    clean = _clean(spark, data_dir).withColumn("unit", F.col("price_abs") / F.col("area"))
    row = clean.agg(F.min("unit").alias("lo"), F.max("unit").alias("hi")).first()
    lo, hi = float(row["lo"] or 0), float(row["hi"] or 0)
    width = (hi - lo) / bins
    counts = clean.groupBy("object_type", equal_width_bin(F.col("unit"), lo, hi, bins)
                           .alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = clean.select("object_type").distinct().select(
        "object_type", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["object_type", "bin"], "left").select(
        "object_type", F.col("bin").cast("int"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.lit(hi))
        .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def _is_test(col: str = "listing_id") -> Column:
    return hash_bucket(42, col) < int(TEST_SHARE * 16 ** 8)


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select(
        "listing_id", "price_abs", "area",
        *[c for c in MODEL_FEATURES if c not in ("year", "month", "area")],
        F.year("date").alias("year"), F.month("date").alias("month"),
        (F.col("price_abs") / F.col("area")).alias("unit"), _is_test().alias("is_test"))


def price_pipeline(max_depth: int = 3, max_iter: int = 50, step: float = 0.05, loss: str = "absolute") -> Pipeline:
    """Region index, assembler and boosted trees predicting price per m2.

    The region is indexed as a category (unseen regions get their own slot).
    All preprocessing travels with the saved pipeline.
    """
    indexer = StringIndexer(inputCol="region", outputCol="region_idx", handleInvalid="keep",
                            stringOrderType="alphabetAsc")
    inputs = ["region_idx" if c == "region" else c for c in MODEL_FEATURES] + ["region_unit"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    # Leaves of fewer adverts than this would follow noise.
    gbt = GBTRegressor(featuresCol="features", labelCol="ratio", predictionCol="ratio_pred",
                       maxDepth=max_depth, maxIter=max_iter, stepSize=step, seed=42,
                       subsamplingRate=0.8, maxBins=64, minInstancesPerNode=100, lossType=loss, weightCol="ratio_weight")
    return Pipeline(stages=[indexer, assembler, gbt])


def region_unit_stage(train: DataFrame, percentage: bool = True) -> SQLTransformer:
    """A fitted step adding each row's regional median unit price from the training rows.

    With ``percentage`` the median is weighted by 1 / unit price, which makes its percentage error least.

    Regions form a small code list, so the medians are written into the
    step's SQL as a literal map; regions unseen in training get the overall
    training median. Saved with the pipeline, the step scores new rows alone.
    """
    # Weights must be whole numbers: with this unit they keep four digits or more.
    weight = F.greatest(F.round(F.lit(1e10) / F.col("unit")).cast("long"), F.lit(1)) if percentage else F.lit(1)
    median = F.percentile("unit", F.lit(0.5), weight).alias("m")
    meds = train.groupBy("region").agg(median).collect()
    overall = train.agg(median).first()[0]
    pairs = ", ".join(f"{int(r['region'])}, {float(r['m'])!r}" for r in meds
                      if r["region"] is not None)
    lookup = f"element_at(map({pairs}), region)" if pairs else "CAST(NULL AS DOUBLE)"
    return SQLTransformer(statement=(
        f"SELECT *, coalesce({lookup}, {float(overall or 0.0)!r}) AS region_unit "
        "FROM __THIS__"))


def _fit_price_model(spark: SparkSession, data_dir: str):
    """Fit the unit-price pipeline on training rows; returns (all rows, fitted model).

    The trees learn the ratio of a listing's unit price to its regional
    training median, for the least percentage error, so the regional median is the starting point and the
    other features correct it; the last step turns the ratio back into a
    unit price.
    """
    rows = _model_rows(spark, data_dir).checkpoint()
    return rows, fit_price_model(rows.where(~F.col("is_test")))


def fit_price_model(train: DataFrame, max_depth: int = 3, max_iter: int = 50,
                    step: float = 0.05, percentage: bool = True) -> PipelineModel:
    """The fitted unit-price model: regional-median step, boosted trees on the ratio to
    it, and the step turning the ratio back into a unit price (``unit_pred``).

    It aims at the least percentage error, or without ``percentage`` at the least squared error.
    """
    offset = region_unit_stage(train, percentage)
    ratio = F.col("unit") / F.col("region_unit")
    inner = price_pipeline(max_depth, max_iter, step, "absolute" if percentage else "squared").fit(
        offset.transform(train).withColumn("ratio", ratio)
        .withColumn("ratio_weight", 1 / ratio if percentage else F.lit(1.0)))
    back = SQLTransformer(
        statement="SELECT *, ratio_pred * region_unit AS unit_pred FROM __THIS__")
    return PipelineModel(stages=[offset, *inner.stages, back])


def _score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("prediction", F.col("unit_pred") * F.col("area"))


def _mape(df: DataFrame, y: str = "price_abs", pred: str = "prediction") -> float:
    return df.agg(F.avg(F.abs(F.col(y) - F.col(pred)) / F.abs(F.col(y)))).first()[0]


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree unit-price model; saved with its preprocessing, reloaded, test rows scored."""
    rows, model = _fit_price_model(spark, data_dir)
    out = run_folder(spark, "listing_price_model")
    model.write().save(f"{out}/model")
    reloaded = PipelineModel.load(f"{out}/model")
    return _score(reloaded, rows.where(F.col("is_test"))).select(
        "listing_id", "price_abs", "prediction")


def listing_model_roundtrip(spark: SparkSession, data_dir: str, max_mape: float = 0.5) -> DataFrame:
    """Save the price model only if test MAPE <= max_mape; reload and score both ways."""
    rows, model = _fit_price_model(spark, data_dir)
    test = rows.where(F.col("is_test"))
    fitted = _score(model, test).select("listing_id", "prediction")
    empty = fitted.select("listing_id", "prediction",
                          F.col("prediction").alias("reloaded_prediction")).limit(0)
    if test.isEmpty():
        return empty
    mape = _mape(_score(model, test))
    if mape is None or mape > max_mape:
        return empty
    out = run_folder(spark, "listing_model_roundtrip")
    model.write().save(f"{out}/model")
    reloaded = _score(PipelineModel.load(f"{out}/model"), test).select(
        "listing_id", F.col("prediction").alias("reloaded_prediction"))
    return fitted.join(reloaded, "listing_id")


def listing_value_by_comparables(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Median price of the 10 nearest comparable adverts with the same room count.

    Segments (room counts) with under ``k`` rows are skipped. Features are
    standardised within each segment; neighbours come from the exact blocked
    search restricted to the segment.
    """
    clean = _clean(spark, data_dir)
    sizes = clean.groupBy("rooms").agg(F.count(F.lit(1)).alias("_n"))
    seg = clean.join(F.broadcast(sizes.where(F.col("_n") >= k)), "rooms").drop("_n")
    scaled = standard_scale(seg, COMPARABLE_FEATURES, by=["rooms"], suffix="_z")
    vecs = scaled.select("rooms", F.col("listing_id").alias("id"),
                         F.array(*[F.col(f"{c}_z") for c in COMPARABLE_FEATURES]).alias("vec"))
    nn = knn_blocked(vecs, vecs, k=k, metric="l2", exclude_self=True, by=["rooms"])
    prices = clean.select(F.col("listing_id").alias("neighbour_id"), "price_abs")
    return (nn.join(prices, "neighbour_id")
            .groupBy(F.col("query_id").alias("listing_id"), "rooms")
            .agg(F.percentile("price_abs", F.lit(0.5)).alias("value")))


def listing_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed, standardised numeric block plus one-hot categories, fitted on training rows.

    Medians, means, standard deviations and category levels come from
    training rows only; each category gets one extra slot for unseen levels.
    Category levels are small (region, building and object codes) and reach
    the driver as parameters.
    """
    numeric = ["area", "kitchen_area", "level", "levels", "geo_lat", "geo_lon"]
    cats = ["region", "building_type", "object_type"]
    clean = _clean(spark, data_dir).withColumn("is_test", _is_test())
    train = clean.where(~F.col("is_test"))
    med = {c: q[0] for c, q in table_quantiles(train, numeric, [0.5]).items()}
    filled = clean.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(med[c]))
                                for c in numeric})
    scaled = standard_scale(filled, numeric, fit_on=~F.col("is_test"), suffix="_z")
    levels = {c: sorted(r[0] for r in train.select(c).distinct().collect() if r[0] is not None)
              for c in cats}
    parts = [F.col(f"{c}_z") for c in numeric]
    for c in cats:
        known = levels[c]
        parts += [F.when(F.col(c) == v, 1.0).otherwise(0.0) for v in known]
        parts.append(F.when(F.col(c).isin(*known) if known else F.lit(False), 0.0).otherwise(1.0))
    return scaled.select("listing_id", "is_test",
                         F.array(*[p.cast("double") for p in parts]).alias("features"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE, R2 and MAPE of the regional median unit price x area, per region and overall."""
    clean = _clean(spark, data_dir).withColumn("unit", F.col("price_abs") / F.col("area"))
    med = exact_quantiles(clean, ["unit"], [0.5], ["region"]).select("region", F.col("quantiles")[0].alias("_mu"))
    scored = clean.join(F.broadcast(med), "region").select(
        "region", F.col("price_abs").cast("double").alias("y"),
        (F.col("_mu") * F.col("area")).alias("pred"))

    def metrics(keys):
        err = F.col("y") - F.col("pred")
        sst = F.var_pop("y") * F.count(F.lit(1))
        aggs = [F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                F.avg(err * err).alias("mse"), F.sqrt(F.avg(err * err)).alias("rmse"),
                F.when(sst > 0, 1 - F.sum(err * err) / sst).alias("r2"),
                F.avg(F.abs(err) / F.abs("y")).alias("mape")]
        return scored.groupBy(*keys).agg(*aggs) if keys else scored.agg(*aggs)

    overall = metrics([]).select(F.lit(None).cast("int").alias("region"), "*")
    return metrics(["region"]).unionByName(overall)


def kmeans_elbow(spark: SparkSession, data_dir: str, ks: range = range(2, 10)) -> DataFrame:
    """Within-cluster sum of squares and silhouette for k = 2..9 on standardised features."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.functions import array_to_vector

    clean = _clean(spark, data_dir)
    scaled = standard_scale(clean, COMPARABLE_FEATURES, suffix="_z")
    feats = scaled.select(array_to_vector(F.array(*[F.col(f"{c}_z") for c in
                                                    COMPARABLE_FEATURES])).alias("features"))
    feats = feats.checkpoint()
    evaluator = ClusteringEvaluator(distanceMeasure="squaredEuclidean")

    def fit(k: int) -> tuple[int, float, float]:
        model = KMeans(k=k, seed=42, featuresCol="features").fit(feats)
        sil = evaluator.evaluate(model.transform(feats))
        return k, float(model.summary.trainingCost), float(sil)

    # One independent fit per k, run as concurrent Spark jobs.
    rows = fit_concurrently([lambda k=k: fit(k) for k in ks])
    return spark.createDataFrame(rows, "k int, wss double, silhouette double")


GRID = [(3, 0.1), (3, 0.3), (5, 0.1), (5, 0.3)]


def grid_search(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Cross-validated RMSE of the unit-price model per setting; the best is refit on all rows.

    Folds come from a seeded hash of listing_id, so they do not depend on
    partitioning. Every fold fits the whole model, regional medians
    included, on the other folds only, so no held-out price leaks into its
    own prediction. Returns one row per (max_depth, step_size) setting with
    mean and sample std of fold RMSE, the refit model's training RMSE for the
    best setting, and a flag for it.
    """
    rows = _model_rows(spark, data_dir).withColumn(
        "fold", F.pmod(hash_bucket(11, "listing_id"), F.lit(folds)).cast("int")).checkpoint()
    def fold_rmse(depth: int, step: float, f: int):
        model = fit_price_model(rows.where(F.col("fold") != f), depth, 30, step, percentage=False)
        held = model.transform(rows.where(F.col("fold") == f))
        return held.agg(F.sqrt(F.avg((F.col("unit_pred") - F.col("unit")) ** 2))).first()[0]

    # Every (setting, fold) fit is independent: they run as concurrent Spark jobs.
    tasks = [(d, s_, f) for d, s_ in GRID for f in range(folds)]
    rmses = dict(zip(tasks, fit_concurrently([lambda t=t: fold_rmse(*t) for t in tasks])))
    results = []
    for depth, step in GRID:
        scores = [float(rmses[(depth, step, f)]) for f in range(folds)
                  if rmses[(depth, step, f)] is not None]
        mean = sum(scores) / len(scores) if scores else None
        sd = (math.sqrt(sum((v - mean) ** 2 for v in scores) / (len(scores) - 1))
              if len(scores) > 1 else None)
        results.append((depth, step, mean, sd))
    ranked = [r for r in results if r[2] is not None]
    best = min(ranked, key=lambda r: (r[2], r[0], r[1])) if ranked else None
    refit_rmse = None
    if best is not None:
        refit = fit_price_model(rows, best[0], 30, best[1], percentage=False).transform(rows)
        refit_rmse = float(refit.agg(F.sqrt(F.avg((F.col("unit_pred") - F.col("unit")) ** 2))).first()[0])
    out = [(d, s_, m, sd, refit_rmse if (d, s_) == (best[0], best[1]) else None,
            best is not None and (d, s_) == (best[0], best[1])) for d, s_, m, sd in results]
    return spark.createDataFrame(out, "max_depth int, step_size double, mean_rmse double, "
                                      "std_rmse double, refit_rmse double, is_best boolean")


# Reference SQL (DuckDB dialect) over the raw apartment_listings view, used by
# the tests to check the DataFrame jobs row for row.
_CLEAN_LISTINGS_SQL = """
d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY date DESC NULLS LAST,
      time DESC NULLS LAST, geo_lat DESC NULLS LAST, geo_lon DESC NULLS LAST,
      region DESC NULLS LAST, building_type DESC NULLS LAST, level DESC NULLS LAST,
      levels DESC NULLS LAST, rooms DESC NULLS LAST, area DESC NULLS LAST,
      kitchen_area DESC NULLS LAST, object_type DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM apartment_listings) WHERE rn = 1),
k AS (
  SELECT * REPLACE (CASE WHEN rooms < 0 THEN 0 ELSE rooms END AS rooms), abs(price) AS price_abs
  FROM d
  WHERE area BETWEEN 20 AND 200 AND abs(price) BETWEEN 1500000 AND 50000000
    AND abs(price) / area BETWEEN 75000 AND 250000),
med AS (
  SELECT quantile_cont(kitchen_area, 0.5) AS mk, quantile_cont(area, 0.5) AS ma
  FROM k WHERE kitchen_area > 0 AND kitchen_area < area),
c AS (
  SELECT k.* REPLACE (
      CASE WHEN kitchen_area > 0 AND kitchen_area < area THEN kitchen_area
           ELSE area * med.mk / med.ma END AS kitchen_area),
    NOT coalesce(kitchen_area > 0 AND kitchen_area < area, false) AS kitchen_filled,
    CAST(level AS DOUBLE) / nullif(levels, 0) AS floor_ratio,
    CASE WHEN rooms = 0 THEN area ELSE area / rooms END AS area_per_room
  FROM k, med)"""

LISTING_CLEAN_SQL = f"""
WITH {_CLEAN_LISTINGS_SQL}
SELECT listing_id, region, rooms, area, kitchen_area, kitchen_filled, floor_ratio,
       area_per_room, price_abs
FROM c
"""

LISTING_DUPLICATES_SQL = """
SELECT listing_id, date, time, price, area,
       count(*) OVER (PARTITION BY listing_id) AS n_copies
FROM apartment_listings
QUALIFY count(*) OVER (PARTITION BY listing_id) > 1
"""

HASH_SPLIT_SQL = """
WITH h AS (
  SELECT DISTINCT listing_id,
    CAST(('0x' || substr(md5('7:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS UBIGINT)
      / 4294967296.0 AS h
  FROM apartment_listings)
SELECT listing_id, h,
  CASE WHEN h < 0.7 THEN 'train' WHEN h < 0.85 THEN 'valid' ELSE 'test' END AS split
FROM h
"""

LISTING_DESCRIBE_SQL = """
WITH long AS (
  UNPIVOT (SELECT CAST(geo_lat AS DOUBLE) AS geo_lat, CAST(geo_lon AS DOUBLE) AS geo_lon,
                  CAST(region AS DOUBLE) AS region, CAST(building_type AS DOUBLE) AS building_type,
                  CAST(level AS DOUBLE) AS level, CAST(levels AS DOUBLE) AS levels,
                  CAST(rooms AS DOUBLE) AS rooms, CAST(area AS DOUBLE) AS area,
                  CAST(kitchen_area AS DOUBLE) AS kitchen_area,
                  CAST(object_type AS DOUBLE) AS object_type, CAST(price AS DOUBLE) AS price
           FROM apartment_listings)
  ON COLUMNS(*) INTO NAME "column" VALUE v)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
  max(v) AS max
FROM long GROUP BY "column"
"""

LISTING_REGION_PREMIUM_SQL = f"""
WITH {_CLEAN_LISTINGS_SQL},
u AS (SELECT region, building_type, price_abs / area AS unit FROM c),
g AS (SELECT region, building_type, count(*) AS n, avg(unit) AS mean_unit FROM u GROUP BY ALL),
s AS (SELECT region, max(unit) / min(unit) AS spread FROM u GROUP BY region)
SELECT g.region, g.building_type, g.n, g.mean_unit,
  g.mean_unit / (SELECT min(mean_unit) FROM g) AS premium, s.spread,
  CASE WHEN s.spread >= 50 THEN 'wide' WHEN s.spread <= 5 THEN 'narrow' ELSE 'normal' END
    AS spread_class
FROM g JOIN s USING (region)
"""

LISTING_PRICE_HISTOGRAM_SQL = f"""
WITH {_CLEAN_LISTINGS_SQL},
u AS (SELECT object_type, price_abs / area AS unit FROM c),
e AS (SELECT min(unit) AS lo, max(unit) AS hi FROM u),
b AS (SELECT object_type,
        CAST((SELECT count(*) FROM range(1, 20) AS r(i)
              WHERE unit >= e.lo + i * ((e.hi - e.lo) / 20)) AS INTEGER) AS bin
      FROM u, e),
grid AS (SELECT DISTINCT object_type, CAST(i AS INTEGER) AS bin
         FROM u, range(0, 20) AS r(i))
SELECT grid.object_type, grid.bin, e.lo + grid.bin * ((e.hi - e.lo) / 20) AS lo,
  CASE WHEN grid.bin = 19 THEN e.hi ELSE e.lo + (grid.bin + 1) * ((e.hi - e.lo) / 20) END AS hi,
  CAST(count(b.bin) AS BIGINT) AS n
FROM grid CROSS JOIN e
LEFT JOIN b ON b.object_type = grid.object_type AND b.bin = grid.bin
GROUP BY grid.object_type, grid.bin, e.lo, e.hi
"""

REGRESSION_METRICS_SQL = f"""
WITH {_CLEAN_LISTINGS_SQL},
m AS (SELECT region, quantile_cont(price_abs / area, 0.5) AS mu FROM c GROUP BY region),
s AS (SELECT c.region, CAST(c.price_abs AS DOUBLE) AS y, m.mu * c.area AS pred
      FROM c JOIN m USING (region))
SELECT region, count(*) AS n, avg(abs(y - pred)) AS mae, avg((y - pred) ^ 2) AS mse,
  sqrt(avg((y - pred) ^ 2)) AS rmse,
  CASE WHEN var_pop(y) * count(*) > 0
       THEN 1 - sum((y - pred) ^ 2) / (var_pop(y) * count(*)) END AS r2,
  avg(abs(y - pred) / abs(y)) AS mape
FROM s GROUP BY GROUPING SETS ((region), ())
"""
