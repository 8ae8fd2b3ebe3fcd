"""Vehicle adverts: a price model on numbers and many-valued categories."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.core import hash_bucket, hash_unit
from stratum.operators.clean import first_per_key
from stratum.operators.features import prepare_features
from stratum.operators.models import fit_concurrently
from stratum.session import run_folder
from stratum.sources.tables import load

TEST_SHARE = 0.1
MAX_ERROR = 200_000
# Sellers write these for the newest model year.
NEWEST_YEAR = {"Zero KM": "2021", "2022": "2021"}


def clean_adverts(raw: DataFrame) -> DataFrame:
    """One priced advert per id (its greatest price), with brand, fuel and year cleaned."""
    year = F.trim("model_year")
    for text, meaning in NEWEST_YEAR.items():
        year = F.when(F.trim("model_year") == text, meaning).otherwise(year)
    adverts = first_per_key(raw.where(F.col("price") > 0), ["advert_id"], ["price"], descending=True)
    return adverts.select(
        "advert_id", "price", F.lower(F.trim("brand")).alias("brand"), "model",
        F.lower(F.trim("fuel")).alias("fuel"), year.try_cast("double").alias("model_year"),
        F.col("automatic").cast("string").alias("automatic"), F.log("price").alias("label"),
        (hash_unit(42, "advert_id") < TEST_SHARE).alias("is_test"))


def price_pipeline() -> Pipeline:
    """Ridge regression of the log price on the year and one-hot categories.

    Every brand and model has its own coefficient; the penalty draws rare ones to the average,
    which also serves missing and unseen values.
    """
    prepare = prepare_features(["model_year"], ["brand", "model", "fuel", "automatic"])
    return Pipeline(stages=[
        *prepare.getStages(),
        LinearRegression(regParam=0.01, elasticNetParam=0.0, solver="l-bfgs",
                         predictionCol="log_price"),
        SQLTransformer(statement="SELECT *, exp(log_price) AS prediction FROM __THIS__")])


def vehicle_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of held-out adverts, before and after a refit without outliers; saves the refit."""
    rows = clean_adverts(load(spark, data_dir, "vehicle_adverts")).checkpoint()
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    first = price_pipeline().fit(train)
    kept = first.transform(train).where(
        F.abs(F.col("prediction") - F.col("price")) <= MAX_ERROR).select(*rows.columns)
    refit = price_pipeline().fit(kept)
    refit.save(f"{run_folder(spark, 'vehicle_price_model')}/model")
    scored = first.transform(test).select(*rows.columns, F.col("prediction").alias("first_prediction"))
    return refit.transform(scored).select("advert_id", "price", "first_prediction", "prediction")


def vehicle_price_check(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """A fair price for every advert from models that haven't seen it, and whether the asked price is far from it."""
    adverts = (clean_adverts(load(spark, data_dir, "vehicle_adverts"))
               .withColumn("fold", (hash_bucket(42, "advert_id") % folds).cast("int")).checkpoint())
    present = sorted(row.fold for row in adverts.select("fold").distinct().collect())
    models = fit_concurrently([lambda fold=fold: price_pipeline().fit(adverts.where(F.col("fold") != fold)) for fold in present])
    priced = adverts.limit(0).withColumn("prediction", F.lit(0.0))
    for fold, model in zip(present, models):
        priced = priced.unionByName(model.transform(adverts.where(F.col("fold") == fold)).select(*adverts.columns, "prediction"))
    return priced.select("advert_id", "price", "fold", F.col("prediction").alias("fair_price"),
                         (F.abs(F.col("price") - F.col("prediction")) > MAX_ERROR).alias("suspect"))
