"""Explicit schemas for the project's raw tables and a loader that applies them.

Reading with a declared schema keeps types stable across files and lets the
Parquet scan prune columns and push filters down instead of inferring types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stratum.session import is_folder, ship_code

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

SCHEMAS: dict[str, T.StructType] = {
    "bike_trips": _struct(
        ("ride_id", _S), ("rideable_type", _S), ("started_at", _TS), ("ended_at", _TS),
        ("start_station_name", _S), ("start_station_id", _S),
        ("end_station_name", _S), ("end_station_id", _S),
        ("start_lat", _D), ("start_lng", _D), ("end_lat", _D), ("end_lng", _D),
        ("member_casual", _S)),
    "apartment_listings": _struct(
        ("listing_id", _L), ("date", T.DateType()), ("time", _S), ("geo_lat", _D),
        ("geo_lon", _D), ("region", _I), ("building_type", _I), ("level", _I),
        ("levels", _I), ("rooms", _I), ("area", _D), ("kitchen_area", _D),
        ("object_type", _I), ("price", _L)),
    "book_titles": _struct(
        ("isbn", _S), ("book_title", _S), ("book_author", _S), ("year_of_publication", _S),
        ("publisher", _S), ("image_url_s", _S), ("image_url_m", _S), ("image_url_l", _S)),
    "readers": _struct(("user_id", _L), ("location", _S), ("age", _D)),
    "book_ratings": _struct(("user_id", _L), ("isbn", _S), ("book_rating", _I)),
    "product_postings": _struct(
        ("posting_id", _S), ("image", _S), ("image_phash", _S), ("title", _S),
        ("label_group", _L)),
    "posting_vectors": _struct(
        ("posting_id", _S), ("text_vec", T.ArrayType(T.FloatType())),
        ("image_vec", T.ArrayType(T.FloatType()))),
    "card_transactions": _struct(
        ("txn_id", _L), ("time", _D), *[(f"v{i}", _D) for i in range(1, 29)],
        ("amount", _D), ("class", _I)),
    "share_quotes": _struct(
        ("ticker", _S), ("per", _S), ("trade_date", _S), ("trade_time", _S),
        ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("vol", _L)),
    "park_occupancy": _struct(
        ("system_code_number", _S), ("capacity", _I), ("occupancy", _I),
        ("last_updated", _TS)),
    "weekly_units": _struct(("product_code", _S), *[(f"w{i}", _I) for i in range(52)]),
    "labelled_texts": _struct(
        ("text_id", _L), ("corpus", _S), ("text", _S), ("label", _S), ("source", _S),
        ("target", _D), ("standard_error", _D)),
    "rental_hours": _struct(
        ("city_code", _S), ("date", T.DateType()), ("hour", _I), ("n_bikes", _I),
        ("temperature", _D), ("humidity", _I), ("windspeed", _D), ("visibility", _D),
        ("dew_point_temp", _D), ("solar_radiation", _D), ("rainfall", _D), ("snowfall", _D),
        ("season", _S), ("holiday", _S), ("func_day", _S)),
    "vehicle_adverts": _struct(
        ("advert_id", _L), ("brand", _S), ("model", _S), ("fuel", _S), ("model_year", _S),
        ("automatic", T.BooleanType()), ("price", _D)),
    "traffic_reports": _struct(
        ("carrier_code", _S), ("indicator", _S), ("unit", _S), ("report_year", _I),
        ("published", T.DateType()), *[(m, _D) for m in MONTHS]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table with its declared schema.

    Also makes sure the Python workers can import this package, since many
    jobs run pandas UDFs over what they read.
    """
    ship_code(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000) -> DataFrame:
    """Read one project table as a file stream with its declared schema.

    The table may be a single file or a folder to which files are added. A batch takes up to ``files_per_batch``
    new files, oldest first.
    """
    ship_code(spark)
    path = table_path(data_dir, name)
    stream = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return stream.parquet(path)
    folder, file = path.rsplit("/", 1)
    return stream.option("pathGlobFilter", file).parquet(folder)
