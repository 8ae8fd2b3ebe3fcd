"""Bikes and free docks that each station needs at the start of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.clean import first_per_key
from stratum.sources.tables import load

RIDE_COLUMNS = ["started_at", "ended_at", "start_station_id", "end_station_id"]


def station_events(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station and moment.

    Of differing copies of a ride, the one with the least times and stations counts, nulls last. Rides
    that end before they start are left out, and so is an end without a station or time.
    """
    order = [key for c in RIDE_COLUMNS for key in (F.col(c).isNull(), F.col(c))]
    rides = first_per_key(trips.select("ride_id", *RIDE_COLUMNS), ["ride_id"], order)
    ends = F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(1).alias("out")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(0).alias("out"))))
    return (rides.where(~F.coalesce(F.col("ended_at") < F.col("started_at"), F.lit(False))).select(ends)
            .where(F.col("station_id").isNotNull() & F.col("at").isNotNull())
            .groupBy("station_id", "at").agg(F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals")))


def daily_balance(events: DataFrame) -> DataFrame:
    """Least stock of bikes and docks with which a station gets through each day.

    The running balance is taken within each hour first, so that no task sorts a busy station's whole
    day. An hour is then told by its sum and its extremes, and the hours of a day add up.
    """
    change = F.col("departures") - F.col("arrivals")
    hour = Window.partitionBy("station_id", "hour").orderBy("at")
    hours = (events.withColumn("hour", F.date_trunc("hour", "at")).withColumn("balance", F.sum(change).over(hour))
             .groupBy("station_id", "hour").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                                                F.max("balance").alias("most"), F.min("balance").alias("least")))
    day = Window.partitionBy("station_id", "day").orderBy("hour")
    before = F.sum(change).over(day) - change
    return (hours.withColumn("day", F.to_date("hour")).withColumn("before", before)
            .groupBy("station_id", "day").agg(
                F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                (F.sum("arrivals") - F.sum("departures")).alias("net"),
                F.greatest(F.lit(0), F.max(F.col("before") + F.col("most"))).alias("bikes_needed"),
                F.greatest(F.lit(0), -F.min(F.col("before") + F.col("least"))).alias("docks_needed")))


def station_bike_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: departures, arrivals, and the bikes and docks needed to never run out of either."""
    return daily_balance(station_events(load(spark, data_dir, "bike_trips")))


STATION_BIKE_BALANCE_SQL = """
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY started_at NULLS LAST, ended_at NULLS LAST,
                               start_station_id NULLS LAST, end_station_id NULLS LAST) AS copy
  FROM bike_trips),
rides AS (SELECT * FROM copies WHERE copy = 1 AND NOT coalesce(ended_at < started_at, false)),
ends AS (
  SELECT start_station_id AS station_id, started_at AS moment, 1 AS departure, 0 AS arrival FROM rides
  UNION ALL SELECT end_station_id, ended_at, 0, 1 FROM rides),
moments AS (
  SELECT station_id, moment, CAST(moment AS DATE) AS day, sum(departure) AS departures, sum(arrival) AS arrivals
  FROM ends WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL),
running AS (
  SELECT *, sum(departures - arrivals) OVER (PARTITION BY station_id, day ORDER BY moment) AS balance FROM moments)
SELECT station_id, day, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
  CAST(sum(arrivals - departures) AS BIGINT) AS net, CAST(greatest(0, max(balance)) AS BIGINT) AS bikes_needed,
  CAST(greatest(0, -min(balance)) AS BIGINT) AS docks_needed
FROM running GROUP BY station_id, day
"""
