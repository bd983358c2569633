"""How far trucks drive between the places where they sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_m
from fleetlake.sources.tables import Tables

#: Metres in a mile, as the distance reports count them.
MILE = 1609


def truck_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per truck and day, the places served and the way between successive stops.

    An order at a known place is a stop.  One window holds the stops of one truck and day.
    """
    t = Tables(spark, data_dir)
    places = t.poi.where("longitude is not null and latitude is not null").select(
        F.col("location_id").cast("double").alias("location_id"), "longitude", "latitude")
    stops = t.order_header.select("order_id", "truck_id", "location_id", "order_ts", F.to_date("order_ts").alias("date")) \
        .join(places, "location_id").dropDuplicates(["truck_id", "date", "order_ts", "order_id"])
    way = Window.partitionBy("truck_id", "date").orderBy("order_ts", "order_id")
    metres = haversine_m(F.lag("longitude").over(way), F.lag("latitude").over(way), "longitude", "latitude")
    driven = F.coalesce(F.sum("metres"), F.lit(0.0))
    return stops.select("truck_id", "date", "location_id", metres.alias("metres")).groupBy("truck_id", "date").agg(
        F.count_distinct("location_id").alias("location_count"), (driven / 1000).alias("distance_kilometers"),
        (driven / MILE).alias("distance_miles"))


# Reference SQL (DuckDB dialect).
TRUCK_DAILY_DISTANCE_SQL = """
WITH s AS (
  SELECT DISTINCT h.truck_id, CAST(h.order_ts AS DATE) AS date, h.order_ts, h.order_id, p.location_id,
         radians(p.longitude) AS x, radians(p.latitude) AS y
  FROM order_header h JOIN poi p ON CAST(p.location_id AS DOUBLE) = h.location_id
  WHERE p.longitude IS NOT NULL AND p.latitude IS NOT NULL),
w AS (SELECT *, lag(x) OVER o AS px, lag(y) OVER o AS py FROM s
      WINDOW o AS (PARTITION BY truck_id, date ORDER BY order_ts, order_id)),
d AS (SELECT *, CASE WHEN px IS NOT NULL THEN 2 * 6371008.8 * asin(sqrt(least(1, pow(sin((y - py) / 2), 2)
                + cos(y) * cos(py) * pow(sin((x - px) / 2), 2)))) END AS m FROM w)
SELECT truck_id, date, COUNT(DISTINCT location_id) AS location_count,
       COALESCE(SUM(m), 0) / 1000 AS distance_kilometers, COALESCE(SUM(m), 0) / 1609 AS distance_miles
FROM d GROUP BY truck_id, date
"""
