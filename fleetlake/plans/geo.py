"""Location analyses with points of interest (POI).

Sales are first reduced to a city's top locations (a bounded top-k taken
with ``TakeOrderedAndProject``, no full sort); the pairwise, collection and
centre computations then run over at most k rows.  Per-city footprints
over the whole POI table are plain grouped aggregates (count, min, max and
sums of unit vectors), so no point collection is ever materialized unless
it is part of the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions import geo
from fleetlake.functions.dates import year_filter
from fleetlake.plans.orders import ORDERS_DATED_VIEW_SQL, orders_dated_view
from fleetlake.session import work_dir
from fleetlake.sources.order_layout import tables_between
from fleetlake.sources.tables import Tables

DEFAULT_CITY = "Fenzitor"
DEFAULT_COUNTRY = "Majasal"
DEFAULT_YEAR = 2022
DEFAULT_TOP_CATEGORY = "Museums, Historical Sites, and Similar Institutions"
DEFAULT_SUB_CATEGORY = "Museums"
TOP_K = 10
FARTHEST_K = 50
MILE_M = 1609.0

POI_COLUMNS = ("placekey", "location_name", "longitude", "latitude", "street_address", "city",
               "top_category", "sub_category", "polygon_wkt")


def poi_search_report(poi: DataFrame, top_category: str, sub_category: str, city: str,
                      country: str) -> DataFrame:
    return poi.where((F.col("top_category") == top_category)
                     & (F.col("sub_category") == sub_category)
                     & (F.col("city") == city) & (F.col("country") == country)) \
        .select("placekey", "location_name", "longitude", "latitude", "street_address", "city",
                "country", "polygon_wkt")


def poi_search(spark: SparkSession, data_dir: str, top_category: str = DEFAULT_TOP_CATEGORY,
               sub_category: str = DEFAULT_SUB_CATEGORY, city: str = DEFAULT_CITY,
               country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Job: points of interest of a category in a city."""
    return poi_search_report(Tables(spark, data_dir).poi, top_category, sub_category, city,
                             country)


def orders_poi_view(t: Tables, orders_dated: DataFrame | None = None) -> DataFrame:
    """Dated order lines with their location's POI details; lines without a POI drop out.

    Where there are too many POIs to broadcast, their join moves every line, so it
    comes before the joins that only widen the lines.
    """
    poi = t.poi.select(F.col("location_id").alias("p_location_id"), *POI_COLUMNS)
    if orders_dated is None:
        return orders_dated_view(t, places=poi)
    od = orders_dated
    return od.join(poi, F.col("location_id") == F.col("p_location_id")) \
        .select(*od.columns, *POI_COLUMNS)


def orders_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: dated order lines enriched with POI details."""
    return orders_poi_view(Tables(spark, data_dir))


def _year_tables(spark: SparkSession, data_dir: str, year: int, orders_dir: str | None) -> Tables:
    return tables_between(spark, data_dir, dt.date(year, 1, 1), dt.date(year, 12, 31), orders_dir)


def _city_year_lines(t: Tables, city: str, year: int) -> DataFrame:
    od = orders_dated_view(t).where(F.col("primary_city") == city) \
        .where(year_filter("order_ts", year))
    return orders_poi_view(t, od)


def top_locations_report(t: Tables, city: str, year: int, k: int = TOP_K) -> DataFrame:
    return rank_locations(_city_year_lines(t, city, year), k)


def rank_locations(sales: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k locations with the largest sum of ``price``, over lines or sums of lines."""
    ranked = (
        sales.groupBy("location_id", "longitude", "latitude")
        .agg(F.sum("price").alias("total_sales_usd"))
        .orderBy(F.col("total_sales_usd").desc_nulls_last(), F.col("location_id").asc(),
                 F.col("longitude").asc_nulls_last(), F.col("latitude").asc_nulls_last())
        .limit(k)
    )
    order = Window.orderBy(F.col("total_sales_usd").desc_nulls_last(), F.col("location_id"),
                           F.col("longitude").asc_nulls_last(),
                           F.col("latitude").asc_nulls_last())
    # the window runs over the k rows left after the limit
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "location_id",
                         "longitude", "latitude", "total_sales_usd")


def top_locations(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                  year: int = DEFAULT_YEAR, orders_dir: str | None = None) -> DataFrame:
    """Job: the ten best-selling locations of a city in a year.

    This job and those on its locations read only the files of that year if
    ``orders_dir``, a folder from ``write_orders_by_date``, is given.
    """
    return top_locations_report(_year_tables(spark, data_dir, year, orders_dir), city, year)


def _distance_columns(a: str, b: str) -> list[Column]:
    d = geo.haversine_m(f"{a}_lon", f"{a}_lat", f"{b}_lon", f"{b}_lat")
    return [F.round(d / MILE_M, 2).alias("geography_distance_miles"),
            F.round(d / 1000.0, 2).alias("geography_distance_kilometers")]


def _pair_order() -> list[Column]:
    """Pair order: shortest first, NULL distances last, then both ids."""
    return [F.col("geography_distance_miles").asc_nulls_last(), F.col("location_id_a"),
            F.col("location_id_b")]


def _pairs(top: DataFrame, ordered: bool) -> DataFrame:
    pts = top.select("location_id", "longitude", "latitude")
    a = pts.toDF("location_id_a", "a_lon", "a_lat")
    b = pts.toDF("location_id_b", "b_lon", "b_lat")
    cond = (F.col("location_id_a") != F.col("location_id_b")) if ordered \
        else (F.col("location_id_a") < F.col("location_id_b"))
    # both sides are the k-row top list, so the pair join is bounded by k * k
    return F.broadcast(a).join(F.broadcast(b), cond).select(
        "location_id_a", "location_id_b", *_distance_columns("a", "b"))


def location_distances(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                       year: int = DEFAULT_YEAR, orders_dir: str | None = None) -> DataFrame:
    """Job: distances between every unordered pair of the top ten locations."""
    top = top_locations_report(_year_tables(spark, data_dir, year, orders_dir), city, year)
    return _pairs(top, ordered=False).orderBy(*_pair_order())


def lag_pairs_report(top: DataFrame) -> DataFrame:
    """Ordered pairs kept when location_id_a differs from the previous row's location_id_b."""
    order = Window.orderBy(*_pair_order())
    # one window over the k * (k - 1) ordered pairs of the top list
    return (
        _pairs(top, ordered=True)
        .withColumn("_prev_b", F.lag("location_id_b").over(order))
        .where(F.col("location_id_a") != F.col("_prev_b"))
        .drop("_prev_b")
        .orderBy(*_pair_order())
    )


def location_distances_lag(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                           year: int = DEFAULT_YEAR, orders_dir: str | None = None) -> DataFrame:
    """Job: ordered pairs kept only when they differ from the previous row's mirror.

    This reproduces a pair filter that loses pairs (the first row always,
    others depending on ties); ``location_distances`` is the complete form.
    """
    return lag_pairs_report(top_locations_report(_year_tables(spark, data_dir, year, orders_dir), city, year))


def _points(df: DataFrame) -> DataFrame:
    return df.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def _collection(lon: str = "longitude", lat: str = "latitude") -> Column:
    return F.sort_array(F.collect_list(F.struct(F.col(lon).alias("longitude"),
                                                F.col(lat).alias("latitude"))))


def location_footprint(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                       year: int = DEFAULT_YEAR, orders_dir: str | None = None) -> DataFrame:
    """Job: point count, collection, bounding box and box area of the top ten."""
    pts = _points(top_locations_report(_year_tables(spark, data_dir, year, orders_dir), city, year))
    agg = pts.agg(F.count(F.lit(1)).alias("count_points_in_collection"),
                  _collection().alias("_points"),
                  F.min("longitude").alias("min_longitude"),
                  F.min("latitude").alias("min_latitude"),
                  F.max("longitude").alias("max_longitude"),
                  F.max("latitude").alias("max_latitude"))
    area = geo.box_area_m2("min_longitude", "min_latitude", "max_longitude", "max_latitude")
    return agg.select(
        "count_points_in_collection",
        F.when(F.col("count_points_in_collection") > 0, F.col("_points"))
        .alias("collection_of_points"),
        "min_longitude", "min_latitude", "max_longitude", "max_latitude",
        F.round(area / 1e6, 2).alias("area_in_sq_kilometers"))


def location_center_report(top: DataFrame) -> DataFrame:
    pts = _points(top)
    agg = pts.agg(F.count(F.lit(1)).alias("_n"), _collection().alias("_points"),
                  *geo.unit_vector_sums("longitude", "latitude"))
    lon, lat = geo.centroid_from_sums()
    return agg.select(F.when(F.col("_n") > 0, F.col("_points")).alias("collect_points"),
                      lon.alias("center_longitude"), lat.alias("center_latitude"))


def location_center(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                    year: int = DEFAULT_YEAR, orders_dir: str | None = None) -> DataFrame:
    """Job: the unweighted geometric centre of the top ten locations."""
    return location_center_report(top_locations_report(_year_tables(spark, data_dir, year, orders_dir), city, year))


def farthest_locations(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                       year: int = DEFAULT_YEAR, center: str | None = None,
                       k: int = FARTHEST_K, orders_dir: str | None = None) -> DataFrame:
    """Job: the k used locations of a city and year farthest from a centre.

    ``center`` is ``POINT(lon lat)`` text; by default it is the computed
    centre of the same city's top ten.  The centre is a one-row result,
    computed first and used as two literals.  The order lines are joined once:
    their sums per location are written, and both steps read those.
    """
    used = _city_year_lines(_year_tables(spark, data_dir, year, orders_dir), city, year) \
        .groupBy("location_id", "location_name", "longitude", "latitude") \
        .agg(F.sum("price").alias("price"))
    if center is None:
        path = work_dir(spark, "used-locations")
        used.write.parquet(path)
        used = spark.read.schema(used.schema).parquet(path)
        centre = location_center_report(rank_locations(used)) \
            .select("center_longitude", "center_latitude")
    else:
        p = geo.wkt_point(F.lit(center))
        centre = spark.range(1).select(p["longitude"].alias("center_longitude"),
                                       p["latitude"].alias("center_latitude"))
    # the centre is a one-row result, passed on as two literals
    c_lon, c_lat = centre.first()
    km = F.round(geo.haversine_m("longitude", "latitude", F.lit(c_lon).cast("double"),
                                 F.lit(c_lat).cast("double")) / 1000.0, 2)
    return (
        used
        .select("location_id", "location_name", km.alias("kilometer_from_top_selling_center"))
        .orderBy(F.col("kilometer_from_top_selling_center").desc_nulls_last(),
                 F.col("location_id").asc(), F.col("location_name").asc_nulls_last())
        .limit(k)
    )


def city_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per city, POI count, bounding box, box area and centre."""
    poi = Tables(spark, data_dir).poi
    has_point = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    lon = F.when(has_point, F.col("longitude"))
    lat = F.when(has_point, F.col("latitude"))
    agg = poi.groupBy("city", "country").agg(
        F.count(F.when(has_point, True)).alias("point_count"),
        F.min(lon).alias("min_longitude"), F.min(lat).alias("min_latitude"),
        F.max(lon).alias("max_longitude"), F.max(lat).alias("max_latitude"),
        *geo.unit_vector_sums(lon, lat))
    area = geo.box_area_m2("min_longitude", "min_latitude", "max_longitude", "max_latitude")
    c_lon, c_lat = geo.centroid_from_sums()
    return agg.select("city", "country", "point_count", "min_longitude", "min_latitude",
                      "max_longitude", "max_latitude",
                      F.round(area / 1e6, 2).alias("area_sq_km"),
                      c_lon.alias("center_longitude"), c_lat.alias("center_latitude"))


def poi_polygon_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: vertex count and bounding box of each POI outline."""
    poi = Tables(spark, data_dir).poi.where(F.col("polygon_wkt").isNotNull())
    valid, xs, ys = geo.polygon_coordinates("polygon_wkt")
    parsed = poi.select("location_id", valid.alias("_ok"), xs.alias("_xs"), ys.alias("_ys"))
    ok = F.col("_ok")
    return parsed.select(
        "location_id",
        F.when(ok, F.size("_xs")).cast("int").alias("vertex_count"),
        F.when(ok, F.array_min("_xs")).alias("min_longitude"),
        F.when(ok, F.array_max("_xs")).alias("max_longitude"),
        F.when(ok, F.array_min("_ys")).alias("min_latitude"),
        F.when(ok, F.array_max("_ys")).alias("max_latitude"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_R = geo.EARTH_RADIUS_M


def _hav_sql(lon1, lat1, lon2, lat2):
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * {_R} * asin(sqrt(CASE WHEN {h} > 1 THEN 1 ELSE {h} END)))"


ORDERS_POI_VIEW_SQL = f"""
SELECT o.*, p.placekey, p.location_name, p.longitude, p.latitude, p.street_address, p.city,
       p.top_category, p.sub_category, p.polygon_wkt
FROM ({ORDERS_DATED_VIEW_SQL}) o JOIN poi p ON p.location_id = o.location_id
"""

POI_SEARCH_SQL = f"""
SELECT placekey, location_name, longitude, latitude, street_address, city, country, polygon_wkt
FROM poi WHERE top_category = '{DEFAULT_TOP_CATEGORY}' AND sub_category = '{DEFAULT_SUB_CATEGORY}'
  AND city = '{DEFAULT_CITY}' AND country = '{DEFAULT_COUNTRY}'
"""

TOP_LOCATIONS_SQL = f"""
WITH g AS (
  SELECT location_id, longitude, latitude, SUM(price) AS total_sales_usd
  FROM ({ORDERS_POI_VIEW_SQL}) o
  WHERE primary_city = '{DEFAULT_CITY}' AND year(date) = {DEFAULT_YEAR}
  GROUP BY location_id, longitude, latitude)
SELECT CAST(row_number() OVER (ORDER BY total_sales_usd DESC NULLS LAST, location_id,
            longitude NULLS LAST, latitude NULLS LAST) AS INTEGER) AS rank,
       location_id, longitude, latitude, total_sales_usd
FROM g ORDER BY rank LIMIT 10
"""


def _pairs_sql(cond: str) -> str:
    d = _hav_sql("a.longitude", "a.latitude", "b.longitude", "b.latitude")
    return f"""
WITH t AS ({TOP_LOCATIONS_SQL})
SELECT a.location_id AS location_id_a, b.location_id AS location_id_b,
       round({d} / 1609, 2) AS geography_distance_miles,
       round({d} / 1000, 2) AS geography_distance_kilometers
FROM t a JOIN t b ON {cond}"""


LOCATION_DISTANCES_SQL = _pairs_sql("a.location_id < b.location_id") + \
    "\nORDER BY geography_distance_miles, location_id_a, location_id_b"

LOCATION_DISTANCES_LAG_SQL = f"""
WITH p AS ({_pairs_sql("a.location_id <> b.location_id")}),
q AS (SELECT *, lag(location_id_b) OVER (ORDER BY geography_distance_miles, location_id_a,
                                         location_id_b) AS prev_b FROM p)
SELECT location_id_a, location_id_b, geography_distance_miles, geography_distance_kilometers
FROM q WHERE location_id_a <> prev_b
ORDER BY geography_distance_miles, location_id_a, location_id_b
"""

_BOX_AREA = (f"{_R} * {_R} * (radians(MAX(longitude)) - radians(MIN(longitude))) * "
             "(sin(radians(MAX(latitude))) - sin(radians(MIN(latitude))))")

LOCATION_FOOTPRINT_SQL = f"""
SELECT COUNT(*) AS count_points_in_collection,
       CASE WHEN COUNT(*) > 0 THEN list_sort(list({{'longitude': longitude,
            'latitude': latitude}})) END AS collection_of_points,
       MIN(longitude) AS min_longitude, MIN(latitude) AS min_latitude,
       MAX(longitude) AS max_longitude, MAX(latitude) AS max_latitude,
       round({_BOX_AREA} / 1e6, 2) AS area_in_sq_kilometers
FROM ({TOP_LOCATIONS_SQL}) t WHERE longitude IS NOT NULL AND latitude IS NOT NULL
"""

_VX = "SUM(cos(radians(latitude)) * cos(radians(longitude)))"
_VY = "SUM(cos(radians(latitude)) * sin(radians(longitude)))"
_VZ = "SUM(sin(radians(latitude)))"

LOCATION_CENTER_SQL = f"""
WITH s AS (
  SELECT COUNT(*) AS n, list_sort(list({{'longitude': longitude, 'latitude': latitude}})) AS pts,
         {_VX} AS x, {_VY} AS y, {_VZ} AS z
  FROM ({TOP_LOCATIONS_SQL}) t WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT CASE WHEN n > 0 THEN pts END AS collect_points,
       CASE WHEN sqrt(x * x + y * y + z * z) > 1e-12 THEN degrees(atan2(y, x)) END
         AS center_longitude,
       CASE WHEN sqrt(x * x + y * y + z * z) > 1e-12 THEN degrees(atan2(z, sqrt(x * x + y * y)))
         END AS center_latitude
FROM s
"""

FARTHEST_LOCATIONS_SQL = f"""
WITH c AS (SELECT center_longitude AS c_lon, center_latitude AS c_lat
           FROM ({LOCATION_CENTER_SQL}) x),
cand AS (SELECT DISTINCT location_id, location_name, longitude, latitude
         FROM ({ORDERS_POI_VIEW_SQL}) o
         WHERE primary_city = '{DEFAULT_CITY}' AND year(date) = {DEFAULT_YEAR})
SELECT location_id, location_name,
       round({_hav_sql("longitude", "latitude", "c_lon", "c_lat")} / 1000, 2)
         AS kilometer_from_top_selling_center
FROM cand, c
ORDER BY kilometer_from_top_selling_center DESC NULLS LAST, location_id, location_name NULLS LAST
LIMIT 50
"""

CITY_FOOTPRINTS_SQL = f"""
WITH s AS (
  SELECT city, country,
         COUNT(*) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS point_count,
         MIN(CASE WHEN latitude IS NOT NULL THEN longitude END) AS min_longitude,
         MIN(CASE WHEN longitude IS NOT NULL THEN latitude END) AS min_latitude,
         MAX(CASE WHEN latitude IS NOT NULL THEN longitude END) AS max_longitude,
         MAX(CASE WHEN longitude IS NOT NULL THEN latitude END) AS max_latitude,
         SUM(CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
             THEN cos(radians(latitude)) * cos(radians(longitude)) END) AS x,
         SUM(CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
             THEN cos(radians(latitude)) * sin(radians(longitude)) END) AS y,
         SUM(CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
             THEN sin(radians(latitude)) END) AS z
  FROM poi GROUP BY city, country)
SELECT city, country, point_count, min_longitude, min_latitude, max_longitude, max_latitude,
       round({_R} * {_R} * (radians(max_longitude) - radians(min_longitude)) *
             (sin(radians(max_latitude)) - sin(radians(min_latitude))) / 1e6, 2) AS area_sq_km,
       CASE WHEN sqrt(x * x + y * y + z * z) > 1e-12 THEN degrees(atan2(y, x)) END
         AS center_longitude,
       CASE WHEN sqrt(x * x + y * y + z * z) > 1e-12 THEN degrees(atan2(z, sqrt(x * x + y * y)))
         END AS center_latitude
FROM s
"""

_N = geo.NUMBER
_PAIR = rf"{_N}\s+{_N}"

POI_POLYGON_BOUNDS_SQL = rf"""
WITH p AS (
  SELECT location_id,
         regexp_matches(polygon_wkt,
           '(?i)^\s*POLYGON\s*\(\s*\(\s*{_PAIR}(\s*,\s*{_PAIR})*\s*\)\s*\)\s*$') AS ok,
         list_transform(regexp_extract_all(polygon_wkt, '({_N})\s+({_N})', 1),
                        lambda v: CAST(v AS DOUBLE)) AS xs,
         list_transform(regexp_extract_all(polygon_wkt, '({_N})\s+({_N})', 2),
                        lambda v: CAST(v AS DOUBLE)) AS ys
  FROM poi WHERE polygon_wkt IS NOT NULL)
SELECT location_id, CASE WHEN ok THEN CAST(len(xs) AS INTEGER) END AS vertex_count,
       CASE WHEN ok THEN list_min(xs) END AS min_longitude,
       CASE WHEN ok THEN list_max(xs) END AS max_longitude,
       CASE WHEN ok THEN list_min(ys) END AS min_latitude,
       CASE WHEN ok THEN list_max(ys) END AS max_latitude
FROM p
"""
