"""Layer databases, raw table registration, published views and external data.

Raw tables are external catalog tables over Parquet folders or files (no
copy).  Views are SQL text stored in the catalog, each reading the layer
below it, so they always reflect the current raw tables and Catalyst
inlines them into every query.  Third-party datasets are attached in place
and detached by dropping only the names.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlake.sources import csv_load, schemas
from fleetlake.sources.tables import table_path

log = logging.getLogger(__name__)

LAYERS = ("raw_pos", "raw_customer", "harmonized", "analytics")

#: Catalog name of each raw table: (database, table name, source table).
RAW_TABLES = (
    ("raw_pos", "country", "country"),
    ("raw_pos", "franchise", "franchise"),
    ("raw_pos", "location", "pos_location"),
    ("raw_pos", "menu", "menu"),
    ("raw_pos", "truck", "truck"),
    ("raw_pos", "order_header", "order_header"),
    ("raw_pos", "order_detail", "order_detail"),
    ("raw_customer", "customer_loyalty", "customer_loyalty"),
    ("raw_pos", "weather_day", "weather_day"),
    ("raw_pos", "poi", "poi"),
)

_FLAGS = ("is_healthy_flag", "is_gluten_free_flag", "is_dairy_free_flag", "is_nut_free_flag")

#: Published views in dependency order: (layer, name, comment or None, Spark SQL).
VIEWS = (
    ("harmonized", "orders_v", None, """
SELECT h.order_id, h.truck_id, h.order_ts, d.order_detail_id, d.line_number,
       m.truck_brand_name, m.menu_type, t.primary_city, t.region, t.country,
       t.franchise_flag, t.franchise_id, f.first_name AS franchisee_first_name,
       f.last_name AS franchisee_last_name, l.location_id, c.customer_id, c.first_name,
       c.last_name, c.e_mail, c.phone_number, c.children_count, c.gender, c.marital_status,
       d.menu_item_id, m.menu_item_name, d.quantity, d.unit_price, d.price, h.order_amount,
       h.order_tax_amount, h.order_discount_amount, h.order_total
FROM raw_pos.order_detail d
JOIN raw_pos.order_header h ON h.order_id = d.order_id
JOIN raw_pos.truck t ON t.truck_id = h.truck_id
JOIN raw_pos.menu m ON m.menu_item_id = d.menu_item_id
JOIN raw_pos.franchise f ON f.franchise_id = t.franchise_id
JOIN raw_pos.location l ON CAST(l.location_id AS DOUBLE) = h.location_id
LEFT JOIN (SELECT *, IF(customer_id IS NULL, -1L, 0L) AS salt FROM raw_customer.customer_loyalty) c
  ON c.customer_id = h.customer_id
  AND c.salt = IF(h.customer_id IS NULL, pmod(xxhash64(h.order_id), 1024L), 0L)"""),
    ("harmonized", "customer_loyalty_metrics_v", None, """
SELECT c.customer_id, c.city, c.country, c.first_name, c.last_name, c.phone_number, c.e_mail,
       SUM(h.order_total) AS total_sales,
       sort_array(collect_set(h.location_id)) AS visited_location_ids_array
FROM raw_customer.customer_loyalty c
JOIN raw_pos.order_header h ON h.customer_id = c.customer_id
GROUP BY c.customer_id, c.city, c.country, c.first_name, c.last_name, c.phone_number, c.e_mail"""),
    ("harmonized", "menu_v", None, """
SELECT m.menu_id, m.menu_type_id, m.menu_type, m.truck_brand_name,
       try_variant_get(m.doc, '$.menu_item_id', 'bigint') AS menu_item_id, m.menu_item_name,
       m.item_category, m.item_subcategory, m.cost_of_goods_usd, m.sale_price_usd,
       try_variant_get(x.e, '$.ingredients', 'array<string>') AS ingredients, """ + ", ".join(
        f"try_variant_get(x.e, '$.{f}', 'string') AS {f}" for f in _FLAGS) + """
FROM (SELECT *, try_parse_json(menu_item_health_metrics_obj) AS doc FROM raw_pos.menu) m
LATERAL VIEW explode(try_variant_get(m.doc, '$.menu_item_health_metrics', 'array<variant>')) x
  AS e"""),
    ("harmonized", "daily_weather_v", None, """
SELECT w.postal_code, w.country, w.city_name, w.date_valid_std, w.avg_temperature_air_2m_f,
       w.tot_precipitation_in, w.max_wind_speed_100m_mph,
       date_format(w.date_valid_std, 'yyyy-MM') AS yyyy_mm, w.city_name AS city,
       c.country AS country_desc
FROM raw_pos.weather_day w
JOIN raw_pos.country c ON c.iso_country = w.country AND c.city = w.city_name"""),
    ("analytics", "orders_v", "Dated order lines for analysts", """
SELECT to_date(order_ts) AS date, * FROM harmonized.orders_v"""),
    ("analytics", "customer_loyalty_metrics_v", "Spend and visited locations per member", """
SELECT * FROM harmonized.customer_loyalty_metrics_v"""),
    ("analytics", "menu_v", "Flattened menu with dietary flags", """
SELECT menu_id, menu_type, truck_brand_name AS brand_name, menu_item_id, menu_item_name,
       item_category, item_subcategory, cost_of_goods_usd, sale_price_usd, ingredients, """
     + ", ".join(_FLAGS) + """
FROM harmonized.menu_v"""),
    ("analytics", "daily_city_metrics_v", "Sales and weather per city and day", """
WITH d AS (
  SELECT date_valid_std AS date, city_name, country_desc,
         SUM(avg_temperature_air_2m_f) AS f_sum, COUNT(avg_temperature_air_2m_f) AS f_n,
         SUM(tot_precipitation_in) AS p_sum, COUNT(tot_precipitation_in) AS p_n,
         MAX(max_wind_speed_100m_mph) AS max_wind_speed_100m_mph
  FROM harmonized.daily_weather_v GROUP BY date_valid_std, city_name, country_desc),
s AS (
  SELECT primary_city, country, to_date(order_ts) AS date, SUM(price) AS sales
  FROM harmonized.orders_v GROUP BY primary_city, country, to_date(order_ts))
SELECT d.date, d.city_name, d.country_desc,
       CAST(COALESCE(s.sales, 0) AS DECIMAL(38,4)) AS daily_sales,
       CAST(ROUND(CASE WHEN f_n > 0 THEN f_sum / f_n END, 2) AS DECIMAL(38,2))
         AS avg_temperature_fahrenheit,
       CAST(ROUND(CASE WHEN f_n > 0 THEN (f_sum - f_n * 32) * 5 / (f_n * 9) END, 2)
            AS DECIMAL(38,2)) AS avg_temperature_celsius,
       CAST(ROUND(CASE WHEN p_n > 0 THEN p_sum / p_n END, 2) AS DECIMAL(38,2))
         AS avg_precipitation_inches,
       CAST(ROUND(CASE WHEN p_n > 0 THEN p_sum * CAST(25.4 AS DECIMAL(3,1)) / p_n END, 2)
            AS DECIMAL(38,2)) AS avg_precipitation_millimeters,
       d.max_wind_speed_100m_mph
FROM d LEFT JOIN s ON s.primary_city = d.city_name AND s.country = d.country_desc
                  AND s.date = d.date"""),
    ("analytics", "orders_poi_v", "Dated order lines with point-of-interest details", """
SELECT o.*, p.placekey, p.location_name, p.longitude, p.latitude, p.street_address, p.city,
       p.top_category, p.sub_category, p.polygon_wkt
FROM analytics.orders_v o JOIN raw_pos.poi p ON p.location_id = o.location_id"""),
)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_layers(spark: SparkSession) -> None:
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")


def drop_name(spark: SparkSession, database: str, name: str) -> None:
    """Drop the name of an external table.  A managed table would lose its files, so it is refused."""
    table = f"{database}.{name}"
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table; rename or remove it first")
        spark.sql(f"DROP TABLE {table}")


def register_table(spark: SparkSession, database: str, name: str, location: str) -> None:
    """(Re)point a catalog table at Parquet data, without touching the files."""
    drop_name(spark, database, name)
    spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION {_quote(location)}")


def register_raw_tables(spark: SparkSession, locations: dict[str, str]) -> None:
    """Register raw tables; ``locations`` maps source table name to its Parquet path."""
    create_layers(spark)
    for database, name, source in RAW_TABLES:
        if source in locations:
            register_table(spark, database, name, locations[source])


def publish_views(spark: SparkSession, retired: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Create or replace every view, drop the ``retired`` (layer, name) ones, and list the published.

    Views that are neither published nor named as retired belong to others and stay.
    """
    for layer, name in retired:
        spark.sql(f"DROP VIEW IF EXISTS {layer}.{name}")
    for layer, name, comment, sql in VIEWS:
        note = f" COMMENT {_quote(comment)}" if comment else ""
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name}{note} AS {sql}")
    rows = []
    for layer, name, _, _ in VIEWS:
        info = spark.catalog.getTable(f"{layer}.{name}")
        rows.append((layer, name, len(spark.table(f"{layer}.{name}").columns),
                     bool(info.description)))
    schema = T.StructType([T.StructField("layer", T.StringType()),
                           T.StructField("view_name", T.StringType()),
                           T.StructField("column_count", T.IntegerType()),
                           T.StructField("has_comment", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def publish_layered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: register a data folder's raw tables and publish the layered views."""
    register_raw_tables(spark, {source: table_path(data_dir, source)
                                for _, _, source in RAW_TABLES})
    return publish_views(spark)


def setup_environment(spark: SparkSession, landing_root: str, target_root: str,
                      third_party_dir: str | None = None) -> DataFrame:
    """Build the environment from CSV landing folders in one repeatable run.

    Creates the layer databases, loads the eight raw tables into a new run
    folder, points the raw table names at it, attaches third-party weather
    and POI data from ``third_party_dir`` (empty tables when not given), and
    publishes the views.  A rerun loads again and repoints the names, so it leaves the
    same state and never duplicates rows.
    """
    create_layers(spark)
    written = csv_load.load_tables(spark, landing_root, csv_load.new_run_dir(target_root))
    locations = dict(written)
    if third_party_dir:
        for source in ("weather_day", "poi"):
            locations[source] = table_path(third_party_dir, source)
    else:
        empty = csv_load.new_run_dir(target_root)
        for source in ("weather_day", "poi"):
            locations[source] = f"{empty}/{source}"
            spark.createDataFrame([], schemas.schema(source)).write.parquet(locations[source])
    register_raw_tables(spark, locations)
    publish_views(spark)
    layer_of = {source: database for database, _, source in RAW_TABLES}
    counts = csv_load.row_counts(spark, written)
    mapping = spark.createDataFrame([(t, layer_of[t]) for t in written],
                                    "table_name string, layer string")
    log.info("setup complete: %d raw tables loaded", len(written))
    return counts.join(mapping, "table_name").select("layer", "table_name", "row_count")


WEATHER_DATABASE = "weather_source"
WEATHER_TABLE = "history_day"


def attach_weather(spark: SparkSession, data_dir: str) -> str:
    """Register the weather files in place under their own database."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WEATHER_DATABASE}")
    register_table(spark, WEATHER_DATABASE, WEATHER_TABLE, table_path(data_dir, "weather_day"))
    return f"{WEATHER_DATABASE}.{WEATHER_TABLE}"


def detach_weather(spark: SparkSession) -> None:
    """Drop the name, and its database unless it holds more; the files stay where they are."""
    drop_name(spark, WEATHER_DATABASE, WEATHER_TABLE)
    if spark.catalog.databaseExists(WEATHER_DATABASE) and not spark.catalog.listTables(WEATHER_DATABASE):
        spark.sql(f"DROP DATABASE {WEATHER_DATABASE}")


def attach_external_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: attach the weather dataset, read it, and detach it again.

    The returned DataFrame was resolved while attached and reads the files
    directly, so it stays valid after the names are dropped.
    """
    name = attach_weather(spark, data_dir)
    try:
        rows = spark.table(name).select(*schemas.schema("weather_day").fieldNames())
        rows.schema
    finally:
        detach_weather(spark)
    return rows


# Reference SQL (DuckDB dialect): the attached table returns the weather rows unchanged.
ATTACH_EXTERNAL_WEATHER_SQL = "SELECT * FROM weather_day"

#: Published views with their column counts; only analytics views carry comments.
PUBLISH_LAYERED_VIEWS_SQL = """
SELECT * FROM (VALUES
  ('harmonized', 'orders_v', 32, false),
  ('harmonized', 'customer_loyalty_metrics_v', 9, false),
  ('harmonized', 'menu_v', 15, false),
  ('harmonized', 'daily_weather_v', 10, false),
  ('analytics', 'orders_v', 33, true),
  ('analytics', 'customer_loyalty_metrics_v', 9, true),
  ('analytics', 'menu_v', 14, true),
  ('analytics', 'daily_city_metrics_v', 9, true),
  ('analytics', 'orders_poi_v', 42, true))
  AS v(layer, view_name, column_count, has_comment)
"""
