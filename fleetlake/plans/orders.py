"""Harmonized order views and the member order report.

``orders_view`` is the central fact view: one row per order line, joined to
its order header, truck, menu item, franchise and location, and optionally to
the loyalty member.  The join order is chosen for scale: the fixed-size
dimensions (truck, franchise, location) filter the headers first through
broadcast hash joins, the optional member join runs on the headers (smaller
than the lines), and only then are the lines joined, so the largest table is
shuffled exactly once, on ``order_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.tables import Tables

ORDERS_VIEW_COLUMNS = (
    "order_id", "truck_id", "order_ts", "order_detail_id", "line_number",
    "truck_brand_name", "menu_type", "primary_city", "region", "country",
    "franchise_flag", "franchise_id", "franchisee_first_name", "franchisee_last_name",
    "location_id", "customer_id", "first_name", "last_name", "e_mail", "phone_number",
    "children_count", "gender", "marital_status", "menu_item_id", "menu_item_name",
    "quantity", "unit_price", "price", "order_amount", "order_tax_amount",
    "order_discount_amount", "order_total",
)

#: Fewest salt values over which non-member orders are spread in the member join.
NULL_KEY_MIN_SPREAD = 64


def null_key_spread(spark: SparkSession) -> int:
    """Salt values for NULL member keys: at least the join's shuffle partitions."""
    conf = spark.conf
    initial = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    partitions = int(initial) if initial else int(conf.get("spark.sql.shuffle.partitions"))
    return max(NULL_KEY_MIN_SPREAD, partitions)

CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "e_mail", "phone_number",
                    "children_count", "gender", "marital_status")


def orders_view(t: Tables, places: DataFrame | None = None,
                arrange: Callable[[DataFrame], DataFrame] | None = None, whole: bool = False) -> DataFrame:
    """One row per matched order line; repeated input rows multiply.

    A line needs a header, a truck, a menu item, the truck's franchise and
    the header's location (compared as doubles, so 7.5 never matches 7).
    The member columns are NULL when no loyalty row has the header's
    customer id.

    ``places`` holds details of locations by ``p_location_id``; their columns come
    last, and lines at other locations drop out.  ``arrange`` deals the lines anew,
    to be written in some order.  Both move whole lines, so they meet them while
    these are narrow: what the small truck, franchise and menu tables add comes later.
    ``whole`` has them come later too, for readers of every line and column.  Reports on
    some cities leave it off, since trucks that are joined early keep other orders from moving.
    """
    h = t.order_header.select(
        "order_id", "truck_id", F.col("location_id").alias("h_location_id"),
        F.col("customer_id").alias("h_customer_id"), "order_ts", "order_amount",
        "order_tax_amount", "order_discount_amount", "order_total")
    trucks = t.truck.select("truck_id", "primary_city", "region", "country",
                            "franchise_flag", F.col("franchise_id").alias("t_franchise_id"))
    franchise = t.franchise.select(
        F.col("franchise_id").alias("f_franchise_id"),
        F.col("first_name").alias("franchisee_first_name"),
        F.col("last_name").alias("franchisee_last_name"))
    location = t.pos_location.select(
        "location_id", F.col("location_id").cast("double").alias("l_location_key"))
    details = [c for c in places.columns if c != "p_location_id"] if places is not None else []
    if places is not None:  # so that orders elsewhere don't move
        location = location.join(places.select("p_location_id"), F.col("location_id") == F.col("p_location_id"), "left_semi")
    late = whole or places is not None or arrange is not None
    members = t.customer_loyalty.select(*CUSTOMER_COLUMNS)
    lines = t.order_detail.select("order_detail_id", F.col("order_id").alias("d_order_id"),
                                  "menu_item_id", "line_number", "quantity", "unit_price",
                                  "price")
    menu = t.menu.select(F.col("menu_item_id").alias("m_menu_item_id"), "truck_brand_name",
                         "menu_type", "menu_item_name")

    # Non-member orders (NULL customer id) never match a member but would all
    # hash to one partition of the member join; a salt spreads them out.
    # Members carry salt 0, which every member order also has; it is derived from
    # the id, as the optimizer would drop a constant from the shuffle keys.
    spread = null_key_spread(t.spark)
    salt = F.when(F.col("h_customer_id").isNull(),
                  F.pmod(F.xxhash64("order_id"), F.lit(spread))).otherwise(F.lit(0))
    members = members.withColumn("_m_salt", F.when(
        F.col("customer_id").isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long"))
    if late:  # a shuffle join would move the lines again
        trucks, franchise, menu = F.broadcast(trucks), F.broadcast(franchise), F.broadcast(menu)

    def with_truck(rows: DataFrame) -> DataFrame:
        return rows.join(trucks, "truck_id").join(franchise, F.col("t_franchise_id") == F.col("f_franchise_id"))

    def with_members(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_h_salt", salt.cast("long")).join(
            members, (F.col("h_customer_id") == members["customer_id"]) & (F.col("_h_salt") == F.col("_m_salt")), "left"
        ).drop("_h_salt", "_m_salt")

    headers = (h if late else with_truck(h)).join(location, F.col("h_location_id") == F.col("l_location_key"))
    if late:  # orders move with all their columns, so those of non-members are read apart and don't move to members
        headers = with_members(headers.where("h_customer_id is not null")).unionByName(
            headers.where("h_customer_id is null"), allowMissingColumns=True)
    else:
        headers = with_members(headers)
    headers = headers.drop("h_customer_id", "h_location_id", "l_location_key")
    joined = lines.join(headers, F.col("d_order_id") == F.col("order_id"))
    if places is not None:
        joined = joined.join(places, F.col("location_id") == F.col("p_location_id"))
    if arrange:
        joined = arrange(joined.drop("d_order_id"))
    if late:
        joined = with_truck(joined)
    joined = joined.join(menu, F.col("menu_item_id") == F.col("m_menu_item_id"))
    return joined.select(
        "order_id", "truck_id", "order_ts", "order_detail_id", "line_number",
        "truck_brand_name", "menu_type", "primary_city", "region", "country",
        "franchise_flag", F.col("t_franchise_id").alias("franchise_id"),
        "franchisee_first_name", "franchisee_last_name", "location_id",
        *CUSTOMER_COLUMNS, "menu_item_id", "menu_item_name", "quantity", "unit_price",
        "price", "order_amount", "order_tax_amount", "order_discount_amount", "order_total", *details)


def orders_dated_view(t: Tables, places: DataFrame | None = None,
                      arrange: Callable[[DataFrame], DataFrame] | None = None, whole: bool = False) -> DataFrame:
    """``orders_view`` with the calendar date of ``order_ts`` first."""
    return orders_view(t, places, arrange, whole).select(F.to_date("order_ts").alias("date"), "*")


LOYALTY_GROUP = ("customer_id", "city", "country", "first_name", "last_name",
                 "phone_number", "e_mail")


def loyalty_metrics_view(t: Tables) -> DataFrame:
    """Spend (header totals) and distinct visited locations per member row group.

    Both sides are reduced before the join: headers to one row per customer
    id (sum and distinct locations, combined map-side), member rows to one
    row per distinct member row with its number of copies.  A member row
    repeated n times counts the member's orders n times, as the bag join
    would, so the spend is the customer's sum times n; no aggregation runs
    after the join.
    """
    per_customer = (
        t.order_header.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("order_total").alias("order_total_sum"),
             F.sort_array(F.collect_set("location_id")).alias("visited_location_ids_array"))
    )
    # hash-partitioning on customer_id serves both the member grouping and
    # the join, so the member rows are shuffled once
    members = (
        t.customer_loyalty.where(F.col("customer_id").isNotNull())
        .repartition("customer_id")
        .groupBy(*LOYALTY_GROUP).agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        members.join(per_customer, "customer_id")
        .select(*LOYALTY_GROUP,
                (F.col("order_total_sum") * F.col("_copies")).cast("decimal(38,4)")
                .alias("total_sales"),
                "visited_location_ids_array")
    )


def customer_orders_report(orders_dated: DataFrame, metrics: DataFrame) -> DataFrame:
    """Distinct orders and line sales per (member, name), most orders first.

    Each line joins every metrics row of its member, so a member with two
    metrics rows of the same name has its sales doubled.  Both sides are
    reduced to one row per member before the join: order count and sales
    per customer, and the number of metrics rows per (customer, name).
    """
    per_customer = (
        orders_dated.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("order_count"),
             F.sum("price").alias("sales"))
    )
    names = (
        metrics.select("customer_id",
                       F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
                       .alias("name"))
        .groupBy("customer_id", "name")
        .agg(F.count(F.lit(1)).alias("metric_rows"))
    )
    return (
        per_customer.join(names, "customer_id")
        .select("customer_id", "name", "order_count",
                (F.col("sales") * F.col("metric_rows")).cast("decimal(38,4)")
                .alias("total_sales"))
        .orderBy(F.col("order_count").desc(), F.col("customer_id").asc(),
                 F.col("name").asc_nulls_last())
    )


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the harmonized order lines of a data folder."""
    return orders_view(Tables(spark, data_dir))


def orders_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the dated order lines of a data folder."""
    return orders_dated_view(Tables(spark, data_dir), whole=True)


def loyalty_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: member spend and visited locations of a data folder."""
    return loyalty_metrics_view(Tables(spark, data_dir))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: orders and line sales per loyalty member, most orders first."""
    t = Tables(spark, data_dir)
    return customer_orders_report(orders_dated_view(t), loyalty_metrics_view(t))


# Reference SQL (DuckDB dialect) stating what the views and report return.
ORDERS_VIEW_SQL = """
SELECT h.order_id, h.truck_id, h.order_ts, d.order_detail_id, d.line_number,
       m.truck_brand_name, m.menu_type, t.primary_city, t.region, t.country,
       t.franchise_flag, t.franchise_id, f.first_name AS franchisee_first_name,
       f.last_name AS franchisee_last_name, l.location_id, c.customer_id, c.first_name,
       c.last_name, c.e_mail, c.phone_number, c.children_count, c.gender,
       c.marital_status, d.menu_item_id, m.menu_item_name, d.quantity, d.unit_price,
       d.price, h.order_amount, h.order_tax_amount, h.order_discount_amount, h.order_total
FROM order_detail d
JOIN order_header h ON h.order_id = d.order_id
JOIN truck t ON t.truck_id = h.truck_id
JOIN menu m ON m.menu_item_id = d.menu_item_id
JOIN franchise f ON f.franchise_id = t.franchise_id
JOIN pos_location l ON CAST(l.location_id AS DOUBLE) = h.location_id
LEFT JOIN customer_loyalty c ON c.customer_id = h.customer_id
"""

ORDERS_DATED_VIEW_SQL = f"SELECT CAST(o.order_ts AS DATE) AS date, o.* FROM ({ORDERS_VIEW_SQL}) o"

LOYALTY_METRICS_VIEW_SQL = """
SELECT c.customer_id, c.city, c.country, c.first_name, c.last_name, c.phone_number,
       c.e_mail, SUM(h.order_total) AS total_sales,
       list_sort(list_distinct(list(h.location_id))) AS visited_location_ids_array
FROM customer_loyalty c
JOIN order_header h ON h.customer_id = c.customer_id
GROUP BY c.customer_id, c.city, c.country, c.first_name, c.last_name, c.phone_number, c.e_mail
"""

CUSTOMER_ORDERS_SQL = f"""
WITH o AS ({ORDERS_DATED_VIEW_SQL}), m AS ({LOYALTY_METRICS_VIEW_SQL})
SELECT o.customer_id, m.first_name || ' ' || m.last_name AS name,
       COUNT(DISTINCT o.order_id) AS order_count, SUM(o.price) AS total_sales
FROM o JOIN m ON m.customer_id = o.customer_id
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id, m.first_name || ' ' || m.last_name
ORDER BY order_count DESC, o.customer_id ASC, name ASC NULLS LAST
"""
