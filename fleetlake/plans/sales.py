"""Sales reports over the dated order lines.

Every report is a grouped aggregate over ``orders_dated_view``.  Spark plans
each as a partial (map-side) aggregate followed by one shuffle on the
grouping keys, so a hot key such as the best-selling drink is combined on
each executor before it moves.  Distinct counts use Spark's two-phase plan
(group and distinct keys first), which also keeps hot groups from landing
in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.dates import as_date, date_range_filter, month_label
from fleetlake.plans.orders import ORDERS_DATED_VIEW_SQL, ORDERS_VIEW_SQL, orders_dated_view, \
    orders_view
from fleetlake.sources.order_layout import tables_between
from fleetlake.sources.tables import Tables


def daily_sales_report(orders_dated: DataFrame, country: str, city: str,
                       start: dt.date, end: dt.date) -> DataFrame:
    """Line sales per day of one city; days without orders are absent."""
    return (
        orders_dated.where((F.col("country") == country) & (F.col("primary_city") == city))
        .where(date_range_filter("order_ts", start, end))
        .groupBy("date").agg(F.sum("price").alias("daily_sales"))
        .orderBy("date")
    )


def daily_sales(spark: SparkSession, data_dir: str, country: str = "Berelja",
                city: str = "Monpaja", start: dt.date = dt.date(2022, 2, 10),
                end: dt.date = dt.date(2022, 2, 28), orders_dir: str | None = None) -> DataFrame:
    """Job: daily line sales of one city over an inclusive date range.

    With ``orders_dir``, a folder from ``write_orders_by_date``, only the files of
    those days are read.
    """
    t = tables_between(spark, data_dir, start, end, orders_dir)
    return daily_sales_report(orders_dated_view(t), country, city, start, end)


def sales_by_brand_month_report(orders_dated: DataFrame) -> DataFrame:
    return (
        orders_dated.groupBy("truck_brand_name", month_label("date").alias("month"))
        .agg(F.sum("price").alias("total_sales"),
             F.count_distinct("order_id").alias("order_count"),
             F.count(F.lit(1)).alias("line_count"),
             F.sum("quantity").alias("units"))
    )


def sales_by_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly sales, orders, lines and units per truck brand."""
    return sales_by_brand_month_report(orders_dated_view(Tables(spark, data_dir)))


def franchise_sales_report(orders_dated: DataFrame) -> DataFrame:
    """Orders, then trucks, are reduced to a row each, so nothing is counted distinct."""
    keys = ["franchise_id", "franchisee_first_name", "franchisee_last_name", "year"]
    per_order = orders_dated.groupBy(*keys[:3], F.year("date").alias("year"), "truck_id", "order_id").agg(
        F.sum("price").alias("sales"), F.max("franchise_flag").alias("flag"))
    per_truck = per_order.groupBy(*keys, "truck_id").agg(
        F.sum("sales").alias("sales"), F.count("order_id").alias("orders"), F.max("flag").alias("flag"))
    return per_truck.groupBy(*keys).agg(
        F.sum("sales").alias("total_sales"), F.sum("orders").alias("order_count"),
        F.count("truck_id").alias("truck_count"), F.max("flag").alias("franchise_flag_max"))


def franchise_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: yearly sales, orders and selling trucks per franchise."""
    return franchise_sales_report(orders_dated_view(Tables(spark, data_dir)))


def menu_item_margin_report(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin per item; each line meets every menu row of its item.

    Lines are summed per item first, so the join sees one row per item.
    """
    costs = menu.select(F.col("menu_item_id").alias("m_item"), "cost_of_goods_usd")
    items = orders.groupBy("menu_item_id", "menu_item_name").agg(
        F.sum("quantity").alias("sold"), F.sum("price").alias("paid"))
    pairs = items.join(costs, F.col("menu_item_id") == F.col("m_item"))
    return (
        pairs.groupBy("menu_item_id", "menu_item_name")
        .agg(F.sum("sold").cast(items.schema["sold"].dataType).alias("units"),
             F.sum("paid").alias("revenue"),
             F.sum(F.col("sold") * F.col("cost_of_goods_usd")).cast("decimal(38,4)")
             .alias("cost"))
        .withColumn("gross_margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,4)"))
    )


def menu_item_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: units, revenue, cost of goods and gross margin per menu item."""
    t = Tables(spark, data_dir)
    return menu_item_margin_report(orders_view(t), t.menu)


def truck_daily_sales_report(orders_dated: DataFrame) -> DataFrame:
    """Lines are first reduced to a row per order, so orders need no distinct counts."""
    keys = ["truck_id", "date", "primary_city"]
    per_order = orders_dated.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("order_sales"),
        F.max(F.col("customer_id").isNotNull()).alias("member"))
    return (
        per_order.groupBy(*keys)
        .agg(F.sum("lines").alias("line_count"), F.count("order_id").alias("order_count"),
             F.sum("order_sales").alias("sales"), F.count_if("member").alias("member_orders"))
        .select("truck_id", "date", "primary_city", "line_count", "order_count", "sales",
                "member_orders")
    )


def truck_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: lines, orders, sales and member orders per truck and day."""
    return truck_daily_sales_report(orders_dated_view(Tables(spark, data_dir)))


def top_items_per_city_report(orders_dated: DataFrame, k: int = 5) -> DataFrame:
    """The k items with most units per city and year.

    The ranking window partitions by (city, year) over one row per sold
    item, so each window holds at most the menu's size; Spark applies the
    rank limit before the window's shuffle.
    """
    items = (
        orders_dated.groupBy("primary_city", F.year("date").alias("year"), "menu_item_id")
        .agg(F.sum("quantity").alias("units"), F.sum("price").alias("sales"),
             F.min("menu_item_name").alias("menu_item_name"))
    )
    order = Window.partitionBy("primary_city", "year").orderBy(
        F.col("units").desc_nulls_last(), F.col("sales").desc_nulls_last(),
        F.col("menu_item_id").asc_nulls_last())
    return (
        items.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("primary_city", "year", "rank", "menu_item_id", "menu_item_name", "units",
                "sales")
    )


def top_items_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the five items with most units sold per city and year."""
    return top_items_per_city_report(orders_dated_view(Tables(spark, data_dir)))


def member_sales_share_report(orders_dated: DataFrame) -> DataFrame:
    member_price = F.when(F.col("customer_id").isNotNull(), F.col("price"))
    grouped = (
        orders_dated.groupBy("primary_city", "country", month_label("date").alias("month"))
        .agg(F.sum("price").alias("total_sales"),
             F.coalesce(F.sum(member_price), F.lit(0).cast("decimal(38,4)"))
             .cast("decimal(38,4)").alias("member_sales"))
    )
    total = F.col("total_sales").cast("double")
    share = F.when(F.col("total_sales").isNull() | (F.col("total_sales") == 0), F.lit(None)) \
        .otherwise(F.col("member_sales").cast("double") / total)
    return grouped.withColumn("member_share", share.cast("double"))


def member_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: members' share of monthly line sales per city."""
    return member_sales_share_report(orders_dated_view(Tables(spark, data_dir)))


def approx_distinct_customers_report(orders_dated: DataFrame,
                                     relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying members per city and month.

    Sketches merge map-side, so the cost stays one pass with a tiny shuffle
    however much history there is; the set of groups is exact.
    """
    return (
        orders_dated.where(F.col("customer_id").isNotNull())
        .groupBy("primary_city", "country", month_label("date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd=relative_sd)
             .cast("bigint").alias("approx_customers"))
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: approximate distinct buying members per city and month."""
    return approx_distinct_customers_report(orders_dated_view(Tables(spark, data_dir)))


def order_total_quantiles_report(headers: DataFrame, trucks: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of order totals per truck city.

    Distinct header rows are taken over the projected columns: rows equal in
    ``order_id`` are copies, so this equals distinct whole rows while reading
    three columns.  ``percentile_approx`` returns values of the column with
    rank error at most n / accuracy.
    """
    orders = headers.select("order_id", "truck_id", "order_total") \
        .where(F.col("order_total").isNotNull()).distinct()
    joined = orders.join(trucks.select("truck_id", "primary_city"), "truck_id")
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    return (
        joined.groupBy("primary_city")
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
        .select("primary_city", "order_count",
                *[F.col("q")[i].cast("decimal(38,4)").alias(name)
                  for i, name in enumerate(("p50", "p90", "p99"))])
    )


def order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: approximate order-total quantiles per city."""
    t = Tables(spark, data_dir)
    return order_total_quantiles_report(t.order_header, t.truck)


def sales_by_hour_report(orders_dated: DataFrame) -> DataFrame:
    """Orders, lines and sales per city, weekday and hour of the order time.

    Weekday is 1 (Sunday) to 7 (Saturday).  The shape of a city's trading
    week, for staffing trucks and planning shifts.
    """
    return (
        orders_dated.groupBy("primary_city", F.dayofweek("order_ts").alias("day_of_week"),
                             F.hour("order_ts").alias("hour"))
        .agg(F.count_distinct("order_id").alias("order_count"),
             F.count(F.lit(1)).alias("line_count"),
             F.sum("price").alias("sales"))
    )


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: orders, lines and sales per city, weekday and hour."""
    return sales_by_hour_report(orders_dated_view(Tables(spark, data_dir)))


def member_rfm_report(orders_dated: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary value per loyalty member.

    recency_days counts days from the member's last order date to ``as_of``;
    frequency is distinct orders; monetary is line sales.  Lines are reduced
    per member map-side, so a very active member never sits in one task.
    """
    return (
        orders_dated.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("date").alias("last_order_date"),
             F.count_distinct("order_id").alias("frequency"),
             F.sum("price").alias("monetary"))
        .select("customer_id", "last_order_date",
                F.datediff(F.lit(as_date(as_of)), F.col("last_order_date")).alias("recency_days"),
                "frequency", "monetary")
    )


def member_rfm(spark: SparkSession, data_dir: str,
               as_of: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Job: recency, frequency and monetary value per loyalty member."""
    return member_rfm_report(orders_dated_view(Tables(spark, data_dir)), as_of)


def _city_orders(headers: DataFrame, trucks: DataFrame, *cols: str) -> DataFrame:
    """Distinct orders with their truck's city (rows equal in order_id are copies)."""
    orders = headers.select("order_id", "truck_id", "order_ts", "order_total", *cols).distinct()
    return orders.join(trucks.select("truck_id", "primary_city"), "truck_id")


def discount_effect_report(headers: DataFrame, trucks: DataFrame) -> DataFrame:
    """Orders and order totals per city, month and discount code ('none' without one)."""
    orders = _city_orders(headers, trucks, "discount_id")
    code = F.coalesce(F.nullif(F.trim("discount_id"), F.lit("")), F.lit("none"))
    return (
        orders.groupBy("primary_city", month_label("order_ts").alias("month"),
                       code.alias("discount_code"))
        .agg(F.count(F.lit(1)).alias("order_count"),
             F.sum("order_total").alias("order_total_sum"))
    )


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: orders and totals with and without each discount code, per city and month."""
    t = Tables(spark, data_dir)
    return discount_effect_report(t.order_header, t.truck)


def channel_mix_report(headers: DataFrame, trucks: DataFrame) -> DataFrame:
    """Orders and totals per city, month and order channel, with the channel's share."""
    orders = _city_orders(headers, trucks, "order_channel")
    per_channel = orders.groupBy("primary_city", month_label("order_ts").alias("month"),
                                 "order_channel") \
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("order_total").alias("order_total_sum"))
    month_total = Window.partitionBy("primary_city", "month")
    # the window holds one row per channel of one city-month
    return per_channel.withColumn(
        "order_share", F.col("order_count") / F.sum("order_count").over(month_total))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the share of orders per channel (POS, online, app), per city and month."""
    t = Tables(spark, data_dir)
    return channel_mix_report(t.order_header, t.truck)


_OD = f"({ORDERS_DATED_VIEW_SQL})"

# Reference SQL (DuckDB dialect) for the exact reports.
DAILY_SALES_SQL = f"""
SELECT date, SUM(price) AS daily_sales FROM {_OD} o
WHERE country = 'Berelja' AND primary_city = 'Monpaja'
  AND date BETWEEN DATE '2022-02-10' AND DATE '2022-02-28'
GROUP BY date ORDER BY date
"""

SALES_BY_BRAND_MONTH_SQL = f"""
SELECT truck_brand_name, strftime(date, '%Y-%m') AS month, SUM(price) AS total_sales,
       COUNT(DISTINCT order_id) AS order_count, COUNT(*) AS line_count,
       SUM(quantity) AS units
FROM {_OD} o GROUP BY truck_brand_name, strftime(date, '%Y-%m')
"""

FRANCHISE_SALES_SQL = f"""
SELECT franchise_id, franchisee_first_name, franchisee_last_name,
       CAST(year(date) AS INTEGER) AS year, SUM(price) AS total_sales,
       COUNT(DISTINCT order_id) AS order_count, COUNT(DISTINCT truck_id) AS truck_count,
       MAX(franchise_flag) AS franchise_flag_max
FROM {_OD} o
GROUP BY franchise_id, franchisee_first_name, franchisee_last_name, year(date)
"""

MENU_ITEM_MARGIN_SQL = f"""
SELECT o.menu_item_id, o.menu_item_name, SUM(o.quantity) AS units, SUM(o.price) AS revenue,
       SUM(o.quantity * m.cost_of_goods_usd) AS cost,
       SUM(o.price) - SUM(o.quantity * m.cost_of_goods_usd) AS gross_margin
FROM ({ORDERS_VIEW_SQL}) o JOIN menu m ON m.menu_item_id = o.menu_item_id
GROUP BY o.menu_item_id, o.menu_item_name
"""

TRUCK_DAILY_SALES_SQL = f"""
SELECT truck_id, date, primary_city, COUNT(*) AS line_count,
       COUNT(DISTINCT order_id) AS order_count, SUM(price) AS sales,
       COUNT(DISTINCT CASE WHEN customer_id IS NOT NULL THEN order_id END) AS member_orders
FROM {_OD} o GROUP BY truck_id, date, primary_city
"""

TOP_ITEMS_PER_CITY_SQL = f"""
WITH items AS (
  SELECT primary_city, CAST(year(date) AS INTEGER) AS year, menu_item_id,
         SUM(quantity) AS units, SUM(price) AS sales, MIN(menu_item_name) AS menu_item_name
  FROM {_OD} o GROUP BY primary_city, year(date), menu_item_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY primary_city, year
      ORDER BY units DESC NULLS LAST, sales DESC NULLS LAST, menu_item_id ASC) AS INTEGER) AS rank
  FROM items)
SELECT primary_city, year, rank, menu_item_id, menu_item_name, units, sales
FROM ranked WHERE rank <= 5
"""

MEMBER_SALES_SHARE_SQL = f"""
WITH g AS (
  SELECT primary_city, country, strftime(date, '%Y-%m') AS month, SUM(price) AS total_sales,
         COALESCE(SUM(CASE WHEN customer_id IS NOT NULL THEN price END), 0) AS member_sales
  FROM {_OD} o GROUP BY primary_city, country, strftime(date, '%Y-%m'))
SELECT primary_city, country, month, total_sales, member_sales,
       CASE WHEN total_sales IS NULL OR total_sales = 0 THEN NULL
            ELSE CAST(member_sales AS DOUBLE) / CAST(total_sales AS DOUBLE) END AS member_share
FROM g
"""

#: Exact distinct members per group; the approximate job is checked against it.
EXACT_DISTINCT_CUSTOMERS_SQL = f"""
SELECT primary_city, country, strftime(date, '%Y-%m') AS month,
       COUNT(DISTINCT customer_id) AS approx_customers
FROM {_OD} o WHERE customer_id IS NOT NULL
GROUP BY primary_city, country, strftime(date, '%Y-%m')
"""

SALES_BY_HOUR_SQL = f"""
SELECT primary_city, CAST(dayofweek(order_ts) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(order_ts) AS INTEGER) AS hour, COUNT(DISTINCT order_id) AS order_count,
       COUNT(*) AS line_count, SUM(price) AS sales
FROM {_OD} o GROUP BY primary_city, dayofweek(order_ts), hour(order_ts)
"""

MEMBER_RFM_SQL = f"""
SELECT customer_id, MAX(date) AS last_order_date,
       CAST(datediff('day', MAX(date), DATE '2023-01-01') AS INTEGER) AS recency_days,
       COUNT(DISTINCT order_id) AS frequency, SUM(price) AS monetary
FROM {_OD} o WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

_CITY_ORDERS_SQL = """
SELECT h.*, t.primary_city
FROM (SELECT DISTINCT order_id, truck_id, order_ts, order_total, {cols} FROM order_header) h
JOIN truck t ON t.truck_id = h.truck_id
"""

DISCOUNT_EFFECT_SQL = f"""
SELECT primary_city, strftime(order_ts, '%Y-%m') AS month,
       COALESCE(NULLIF(trim(discount_id, ' '), ''), 'none') AS discount_code,
       COUNT(*) AS order_count, SUM(order_total) AS order_total_sum
FROM ({_CITY_ORDERS_SQL.format(cols="discount_id")}) o
GROUP BY primary_city, strftime(order_ts, '%Y-%m'),
         COALESCE(NULLIF(trim(discount_id, ' '), ''), 'none')
"""

CHANNEL_MIX_SQL = f"""
WITH g AS (
  SELECT primary_city, strftime(order_ts, '%Y-%m') AS month, order_channel,
         COUNT(*) AS order_count, SUM(order_total) AS order_total_sum
  FROM ({_CITY_ORDERS_SQL.format(cols="order_channel")}) o
  GROUP BY primary_city, strftime(order_ts, '%Y-%m'), order_channel)
SELECT *, order_count / SUM(order_count) OVER (PARTITION BY primary_city, month) AS order_share
FROM g
"""


def truck_utilisation_report(headers: DataFrame) -> DataFrame:
    """Hours per truck and calendar day that at least one of its shifts covers.

    A shift that ends earlier than it starts passes midnight and is split
    there.  Within a day, each interval adds what lies beyond the furthest
    end of those that start before it, so overlaps count once.
    """
    def seconds(column: str):
        clock = F.trim(F.col(column))
        part = lambda i: F.split_part(clock, F.lit(":"), F.lit(i)).cast("int")
        valid = clock.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
        return F.when(valid, part(1) * 3600 + part(2) * 60 + part(3))

    day = F.to_date("order_ts")
    ordered_at = F.hour("order_ts") * 3600 + F.minute("order_ts") * 60 + F.second("order_ts")
    shifts = headers.select("truck_id", day.alias("day"), seconds("shift_start_time").alias("a"),
                            seconds("shift_end_time").alias("b"), ordered_at.alias("at")) \
        .where(F.col("a") != F.col("b")) \
        .select("truck_id", F.when((F.col("b") < F.col("a")) & (F.col("at") < F.col("b")),
                                   F.date_sub("day", 1)).otherwise(F.col("day")).alias("day"), "a", "b").distinct()
    span = lambda date, a, b: F.struct(date.alias("date"), a.alias("a"), b.alias("b"))
    night = F.array(span(F.col("day"), F.col("a"), F.lit(86400)),
                    span(F.date_add("day", 1), F.lit(0), F.col("b")))
    spans = shifts.select("truck_id", F.inline(F.when(F.col("b") < F.col("a"), night).otherwise(
        F.array(span(F.col("day"), F.col("a"), F.col("b")))))).where("a < b")
    before = Window.partitionBy("truck_id", "date").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("b") - F.greatest("a", F.coalesce(F.max("b").over(before), F.lit(0))))
    return (spans.withColumn("new", new).groupBy("truck_id", "date")
            .agg((F.sum("new") / 3600.0).cast("double").alias("active_hours")))


def truck_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: active shift hours per truck and day."""
    return truck_utilisation_report(Tables(spark, data_dir).order_header)
