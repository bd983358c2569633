"""Menu prices over time, and what brands earn at the costs valid on each order's date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.dates import month_label
from fleetlake.operators.asof import asof_join
from fleetlake.plans.orders import ORDERS_DATED_VIEW_SQL, orders_dated_view
from fleetlake.session import checkpoint_root
from fleetlake.sources.tables import Tables

PRICES = ("sale_price_usd", "cost_of_goods_usd")
#: Days compared on each side of a price change.
PRICE_SPAN = 28


def menu_versions(versions: DataFrame) -> DataFrame:
    """One version per menu item and date: of those delivered for the same date, the last."""
    return versions.groupBy("menu_item_id", "valid_from").agg(
        F.max_by(F.struct(*PRICES), "menu_version_id").alias("_last")).select(
        "menu_item_id", "valid_from", "_last.*")


def menu_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: periods of unchanged price and cost per menu item, with the margin and its change.

    Versions that repeat the prices before them are merged into one period.
    """
    by_date = Window.partitionBy("menu_item_id").orderBy("valid_from")
    prices = F.struct(*PRICES)
    changed = menu_versions(Tables(spark, data_dir).menu_version).withColumn(
        "_same", F.lag(prices).over(by_date).eqNullSafe(prices)).where("not _same")
    margin = F.col("sale_price_usd") - F.col("cost_of_goods_usd")
    money = lambda c: c.cast("decimal(38,4)")
    return changed.withColumn("margin_usd", money(margin)).select(
        "menu_item_id", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"), *PRICES, "margin_usd",
        money(F.col("margin_usd") - F.lag("margin_usd").over(by_date)).alias("margin_change_usd"))


def sale_price_changes(periods: DataFrame) -> DataFrame:
    """Those of the ``menu_price_changes`` at which the sale price went from one known value to another.

    ``previous_change`` and ``next_change`` are the dates of the item's neighbouring ones.
    """
    by_date = Window.partitionBy("menu_item_id").orderBy("valid_from")
    before = F.lag("sale_price_usd").over(by_date)
    return (periods.select("menu_item_id", "valid_from", before.alias("old_price_usd"), F.col("sale_price_usd").alias("new_price_usd"))
            .where("old_price_usd != new_price_usd")
            .select("*", F.lag("valid_from").over(by_date).alias("previous_change"),
                    F.lead("valid_from").over(by_date).alias("next_change")))


def price_change_effect_report(periods: DataFrame, orders_dated: DataFrame, span: int = PRICE_SPAN) -> DataFrame:
    """Units sold per day in the ``span`` days before and after each change of a sale price.

    Days that belong to another price of the item, or on which nothing at all was recorded
    yet or any more, are left out.  Lines are first summed per item and day; each change then
    looks up its own days, so no range of dates is compared with another.
    """
    checkpoint_root(orders_dated.sparkSession)
    daily = orders_dated.where("date is not null").groupBy("menu_item_id", "date").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")).checkpoint()
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    day = F.explode(F.sequence(F.date_sub("valid_from", span), F.date_add("valid_from", span - 1)))
    changes = sale_price_changes(periods)
    days = changes.select("menu_item_id", "valid_from", "previous_change", "next_change", day.alias("date")).where(
        F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        & (F.col("previous_change").isNull() | (F.col("date") >= F.col("previous_change")))
        & (F.col("next_change").isNull() | (F.col("date") < F.col("next_change"))))
    sold = days.join(daily, ["menu_item_id", "date"], "left")
    sides = {"before": F.col("date") < F.col("valid_from"), "after": F.col("date") >= F.col("valid_from")}
    totals = sold.groupBy("menu_item_id", "valid_from").agg(
        *[F.count_if(side).alias(f"n_{name}") for name, side in sides.items()],
        *[F.sum(F.when(side, F.coalesce("units", F.lit(0)))).cast("double").alias(f"units_{name}") for name, side in sides.items()])
    return changes.join(totals, ["menu_item_id", "valid_from"], "left").select(
        "menu_item_id", "valid_from", "old_price_usd", "new_price_usd",
        *[F.coalesce(f"n_{name}", F.lit(0)).cast("int").alias(f"days_{name}") for name in sides],
        *[F.try_divide(f"units_{name}", f"n_{name}").alias(f"units_per_day_{name}") for name in sides])


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: units of an item sold per day before and after each change of its price."""
    return price_change_effect_report(menu_price_changes(spark, data_dir), orders_dated_view(Tables(spark, data_dir)))


def brand_margin_report(orders_dated: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly revenue, cost and margin per brand, and the sales for which no cost is known.

    Lines are first summed per brand, item and day, so the costs join a table that
    does not grow with the number of orders.
    """
    counted = F.col("quantity").isNotNull()
    daily = orders_dated.groupBy("truck_brand_name", "menu_item_id", "date").agg(
        F.sum(F.when(counted, F.col("price"))).alias("costed"), F.sum("quantity").alias("units"),
        F.sum(F.when(~counted, F.col("price"))).alias("uncounted"))
    costs = menu_versions(versions).select("menu_item_id", "valid_from", "cost_of_goods_usd")
    cost = F.col("version.cost_of_goods_usd")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)")
    known = cost.isNotNull()
    return (asof_join(daily, costs, "menu_item_id", "date", "valid_from", "version")
            .groupBy("truck_brand_name", month_label("date").alias("month")).agg(
                money(F.when(known, F.col("costed"))).alias("revenue"),
                money(F.col("units") * cost.cast("decimal(18,4)")).alias("cost"),
                money(F.coalesce("uncounted", F.lit(0)) + F.when(known, 0).otherwise(F.coalesce("costed", F.lit(0))))
                .alias("uncosted_sales"))
            .select("truck_brand_name", "month", "revenue", "cost",
                    (F.col("revenue") - F.col("cost")).cast("decimal(38,4)").alias("gross_margin"), "uncosted_sales"))


def brand_margin_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly gross margin per truck brand at the cost valid on each order's date."""
    t = Tables(spark, data_dir)
    return brand_margin_report(orders_dated_view(t), t.menu_version)


# Reference SQL (DuckDB dialect).
MENU_PRICE_CHANGES_SQL = """
WITH v AS (SELECT * FROM menu_version QUALIFY row_number() OVER (
             PARTITION BY menu_item_id, valid_from ORDER BY menu_version_id DESC) = 1),
c AS (SELECT * FROM v WINDOW o AS (PARTITION BY menu_item_id ORDER BY valid_from)
      QUALIFY lag(menu_version_id) OVER o IS NULL
        OR lag(sale_price_usd) OVER o IS DISTINCT FROM sale_price_usd
        OR lag(cost_of_goods_usd) OVER o IS DISTINCT FROM cost_of_goods_usd)
SELECT menu_item_id, valid_from, lead(valid_from) OVER o AS valid_to, sale_price_usd, cost_of_goods_usd,
       sale_price_usd - cost_of_goods_usd AS margin_usd,
       sale_price_usd - cost_of_goods_usd - lag(sale_price_usd - cost_of_goods_usd) OVER o AS margin_change_usd
FROM c WINDOW o AS (PARTITION BY menu_item_id ORDER BY valid_from)
"""

BRAND_MARGIN_BY_MONTH_SQL = f"""
WITH o AS ({ORDERS_DATED_VIEW_SQL}),
v AS (SELECT * FROM menu_version QUALIFY row_number() OVER (
        PARTITION BY menu_item_id, valid_from ORDER BY menu_version_id DESC) = 1),
x AS (SELECT o.*, v.cost_of_goods_usd AS unit_cost
      FROM o ASOF LEFT JOIN v ON v.menu_item_id = o.menu_item_id AND v.valid_from <= o.date)
SELECT truck_brand_name, strftime(date, '%Y-%m') AS month,
       COALESCE(SUM(price) FILTER (quantity * unit_cost IS NOT NULL), 0) AS revenue,
       COALESCE(SUM(quantity * CAST(unit_cost AS DECIMAL(18,4))), 0) AS cost,
       COALESCE(SUM(price) FILTER (quantity * unit_cost IS NOT NULL), 0)
         - COALESCE(SUM(quantity * CAST(unit_cost AS DECIMAL(18,4))), 0) AS gross_margin,
       COALESCE(SUM(price) FILTER (quantity * unit_cost IS NULL), 0) AS uncosted_sales
FROM x GROUP BY truck_brand_name, strftime(date, '%Y-%m')
"""

PRICE_CHANGE_EFFECT_SQL = f"""
WITH p AS (SELECT *, lag(sale_price_usd) OVER (PARTITION BY menu_item_id ORDER BY valid_from) AS old
           FROM ({MENU_PRICE_CHANGES_SQL}) m),
c AS (SELECT menu_item_id, valid_from, old, sale_price_usd AS new, lag(valid_from) OVER o AS prev, lead(valid_from) OVER o AS next
      FROM p WHERE old <> sale_price_usd WINDOW o AS (PARTITION BY menu_item_id ORDER BY valid_from)),
o AS MATERIALIZED (SELECT date, menu_item_id, quantity FROM ({ORDERS_DATED_VIEW_SQL}) v),
b AS (SELECT c.*, greatest(valid_from - 28, prev, (SELECT MIN(date) FROM o)) AS b0,
             least(valid_from, (SELECT MAX(date) FROM o) + 1) AS b1,
             greatest(valid_from, (SELECT MIN(date) FROM o)) AS a0,
             least(valid_from + 28, next, (SELECT MAX(date) FROM o) + 1) AS a1 FROM c),
d AS (SELECT *, greatest(date_diff('day', CAST(b0 AS DATE), CAST(b1 AS DATE)), 0) AS nb,
             greatest(date_diff('day', CAST(a0 AS DATE), CAST(a1 AS DATE)), 0) AS na FROM b)
SELECT d.menu_item_id, valid_from, old AS old_price_usd, new AS new_price_usd,
       CAST(nb AS INTEGER) AS days_before, CAST(na AS INTEGER) AS days_after,
       COALESCE(SUM(quantity) FILTER (date >= b0 AND date < b1), 0) / CAST(nullif(nb, 0) AS DOUBLE) AS units_per_day_before,
       COALESCE(SUM(quantity) FILTER (date >= a0 AND date < a1), 0) / CAST(nullif(na, 0) AS DOUBLE) AS units_per_day_after
FROM d LEFT JOIN o ON o.menu_item_id = d.menu_item_id AND o.date BETWEEN valid_from - 28 AND valid_from + 28
GROUP BY d.menu_item_id, valid_from, old, new, nb, na
"""
