"""Plans for the coming days: what to buy for each city, and where to send the trucks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.dates import as_date
from fleetlake.plans.menu import menu_view
from fleetlake.plans.orders import orders_dated_view
from fleetlake.sources.tables import Tables

PLAN_DAYS = 14
PLAN_START = dt.date(2022, 12, 18)
#: Days after which a past sale counts half as much.
HALF_LIFE = 120
#: Places that a truck serves in a day.
STOPS = 2


def purchase_plan_report(t: Tables, start: dt.date | str = PLAN_START, days: int = PLAN_DAYS,
                         half_life: float = HALF_LIFE) -> DataFrame:
    """Portions of each ingredient that every city needs in the ``days`` from ``start`` on.

    The forecast is the mean per day since the city's first sale, in which older days fade.
    Lines are reduced to one row per city and menu item before they meet the ingredients.
    """
    start = as_date(start)
    past = t.override(order_header=t.order_header.where(F.col("order_ts") < F.lit(start.isoformat()).cast("timestamp_ntz")))
    fade = 0.5 ** (1 / half_life)
    age = F.date_diff(F.lit(start), "date")
    sold = orders_dated_view(past).groupBy("primary_city", "menu_item_id").agg(
        F.sum(F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)) * F.pow(F.lit(fade), age)).alias("units"),
        F.max(age).alias("age"))
    age_of_city = F.max("age").over(Window.partitionBy("primary_city"))
    weight = fade * (1 - F.pow(F.lit(fade), age_of_city)) / (1 - fade)
    per_day = sold.select("primary_city", "menu_item_id", (F.col("units") / weight).alias("per_day"))
    recipes = menu_view(t.menu).select("menu_item_id", F.explode("ingredients").alias("ingredient")).where(
        "ingredient is not null").distinct()
    return per_day.join(recipes, "menu_item_id").groupBy("primary_city", "ingredient").agg(
        F.greatest(F.sum("per_day") * days, F.lit(0.0)).alias("portions"))


def purchase_plan(spark: SparkSession, data_dir: str, start: dt.date | str = PLAN_START) -> DataFrame:
    """Job: forecast of the portions of each ingredient that every city needs in the next two weeks."""
    return purchase_plan_report(Tables(spark, data_dir), start)


def expected_sales(t: Tables) -> DataFrame:
    """Mean order total per truck and day at each location where the truck's kind of menu has sold, for each truck of the city."""
    trucks = t.truck.select("truck_id", "menu_type_id", "primary_city", "country").distinct()
    kinds = trucks.select("truck_id", "menu_type_id").distinct()
    days = t.order_header.distinct().groupBy("location_id", "truck_id", F.to_date("order_ts").alias("date")).agg(
        F.sum("order_total").alias("total"))
    sales = days.join(kinds, "truck_id").groupBy(F.col("location_id").alias("_at"), "menu_type_id").agg(
        (F.coalesce(F.sum("total"), F.lit(0)).cast("double") / F.count("*")).alias("expected_sales"))
    places = t.pos_location.select("location_id", F.col("city").alias("primary_city"), "country").distinct()
    return places.join(sales, F.col("location_id").cast("double") == F.col("_at")).join(
        trucks, ["primary_city", "country", "menu_type_id"]).select(
        "truck_id", "location_id", "primary_city", "country", "expected_sales")


def best_assignment(gain: np.ndarray) -> np.ndarray:
    """The column given to each row so that the sum of ``gain`` is highest, no column twice.

    Needs at least as many columns as rows.  Rows are placed one by one; each takes the
    cheapest chain of moves that frees a column, at prices that keep earlier choices best.
    """
    rows, columns = gain.shape
    cost = gain.max(initial=0.0) - gain
    row_price, column_price = np.zeros(rows), np.zeros(columns)
    column_of, row_of = np.full(rows, -1), np.full(columns, -1)
    for new in range(rows):
        way, source, closed = np.full(columns, np.inf), np.full(columns, -1), np.zeros(columns, dtype=bool)
        row, length = new, 0.0
        while row >= 0:
            reach = length + cost[row] - row_price[row] - column_price
            shorter = ~closed & (reach < way)
            way[shorter], source[shorter] = reach[shorter], row
            column = int(np.where(closed, np.inf, way).argmin())
            length, row = way[column], row_of[column]
            closed[column] = True
        passed = np.flatnonzero(closed & (row_of >= 0))
        row_price[new] += length
        row_price[row_of[passed]] += length - way[passed]
        column_price[passed] -= length - way[passed]
        while column >= 0:
            row = source[column]
            row_of[column] = row
            column_of[row], column = column, column_of[row]
    return column_of


def place_trucks(options: pd.DataFrame) -> pd.DataFrame:
    """The best placements of one city's trucks among ``options``: ``STOPS`` places a truck, one truck a place."""
    table = options.pivot(index="truck_id", columns="location_id", values="expected_sales").fillna(0.0)
    gain = np.repeat(table.to_numpy(), STOPS, axis=0)
    gain = np.hstack([gain, np.zeros((len(gain), len(gain)))])  # a stop may stay unused
    place = best_assignment(gain)
    used = np.flatnonzero(gain[np.arange(len(gain)), place] > 0)
    return pd.DataFrame({"truck_id": table.index[used // STOPS], "location_id": table.columns[place[used]],
                         "primary_city": options["primary_city"].iloc[0], "expected_sales": gain[used, place[used]]})


def truck_placement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the two places each truck serves in a day, so that expected sales are highest.

    Spark reduces the orders to one value per truck and place of its city; these groups
    are bounded by the fleet and the places of one city, not by its orders.
    """
    options = expected_sales(Tables(spark, data_dir)).where("expected_sales > 0")
    return options.groupBy("primary_city", "country").applyInPandas(
        place_trucks, "truck_id long, location_id long, primary_city string, expected_sales double")


# Reference SQL (DuckDB dialect).
EXPECTED_SALES_SQL = """
SELECT t.truck_id, l.location_id, t.primary_city, t.country,
       COALESCE(SUM(h.order_total), 0) / CAST(COUNT(DISTINCT (h.truck_id, CAST(h.order_ts AS DATE))) AS DOUBLE) AS expected_sales
FROM truck t JOIN pos_location l ON l.city = t.primary_city AND l.country = t.country
JOIN (SELECT DISTINCT h.*, k.menu_type_id FROM order_header h JOIN truck k ON k.truck_id = h.truck_id) h
  ON h.menu_type_id = t.menu_type_id AND h.location_id = CAST(l.location_id AS DOUBLE)
GROUP BY t.truck_id, l.location_id, t.primary_city, t.country
"""
