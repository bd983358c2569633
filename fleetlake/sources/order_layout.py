"""Order tables partitioned by order date, so that a date range reads only its own days.

Order lines carry no date of their own; they are stored under the date of their
order.  Lines whose order is missing, undated or repeated with different dates
are stored without a date, and every date range reads those too, so reports over
this layout equal those over the plain tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import work_dir
from fleetlake.sources import schemas
from fleetlake.sources.csv_load import new_run_dir
from fleetlake.sources.tables import Tables, table_path

ORDER_DATE = "order_date"


def dated_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The order lines with the date on which all headers of their order agree, else NULL."""
    date = F.to_date("order_ts")
    dates = headers.where("order_id is not null").groupBy("order_id").agg(
        F.when((F.min(date) == F.max(date)) & (F.count(date) == F.count("*")), F.min(date)).alias(ORDER_DATE))
    known = lines.where("order_id is not null").join(dates, "order_id", "left")
    unknown = lines.where("order_id is null").withColumn(ORDER_DATE, F.lit(None).cast("date"))
    return known.unionByName(unknown).select(*lines.columns, ORDER_DATE)


def write_orders_by_date(spark: SparkSession, data_dir: str, target_root: str) -> str:
    """Write both order tables into a new folder under ``target_root``, and return that folder.

    Rows are dealt out by ranges of date and order id, so a busy day is written
    by several tasks and a quiet one into few files.
    """
    t, folder = Tables(spark, data_dir), new_run_dir(target_root)
    for name, rows in (("order_header", t.order_header.withColumn(ORDER_DATE, F.to_date("order_ts"))),
                       ("order_detail", dated_lines(t.order_header, t.order_detail))):
        (rows.repartitionByRange(ORDER_DATE, "order_id").sortWithinPartitions(ORDER_DATE, "order_id")
         .write.partitionBy(ORDER_DATE).parquet(table_path(folder, name)))
    return folder


def store_orders_by_date(spark: SparkSession, data_dir: str, target_root: str | None = None,
                         database: str = "orders_by_date") -> DataFrame:
    """Job: store both order tables by order date, and count the rows of every date.

    They are written to a new folder, and the views order_header and order_detail of
    ``database`` are then turned to that folder.  A rerun thus replaces each as a whole, and
    readers never see half of it.  Earlier folders stay until someone removes them.
    """
    folder = write_orders_by_date(spark, data_dir, target_root or work_dir(spark, "orders-by-date"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = ("order_header", "order_detail")
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{table_path(folder, name)}`")
    counts = [spark.table(f"{database}.{name}").groupBy(ORDER_DATE).agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("table_name"), ORDER_DATE, "row_count") for name in names]
    return counts[0].union(counts[1])


def tables_between(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date, orders_dir: str | None) -> Tables:
    """The tables of ``data_dir``; with ``orders_dir``, only the files of those days are read from there."""
    t = Tables(spark, data_dir)
    return with_orders_between(t, orders_dir, start, end) if orders_dir else t


def with_orders_between(t: Tables, orders_dir: str, start: dt.date, end: dt.date) -> Tables:
    """``t`` with its order tables read from ``orders_dir``, for reports on orders from ``start`` to ``end``."""
    def days(name: str) -> DataFrame:
        rows = t.spark.read.schema(schemas.schema(name).add(ORDER_DATE, "date")).parquet(table_path(orders_dir, name))
        return rows.where(F.col(ORDER_DATE).between(start, end) | F.col(ORDER_DATE).isNull()).drop(ORDER_DATE)

    return t.override(order_header=days("order_header"), order_detail=days("order_detail"))


# Reference SQL (DuckDB dialect).
STORE_ORDERS_BY_DATE_SQL = """
WITH o AS (SELECT order_id, MIN(CAST(order_ts AS DATE)) AS order_date FROM order_header GROUP BY order_id)
SELECT 'order_header' AS table_name, CAST(order_ts AS DATE) AS order_date, COUNT(*) AS row_count
FROM order_header GROUP BY CAST(order_ts AS DATE)
UNION ALL
SELECT 'order_detail', o.order_date, COUNT(*) FROM order_detail d LEFT JOIN o ON o.order_id = d.order_id GROUP BY o.order_date
"""
