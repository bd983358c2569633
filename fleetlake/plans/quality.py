"""Data-quality reports over the raw tables.

These are the checks a data team runs before trusting the views: lines the
order view drops and why, header amounts that disagree with their lines,
over-long codes, key uniqueness, column listings, and the conformance of the
header's text fields into typed values with a quarantine for the rest.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.session import work_dir
from fleetlake.sources import schemas
from fleetlake.sources.tables import Tables


def orphan_order_lines_report(t: Tables) -> DataFrame:
    """Order lines missing from the orders view, with the first missing link.

    Per-header link flags are computed against the small dimensions
    (broadcast), reduced to one row per order id, and joined once to the
    lines, so the lines are shuffled a single time on ``order_id``.
    """
    trucks = t.truck.select(F.col("truck_id").alias("t_truck_id"),
                            F.col("franchise_id").alias("t_franchise_id"))
    franchise = t.franchise.select(F.col("franchise_id").alias("f_franchise_id")).distinct()
    location = t.pos_location.select(
        F.col("location_id").cast("double").alias("l_key")).distinct()
    headers = (
        t.order_header.select("order_id", "truck_id", "location_id")
        .join(trucks, F.col("truck_id") == F.col("t_truck_id"), "left")
        .join(franchise, F.col("t_franchise_id") == F.col("f_franchise_id"), "left")
        .join(location, F.col("location_id") == F.col("l_key"), "left")
        .select(
            "order_id",
            F.col("t_truck_id").isNotNull().alias("has_truck"),
            F.col("f_franchise_id").isNotNull().alias("has_franchise"),
            (F.col("f_franchise_id").isNotNull() & F.col("l_key").isNotNull())
            .alias("has_location"))
        .groupBy("order_id")
        .agg(F.max("has_truck").alias("any_truck"),
             F.max("has_franchise").alias("any_franchise"),
             F.max("has_location").alias("any_location"))
    )
    items = t.menu.select(F.col("menu_item_id").alias("m_item")).distinct()
    lines = (
        t.order_detail.select("order_detail_id", "order_id", "menu_item_id")
        .join(headers, "order_id", "left")
        .join(items, F.col("menu_item_id") == F.col("m_item"), "left")
    )
    reason = (
        F.when(F.col("any_truck").isNull(), "no_header")
        .when(~F.col("any_truck"), "no_truck")
        .when(F.col("m_item").isNull(), "no_menu_item")
        .when(~F.col("any_franchise"), "no_franchise")
        .when(~F.col("any_location"), "no_location")
    )
    return (
        lines.select("order_detail_id", "order_id", "menu_item_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: order lines the orders view drops, with the reason."""
    return orphan_order_lines_report(Tables(spark, data_dir))


#: Order lines dealt to one task on average, so that its memory does not grow with the tables.
TASK_LINES = 250_000


def order_amount_reconciliation_report(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose header amount differs from the sum of their distinct lines.

    Lines are made distinct over the projected columns: rows equal in
    ``order_detail_id`` are copies, so this equals distinct whole rows.
    Hash-partitioning the lines on ``order_id`` first serves the distinct,
    the per-order sum and the join, so the lines are shuffled once.  All of
    these steps hold their rows in one task, so larger tables get more tasks.
    """
    tasks = 1 + max(lines.count(), headers.count()) // TASK_LINES
    per_order = (
        lines.select("order_detail_id", "order_id", "price").repartition(tasks, "order_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("price").alias("lines_sum"), F.count(F.lit(1)).alias("n_lines"))
    )
    amounts = headers.where(F.col("order_amount").isNotNull()) \
        .select("order_id", "order_amount").repartition(tasks, "order_id").distinct()
    return (
        amounts.join(per_order, "order_id", "left")
        .select("order_id", "order_amount",
                F.coalesce("lines_sum", F.lit(0).cast("decimal(38,4)"))
                .cast("decimal(38,4)").alias("lines_amount"),
                F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("line_count"))
        .where(F.col("order_amount") != F.col("lines_amount"))
        .select("order_id", "order_amount", "lines_amount",
                (F.col("order_amount") - F.col("lines_amount")).cast("decimal(38,4)")
                .alias("difference"),
                "line_count")
    )


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: headers whose amount disagrees with their line prices."""
    t = Tables(spark, data_dir)
    return order_amount_reconciliation_report(t.order_header, t.order_detail)


def declared_lengths_report(t: Tables) -> DataFrame:
    """Values longer than the declared limit, per limited column; one scan per table."""
    parts = []
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, limit in schemas.LENGTH_LIMITS:
        by_table.setdefault(table, []).append((column, limit))
    for table, cols in by_table.items():
        df = t.get(table)
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        for column, limit in cols:
            aggs.append(F.count(F.when(F.length(column) > limit, True)).alias(f"v_{column}"))
        totals = df.agg(*aggs)
        for column, limit in cols:
            parts.append(totals.select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit(limit).cast("int").alias("max_length"),
                F.col(f"v_{column}").cast("bigint").alias("violations"),
                F.col("total_rows").cast("bigint").alias("total_rows")))
    return reduce(DataFrame.unionByName, parts)


def check_declared_lengths(spark: SparkSession, data_dir: str,
                           report_dir: str | None = None) -> DataFrame:
    """Job: per length-limited column, the values over the limit.

    The report is written as Parquet to a new folder ``length_report-<id>`` in
    ``report_dir`` (beside the typed tables), or to a new
    folder under the shared checkpoint folder, and read back from there.
    """
    report = declared_lengths_report(Tables(spark, data_dir))
    target = f"{report_dir.rstrip('/')}/length_report-{uuid.uuid4().hex[:12]}" if report_dir \
        else work_dir(spark, "length-report")
    report.coalesce(1).write.mode("errorifexists").parquet(target)
    return spark.read.schema(report.schema).parquet(target)


def key_uniqueness(df: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Rows, NULL keys, distinct and repeated keys, and distinct rows of one table.

    One scan and one shuffle of whole rows, on the key, which serves both
    groupings: rows are grouped on all columns (NULLs equal), giving distinct rows with their multiplicities; those are grouped on the
    key; a final global aggregate over the per-key rows gives the report.
    """
    counted = df.repartition(*keys).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = counted.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"),
        F.max(null_key).alias("_null"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
        F.count(F.when(~F.col("_null"), True)).cast("bigint").alias("distinct_keys"),
        F.count(F.when(~F.col("_null") & (F.col("_rows") > 1), True)).cast("bigint")
        .alias("repeated_keys"),
        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
             "total_rows", "null_keys", "distinct_keys", "repeated_keys", "distinct_rows")


def key_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: key and row uniqueness of every raw table."""
    t = Tables(spark, data_dir)
    return reduce(DataFrame.unionByName,
                  [key_uniqueness(t.get(name), name, keys)
                   for name, keys in schemas.TABLE_KEYS.items()])


DESCRIBE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()), T.StructField("ordinal", T.IntegerType()),
    T.StructField("nullable", T.BooleanType())])


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: every table's columns with type and position, from the files' schemas."""
    rows = []
    for name in schemas.TABLE_KEYS:
        read = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
        for pos, field in enumerate(read.schema.fields, start=1):
            rows.append((name, field.name, field.dataType.simpleString().lower(), pos,
                         bool(field.nullable)))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


_MONEY = r"^[+-]?([0-9]+(\.[0-9]{1,4})?|\.[0-9]{1,4})\z"
_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_TEXT_FIELDS = ("order_tax_amount", "order_discount_amount", "served_ts")


def _is_empty(col: str):
    return F.col(col).isNull() | (F.trim(F.col(col)) == "")


def _readable(col: str, pattern: str):
    return _is_empty(col) | F.trim(F.col(col)).rlike(pattern)


def conform_order_header_split(headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined rows of the order header; together they are the input."""
    ok = {
        "order_tax_amount": _readable("order_tax_amount", _MONEY),
        "order_discount_amount": _readable("order_discount_amount", _MONEY),
        "served_ts": _readable("served_ts", _CLOCK),
    }
    failed = F.lit(None).cast("string")
    for name in reversed(_TEXT_FIELDS):
        failed = F.when(~ok[name], F.lit(name)).otherwise(failed)
    tagged = headers.withColumn("failed_column", failed)

    def money(col):
        return F.when(_is_empty(col), F.lit(None)).otherwise(
            F.trim(F.col(col)).try_cast("decimal(38,4)")).cast("decimal(38,4)")

    good = tagged.where(F.col("failed_column").isNull()).select(
        "order_id", "order_ts",
        F.upper(F.trim(F.col("order_currency"))).alias("order_currency"),
        money("order_tax_amount").alias("tax_amount"),
        money("order_discount_amount").alias("discount_amount"),
        F.when(_is_empty("served_ts"), F.lit(None)).otherwise(F.trim("served_ts"))
        .alias("served_time"))
    bad = tagged.where(F.col("failed_column").isNotNull())
    return good, bad


def conform_order_header(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Job: write the typed order header and its quarantine; return the typed table.

    Both go to new folders under ``out_dir`` (or under the shared checkpoint
    folder): ``order_header_typed`` and ``order_header_quarantine``.
    """
    good, bad = conform_order_header_split(Tables(spark, data_dir).order_header)
    root = out_dir.rstrip("/") if out_dir else work_dir(spark, "conformed")
    good.write.mode("errorifexists").parquet(f"{root}/order_header_typed")
    bad.write.mode("errorifexists").parquet(f"{root}/order_header_quarantine")
    return spark.read.schema(good.schema).parquet(f"{root}/order_header_typed")


# Reference SQL (DuckDB dialect).
ORDER_AMOUNT_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, SUM(price) AS s, COUNT(*) AS n
           FROM (SELECT DISTINCT * FROM order_detail) d GROUP BY order_id),
     h AS (SELECT DISTINCT order_id, order_amount FROM order_header
           WHERE order_amount IS NOT NULL)
SELECT h.order_id, h.order_amount, COALESCE(l.s, 0) AS lines_amount,
       h.order_amount - COALESCE(l.s, 0) AS difference, COALESCE(l.n, 0) AS line_count
FROM h LEFT JOIN l ON l.order_id = h.order_id
WHERE h.order_amount <> COALESCE(l.s, 0)
"""

ORPHAN_ORDER_LINES_SQL = """
WITH hd AS (
  SELECT h.order_id,
         bool_or(t.truck_id IS NOT NULL) AS any_truck,
         bool_or(f.franchise_id IS NOT NULL) AS any_franchise,
         bool_or(f.franchise_id IS NOT NULL AND l.location_id IS NOT NULL) AS any_location
  FROM order_header h
  LEFT JOIN truck t ON t.truck_id = h.truck_id
  LEFT JOIN (SELECT DISTINCT franchise_id FROM franchise) f ON f.franchise_id = t.franchise_id
  LEFT JOIN (SELECT DISTINCT location_id FROM pos_location) l
         ON CAST(l.location_id AS DOUBLE) = h.location_id
  GROUP BY h.order_id),
r AS (
  SELECT d.order_detail_id, d.order_id, d.menu_item_id,
         CASE WHEN hd.any_truck IS NULL THEN 'no_header'
              WHEN NOT hd.any_truck THEN 'no_truck'
              WHEN NOT EXISTS (SELECT 1 FROM menu m WHERE m.menu_item_id = d.menu_item_id)
                   THEN 'no_menu_item'
              WHEN NOT hd.any_franchise THEN 'no_franchise'
              WHEN NOT hd.any_location THEN 'no_location' END AS reason
  FROM order_detail d LEFT JOIN hd ON hd.order_id = d.order_id)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CHECK_DECLARED_LENGTHS_SQL = """
SELECT 'country' AS table_name, 'iso_currency' AS column_name, 3 AS max_length,
       COUNT(*) FILTER (WHERE length(iso_currency) > 3) AS violations, COUNT(*) AS total_rows
FROM country
UNION ALL
SELECT 'country', 'iso_country', 2, COUNT(*) FILTER (WHERE length(iso_country) > 2), COUNT(*)
FROM country
UNION ALL
SELECT 'order_header', 'order_currency', 3,
       COUNT(*) FILTER (WHERE length(order_currency) > 3), COUNT(*)
FROM order_header
"""


def _key_sql(table: str, keys: tuple[str, ...]) -> str:
    key_list = ", ".join(keys)
    null_test = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{table}' AS table_name, '{",".join(keys)}' AS key_columns,
       (SELECT COUNT(*) FROM {table}) AS total_rows,
       (SELECT COUNT(*) FROM {table} WHERE {null_test}) AS null_keys,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {key_list} FROM {table}
                              WHERE NOT ({null_test}))) AS distinct_keys,
       (SELECT COUNT(*) FROM (SELECT {key_list} FROM {table} WHERE NOT ({null_test})
                              GROUP BY {key_list} HAVING COUNT(*) > 1)) AS repeated_keys,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows"""


KEY_UNIQUENESS_REPORT_SQL = "\nUNION ALL".join(
    _key_sql(name, keys) for name, keys in schemas.TABLE_KEYS.items())

DESCRIBE_COLUMNS_SQL = """
SELECT table_name, column_name,
       CASE lower(data_type) WHEN 'varchar' THEN 'string' WHEN 'timestamp' THEN 'timestamp_ntz'
                             WHEN 'integer' THEN 'int' ELSE lower(data_type) END AS data_type,
       CAST(ordinal_position AS INTEGER) AS ordinal, true AS nullable
FROM information_schema.columns
WHERE table_name IN ({})
""".format(", ".join(f"'{t}'" for t in schemas.TABLE_KEYS))

_SQL_MONEY = r"^[+-]?([0-9]+(\.[0-9]{1,4})?|\.[0-9]{1,4})$"
_SQL_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _sql_readable(col: str, pattern: str) -> str:
    return (f"({col} IS NULL OR trim({col}, ' ') = '' "
            f"OR regexp_full_match(trim({col}, ' '), '{pattern}'))")


def _sql_money(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR trim({col}, ' ') = '' THEN NULL "
            f"ELSE CAST(trim({col}, ' ') AS DECIMAL(38,4)) END")


CONFORM_ORDER_HEADER_SQL = f"""
SELECT order_id, order_ts, upper(trim(order_currency, ' ')) AS order_currency,
       {_sql_money('order_tax_amount')} AS tax_amount,
       {_sql_money('order_discount_amount')} AS discount_amount,
       CASE WHEN served_ts IS NULL OR trim(served_ts, ' ') = '' THEN NULL
            ELSE trim(served_ts, ' ') END AS served_time
FROM order_header
WHERE {_sql_readable('order_tax_amount', _SQL_MONEY)}
  AND {_sql_readable('order_discount_amount', _SQL_MONEY)}
  AND {_sql_readable('served_ts', _SQL_CLOCK)}
"""
