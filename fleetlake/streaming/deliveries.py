"""City sales kept up to date from deliveries of orders and order lines.

Orders and lines arrive in any split: a line may come long before or after its order,
and any row may come again.  Both are kept in append-only tables, dealt into blocks of
neighbouring order ids.  An order and its lines share a block, so after a delivery only the
blocks that it touches are read again: their copies are dropped, their lines joined to
their orders, and their share of every city-day is written anew.  The city sales are the
sums of each block's newest shares.

Nothing is counted up from one run to the next.  A delivery that comes twice, or one that
is taken in again after a broken run, only adds copies, which no later reading counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Neighbouring order ids in a block; about as many orders are read again for one late row.
BLOCK_ORDERS = 1_000_000

#: Rows dealt to one task on average, so that its memory does not grow with the deliveries.
TASK_ROWS = 250_000

ORDERS = "order_id long, truck_id long, date date, order_total decimal(38,4), order_block long"
LINES = "order_detail_id long, order_id long, price decimal(38,4), order_block long"
SHARES = ("order_block long, run long, primary_city string, date date, order_count long, order_total decimal(38,4), "
          "line_count long, sales decimal(38,4), waiting_lines long")


def kept(spark: SparkSession, state_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{state_dir.rstrip('/')}/{table}")


def keep(rows: DataFrame, state_dir: str, table: str, tasks: int) -> None:
    """Append rows, a busy block in several files."""
    (rows.withColumn("order_block", F.expr(f"order_id div {BLOCK_ORDERS}"))
     .repartitionByRange(tasks, "order_block", "order_id")
     .write.mode("append").partitionBy("order_block").parquet(f"{state_dir.rstrip('/')}/{table}"))


def matched(orders: DataFrame, lines: DataFrame, trucks: DataFrame) -> DataFrame:
    """Each order once, with its city and the number and price of its lines; lines without an order are summed too.

    All of these steps hold their rows in one task, so larger tables get more tasks.  The rows are dealt before
    copies are dropped, since a task that reads a large file would otherwise hold every order of it.
    """
    tasks = 1 + max(orders.count(), lines.count()) // TASK_ROWS
    order = ["order_block", "order_id"]
    cities = trucks.select("truck_id", "primary_city").dropDuplicates(["truck_id"])
    placed = orders.repartition(tasks, *order).dropDuplicates(order).join(cities, "truck_id", "left").withColumn(
        "known", F.lit(True))
    per_order = (lines.repartition(tasks, "order_detail_id").dropDuplicates(["order_detail_id"])
                 .repartition(tasks, *order).groupBy(*order).agg(
                     F.count("*").alias("lines"), F.sum("price").alias("price")))
    return placed.join(per_order, order, "full")


def shares(orders: DataFrame, lines: DataFrame, trucks: DataFrame) -> DataFrame:
    """Each block's part of every city-day, and its lines without an order in a row without a city."""
    counted = F.col("primary_city").isNotNull()
    return (matched(orders, lines, trucks)
            .groupBy("order_block", "primary_city", F.when(counted, F.col("date")).alias("date")).agg(
                F.count_if(counted).alias("order_count"), F.sum("order_total").alias("order_total"),
                F.sum(F.coalesce("lines", F.lit(0))).alias("line_count"),
                F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,4)").alias("sales"),
                F.sum(F.when(F.col("known").isNull(), F.col("lines")).otherwise(0)).alias("waiting_lines")))


def take_delivery(spark: SparkSession, headers: DataFrame, lines: DataFrame | None, trucks: DataFrame,
                  state_dir: str) -> DataFrame:
    """Take in one delivery of order headers and lines (or none), and return the city sales as of now.

    ``state_dir`` belongs to this job; one run at a time may write there.
    """
    orders = headers.select("order_id", "truck_id", F.to_date("order_ts").alias("date"), "order_total")
    if lines is None:
        lines = spark.createDataFrame([], "order_detail_id long, order_id long, price decimal(38,4)")
    lines = lines.select("order_detail_id", "order_id", "price")
    blocks = orders.select("order_id").union(lines.select("order_id")).groupBy(
        F.expr(f"order_id div {BLOCK_ORDERS}").alias("block")).agg(F.count("*").alias("rows")).collect()
    tasks = 1 + sum(r.rows for r in blocks) // TASK_ROWS
    keep(orders, state_dir, "orders", tasks)
    keep(lines, state_dir, "lines", tasks)
    touched = F.col("order_block").isin([r.block for r in blocks])  # named, so that other blocks are not read
    anew = shares(kept(spark, state_dir, "orders", ORDERS).where(touched),
                  kept(spark, state_dir, "lines", LINES).where(touched), trucks)
    path = f"{state_dir.rstrip('/')}/shares"
    spark.createDataFrame([], SHARES).write.mode("append").parquet(path)  # so that the first run finds a table
    last = kept(spark, state_dir, "shares", SHARES).agg(F.max("run")).first()[0] or 0
    anew.withColumn("run", F.lit(last + 1).cast("long")).write.mode("append").parquet(path)
    return city_sales(spark, state_dir)


def newest_shares(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each block's shares from its last run; a run that broke off and was repeated left equal rows."""
    rows = kept(spark, state_dir, "shares", SHARES)
    last = rows.groupBy(F.col("order_block").alias("_block")).agg(F.max("run").alias("_run"))
    return rows.join(last, (F.col("order_block") == F.col("_block")) & (F.col("run") == F.col("_run"))).dropDuplicates(
        ["order_block", "primary_city", "date"])


def city_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """Orders, their totals, lines and line sales per city and day, over all deliveries so far."""
    return newest_shares(spark, state_dir).where("primary_city is not null").groupBy("primary_city", "date").agg(
        F.sum("order_count").alias("order_count"), F.sum("order_total").cast("decimal(38,4)").alias("order_total_sum"),
        F.sum("line_count").alias("line_count"), F.sum("sales").cast("decimal(38,4)").alias("sales"))


def waiting_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The lines whose order has not arrived; only blocks that hold some are read."""
    blocks = newest_shares(spark, state_dir).where("waiting_lines > 0").select("order_block").distinct()
    some = F.col("order_block").isin([r.order_block for r in blocks.collect()])
    orders = kept(spark, state_dir, "orders", ORDERS).where(some).select("order_block", "order_id")
    lines = kept(spark, state_dir, "lines", LINES).where(some).dropDuplicates(["order_detail_id"])
    return lines.join(orders, ["order_block", "order_id"], "left_anti").select("order_detail_id", "order_id", "price")
