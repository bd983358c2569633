"""Upkeep of the loyalty members: one id for each person, and no personal data of those who left.

Both jobs store their tables in a new folder and then turn the views of a database to it,
so readers never see half of a change.  Source tables are not touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.dates import as_date
from fleetlake.operators.graph import groups_by_shared_keys
from fleetlake.plans.governance import CUSTOMER_TAGS
from fleetlake.session import checkpoint_root, work_dir
from fleetlake.sources.csv_load import new_run_dir
from fleetlake.sources.tables import Tables, table_path

#: Digits that a phone number needs to identify someone.
PHONE_DIGITS = 7
#: Members without a sign-up or an order since this day count as inactive.
INACTIVE_SINCE = dt.date(2022, 7, 1)


def store(tables: dict[str, DataFrame], folder: str, database: str) -> None:
    """Write each table into ``folder`` and turn the view of its name in ``database`` to it."""
    spark = next(iter(tables.values())).sparkSession
    for name, rows in tables.items():
        rows.write.parquet(table_path(folder, name))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in tables:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{table_path(folder, name)}`")


def same_person(members: DataFrame) -> DataFrame:
    """``customer_id`` and ``master_customer_id``, the lowest id of the same person, for every member id.

    Ids belong to one person if they share an e-mail address, or both phone number and
    birthday, directly or through further ids.
    """
    email, digits = F.lower(F.trim("e_mail")), F.regexp_replace("phone_number", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.concat_ws(" ", digits, F.col("birthday_date").cast("string")))
    keys = F.array(F.when(email.contains("@"), email), F.when(F.col("birthday_date").isNotNull(), phone))
    linked = groups_by_shared_keys(members.where("customer_id is not null").select(
        F.col("customer_id").alias("node"), F.explode(keys).alias("key")).where("key is not null"))
    return members.select("customer_id").distinct().join(
        linked.select(F.col("node").alias("customer_id"), "root"), "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("master_customer_id"))


def under_master_ids(orders: DataFrame, persons: DataFrame) -> DataFrame:
    """The orders with the ids of ``persons`` replaced; orders without a member are spread over all tasks."""
    moved = persons.where("customer_id != master_customer_id").select(
        F.col("customer_id").alias("_id"), "master_customer_id",
        F.when(F.col("customer_id").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("_none"))
    spread = F.when(F.col("customer_id").isNull(), F.xxhash64("order_id")).otherwise(F.lit(0)).cast("long")
    return orders.withColumn("_spread", spread).join(
        moved, (F.col("customer_id") == F.col("_id")) & (F.col("_spread") == F.col("_none")), "left").withColumn(
        "customer_id", F.coalesce("master_customer_id", "customer_id")).select(*orders.columns)


def merge_duplicate_members(spark: SparkSession, data_dir: str, target_root: str | None = None,
                            database: str = "merged_members") -> DataFrame:
    """Job: the surviving id of every member id, with the person's number of ids and orders.

    Stores ``customer_loyalty`` with one row per person and ``order_header`` under the
    surviving ids, as views of ``database``.
    """
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    persons = same_person(t.customer_loyalty).checkpoint()
    masters = persons.where("customer_id = master_customer_id").select("customer_id")
    row = F.struct(*t.customer_loyalty.columns)
    members = t.customer_loyalty.join(masters, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.max(row).alias("_row")).select("_row.*")
    store({"customer_loyalty": members, "order_header": under_master_ids(t.order_header, persons)},
          new_run_dir(target_root or work_dir(spark, "merged-members")), database)
    orders = t.order_header.where("customer_id is not null").select("customer_id", "order_id").distinct().join(
        persons, "customer_id").groupBy("master_customer_id").agg(F.count_distinct("order_id").alias("orders"))
    ids = persons.groupBy("master_customer_id").agg(F.count("*").alias("id_count"))
    return persons.join(ids.join(orders, "master_customer_id", "left"), "master_customer_id").select(
        "customer_id", "master_customer_id", "id_count", F.coalesce("orders", F.lit(0)).alias("order_count"))


def inactive_members(t: Tables, cutoff: dt.date | str = INACTIVE_SINCE) -> DataFrame:
    """Ids of the members who neither signed up nor ordered on or after ``cutoff``."""
    day = as_date(cutoff)
    old = t.customer_loyalty.where("customer_id is not null").groupBy("customer_id").agg(
        F.max("sign_up_date").alias("_last")).where(F.col("_last").isNull() | (F.col("_last") < F.lit(day)))
    recent = t.order_header.where((F.col("order_ts") >= F.lit(day.isoformat()).cast("timestamp_ntz"))
                                  & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return old.select("customer_id").join(recent, "customer_id", "left_anti")


def without_personal_data(members: DataFrame, erased: DataFrame) -> DataFrame:
    """All member rows, with the columns tagged as personal data emptied for the ids of ``erased``."""
    personal = {tag.column_name for tag in CUSTOMER_TAGS}
    marked = members.join(erased.select("customer_id", F.lit(True).alias("_erased")), "customer_id", "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in personal else F.col(c)
                           for c in members.columns])


def erase_inactive_members(spark: SparkSession, data_dir: str, cutoff: dt.date | str = INACTIVE_SINCE,
                           target_root: str | None = None, database: str = "current_members") -> DataFrame:
    """Job: the member table without the personal data of members inactive since ``cutoff``.

    Stores it as ``customer_loyalty`` and the ids concerned as ``erased_members``, as views of
    ``database``.  Values to be erased are never written.  Folders of earlier runs, and the source
    itself, still hold what was not yet erased then; removing them is up to whoever owns them.
    """
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    erased = inactive_members(t, cutoff).checkpoint()
    store({"customer_loyalty": without_personal_data(t.customer_loyalty, erased), "erased_members": erased},
          new_run_dir(target_root or work_dir(spark, "current-members")), database)
    return spark.table(f"{database}.customer_loyalty")


# Reference SQL (DuckDB dialect).
MERGE_DUPLICATE_MEMBERS_SQL = """
WITH RECURSIVE k AS (
  SELECT customer_id AS id, lower(trim(e_mail)) AS key FROM customer_loyalty WHERE contains(e_mail, '@')
  UNION
  SELECT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') || ' ' || CAST(birthday_date AS VARCHAR)
  FROM customer_loyalty WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b ON a.key = b.key),
reach(a, b) AS (SELECT DISTINCT customer_id, customer_id FROM customer_loyalty
                UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
p AS (SELECT a AS customer_id, MIN(b) AS master_customer_id, COUNT(*) AS id_count FROM reach GROUP BY a),
o AS (SELECT p.master_customer_id, COUNT(DISTINCT h.order_id) AS n
      FROM p JOIN order_header h ON h.customer_id = p.customer_id GROUP BY p.master_customer_id)
SELECT customer_id, master_customer_id, id_count, COALESCE(n, 0) AS order_count FROM p LEFT JOIN o USING (master_customer_id)
"""

ERASE_INACTIVE_MEMBERS_SQL = """
WITH active AS (SELECT customer_id FROM customer_loyalty WHERE sign_up_date >= DATE '2022-07-01'
                UNION SELECT customer_id FROM order_header WHERE order_ts >= TIMESTAMP '2022-07-01' AND customer_id IS NOT NULL)
SELECT m.* REPLACE (CASE WHEN a.customer_id IS NOT NULL THEN first_name END AS first_name,
                    CASE WHEN a.customer_id IS NOT NULL THEN last_name END AS last_name,
                    CASE WHEN a.customer_id IS NOT NULL THEN e_mail END AS e_mail,
                    CASE WHEN a.customer_id IS NOT NULL THEN phone_number END AS phone_number)
FROM customer_loyalty m LEFT JOIN active a ON a.customer_id = m.customer_id
"""
