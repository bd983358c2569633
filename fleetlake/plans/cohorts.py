"""Loyalty cohorts: how many members of each sign-up month buy in later months.

Members are grouped by the month of their first sign-up date; order headers
are reduced to distinct (member, order month) pairs map-side before they
meet the members, so the join and the final count run on per-member rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.tables import Tables


def customer_cohorts_report(members: DataFrame, headers: DataFrame) -> DataFrame:
    """Active members per (sign-up month, months since sign-up), with retention.

    A member's cohort is the month of its earliest ``sign_up_date`` (re-sent
    member rows share an id).  Months before the sign-up month are left out.
    """
    firsts = members.where(F.col("customer_id").isNotNull() & F.col("sign_up_date").isNotNull()) \
        .groupBy("customer_id").agg(F.min("sign_up_date").alias("_signup"))
    cohort = firsts.select("customer_id", F.trunc("_signup", "month").alias("_cohort"))
    active = headers.where(F.col("customer_id").isNotNull()) \
        .select("customer_id", F.trunc(F.to_date("order_ts"), "month").alias("_month")).distinct()
    offsets = active.join(cohort, "customer_id").select(
        "customer_id", "_cohort",
        F.months_between("_month", "_cohort").cast("int").alias("months_since_signup")) \
        .where(F.col("months_since_signup") >= 0)
    sizes = cohort.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        offsets.groupBy("_cohort", "months_since_signup")
        .agg(F.count(F.lit(1)).alias("active_members"))
        .join(sizes, "_cohort")
        .select(F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
                "months_since_signup", "cohort_size", "active_members",
                (F.col("active_members") / F.col("cohort_size")).alias("retention"))
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly sign-up cohorts and their buying members in later months."""
    t = Tables(spark, data_dir)
    return customer_cohorts_report(t.customer_loyalty, t.order_header)


# Reference SQL (DuckDB dialect).
CUSTOMER_COHORTS_SQL = """
WITH c AS (SELECT customer_id, date_trunc('month', MIN(sign_up_date)) AS cohort
           FROM customer_loyalty WHERE customer_id IS NOT NULL AND sign_up_date IS NOT NULL
           GROUP BY customer_id),
a AS (SELECT DISTINCT customer_id, date_trunc('month', CAST(order_ts AS DATE)) AS month
      FROM order_header WHERE customer_id IS NOT NULL),
o AS (SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS months_since_signup
      FROM a JOIN c ON c.customer_id = a.customer_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort)
SELECT strftime(o.cohort, '%Y-%m') AS cohort_month, o.months_since_signup, s.cohort_size,
       COUNT(*) AS active_members, COUNT(*) / s.cohort_size AS retention
FROM o JOIN s ON s.cohort = o.cohort
WHERE o.months_since_signup >= 0
GROUP BY o.cohort, o.months_since_signup, s.cohort_size
"""
