"""Usage reports over the statement log: quotas, timeouts, credits and history.

The limits the platform would enforce (a monthly credit quota with notify
and suspend levels, run and queue time limits per warehouse and account)
are evaluated here as reports over the logged statements; nothing is
suspended or cancelled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.dates import month_label
from fleetlake.operators.thresholds import first_crossings, running_sum
from fleetlake.sources.tables import Tables

#: Quota actions and the share of the monthly quota that triggers each.
QUOTA_ACTIONS = (("notify", Decimal("0.75")), ("suspend", Decimal("1.00")),
                 ("suspend_immediate", Decimal("1.10")))

#: Time limits in seconds: (level, run limit, queue limit).  The lower level applies.
WAREHOUSE_LIMITS = (1800, 600)
ACCOUNT_LIMITS = (18000, 3600)
#: Microseconds.
HOUR = 3_600_000_000


def quota_thresholds(quota: int | Decimal) -> list[tuple[str, Decimal]]:
    """(action, credits) levels of a monthly quota."""
    return [(action, Decimal(quota) * share) for action, share in QUOTA_ACTIONS]


def credit_quota_triggers_report(statements: DataFrame,
                                 thresholds: list[tuple[str, Decimal]]) -> DataFrame:
    """First statement of each warehouse-month reaching each quota level.

    The running sum is exact and ordered by (start_time, query_id); it is
    computed per hour bucket plus the hour's offset, so no window holds a
    whole warehouse-month.
    """
    rows = statements.where(F.col("warehouse_name").isNotNull()).select(
        "warehouse_name", month_label("start_time").alias("month"), "start_time", "query_id",
        "credits_used")
    keys = ["warehouse_name", "month"]
    order = ["start_time", "query_id"]
    with_sum = running_sum(rows, keys, F.date_trunc("hour", "start_time"), order,
                           "credits_used", out="running_credits")
    crossed = first_crossings(with_sum, keys, order, "running_credits", thresholds,
                              "action", "threshold_credits", "decimal(38,6)", carry=[])
    return crossed.select("warehouse_name", "month", "action", "threshold_credits", "query_id",
                          "start_time", "running_credits")


def credit_quota_triggers(spark: SparkSession, data_dir: str, quota: int = 100) -> DataFrame:
    """Job: when each warehouse first reaches 75%, 100% and 110% of its monthly quota."""
    return credit_quota_triggers_report(Tables(spark, data_dir).statement_log,
                                        quota_thresholds(quota))


def statement_timeouts_report(statements: DataFrame,
                              warehouse_limits: DataFrame | None = None) -> DataFrame:
    """Statements over the lower of their warehouse and account limits.

    ``warehouse_limits`` (warehouse_name, run_limit_s, queue_limit_s) can
    override the default per warehouse; it is a small broadcast table.  Warehouses that
    it leaves out, or gives no limit, keep the default.
    """
    if warehouse_limits is None:
        rows, own = statements, (F.lit(None), F.lit(None))
    else:
        rows = statements.join(warehouse_limits, "warehouse_name", "left")
        own = (F.col("run_limit_s"), F.col("queue_limit_s"))
    run_limit, queue_limit = (
        F.when(F.col("warehouse_name").isNotNull(), F.least(F.coalesce(limit, F.lit(default)), F.lit(account)))
        .otherwise(F.lit(account)) for limit, default, account in zip(own, WAREHOUSE_LIMITS, ACCOUNT_LIMITS))
    run_breach = F.col("execution_time_ms") > run_limit * 1000
    queue_breach = F.col("queued_time_ms") > queue_limit * 1000
    return (
        rows.select("query_id", "warehouse_name",
                    (F.col("execution_time_ms") / 1000.0).alias("run_seconds"),
                    (F.col("queued_time_ms") / 1000.0).alias("queued_seconds"),
                    F.coalesce(run_breach, F.lit(False)).alias("run_breach"),
                    F.coalesce(queue_breach, F.lit(False)).alias("queue_breach"))
        .where(F.col("run_breach") | F.col("queue_breach"))
    )


def statement_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: statements that ran or queued longer than their time limits."""
    return statement_timeouts_report(Tables(spark, data_dir).statement_log)


def running_counts(statements: DataFrame) -> DataFrame:
    """Per warehouse and moment of change: how many statements run and wait from then on, and until when.

    Times are microseconds from 1970-01-01.  Starts and ends are summed per moment, and every
    full hour inside a span is a moment of change too.  Hours are then counted apart, each from
    the sum of all changes before it, so a busy warehouse is spread over many tasks.
    """
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', start_time)")
    length = lambda ms: F.greatest(F.col(ms), F.lit(0)) * 1000
    moment = lambda at, running, waiting: F.struct(
        at.alias("at"), F.lit(running).cast("long").alias("running"), F.lit(waiting).cast("long").alias("waiting"))
    spans = (statements.where("warehouse_name is not null and start_time is not null")
             .select("warehouse_name", micros.alias("start"), length("queued_time_ms").alias("queued"),
                     length("execution_time_ms").alias("run"))
             .select("warehouse_name", "start", (F.col("start") + F.coalesce("queued", F.lit(0))).alias("begin"),
                     (F.col("start") + F.coalesce("queued", F.lit(0)) + F.coalesce("run", F.lit(0))).alias("end"))
             .where("end > start"))
    next_hour = F.floor(F.col("start") / HOUR) + 1
    hours = F.when(next_hour * HOUR < F.col("end"), F.sequence(next_hour, F.floor((F.col("end") - 1) / HOUR)))
    changes = spans.select("warehouse_name", F.inline(F.array(
        moment(F.col("start"), 0, 1), moment(F.col("begin"), 1, -1), moment(F.col("end"), -1, 0)))).union(
        spans.select("warehouse_name", F.explode(hours).alias("hour")).distinct()
        .select("warehouse_name", F.inline(F.array(moment(F.col("hour") * HOUR, 0, 0)))))
    moments = changes.groupBy("warehouse_name", "at").agg(F.sum("running").alias("running"), F.sum("waiting").alias(
        "waiting")).withColumn("hour", F.floor(F.col("at") / HOUR))
    so_far = Window.partitionBy("warehouse_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("warehouse_name", "hour").agg(F.sum("running").alias("r"), F.sum("waiting").alias("w")).select(
        "warehouse_name", "hour", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(f"{c}_before") for c in "rw"])
    inside = Window.partitionBy("warehouse_name", "hour").orderBy("at")
    return moments.select("*", F.sum("running").over(inside).alias("r"), F.sum("waiting").over(inside).alias("w"),
                          F.coalesce(F.lead("at").over(inside), (F.col("hour") + 1) * HOUR).alias("until")).join(
        before, ["warehouse_name", "hour"]).select(
        "warehouse_name", "at", "until", (F.col("r") + F.col("r_before")).alias("running"),
        (F.col("w") + F.col("w_before")).alias("waiting"))


def warehouse_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per warehouse and day, the most statements running and waiting at once, and the hours in which any ran."""
    counts = running_counts(Tables(spark, data_dir).statement_log)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("at") / (24 * HOUR)).cast("int"))
    busy = F.sum(F.when(F.col("running") > 0, F.col("until") - F.col("at")).otherwise(0))
    return counts.groupBy("warehouse_name", day.alias("date")).agg(
        F.max("running").alias("peak_running"), F.max("waiting").alias("peak_waiting"),
        (busy / HOUR).alias("busy_hours")).where("peak_running > 0 or peak_waiting > 0")


def warehouse_monthly_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly credits, statements, failures and hours per warehouse."""
    log = Tables(spark, data_dir).statement_log
    return log.groupBy("warehouse_name", month_label("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("statement_count"),
        F.count(F.when(F.col("execution_status") != "SUCCESS", True)).alias("failed_count"),
        F.sum("credits_used").alias("credits"),
        (F.sum("execution_time_ms").cast("double") / 3600000.0).alias("run_hours"),
        (F.sum("queued_time_ms").cast("double") / 3600000.0).alias("queued_hours"))


def statement_history_search_report(statements: DataFrame, query_type: str,
                                    fragment: str) -> DataFrame:
    """Statements of a type whose text contains ``fragment`` (LIKE), newest first."""
    return (
        statements.where((F.col("query_type") == query_type)
                         & F.col("query_text").like(f"%{fragment}%"))
        .select("query_id", "query_text", "user_name", "query_type", "start_time")
        .orderBy(F.col("start_time").desc(), F.col("query_id").desc())
    )


def statement_history_search(spark: SparkSession, data_dir: str, query_type: str = "UPDATE",
                             fragment: str = "pos_db.raw_pos.truck_dev") -> DataFrame:
    """Job: logged statements of a type on a table, newest first."""
    return statement_history_search_report(Tables(spark, data_dir).statement_log, query_type,
                                           fragment)


# Reference SQL (DuckDB dialect).
CREDIT_QUOTA_TRIGGERS_SQL = """
WITH r AS (
  SELECT warehouse_name, strftime(start_time, '%Y-%m') AS month, start_time, query_id,
         SUM(credits_used) OVER (PARTITION BY warehouse_name, strftime(start_time, '%Y-%m')
             ORDER BY start_time, query_id ROWS UNBOUNDED PRECEDING) AS running_credits
  FROM statement_log WHERE warehouse_name IS NOT NULL),
t AS (SELECT * FROM (VALUES ('notify', 75.000000::DECIMAL(38,6)),
                            ('suspend', 100.000000::DECIMAL(38,6)),
                            ('suspend_immediate', 110.000000::DECIMAL(38,6)))
      AS t(action, threshold_credits)),
x AS (
  SELECT r.*, t.action, t.threshold_credits,
         row_number() OVER (PARTITION BY r.warehouse_name, r.month, t.action
                            ORDER BY r.start_time, r.query_id) AS rn
  FROM r JOIN t ON r.running_credits >= t.threshold_credits)
SELECT warehouse_name, month, action, threshold_credits, query_id, start_time, running_credits
FROM x WHERE rn = 1
"""

STATEMENT_TIMEOUTS_SQL = """
WITH s AS (
  SELECT query_id, warehouse_name, execution_time_ms / 1000.0 AS run_seconds,
         queued_time_ms / 1000.0 AS queued_seconds,
         COALESCE(execution_time_ms > (CASE WHEN warehouse_name IS NOT NULL THEN 1800
                                            ELSE 18000 END) * 1000, false) AS run_breach,
         COALESCE(queued_time_ms > (CASE WHEN warehouse_name IS NOT NULL THEN 600
                                         ELSE 3600 END) * 1000, false) AS queue_breach
  FROM statement_log)
SELECT * FROM s WHERE run_breach OR queue_breach
"""

WAREHOUSE_MONTHLY_CREDITS_SQL = """
SELECT warehouse_name, strftime(start_time, '%Y-%m') AS month, COUNT(*) AS statement_count,
       COUNT(*) FILTER (WHERE execution_status <> 'SUCCESS') AS failed_count,
       SUM(credits_used) AS credits,
       CAST(SUM(execution_time_ms) AS DOUBLE) / 3600000.0 AS run_hours,
       CAST(SUM(queued_time_ms) AS DOUBLE) / 3600000.0 AS queued_hours
FROM statement_log GROUP BY warehouse_name, strftime(start_time, '%Y-%m')
"""

WAREHOUSE_CONCURRENCY_SQL = """
WITH s AS (
  SELECT warehouse_name AS w, epoch_us(start_time) AS a,
         epoch_us(start_time) + greatest(queued_time_ms, 0) * 1000 AS b,
         epoch_us(start_time) + (greatest(queued_time_ms, 0) + greatest(execution_time_ms, 0)) * 1000 AS c
  FROM statement_log WHERE warehouse_name IS NOT NULL),
spans AS (SELECT w, 'r' AS kind, b AS lo, c AS hi FROM s WHERE c > b
          UNION ALL SELECT w, 'q', a, b FROM s WHERE b > a),
days AS (
  SELECT w, kind, d, greatest(lo, d * 86400000000) AS lo, least(hi, (d + 1) * 86400000000) AS hi
  FROM (SELECT *, unnest(range(lo // 86400000000, (hi - 1) // 86400000000 + 1)) AS d FROM spans)),
moves AS (SELECT w, d, kind, m, SUM(x) AS x FROM (
    SELECT w, d, kind, lo AS m, 1 AS x FROM days UNION ALL SELECT w, d, kind, hi, -1 FROM days)
  GROUP BY w, d, kind, m),
counts AS (SELECT *, SUM(x) OVER o AS n, lead(m) OVER o AS until FROM moves
           WINDOW o AS (PARTITION BY w, d, kind ORDER BY m))
SELECT w AS warehouse_name, DATE '1970-01-01' + CAST(d AS INTEGER) AS date,
       CAST(COALESCE(MAX(n) FILTER (kind = 'r'), 0) AS BIGINT) AS peak_running,
       CAST(COALESCE(MAX(n) FILTER (kind = 'q'), 0) AS BIGINT) AS peak_waiting,
       COALESCE(SUM(until - m) FILTER (kind = 'r' AND n > 0), 0) / 3600000000.0 AS busy_hours
FROM counts GROUP BY w, d
"""

STATEMENT_HISTORY_SEARCH_SQL = """
SELECT query_id, query_text, user_name, query_type, start_time FROM statement_log
WHERE query_type = 'UPDATE' AND query_text LIKE '%pos_db.raw_pos.truck_dev%'
ORDER BY start_time DESC, query_id DESC
"""
