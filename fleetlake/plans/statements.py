"""Reports over the statement log for tuning: common statements, suspend times and unused role grants."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.plans.governance import ROLE_CLOSURE_SQL, role_closure_report
from fleetlake.plans.usage import HOUR
from fleetlake.sources.tables import Tables

#: A quoted text with '' for a quote inside; an unclosed one runs to the end.
TEXT_LITERAL = r"'[^']*+(?:''[^']*+)*+'?"
#: A number that does not belong to a name.
NUMBER = r"(?<![\p{L}\p{Nd}_])[0-9]+(?:\.[0-9]+)?"
#: Seconds without work after which a warehouse suspends, as candidates to choose from.
SUSPEND_SECONDS = (60, 300, 600, 3600)


def statement_pattern(text: str) -> Column:
    """The statement with ? for its literals, in lower case, with single spaces and no end marks."""
    shape = F.lower(F.regexp_replace(text, TEXT_LITERAL, "?"))
    shape = F.regexp_replace(shape, NUMBER, "?")
    return F.btrim(F.regexp_replace(shape, r"[ \t\r\n]+", " "), F.lit(" ;"))


def statement_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: statements that differ only in literals, case and spacing, with their runs, users, hours and credits."""
    log = Tables(spark, data_dir).statement_log
    return log.groupBy(statement_pattern("query_text").alias("pattern")).agg(
        F.count("*").alias("statement_count"), F.count_distinct("user_name").alias("user_count"),
        (F.sum("execution_time_ms") / 3_600_000).alias("run_hours"), F.sum("credits_used").alias("credits"))


def work_and_gaps(statements: DataFrame) -> DataFrame:
    """Per warehouse and moment at which statements arrive: the work they add and the idle time before them.

    ``busy`` is the time they occupy the warehouse beyond earlier ones, ``gap`` the time since all
    earlier ones ended (NULL for the first, not positive while any still runs), in microseconds.
    Hours are ordered apart, each knowing when the work of all hours before it ends, so a busy
    warehouse is spread over many tasks.
    """
    start = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', start_time)")
    taken = sum(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in ("queued_time_ms", "execution_time_ms"))
    arrivals = (statements.where("warehouse_name is not null and start_time is not null")
                .select("warehouse_name", start.alias("start"), (start + taken * 1000).alias("end"))
                .groupBy("warehouse_name", "start").agg(F.max("end").alias("end"))
                .withColumn("hour", F.floor(F.col("start") / HOUR)))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    hours = arrivals.groupBy("warehouse_name", "hour").agg(F.max("end").alias("_end")).select(
        "warehouse_name", "hour", F.max("_end").over(earlier(["warehouse_name"], "hour")).alias("_before"))
    within = F.max("end").over(earlier(["warehouse_name", "hour"], "start"))
    ended = F.greatest("_within", "_before")  # skips NULLs
    return arrivals.withColumn("_within", within).join(hours, ["warehouse_name", "hour"]).select(
        "warehouse_name", "start", (F.col("start") - ended).alias("gap"),
        F.greatest(F.col("end") - F.greatest("start", ended), F.lit(0)).alias("busy"))


def auto_suspend_report(statements: DataFrame, settings: Iterable[int] = SUSPEND_SECONDS) -> DataFrame:
    """Starts, hours on and idle hours per warehouse if it suspended after each of ``settings`` seconds without work."""
    settings, aggregates = sorted(set(settings)), [F.sum("busy").alias("busy")]
    for s in settings:
        wait = F.lit(s * 1_000_000)
        gap = F.coalesce("gap", wait)  # the first arrival stands for the wait after the last statement
        aggregates += [F.count_if(F.col("gap").isNull() | (gap > wait)).alias(f"starts_{s}"),
                       F.sum(F.least(F.greatest(gap, F.lit(0)), wait)).alias(f"idle_{s}")]
    rows = [F.struct(F.lit(s).cast("long").alias("suspend_seconds"), F.col(f"starts_{s}").alias("start_count"),
                     ((F.col("busy") + F.col(f"idle_{s}")) / HOUR).alias("on_hours"),
                     (F.col(f"idle_{s}") / HOUR).alias("idle_hours")) for s in settings]
    return work_and_gaps(statements).groupBy("warehouse_name").agg(*aggregates).select(
        "warehouse_name", F.inline(F.array(*rows)))


def auto_suspend_comparison(spark: SparkSession, data_dir: str, settings: Iterable[int] = SUSPEND_SECONDS) -> DataFrame:
    """Job: how often each warehouse would start and how long it would idle under different auto-suspend times."""
    return auto_suspend_report(Tables(spark, data_dir).statement_log, settings)


def role_grant_usage_report(grants: DataFrame, statements: DataFrame) -> DataFrame:
    """Statements that used each role granted to a user, directly or through a role that it holds."""
    closure = role_closure_report(grants)
    granted = closure.where("grantee_kind = 'USER' and depth = 1").select(
        F.col("grantee_name").alias("user_name"), "role_name")
    gives = closure.where("grantee_kind = 'ROLE'").select(
        F.col("grantee_name").alias("role_name"), F.col("role_name").alias("used_role"))
    used = statements.groupBy("user_name", F.upper(F.trim("role_name")).alias("used_role")).agg(
        F.count("*").alias("statements"), F.max("start_time").alias("last_used"))
    roles = granted.withColumn("used_role", F.col("role_name")).union(granted.join(gives, "role_name").select(
        "user_name", "role_name", "used_role"))
    return roles.join(used, ["user_name", "used_role"], "left").groupBy("user_name", "role_name").agg(
        F.coalesce(F.sum("statements"), F.lit(0)).alias("statement_count"), F.max("last_used").alias("last_used"))


def role_grant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: how often and when each role granted to a user was last used."""
    t = Tables(spark, data_dir)
    return role_grant_usage_report(t.access_grant, t.statement_log)


# Reference SQL (DuckDB dialect).
STATEMENT_PATTERNS_SQL = r"""
WITH p AS (
  SELECT *, lower(regexp_replace(query_text, '''[^'']*(''''[^'']*)*(''|$)', '?', 'g')) AS a FROM statement_log)
SELECT trim(regexp_replace(regexp_replace(a, '(^|[^\p{L}\p{Nd}_])[0-9]+(\.[0-9]+)?', '\1?', 'g'),
                           '[ \t\r\n]+', ' ', 'g'), ' ;') AS pattern,
       COUNT(*) AS statement_count, COUNT(DISTINCT user_name) AS user_count,
       SUM(execution_time_ms) / 3600000.0 AS run_hours, SUM(credits_used) AS credits
FROM p GROUP BY pattern
"""

AUTO_SUSPEND_COMPARISON_SQL = """
WITH s AS (
  SELECT warehouse_name, epoch_us(start_time) AS a,
         epoch_us(start_time) + (greatest(queued_time_ms, 0) + greatest(execution_time_ms, 0)) * 1000 AS b
  FROM statement_log WHERE warehouse_name IS NOT NULL),
e AS (SELECT *, MAX(b) OVER (PARTITION BY warehouse_name ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING
                             AND 1 PRECEDING) AS ended FROM s),
x AS (SELECT e.*, w.suspend, ended IS NULL OR a - ended > w.suspend * 1000000 AS starts
      FROM e, (VALUES (60::BIGINT), (300), (600), (3600)) w(suspend)),
runs AS (SELECT *, SUM(CAST(starts AS INTEGER)) OVER (PARTITION BY warehouse_name, suspend ORDER BY a, b
                                                      ROWS UNBOUNDED PRECEDING) AS run FROM x),
r AS (SELECT warehouse_name, suspend, run, MAX(b) - MIN(a) + suspend * 1000000 AS lit,
             SUM(greatest(b - greatest(a, COALESCE(ended, a)), 0)) AS busy
      FROM runs GROUP BY warehouse_name, suspend, run)
SELECT warehouse_name, suspend AS suspend_seconds, COUNT(*) AS start_count,
       SUM(lit) / 3600000000.0 AS on_hours, (SUM(lit) - SUM(busy)) / 3600000000.0 AS idle_hours
FROM r GROUP BY warehouse_name, suspend
"""

ROLE_GRANT_USAGE_SQL = f"""
WITH c AS (SELECT * FROM ({ROLE_CLOSURE_SQL}) x),
g AS (SELECT grantee_name AS user_name, role_name FROM c WHERE grantee_kind = 'USER' AND depth = 1)
SELECT g.user_name, g.role_name, COUNT(s.query_id) AS statement_count, MAX(s.start_time) AS last_used
FROM g LEFT JOIN statement_log s ON s.user_name = g.user_name
  AND (upper(trim(s.role_name)) = g.role_name OR EXISTS (
    SELECT 1 FROM c WHERE c.grantee_kind = 'ROLE' AND c.grantee_name = g.role_name AND c.role_name = upper(trim(s.role_name))))
GROUP BY g.user_name, g.role_name
"""
