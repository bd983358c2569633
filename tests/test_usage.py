import datetime as dt
from decimal import Decimal

import pytest

from fleetlake.plans import usage
from fleetlake.sources import schemas
from tests.oracle import assert_same

CASES = [
    (usage.credit_quota_triggers, usage.CREDIT_QUOTA_TRIGGERS_SQL, False),
    (usage.statement_timeouts, usage.STATEMENT_TIMEOUTS_SQL, False),
    (usage.warehouse_concurrency, usage.WAREHOUSE_CONCURRENCY_SQL, False),
    (usage.warehouse_monthly_credits, usage.WAREHOUSE_MONTHLY_CREDITS_SQL, False),
    (usage.statement_history_search, usage.STATEMENT_HISTORY_SEARCH_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_usage_job_matches_sql(spark, small_dir, job, sql, ordered):
    assert_same(job(spark, small_dir), small_dir, sql, ordered=ordered)


def test_usage_on_odd_data(spark, odd_dir):
    for job, sql, ordered in CASES:
        assert_same(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def test_quota_triggers_hand_case(spark):
    def row(qid, ts, credits):
        return (qid, "SELECT 1", "SELECT", None, None, None, "u", "r", "WH", "SUCCESS", ts, ts,
                1, 0, Decimal(credits))
    rows = [row("a", dt.datetime(2022, 1, 1, 1), "70"), row("b", dt.datetime(2022, 1, 1, 5), "5"),
            row("c", dt.datetime(2022, 1, 2, 1), "25"), row("d", dt.datetime(2022, 1, 2, 1), "10"),
            row("e", dt.datetime(2022, 2, 1, 1), "10")]
    log = spark.createDataFrame(rows, schemas.schema("statement_log"))
    got = {r.action: (r.query_id, float(r.running_credits)) for r in
           usage.credit_quota_triggers_report(log, usage.quota_thresholds(100)).collect()}
    assert got == {"notify": ("b", 75.0), "suspend": ("c", 100.0),
                   "suspend_immediate": ("d", 110.0)}


def statement(spark, *rows):
    """Statements of (id, warehouse, start, milliseconds run, milliseconds queued)."""
    return spark.createDataFrame([
        (q, "SELECT 1", "SELECT", None, None, None, "u", "r", w, "SUCCESS", dt.datetime.fromisoformat(at), None, run, queued,
         Decimal(0)) for q, w, at, run, queued in rows], schemas.schema("statement_log"))


def test_concurrency_over_midnight_and_at_shared_moments(spark):
    hour = 3_600_000
    log = statement(spark, ("a", "W", "2022-01-01 22:30", 26 * hour, 0), ("b", "W", "2022-01-01 22:00", hour // 2, 0),
                    ("c", "W", "2022-01-02 05:00", 0, hour), ("d", "W", "2022-01-02 05:30", hour, -5), ("e", "W", "2022-01-04 00:00", 0, 0),
                    ("f", "V", "2022-01-01 23:00", hour, 0), ("g", None, "2022-01-01 23:00", hour, 0))
    counts = usage.running_counts(log)
    assert counts.where("running < 0 or waiting < 0").count() == 0
    log.write.parquet(path := f"{spark.conf.get('spark.sql.warehouse.dir')}/../concurrency/statement_log.parquet")
    found = {(r.warehouse_name, r.date.day): (r.peak_running, r.peak_waiting, r.busy_hours)
             for r in usage.warehouse_concurrency(spark, path.rpartition("/")[0]).collect()}
    assert found == {("W", 1): (1, 0, 2.0), ("W", 2): (2, 1, 24.0), ("W", 3): (1, 0, 0.5), ("V", 1): (1, 0, 1.0)}


def test_warehouses_without_limits_of_their_own_keep_the_defaults(spark):
    log = statement(spark, ("a", "W", "2022-01-01", 2_000_000, 0), ("b", "V", "2022-01-01", 2_000_000, 0),
                    ("c", None, "2022-01-01", 2_000_000, 0), ("d", "U", "2022-01-01", 2_000_000, 700_000))
    limits = spark.createDataFrame([("W", 3000, 600), ("U", 3000, None)], "warehouse_name string, run_limit_s int, queue_limit_s int")
    found = usage.statement_timeouts_report(log, limits).collect()
    assert {r.query_id: (r.run_breach, r.queue_breach) for r in found} == {"b": (True, False), "d": (False, True)}
