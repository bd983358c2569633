import datetime as dt

import pytest

from fleetlake.plans import statements
from tests.oracle import assert_same

CASES = [
    (statements.statement_patterns, statements.STATEMENT_PATTERNS_SQL),
    (statements.auto_suspend_comparison, statements.AUTO_SUSPEND_COMPARISON_SQL),
    (statements.role_grant_usage, statements.ROLE_GRANT_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert assert_same(job(spark, folder), folder, sql) > 0


@pytest.mark.parametrize("text,pattern", [
    ("SELECT  *\n\tFROM c1 WHERE a = 'It''s 5' AND b=12.50 ; ;", "select * from c1 where a = ? and b=?"),
    ("select '' , '''' , 'open ''end", "select ? , ? , ?"),
    ("select 1,2,3.4.5, x_1, é7, -8", "select ?,?,?.?, x_1, é7, -?"),
    (" ; ", ""),
    ("select '" + "''" * 50_000 + "' from t", "select ? from t"),
    (None, None),
])
def test_pattern_of_a_statement(spark, text, pattern):
    row = spark.createDataFrame([(text,)], "t string").select(statements.statement_pattern("t").alias("p")).first()
    assert row.p == pattern


def log(spark, rows):
    """Made-up statements: warehouse, second of arrival, seconds queued and run."""
    at = dt.datetime(2022, 3, 1, 0, 50)
    return spark.createDataFrame([(w, at + dt.timedelta(seconds=s), q * 1000, r and r * 1000) for w, s, q, r in rows],
                                 "warehouse_name string, start_time timestamp_ntz, queued_time_ms long, execution_time_ms long")


def test_suspension_after_idle_time(spark):
    rows = log(spark, [("a", 0, 10, 90), ("a", 20, 0, 5), ("a", 160, 0, 0), ("a", 221, -5, 40), ("a", 7200, 0, None),
                       ("b", 0, 0, 9000), ("b", 8000, 0, 10), (None, 0, 0, 5)])
    found = {(r.warehouse_name, r.suspend_seconds): (r.start_count, round(r.on_hours * 3600), round(r.idle_hours * 3600))
             for r in statements.auto_suspend_report(rows, (60, 61, 61)).collect()}
    # Busy for 100 s; at 160 s the warehouse is just still on; 61 s later it is off or just on.
    assert found == {("a", 60): (3, 100 + 60 + 60 + 40 + 60 + 60, 240), ("a", 61): (2, 100 + 60 + 61 + 40 + 61 + 61, 243),
                     ("b", 60): (1, 9060, 60), ("b", 61): (1, 9061, 61)}


def test_roles_are_used_through_roles_they_hold(spark):
    grants = spark.createDataFrame([(i, "GRANT", "ROLE", role, kind, who) for i, (role, kind, who) in enumerate([
        ("admin", "USER", "Ann"), ("reader", "ROLE", "ADMIN"), ("Reader", "USER", "Ann"), ("admin", "ROLE", "reader"), ("other", "USER", "ann")])],
        "grant_seq long, action string, object_kind string, object_name string, grantee_kind string, grantee_name string")
    day = lambda n: dt.datetime(2022, 1, n)
    used = spark.createDataFrame([("Ann", " reader ", day(1)), ("Ann", "OTHER", day(2)), ("Ben", "ADMIN", day(3))],
                                 "user_name string, role_name string, start_time timestamp_ntz")
    found = {tuple(r) for r in statements.role_grant_usage_report(grants, used).collect()}
    assert found == {("Ann", "ADMIN", 1, day(1)), ("Ann", "READER", 1, day(1)), ("ann", "OTHER", 0, None)}
