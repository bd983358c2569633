import pytest
from pyspark.sql import functions as F

from fleetlake.functions import masks
from fleetlake.plans import governance as gov
from fleetlake.sources import schemas
from tests.oracle import assert_same

CASES = [
    (gov.mask_by_tag, gov.MASK_BY_TAG_SQL, False),
    (gov.masked_customers, gov.MASKED_CUSTOMERS_SQL, False),
    (gov.row_policy_filter, gov.ROW_POLICY_FILTER_SQL, False),
    (gov.governed_top_customers, gov.GOVERNED_TOP_CUSTOMERS_SQL, True),
    (gov.governed_customer_ages, gov.GOVERNED_CUSTOMER_AGES_SQL, False),
    (gov.governed_city_sales, gov.GOVERNED_CITY_SALES_SQL, False),
    (gov.column_tag_report, gov.COLUMN_TAG_REPORT_SQL, False),
    (gov.role_closure, gov.ROLE_CLOSURE_SQL, False),
    (gov.privilege_audit, gov.PRIVILEGE_AUDIT_SQL, False),
    (gov.role_listing, gov.ROLE_LISTING_SQL, False),
    (gov.governed_orders_export, gov.GOVERNED_ORDERS_EXPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_governance_job_matches_sql(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def test_mask_rules(spark):
    # Made-up personal data for the mask rules.
    df = spark.createDataFrame([("Ana", "555-010-0199", "ana@example.com"),
                                (None, None, None), ("Bo", "12", "ana")],
                               "n string, p string, e string")
    rows = df.select(masks.mask_name("n"), masks.mask_phone("p"), masks.mask_email("e")).collect()
    assert tuple(rows[0]) == ("**~MASKED~**", "555-***-****", "**~MASKED~**@example.com")
    assert tuple(rows[1]) == ("**~MASKED~**", None, None)
    assert tuple(rows[2]) == ("**~MASKED~**", "12-***-****", "**~MASKED~**@ana")


def test_admin_sees_clear_values_and_masks_keep_rows(spark, odd_dir):
    clear = gov.mask_by_tag(spark, odd_dir, "sysadmin")
    masked = gov.mask_by_tag(spark, odd_dir)
    assert clear.count() == masked.count()
    assert masked.where(F.col("first_name") != masks.MASK_TEXT).count() == 0
    raw = gov.Tables(spark, odd_dir).customer_loyalty
    assert clear.exceptAll(raw).count() == 0 and raw.exceptAll(clear).count() == 0


def test_row_policy_cases(spark, odd_dir):
    mapping = gov.policy_table(spark, [("POS_TEST_ROLE", "Fenzitor"), ("pos_test_role", "Fenzitor")])
    once = gov.row_policy_filter(spark, odd_dir, mapping=gov.policy_table(spark))
    twice = gov.row_policy_filter(spark, odd_dir, mapping=mapping)
    assert once.count() == twice.count() > 0
    assert gov.row_policy_filter(spark, odd_dir, role="NOBODY").count() == 0
    everyone = gov.row_policy_filter(spark, odd_dir, role="ACCOUNTADMIN")
    assert everyone.count() == gov.Tables(spark, odd_dir).customer_loyalty.count()


def test_export_keeps_every_line(spark, odd_dir, scratch):
    from fleetlake.plans import orders
    out = f"{scratch}/export"
    exported = gov.governed_orders_export(spark, odd_dir, out_dir=out)
    t = gov.Tables(spark, odd_dir)
    assert exported.count() == gov.governed_orders_view(t, gov.DEFAULT_ROLE).count()
    ids = orders.orders_dated(spark, odd_dir).select("order_detail_id").distinct()
    assert exported.select("order_detail_id").distinct().exceptAll(ids).count() == 0
    assert ids.exceptAll(exported.select("order_detail_id").distinct()).count() == 0
    hidden = exported.where(F.col("customer_id").isNotNull())
    assert hidden.where(F.col("first_name") != masks.MASK_TEXT).count() == 0
    import os
    exports = os.listdir(out)
    assert len(exports) == 1
    assert any(name.startswith("date=") for name in os.listdir(f"{out}/{exports[0]}"))
    first = exported.count()
    again = gov.governed_orders_export(spark, odd_dir, out_dir=out)
    assert again.count() == first and len(os.listdir(out)) == 2


def test_role_closure_with_cycle(spark):
    rows = [(1, "ROLE", "A", "ROLE", "B", "GRANT"), (2, "ROLE", "B", "ROLE", "C", "GRANT"),
            (3, "ROLE", "C", "ROLE", "A", "GRANT"), (4, "ROLE", "C", "USER", "u1", "GRANT"),
            (5, "ROLE", " b ", "USER", "u2", "GRANT"), (6, "ROLE", "B", "USER", "u2", "REVOKE")]
    import datetime as dt
    data = [(seq, dt.datetime(2021, 1, seq), action, "USAGE", kind, name, "DIRECT", gk, gn, "X")
            for seq, kind, name, gk, gn, action in rows]
    grants = spark.createDataFrame(data, schemas.schema("access_grant"))
    got = {(r.grantee_kind, r.grantee_name, r.role_name): r.depth
           for r in gov.role_closure_report(grants).collect()}
    assert got[("USER", "u1", "C")] == 1 and got[("USER", "u1", "B")] == 2
    assert got[("USER", "u1", "A")] == 3
    assert ("ROLE", "A", "A") not in got
    assert not any(k[1] == "u2" for k in got)


def test_privilege_audits_run(spark, small_dir):
    audit = gov.privilege_audit(spark, small_dir)
    assert audit.count() > 0
    assert audit.where(F.col("via_role").isNull()).count() == 0
    fut = gov.future_grants_audit(spark, small_dir)
    assert set(fut.select("grant_mode").distinct().toPandas().grant_mode) <= {"ALL", "FUTURE"}
    listing = gov.role_listing(spark, small_dir).collect()
    assert listing and all("POS" in r.name for r in listing)


def test_row_policy_with_repeated_and_further_mappings(spark, odd_dir):
    customers = gov.Tables(spark, odd_dir).customer_loyalty
    mapping = gov.insert_policy_rows(gov.policy_table(spark), [("POS_TEST_ROLE", "Fenzitor"), ("OTHER", "Monpaja")])
    visible = gov.row_policy_view(customers, "pos_test_role", mapping)
    assert visible.count() == customers.where(F.col("city") == "Fenzitor").count()
    assert gov.row_policy_view(customers, "unmapped", mapping).isEmpty()
    assert gov.governed_customers(gov.Tables(spark, odd_dir), "pos_test_role", mapping, row_policy=False).count() == \
        customers.count()


def test_future_and_all_grants_reach_the_right_objects(spark):
    import datetime as dt

    def ts(day):
        return dt.datetime(2021, 1, day)
    # Made-up grant and statement logs for the schema-wide grants.
    grants = spark.createDataFrame([
        (1, ts(1), "GRANT", "USAGE", "ROLE", "R1", "DIRECT", "USER", "u1", "X"),
        (2, ts(10), "GRANT", "SELECT", "TABLE", "db.s", "ALL", "ROLE", "R1", "X"),
        (3, ts(10), "GRANT", "SELECT", "VIEW", "db.s", "FUTURE", "ROLE", "R1", "X"),
    ], schemas.schema("access_grant"))
    log_row = ("q", "CREATE", "{qt}", "DB", "S", "{obj}", "u", "r", "WH", "SUCCESS", None, None,
               1, 0, None)
    rows = []
    for i, (qt, obj, day) in enumerate([("CREATE_TABLE", "OLD_T", 5), ("CREATE_TABLE", "NEW_T", 20),
                                        ("CREATE_VIEW", "OLD_V", 5), ("CREATE_VIEW", "NEW_V", 20)]):
        r = list(log_row)
        r[0], r[2], r[5], r[10], r[11] = f"q{i}", qt, obj, ts(day), ts(day)
        rows.append(tuple(r))
    from decimal import Decimal
    rows = [r[:14] + (Decimal("0"),) for r in rows]
    statements = spark.createDataFrame(rows, schemas.schema("statement_log"))
    got = {(r.principal_name, r.reached_object, r.grant_mode)
           for r in gov.future_grants_audit_report(grants, statements).collect()}
    assert ("R1", "db.s.old_t", "ALL") in got and ("u1", "db.s.old_t", "ALL") in got
    assert ("R1", "db.s.new_v", "FUTURE") in got
    assert not any(o in ("db.s.new_t", "db.s.old_v") for _, o, _ in got)


def test_calendar_year_age(spark):
    import datetime as dt
    from fleetlake.functions.dates import calendar_years_between
    df = spark.createDataFrame([(dt.date(2000, 12, 31),), (None,)], "b date")
    ages = [r[0] for r in df.select(calendar_years_between(F.col("b"),
                                                           F.lit(dt.date(2001, 1, 1)))).collect()]
    assert ages == [1, None]
