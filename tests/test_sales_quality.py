import pytest
from pyspark.sql import functions as F

from fleetlake.plans import quality, sales
from fleetlake.sources.tables import Tables
from tests.made import made_tables
from tests.oracle import assert_same, duck_rows

CASES = [
    (sales.daily_sales, sales.DAILY_SALES_SQL, True),
    (sales.sales_by_brand_month, sales.SALES_BY_BRAND_MONTH_SQL, False),
    (sales.franchise_sales, sales.FRANCHISE_SALES_SQL, False),
    (sales.menu_item_margin, sales.MENU_ITEM_MARGIN_SQL, False),
    (sales.truck_daily_sales, sales.TRUCK_DAILY_SALES_SQL, False),
    (sales.top_items_per_city, sales.TOP_ITEMS_PER_CITY_SQL, False),
    (sales.member_sales_share, sales.MEMBER_SALES_SHARE_SQL, False),
    (sales.sales_by_hour, sales.SALES_BY_HOUR_SQL, False),
    (sales.member_rfm, sales.MEMBER_RFM_SQL, False),
    (sales.discount_effect, sales.DISCOUNT_EFFECT_SQL, False),
    (sales.channel_mix, sales.CHANNEL_MIX_SQL, False),
    (quality.order_amount_reconciliation, quality.ORDER_AMOUNT_RECONCILIATION_SQL, False),
    (quality.orphan_order_lines, quality.ORPHAN_ORDER_LINES_SQL, False),
    (quality.check_declared_lengths, quality.CHECK_DECLARED_LENGTHS_SQL, False),
    (quality.key_uniqueness_report, quality.KEY_UNIQUENESS_REPORT_SQL, False),
    (quality.describe_columns, quality.DESCRIBE_COLUMNS_SQL, False),
    (quality.conform_order_header, quality.CONFORM_ORDER_HEADER_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def test_daily_sales_has_rows_at_small_scale(spark, small_dir):
    assert_same(sales.daily_sales(spark, small_dir), small_dir, sales.DAILY_SALES_SQL,
                ordered=True)


def test_orphans_and_view_partition_the_lines(spark, odd_dir):
    from fleetlake.plans import orders
    orphans = quality.orphan_order_lines(spark, odd_dir).count()
    in_view = orders.orders(spark, odd_dir).select("order_detail_id").distinct().count()
    from fleetlake.sources.tables import Tables
    lines = Tables(spark, odd_dir).order_detail
    listed = quality.orphan_order_lines(spark, odd_dir).select("order_detail_id").distinct()
    both = listed.join(orders.orders(spark, odd_dir).select("order_detail_id").distinct(),
                       "order_detail_id").count()
    assert both == 0
    assert orphans > 0 and in_view > 0
    assert lines.select("order_detail_id").distinct().count() >= in_view


def test_approx_distinct_customers_within_bounds(spark, small_dir):
    got = {(r.primary_city, r.country, r.month): r.approx_customers
           for r in sales.approx_distinct_customers(spark, small_dir).collect()}
    _, exact = duck_rows(small_dir, sales.EXACT_DISTINCT_CUSTOMERS_SQL)
    want = {(r[0], r[1], r[2]): r[3] for r in exact}
    assert set(got) == set(want)
    for key, c in want.items():
        assert abs(got[key] - c) <= max(2, 0.15 * c)
    near = sum(abs(got[key] - c) <= max(1, 0.05 * c) for key, c in want.items())
    assert near >= 0.95 * len(want)


def test_order_total_quantiles_rank_error(spark, odd_dir):
    import math
    df = sales.order_total_quantiles(spark, odd_dir)
    _, rows = duck_rows(odd_dir, """
        SELECT t.primary_city, o.order_total FROM (SELECT DISTINCT * FROM order_header) o
        JOIN truck t ON t.truck_id = o.truck_id WHERE o.order_total IS NOT NULL""")
    by_city = {}
    for city, total in rows:
        by_city.setdefault(city, []).append(total)
    for r in df.collect():
        values = sorted(by_city[r.primary_city])
        n = len(values)
        assert r.order_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_reconciliation_deals_large_tables_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "TASK_LINES", 50, raising=False)
    t = Tables(spark, made_tables(spark, tmp_path, 420, ("order_header", "order_detail")))
    found = quality.order_amount_reconciliation_report(t.order_header, t.order_detail.withColumn("price", F.col("price") + 1))
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 420 and max(sizes) <= 100


def test_conform_order_header_partitions_input(spark, odd_dir, scratch):
    from fleetlake.sources.tables import Tables
    headers = Tables(spark, odd_dir).order_header
    good, bad = quality.conform_order_header_split(headers)
    assert good.count() + bad.count() == headers.count()
    assert good.where(F.col("order_currency") != F.upper(F.trim("order_currency"))).count() == 0
    reasons = {r.failed_column for r in bad.select("failed_column").distinct().collect()}
    assert reasons <= {"order_tax_amount", "order_discount_amount", "served_ts"}


def test_describe_columns_lists_every_column(spark, small_dir):
    df = quality.describe_columns(spark, small_dir)
    rows = df.where(F.col("table_name") == "order_detail").orderBy("ordinal").collect()
    assert [r.column_name for r in rows][:3] == ["order_detail_id", "order_id", "menu_item_id"]
    assert rows[5].data_type == "decimal(5,0)"
    assert df.where(~F.col("nullable")).count() == 0
