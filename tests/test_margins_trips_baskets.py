import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from fleetlake.operators.asof import asof_join
from fleetlake.plans import baskets, margins, trips
from fleetlake.sources.tables import Tables
from tests.oracle import assert_same

CASES = [
    (margins.menu_price_changes, margins.MENU_PRICE_CHANGES_SQL),
    (margins.brand_margin_by_month, margins.BRAND_MARGIN_BY_MONTH_SQL),
    (margins.price_change_effect, margins.PRICE_CHANGE_EFFECT_SQL),
    (trips.truck_daily_distance, trips.TRUCK_DAILY_DISTANCE_SQL),
    (baskets.items_bought_together, baskets.ITEMS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def versions(spark, rows):
    day = lambda n: dt.date(2022, 1, n)
    money = lambda x: None if x is None else Decimal(x)
    return spark.createDataFrame([(v, i, day(n), money(c), money(s)) for v, i, n, c, s in rows],
                                 "menu_version_id long, menu_item_id long, valid_from date, "
                                 "cost_of_goods_usd decimal(38,4), sale_price_usd decimal(38,4)")


def test_price_periods_merge_equal_versions_and_keep_returning_prices(spark, scratch):
    versions(spark, [(1, 7, 1, 1, 3), (2, 7, 2, 1, 3), (3, 7, 3, None, 3), (4, 7, 4, None, 3), (5, 7, 5, 1, 3), (6, 7, 5, 2, 3),
                     (7, 7, 6, 1, 3), (8, 8, 1, None, None)]).write.parquet(f"{scratch}/prices/menu_version.parquet")
    rows = margins.menu_price_changes(spark, f"{scratch}/prices").orderBy("menu_item_id", "valid_from").collect()
    number = lambda x: None if x is None else int(x)
    found = [(r.menu_item_id, r.valid_from.day, r.valid_to and r.valid_to.day, number(r.margin_usd), number(r.margin_change_usd))
             for r in rows]
    assert found == [(7, 1, 3, 2, None), (7, 3, 5, None, None), (7, 5, 6, 1, None), (7, 6, None, 2, 1), (8, 1, None, None, None)]


def test_price_effect_counts_only_days_of_the_two_prices(spark):
    day = lambda n: dt.date(2022, 1, 1) + dt.timedelta(days=n)
    periods = spark.createDataFrame([(7, day(0), Decimal(3)), (7, day(10), Decimal(4)), (7, day(12), Decimal(4)), (7, day(15), Decimal(3)),
                                     (7, day(40), None), (7, day(41), Decimal(5)), (8, day(5), Decimal(1)), (8, day(90), Decimal(2))],
                                    "menu_item_id long, valid_from date, sale_price_usd decimal(38,4)")
    sold = spark.createDataFrame([(day(4), 7, 12), (day(9), 7, None), (day(10), 7, 2), (day(14), 7, 3), (day(15), 7, 26), (day(42), 9, 1)],
                                 "date date, menu_item_id long, quantity int")
    found = {tuple(r)[:2] + tuple(r)[4:] for r in margins.price_change_effect_report(periods, sold).collect()}
    assert found == {(7, day(10), 6, 5, 2.0, 1.0), (7, day(15), 5, 28, 1.0, 26 / 28), (8, day(90), 0, 0, None, None)}


def test_asof_join_takes_the_last_version_even_without_a_value(spark):
    rows = spark.createDataFrame([(7, dt.date(2022, 1, n)) for n in (1, 2, 3, 9)] + [(9, dt.date(2022, 1, 5))], "menu_item_id long, day date")
    known = versions(spark, [(1, 7, 2, 5, 1), (2, 7, 3, None, 1)])
    found = asof_join(rows, known, "menu_item_id", "day", "valid_from", "v").collect()
    assert {(r.menu_item_id, r.day.day): r.v and r.v.menu_version_id for r in found} == {
        (7, 1): None, (7, 2): 1, (7, 3): 2, (7, 9): 2, (9, 5): None}


def test_recommendations_beat_the_most_bought_items_on_later_orders(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    rows = t.order_header.where("customer_id is not null").join(t.order_detail, "order_id").select(
        "customer_id", "menu_item_id", (F.col("order_ts") < F.lit("2022-07-01").cast("timestamp_ntz")).alias("early")).distinct()
    early = rows.where("early").drop("early").cache()
    later = rows.where("not early").drop("early").join(early, ["customer_id", "menu_item_id"], "left_anti").cache()
    hits = baskets.recommend(early).join(later, ["customer_id", "menu_item_id"]).count()
    popular = early.select("customer_id").distinct().join(F.broadcast(baskets.most_bought(early, 20))).join(
        early, ["customer_id", "menu_item_id"], "left_anti")
    ranked = popular.selectExpr("*", "row_number() over (partition by customer_id order by members desc, menu_item_id) as place")
    by_chance = ranked.where("place <= 5").join(later, ["customer_id", "menu_item_id"]).count()
    assert hits > 1.5 * by_chance > 0


def test_members_get_new_items_only(spark, odd_dir):
    t = Tables(spark, odd_dir)
    found = baskets.member_recommendations(spark, odd_dir).cache()
    bought = t.order_header.join(t.order_detail, "order_id").select("customer_id", "menu_item_id")
    assert found.join(bought, ["customer_id", "menu_item_id"], "left_semi").isEmpty()
    members = t.customer_loyalty.select("customer_id").distinct()
    assert found.select("customer_id").distinct().count() == members.count()
    assert found.groupBy("customer_id", "rank").count().where("count > 1 or rank > 5").isEmpty()
