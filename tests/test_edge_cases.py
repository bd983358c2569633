"""Cases that once gave wrong results or crashed."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetlake.functions import geo, masks
from fleetlake.plans import governance, sales
from fleetlake.sources import catalog, landing


def test_long_outline_is_read(spark):
    outline = "POLYGON ((" + ", ".join(f"{i} {i}" for i in range(20_000)) + "))"
    valid, xs, _ = geo.polygon_coordinates("t")
    rows = spark.createDataFrame([(outline,), (outline[:-1],)], "t string").select(valid, F.size(xs)).collect()
    assert [r[0] for r in rows] == [True, False] and rows[0][1] == 20_000


def test_listing_includes_empty_files(spark, scratch):
    folder = f"{scratch}/listing/sub"
    os.makedirs(folder)
    for name, text in (("a.csv", ""), ("b.csv", "x"), ("_hidden", "x")):
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    listed = {os.path.basename(r.path): r.size_bytes for r in landing.list_files(spark, f"{scratch}/listing").collect()}
    assert listed == {"a.csv": 0, "b.csv": 1}


def test_padded_role_is_not_an_administrator():
    assert masks.is_exempt("sysadmin") and not masks.is_exempt(" sysadmin ")


def test_tags_follow_the_columns_in_the_file(spark, scratch, odd_dir):
    spark.read.parquet(f"{odd_dir}/customer_loyalty.parquet").drop("e_mail").write.parquet(
        f"{scratch}/tagged/customer_loyalty.parquet")
    tagged = {r.column_name for r in governance.column_tag_report(spark, f"{scratch}/tagged").collect()}
    assert tagged and "e_mail" not in tagged


def test_publishing_leaves_other_views_alone(spark, odd_dir):
    catalog.publish_layered_views(spark, odd_dir)
    spark.sql("CREATE OR REPLACE VIEW analytics.team_report AS SELECT 1 AS x")
    spark.sql("CREATE OR REPLACE VIEW analytics.old_report AS SELECT 1 AS x")
    catalog.publish_views(spark, retired=(("analytics", "old_report"),))
    names = {t.name for t in spark.catalog.listTables("analytics")}
    assert "team_report" in names and "old_report" not in names
    spark.sql("DROP VIEW analytics.team_report")


def test_member_join_shuffles_on_the_salt(spark, odd_dir):
    from fleetlake.plans import orders
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = orders.orders(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert any("hashpartitioning" in line and "salt" in line and "customer_id" in line for line in plan.splitlines())


def test_truck_hours_count_overlaps_once_and_split_at_midnight(spark):
    at = lambda day, hour: dt.datetime(2022, 5, day, hour)
    rows = [(1, at(1, 9), "08:00:00", "12:00:00"), (1, at(1, 11), " 10:00:00 ", "14:00:00"),
            (1, at(1, 9), "08:00:00", "12:00:00"), (1, at(1, 23), "22:00:00", "02:00:00"),
            (1, at(4, 1), "22:00:00", "02:00:00"), (2, at(1, 9), "09:00:00", "09:00:00"), (2, at(1, 9), "n/a", None)]
    headers = spark.createDataFrame(rows, "truck_id long, order_ts timestamp_ntz, shift_start_time string, "
                                          "shift_end_time string")
    got = {(r.truck_id, r.date.day): r.active_hours for r in sales.truck_utilisation_report(headers).collect()}
    assert got == {(1, 1): 8.0, (1, 2): 2.0, (1, 3): 2.0, (1, 4): 2.0}
