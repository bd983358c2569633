import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators.graph import groups_by_shared_keys
from fleetlake.plans import members
from fleetlake.sources.tables import Tables
from tests.oracle import assert_same


def test_merged_members_match_sql_and_their_stored_tables(spark, odd_dir, small_dir):
    for folder in (small_dir, odd_dir):
        found = members.merge_duplicate_members(spark, folder).cache()
        assert_same(found, folder, members.MERGE_DUPLICATE_MEMBERS_SQL)
    assert found.where("id_count > 1").count() > 0
    people = found.select("master_customer_id").distinct().count()
    stored, orders = spark.table("merged_members.customer_loyalty"), spark.table("merged_members.order_header")
    assert stored.count() == stored.select("customer_id").distinct().count() == people
    source = Tables(spark, odd_dir)
    assert stored.join(found, stored.customer_id == found.master_customer_id, "left_anti").isEmpty()
    assert stored.exceptAll(source.customer_loyalty).isEmpty()
    moved = source.order_header.join(found.select("customer_id", "master_customer_id"), "customer_id", "left").withColumn(
        "customer_id", F.coalesce("master_customer_id", "customer_id")).select(*orders.columns)
    assert orders.count() == source.order_header.count() and orders.exceptAll(moved).isEmpty()


def test_members_are_linked_by_usable_addresses_and_phones_only(spark):
    """The members are made up for this test."""
    born = dt.date(1990, 5, 1)
    rows = [(9, " Ann@Post.example ", None, None), (4, "ann@post.example", "555-12 34", born), (7, None, "(555) 1234", born),
            (2, None, "5551234", None), (3, "none", "12-34-56", born), (1, "none", "123456", born), (5, "", "", born), (5, None, None, None)]
    found = members.same_person(spark.createDataFrame(rows, "customer_id long, e_mail string, phone_number string, birthday_date date"))
    assert {tuple(r) for r in found.collect()} == {(9, 4), (4, 4), (7, 4), (2, 2), (3, 3), (1, 1), (5, 5)}


def test_long_chains_and_large_groups_are_joined(spark):
    chain = [(n, f"c{k}") for n in range(100, 160) for k in (n * 37 % 60, (n * 37 + 37) % 60)]
    links = [(n, "common") for n in range(3000)] + [(5000 - n, f"l{n + d}") for n in range(70) for d in (0, 1)] + [(9999, "alone")]
    found = {r.node: r.root for r in groups_by_shared_keys(spark.createDataFrame(links, "node long, key string")).collect()}
    assert found == {n: 0 for n in range(3000)} | {5000 - n: 4931 for n in range(70)}
    ring = groups_by_shared_keys(spark.createDataFrame(chain, "node long, key string"))
    assert ring.where("root = 100").count() == 60
    assert groups_by_shared_keys(spark.createDataFrame([], "node long, key string")).isEmpty()


def test_erasure_matches_sql_and_lists_the_ids(spark, odd_dir, small_dir, scratch):
    for folder in (small_dir, odd_dir):
        found = members.erase_inactive_members(spark, folder)
        assert_same(found, folder, members.ERASE_INACTIVE_MEMBERS_SQL)
    source = Tables(spark, odd_dir)
    erased = {r.customer_id for r in spark.table("current_members.erased_members").collect()}
    assert 0 < len(erased) < source.customer_loyalty.select("customer_id").distinct().count()
    gone = found.where(F.col("customer_id").isin(erased))
    assert gone.where("coalesce(first_name, last_name, e_mail, phone_number) is not null").isEmpty()
    # The same cutoff changes nothing more, and a later one brings nothing back.
    again = source.override(customer_loyalty=found)
    same = members.without_personal_data(found, members.inactive_members(again))
    assert same.exceptAll(found).isEmpty() and same.count() == found.count()
    later = members.without_personal_data(found, members.inactive_members(again, "2022-12-01"))
    assert later.where(F.col("customer_id").isin(erased) & F.col("e_mail").isNotNull()).isEmpty()
    assert later.where("e_mail is null").count() > found.where("e_mail is null").count()
