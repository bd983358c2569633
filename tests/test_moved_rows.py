"""Large tables move between tasks while their rows are narrow, and no oftener than needed."""

from fleetlake.plans import baskets, geo, governance as gov, orders
from tests.made import made_tables
from tests.oracle import assert_same


def test_place_details_meet_narrow_lines(spark, tmp_path):
    folder = made_tables(spark, tmp_path, 9)
    plan = geo.orders_poi(spark, folder)._jdf.queryExecution().analyzed().toString()
    tables = [line for line in plan.splitlines() if "Relation [" in line]
    place = lambda column: next(i for i, line in enumerate(tables) if column in line)
    assert place("polygon_wkt") < place("franchise_flag") and place("polygon_wkt") < place("truck_brand_name")


def test_dated_orders_move_without_truck_details(spark, tmp_path):
    folder = made_tables(spark, tmp_path, 9)
    found = orders.orders_dated(spark, folder)
    assert found.count() == 9
    plan = found._jdf.queryExecution().analyzed().toString()
    tables = [line for line in plan.splitlines() if "Relation [" in line]
    table = lambda column: next(i for i, line in enumerate(tables) if column in line)
    assert table("marital_status") < table("franchise_flag")


def test_orders_without_a_match_do_not_move_to_find_one(spark, odd_dir):
    found = geo.orders_poi(spark, odd_dir)
    assert_same(found, odd_dir, geo.ORDERS_POI_VIEW_SQL)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "isnull(customer_id" in plan and "Join LeftSemi" in plan


def test_export_deals_narrow_lines(spark, tmp_path, monkeypatch):
    folder, seen = made_tables(spark, tmp_path, 9), []

    def one_part(lines):
        seen.extend(lines.columns)
        return lines.coalesce(1)

    monkeypatch.setattr(gov, "by_date", one_part, raising=False)
    exported = gov.governed_orders_export(spark, folder)
    assert "order_ts" in seen and not {"menu_item_name", "primary_city", "franchisee_last_name"} & set(seen)
    assert exported.count() == 9


def test_votes_are_summed_where_they_arise(spark):
    bought = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3)], "customer_id long, menu_item_id long")
    found = baskets.recommend(bought)
    assert {(r.customer_id, r.menu_item_id, r.rank) for r in found.collect()} == {(1, 3, 1), (3, 1, 1), (3, 2, 2)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.split("Initial Plan")[-1].splitlines()
             if "Exchange hashpartitioning(customer_id" in line and "menu_item_id" in line]
    assert len(moved) == 1  # to find the distinct items; the votes stay
