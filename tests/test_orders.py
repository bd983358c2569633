from pyspark.sql import functions as F

from fleetlake.plans import orders
from tests.oracle import assert_same


def test_orders_view_matches_sql(spark, odd_dir):
    df = orders.orders(spark, odd_dir)
    assert tuple(df.columns) == orders.ORDERS_VIEW_COLUMNS
    assert_same(df, odd_dir, orders.ORDERS_VIEW_SQL)


def test_orders_dated_view_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        df = orders.orders_dated(spark, folder)
        assert df.columns[0] == "date"
        assert_same(df, folder, orders.ORDERS_DATED_VIEW_SQL)


def test_loyalty_metrics_matches_sql(spark, odd_dir):
    assert_same(orders.loyalty_metrics(spark, odd_dir), odd_dir, orders.LOYALTY_METRICS_VIEW_SQL)


def test_customer_orders_matches_sql(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        df = orders.customer_orders(spark, folder)
        assert_same(df, folder, orders.CUSTOMER_ORDERS_SQL, ordered=True)


def test_location_compared_as_double(spark):
    """A header at location 7.5 must not match location 7; 7.0 must."""
    from fleetlake.sources.tables import Tables
    from fleetlake.sources import schemas

    def frame(name, rows):
        return spark.createDataFrame(rows, schemas.schema(name))

    import datetime as dt
    from decimal import Decimal
    ts = dt.datetime(2022, 1, 1, 12, 0)
    t = Tables(spark, "/nonexistent", {
        "order_header": frame("order_header", [
            (1, 1, 7.0, None, None, None, None, None, None, ts, None, "USD",
             Decimal("1"), None, None, Decimal("1")),
            (2, 1, 7.5, 99, None, None, None, None, None, ts, None, "USD",
             Decimal("1"), None, None, Decimal("1"))]),
        "order_detail": frame("order_detail", [
            (10, 1, 5, None, 1, Decimal("1"), Decimal("2"), Decimal("2"), None),
            (20, 2, 5, None, 1, Decimal("1"), Decimal("2"), Decimal("2"), None)]),
        "truck": frame("truck", [(1, 1, "A", None, None, "C", None, 0, 2010, "Ford", None, 0,
                                  3, None)]),
        "franchise": frame("franchise", [(3, "F", "L", None, None, None, None)]),
        "pos_location": frame("pos_location", [(7, None, "loc", "A", None, None, "C")]),
        "menu": frame("menu", [(1, 1, "T", "B", 5, "Item", "Main", None, None, None, "{}")]),
        "customer_loyalty": frame("customer_loyalty", []),
    })
    rows = orders.orders_view(t).select("order_detail_id", "customer_id").collect()
    assert [(r.order_detail_id, r.customer_id) for r in rows] == [(10, None)]
    assert orders.orders_view(t).where(F.col("location_id") == 7).count() == 1
