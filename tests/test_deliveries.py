import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlake.streaming import deliveries

TRUCKS = [(1, "Aston"), (2, "Belle")]
ORDERS = [(1, 1, "2022-01-01 10:00", "5"), (2, 1, "2021-01-01 23:59", None), (3, 2, "2022-01-01 00:00", "7"),
          (4, 9, "2022-01-01 00:00", "8"), (2_000_005, 1, "2022-01-01 11:00", "1"), (5, 2, "2022-01-02 00:00", "2")]
LINES = [(10, 1, "2"), (11, 1, "3"), (12, 2, "4"), (13, 3, "1"), (14, 4, "9"), (15, 77, "6"), (16, 2_000_005, "8")]
DAY = dt.date(2022, 1, 1)
WANT = {("Aston", DAY): (2, 3, 13, 6), ("Aston", dt.date(2021, 1, 1)): (1, 1, 4, None),
        ("Belle", DAY): (1, 1, 1, 7), ("Belle", dt.date(2022, 1, 2)): (1, 0, 0, 2)}


@pytest.fixture(scope="module")
def deliver(spark):
    trucks = spark.createDataFrame(TRUCKS, "truck_id long, primary_city string")

    def run(state: str, orders: list, lines: list):
        headers = spark.createDataFrame([(i, t, dt.datetime.fromisoformat(at), n and Decimal(n)) for i, t, at, n in orders],
                                        "order_id long, truck_id long, order_ts timestamp_ntz, order_total decimal(38,4)")
        rows = spark.createDataFrame([(i, o, Decimal(p)) for i, o, p in lines],
                                     "order_detail_id long, order_id long, price decimal(38,4)")
        found = deliveries.take_delivery(spark, headers, rows, trucks, state).collect()
        return {(r.primary_city, r.date): (r.order_count, r.line_count, r.sales, r.order_total_sum) for r in found}

    return run


@pytest.mark.parametrize("nights", [
    [(ORDERS, LINES)],
    [([], LINES), (ORDERS, [])],
    [(ORDERS[k::3], LINES[(k + 1) % 3::3]) for k in (0, 1, 1, 2)],
    [(ORDERS[:2] * 2, LINES[4:] * 2), (ORDERS, LINES), ([], [])],
], ids=["at once", "lines first", "split and repeated", "overlapping"])
def test_any_split_of_deliveries_gives_the_same_sales(spark, deliver, scratch, nights, request):
    state = f"{scratch}/deliveries-{request.node.callspec.id.replace(' ', '-')}"
    for orders, lines in nights:
        sales = deliver(state, orders, lines)
    assert sales == WANT
    assert [r.order_detail_id for r in deliveries.waiting_lines(spark, state).collect()] == [15]


def test_sales_are_up_to_date_after_every_delivery(spark, deliver, scratch):
    state = f"{scratch}/deliveries-daily"
    assert deliver(state, ORDERS[:1], LINES[1:2]) == {("Aston", DAY): (1, 1, 3, 5)}
    assert deliver(state, [], LINES[:1]) == {("Aston", DAY): (1, 2, 5, 5)}
    assert deliver(state, ORDERS[4:5], []) == {("Aston", DAY): (2, 2, 5, 6)}
    assert sorted(os.listdir(f"{state}/orders"))[-2:] == ["order_block=0", "order_block=2"]


def test_a_run_that_broke_off_is_repeated_without_harm(spark, deliver, scratch, monkeypatch):
    state = f"{scratch}/deliveries-broken"
    deliver(state, ORDERS[:3], LINES[:3])
    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "shares", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliver(state, ORDERS[3:], LINES[3:])
    assert deliver(state, ORDERS[3:], LINES[3:]) == WANT


def test_large_deliveries_are_dealt_to_more_tasks(spark, deliver, scratch, monkeypatch):
    monkeypatch.setattr(deliveries, "TASK_ROWS", 50, raising=False)
    state, n = f"{scratch}/deliveries-large", 420
    sales = deliver(state, [(i, 1, "2022-01-01 10:00", "1") for i in range(n)], [(i, i, "2") for i in range(n)])
    assert sales == {("Aston", DAY): (n, n, 2 * n, n)}
    orders = deliveries.kept(spark, state, "orders", deliveries.ORDERS)
    lines = deliveries.kept(spark, state, "lines", deliveries.LINES)
    files = orders.groupBy(F.input_file_name()).count()
    trucks = spark.createDataFrame(TRUCKS, "truck_id long, primary_city string")
    tasks = deliveries.matched(orders, lines, trucks).groupBy(F.spark_partition_id()).count()
    for dealt in (files, tasks):
        sizes = [r["count"] for r in dealt.collect()]
        assert sum(sizes) == n and max(sizes) <= 100
