import datetime as dt

import pytest

from fleetlake.plans import geo, sales, weather
from fleetlake.sources import order_layout
from fleetlake.sources.tables import Tables
from tests.oracle import assert_same
from tests.test_plans import plan


@pytest.fixture
def listed_at_once(spark):
    """Folders are listed without a Spark task for each, which takes long on one machine."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    spark.conf.set(setting, "100000")
    yield
    spark.conf.unset(setting)


def test_daily_sales_reads_only_its_days_and_stays_the_same(spark, odd_dir, scratch, listed_at_once):
    folder = order_layout.write_orders_by_date(spark, odd_dir, f"{scratch}/orders-by-date")
    dated = sales.daily_sales(spark, odd_dir, orders_dir=folder)
    assert_same(dated, odd_dir, sales.DAILY_SALES_SQL, ordered=True)
    filters = [line for line in plan(dated).splitlines() if line.startswith("PartitionFilters") and "order_date" in line]
    assert len(filters) == 2
    everything = order_layout.with_orders_between(Tables(spark, odd_dir), folder, dt.date(1900, 1, 1), dt.date(2100, 1, 1))
    for name in ("order_header", "order_detail"):
        a, b = everything.get(name), Tables(spark, odd_dir).get(name)
        assert a.exceptAll(b.select(a.columns)).count() == 0 and a.count() == b.count()


def test_city_reports_read_only_their_days(spark, odd_dir, scratch, listed_at_once):
    folder = order_layout.write_orders_by_date(spark, odd_dir, f"{scratch}/orders-for-cities")
    for job, sql in ((weather.sales_vs_weather, weather.SALES_VS_WEATHER_SQL), (geo.top_locations, geo.TOP_LOCATIONS_SQL),
                     (geo.location_center, geo.LOCATION_CENTER_SQL)):
        dated = job(spark, odd_dir, orders_dir=folder)
        filters = [line for line in plan(dated).splitlines() if line.startswith("PartitionFilters") and "order_date" in line]
        assert len(filters) == 2
        assert_same(dated, odd_dir, sql)


def test_a_rerun_replaces_the_stored_tables(spark, odd_dir, listed_at_once):
    for _ in range(2):
        assert_same(order_layout.store_orders_by_date(spark, odd_dir), odd_dir, order_layout.STORE_ORDERS_BY_DATE_SQL)
    for name in ("order_header", "order_detail"):
        stored, source = spark.table(f"orders_by_date.{name}"), Tables(spark, odd_dir).get(name)
        assert stored.columns == [*source.columns, "order_date"]
        assert stored.drop("order_date").exceptAll(source).isEmpty() and stored.count() == source.count()


def test_lines_get_a_date_only_where_their_headers_agree(spark):
    headers = spark.sql("""SELECT * FROM VALUES (1, timestamp_ntz'2022-02-10 23:59:59'), (1, timestamp_ntz'2022-02-10 08:00:00'),
        (2, timestamp_ntz'2022-02-10 08:00:00'), (2, timestamp_ntz'2022-02-11 08:00:00'),
        (3, timestamp_ntz'2022-02-10 08:00:00'), (3, NULL), (NULL, timestamp_ntz'2022-02-10 08:00:00') AS h(order_id, order_ts)""")
    lines = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "order_id int")
    found = [(r.order_id, r.order_date) for r in order_layout.dated_lines(headers, lines).collect()]
    day = dt.date(2022, 2, 10)
    assert sorted(found, key=str) == sorted([(1, day), (1, day), (2, None), (3, None), (4, None), (None, None)], key=str)
