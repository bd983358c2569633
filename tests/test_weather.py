import pytest

from fleetlake.functions import units
from fleetlake.plans import weather
from tests.oracle import assert_same

CASES = [
    (weather.daily_weather, weather.DAILY_WEATHER_VIEW_SQL, False),
    (weather.daily_city_metrics, weather.DAILY_CITY_METRICS_VIEW_SQL, False),
    (weather.daily_city_metrics_fanout, weather.DAILY_CITY_METRICS_FANOUT_SQL, False),
    (weather.daily_temperature, weather.DAILY_TEMPERATURE_SQL, True),
    (weather.daily_wind, weather.DAILY_WIND_SQL, True),
    (weather.sales_vs_weather, weather.SALES_VS_WEATHER_SQL, True),
    (weather.weather_unit_conversion, weather.WEATHER_UNIT_CONVERSION_SQL, False),
    (weather.zero_sales_days, weather.ZERO_SALES_DAYS_SQL, False),
    (weather.sales_weather_correlation, weather.SALES_WEATHER_CORRELATION_SQL, False),
    (weather.weather_closure_candidates, weather.WEATHER_CLOSURE_CANDIDATES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_weather_job_matches_sql(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def test_sales_vs_weather_small_scale(spark, small_dir):
    n = assert_same(weather.sales_vs_weather(spark, small_dir), small_dir,
                    weather.SALES_VS_WEATHER_SQL, ordered=True)
    assert n == 28


def test_unit_conversions(spark):
    df = spark.createDataFrame([(32.0, 1.0), (212.0, 0.0), (-40.0, 2.5)], "f double, i double")
    df = df.selectExpr("cast(f as decimal(5,1)) f", "cast(i as decimal(5,2)) i")
    rows = df.select(units.fahrenheit_to_celsius("f").alias("c"),
                     units.inch_to_millimeter("i").alias("mm")).collect()
    assert [float(r.c) for r in rows] == [0.0, 100.0, -40.0]
    assert [float(r.mm) for r in rows] == [25.4, 0.0, 63.5]


def test_fanout_counts_sales_once_per_weather_row(spark):
    import datetime as dt
    from decimal import Decimal

    from fleetlake.sources import schemas
    from fleetlake.sources.tables import Tables

    def frame(name, rows):
        return spark.createDataFrame(rows, schemas.schema(name))

    day = dt.date(2022, 2, 1)
    ts = dt.datetime(2022, 2, 1, 12, 0)
    t = Tables(spark, "/nonexistent", {
        "country": frame("country", [(1, "Land", "LND", "LD", 10, "Town", "100")]),
        "weather_day": frame("weather_day", [
            ("1", "LD", "Town", day, Decimal("32.0"), Decimal("1.00"), Decimal("5.0")),
            ("2", "LD", "Town", day, Decimal("212.0"), Decimal("0.00"), Decimal("7.0"))]),
        "order_header": frame("order_header", [
            (1, 1, 7.0, None, None, None, None, None, None, ts, None, "USD",
             Decimal("30"), None, None, Decimal("30"))]),
        "order_detail": frame("order_detail", [
            (10, 1, 5, None, 1, Decimal("1"), Decimal("10"), Decimal("10"), None),
            (11, 1, 5, None, 2, Decimal("1"), Decimal("20"), Decimal("20"), None)]),
        "truck": frame("truck", [(1, 1, "Town", None, None, "Land", None, 0, 2010, "Ford", None,
                                  0, 3, None)]),
        "franchise": frame("franchise", [(3, "F", "L", None, None, None, None)]),
        "pos_location": frame("pos_location", [(7, None, "loc", "Town", None, None, "Land")]),
        "menu": frame("menu", [(1, 1, "T", "B", 5, "Item", "Main", None, None, None, "{}")]),
        "customer_loyalty": frame("customer_loyalty", []),
    })
    plain = weather.daily_city_metrics_view(t).first()
    fanned = weather.daily_city_metrics_view(t, fanout=True).first()
    assert float(plain.daily_sales) == 30.0 and float(fanned.daily_sales) == 60.0
    assert float(plain.avg_temperature_fahrenheit) == 122.0
    assert float(plain.avg_temperature_celsius) == 50.0
    assert float(plain.avg_precipitation_millimeters) == 12.7
    assert float(plain.max_wind_speed_100m_mph) == 7.0
