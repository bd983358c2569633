"""Weather views and the sales-versus-weather analyses.

Weather is third-party data per postal code and day; the company's cities
have one or more postal codes.  ``daily_city_metrics_view`` aggregates both
sides to one row per city and day before joining them, so sales are not
multiplied by the number of postal codes (``daily_city_metrics_fanout``
keeps that multiplication, as a per-postal-code join computes it).  The weather table has a
fixed size (cities x days), so every city-day table here is bounded however
large the order history grows; the order lines are reduced map-side to
city-day sums before they meet it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import units
from fleetlake.functions.dates import as_date, date_range_filter, month_label
from fleetlake.plans.orders import ORDERS_VIEW_SQL, orders_view
from fleetlake.sources.order_layout import tables_between
from fleetlake.sources.tables import Tables

DEFAULT_COUNTRY = "Berelja"
DEFAULT_CITY = "Monpaja"

WEATHER_COLUMNS = ("postal_code", "country", "city_name", "date_valid_std",
                   "avg_temperature_air_2m_f", "tot_precipitation_in",
                   "max_wind_speed_100m_mph")


def daily_weather_view(weather: DataFrame, country: DataFrame) -> DataFrame:
    """Weather rows of served cities, labelled with month, city and country name."""
    cities = country.select(F.col("iso_country").alias("c_iso"), F.col("city").alias("c_city"),
                            F.col("country").alias("country_desc"))
    return (
        weather.join(cities, (F.col("country") == F.col("c_iso"))
                     & (F.col("city_name") == F.col("c_city")))
        .select(*WEATHER_COLUMNS, month_label("date_valid_std").alias("yyyy_mm"),
                F.col("city_name").alias("city"), "country_desc")
    )


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: daily weather per postal code of the served cities."""
    t = Tables(spark, data_dir)
    return daily_weather_view(t.weather_day, t.country)


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n)


def city_day_weather(weather_view: DataFrame) -> DataFrame:
    """Per city-day: exact means (rounded to 2 places), peak wind and row count."""
    f, p = F.col("avg_temperature_air_2m_f"), F.col("tot_precipitation_in")
    grouped = weather_view.groupBy(
        F.col("date_valid_std").alias("date"), "city_name", "country_desc").agg(
        F.sum(f).alias("_f_sum"), F.count(f).alias("_f_n"),
        F.sum(p).alias("_p_sum"), F.count(p).alias("_p_n"),
        F.max("max_wind_speed_100m_mph").alias("max_wind_speed_100m_mph"),
        F.count(F.lit(1)).alias("weather_rows"))
    fn, pn = F.col("_f_n"), F.col("_p_n")

    def rounded(expr: Column) -> Column:
        return F.round(expr, 2).cast("decimal(38,2)")

    return grouped.select(
        "date", "city_name", "country_desc",
        rounded(_mean(F.col("_f_sum"), fn)).alias("avg_temperature_fahrenheit"),
        rounded(_mean((F.col("_f_sum") - fn * 32) * 5, fn * 9)).alias("avg_temperature_celsius"),
        rounded(_mean(F.col("_p_sum"), pn)).alias("avg_precipitation_inches"),
        rounded(_mean(F.col("_p_sum") * F.lit(25.4).cast("decimal(3,1)"), pn))
        .alias("avg_precipitation_millimeters"),
        "max_wind_speed_100m_mph", "weather_rows")


def city_day_sales(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy(F.col("primary_city").alias("s_city"), F.col("country").alias("s_country"),
                       F.to_date("order_ts").alias("s_date"))
        .agg(F.sum("price").alias("_sales"), F.count(F.lit(1)).alias("_lines"))
    )


METRIC_COLUMNS = ("date", "city_name", "country_desc", "daily_sales",
                  "avg_temperature_fahrenheit", "avg_temperature_celsius",
                  "avg_precipitation_inches", "avg_precipitation_millimeters",
                  "max_wind_speed_100m_mph")


def daily_city_metrics_view(t: Tables, fanout: bool = False, country: str | None = None,
                            city: str | None = None, start: dt.date | None = None,
                            end: dt.date | None = None) -> DataFrame:
    """Sales and weather per served city-day; 0 sales on days without lines.

    With ``fanout`` the day's sales are multiplied by its number of weather
    rows.  The optional city and date arguments are applied to both sides
    before aggregation, so they reach both scans.
    """
    weather, orders = t.weather_day, orders_view(t)
    countries = t.country
    if country is not None:
        countries = countries.where(F.col("country") == country)
        orders = orders.where(F.col("country") == country)
    if city is not None:
        weather = weather.where(F.col("city_name") == city)
        orders = orders.where(F.col("primary_city") == city)
    if start is not None and end is not None:
        weather = weather.where(F.col("date_valid_std").between(as_date(start), as_date(end)))
        orders = orders.where(date_range_filter("order_ts", start, end))
    days = city_day_weather(daily_weather_view(weather, countries))
    sales = city_day_sales(orders)
    joined = days.join(sales, (F.col("city_name") == F.col("s_city"))
                       & (F.col("country_desc") == F.col("s_country"))
                       & (F.col("date") == F.col("s_date")), "left")
    total = F.coalesce(F.col("_sales"), F.lit(0).cast("decimal(38,4)"))
    if fanout:
        total = total * F.col("weather_rows")
    return joined.select(*[
        total.cast("decimal(38,4)").alias(c) if c == "daily_sales" else F.col(c)
        for c in METRIC_COLUMNS])


def daily_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: sales and weather per served city and day."""
    return daily_city_metrics_view(Tables(spark, data_dir))


def daily_city_metrics_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: city-day metrics with sales counted once per weather row."""
    return daily_city_metrics_view(Tables(spark, data_dir), fanout=True)


def _month_bounds(month: str) -> tuple[dt.date, dt.date]:
    first = dt.date.fromisoformat(f"{month}-01")
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def _city_month_weather(t: Tables, country: str, city: str, month: str) -> DataFrame:
    first, last = _month_bounds(month)
    weather = t.weather_day.where((F.col("city_name") == city)
                                  & F.col("date_valid_std").between(first, last))
    return daily_weather_view(weather, t.country).where(
        (F.col("country_desc") == country) & (F.col("city_name") == city)
        & (F.col("yyyy_mm") == month))


def daily_temperature(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY,
                      city: str = DEFAULT_CITY, month: str = "2022-02") -> DataFrame:
    """Job: mean air temperature per day for one city and month."""
    rows = _city_month_weather(Tables(spark, data_dir), country, city, month)
    return (
        rows.groupBy("country_desc", "city_name", "date_valid_std")
        .agg(F.avg("avg_temperature_air_2m_f").cast("decimal(9,5)")
             .alias("avg_temperature_air_2m_f"))
        .orderBy(F.col("date_valid_std").desc())
    )


def daily_wind(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY,
               city: str = DEFAULT_CITY, month: str = "2022-02") -> DataFrame:
    """Job: peak wind speed per day for one city and month."""
    rows = _city_month_weather(Tables(spark, data_dir), country, city, month)
    return (
        rows.groupBy("country_desc", "city_name", "date_valid_std")
        .agg(F.max("max_wind_speed_100m_mph").alias("max_wind_speed_100m_mph"))
        .orderBy(F.col("date_valid_std").desc())
    )


def sales_vs_weather(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY,
                     city: str = DEFAULT_CITY, start: dt.date = dt.date(2022, 2, 1),
                     end: dt.date = dt.date(2022, 2, 28), orders_dir: str | None = None) -> DataFrame:
    """Job: daily sales beside daily weather for one city and date range.

    With ``orders_dir``, a folder from ``write_orders_by_date``, only the files of
    those days are read.
    """
    metrics = daily_city_metrics_view(tables_between(spark, data_dir, start, end, orders_dir), country=country,
                                      city=city, start=start, end=end)
    return metrics.orderBy("date")


def weather_unit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: every weather row in metric units, through the two SQL functions.

    The functions are defined for the session, used, and dropped again; the
    returned DataFrame keeps the inlined expressions and stays valid.
    """
    units.register_sql_functions(spark)
    try:
        weather = Tables(spark, data_dir).weather_day
        converted = weather.select(
            "postal_code", "country", "date_valid_std",
            F.expr("fahrenheit_to_celsius(avg_temperature_air_2m_f)").alias("temperature_celsius"),
            F.expr("inch_to_millimeter(tot_precipitation_in)").alias("precipitation_millimeters"))
        converted.schema  # resolve now, while the functions exist
    finally:
        units.drop_sql_functions(spark)
    return converted


def zero_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: served city-days with weather but no sales."""
    return (
        daily_city_metrics_view(Tables(spark, data_dir))
        .where(F.col("daily_sales") == 0)
        .select("date", "city_name", "country_desc", "avg_temperature_fahrenheit",
                "avg_precipitation_inches", "max_wind_speed_100m_mph")
    )


def weather_closure_candidates(spark: SparkSession, data_dir: str, wind_mph: float = 40.0,
                               precipitation_in: float = 1.0) -> DataFrame:
    """Job: city-days without sales whose weather explains a closure.

    A zero-sales city-day is a candidate when its peak wind reaches
    ``wind_mph`` or its mean precipitation reaches ``precipitation_in``;
    reason names the measures that did (wind, rain or both).
    """
    days = zero_sales_days(spark, data_dir)
    windy = F.coalesce(F.col("max_wind_speed_100m_mph") >= F.lit(wind_mph), F.lit(False))
    wet = F.coalesce(F.col("avg_precipitation_inches") >= F.lit(precipitation_in), F.lit(False))
    reason = F.when(windy & wet, "wind_and_rain").when(windy, "wind").when(wet, "rain")
    return days.where(windy | wet).select(
        "date", "city_name", "country_desc", "max_wind_speed_100m_mph",
        "avg_precipitation_inches", reason.alias("reason"))


def _pearson(y: str, x: str) -> Column:
    both = F.col(y).isNotNull() & F.col(x).isNotNull()
    yy, xx = F.when(both, F.col(y).cast("double")), F.when(both, F.col(x).cast("double"))
    # covariance over the product of deviations; try_divide gives NULL for a
    # zero-variance side instead of failing under ANSI arithmetic
    r = F.try_divide(F.covar_samp(yy, xx), F.stddev_samp(yy) * F.stddev_samp(xx))
    return F.when(F.count(yy) >= 2, r)


def sales_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per city, Pearson correlation of daily sales with each weather measure."""
    metrics = daily_city_metrics_view(Tables(spark, data_dir))
    return metrics.groupBy("city_name", "country_desc").agg(
        F.count(F.lit(1)).alias("day_count"),
        _pearson("daily_sales", "avg_temperature_fahrenheit").alias("corr_temperature"),
        _pearson("daily_sales", "avg_precipitation_inches").alias("corr_precipitation"),
        _pearson("daily_sales", "max_wind_speed_100m_mph").alias("corr_wind"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  DuckDB divides decimals in floating point,
# so the rounded means are written with integer arithmetic to stay exact.

def _round_half_away(num: str, den: str, places: int) -> str:
    """``num / den`` rounded half away from zero to ``places`` (num pre-scaled)."""
    scale = "0." + "0" * (places - 1) + "1"
    return (f"CASE WHEN {den} > 0 THEN CAST(sign({num}) * ((abs({num}) * 2 + {den}) "
            f"// (2 * {den})) AS DECIMAL(38,0)) * {scale} END")


DAILY_WEATHER_VIEW_SQL = """
SELECT w.*, strftime(w.date_valid_std, '%Y-%m') AS yyyy_mm, w.city_name AS city,
       c.country AS country_desc
FROM weather_day w JOIN country c ON c.iso_country = w.country AND c.city = w.city_name
"""

_F10 = "SUM(CAST(avg_temperature_air_2m_f * 10 AS BIGINT))"
_FN = "COUNT(avg_temperature_air_2m_f)"
_P100 = "SUM(CAST(tot_precipitation_in * 100 AS BIGINT))"
_PN = "COUNT(tot_precipitation_in)"


def _metrics_sql(fanout: bool) -> str:
    sales = "COALESCE(s.sales, 0)" + (" * d.weather_rows" if fanout else "")
    return f"""
WITH d AS (
  SELECT date_valid_std AS date, city_name, country_desc,
         {_round_half_away(f"{_F10} * 10", _FN, 2)} AS avg_temperature_fahrenheit,
         {_round_half_away(f"({_F10} - 320 * {_FN}) * 50", f"9 * {_FN}", 2)}
           AS avg_temperature_celsius,
         {_round_half_away(_P100, _PN, 2)} AS avg_precipitation_inches,
         {_round_half_away(f"{_P100} * 254", f"10 * {_PN}", 2)} AS avg_precipitation_millimeters,
         MAX(max_wind_speed_100m_mph) AS max_wind_speed_100m_mph, COUNT(*) AS weather_rows
  FROM ({DAILY_WEATHER_VIEW_SQL}) w GROUP BY date_valid_std, city_name, country_desc),
s AS (
  SELECT primary_city, country, CAST(order_ts AS DATE) AS date, SUM(price) AS sales
  FROM ({ORDERS_VIEW_SQL}) o GROUP BY primary_city, country, CAST(order_ts AS DATE))
SELECT d.date, d.city_name, d.country_desc, {sales} AS daily_sales,
       d.avg_temperature_fahrenheit, d.avg_temperature_celsius, d.avg_precipitation_inches,
       d.avg_precipitation_millimeters, d.max_wind_speed_100m_mph
FROM d LEFT JOIN s ON s.primary_city = d.city_name AND s.country = d.country_desc
                  AND s.date = d.date
"""


DAILY_CITY_METRICS_VIEW_SQL = _metrics_sql(False)
DAILY_CITY_METRICS_FANOUT_SQL = _metrics_sql(True)

DAILY_TEMPERATURE_SQL = f"""
SELECT country_desc, city_name, date_valid_std,
       CAST({_round_half_away(f"{_F10} * 10000", _FN, 5)} AS DECIMAL(9,5))
         AS avg_temperature_air_2m_f
FROM ({DAILY_WEATHER_VIEW_SQL}) w
WHERE country_desc = 'Berelja' AND city_name = 'Monpaja' AND yyyy_mm = '2022-02'
GROUP BY country_desc, city_name, date_valid_std
ORDER BY date_valid_std DESC
"""

DAILY_WIND_SQL = f"""
SELECT country_desc, city_name, date_valid_std,
       MAX(max_wind_speed_100m_mph) AS max_wind_speed_100m_mph
FROM ({DAILY_WEATHER_VIEW_SQL}) w
WHERE country_desc = 'Berelja' AND city_name = 'Monpaja' AND yyyy_mm = '2022-02'
GROUP BY country_desc, city_name, date_valid_std
ORDER BY date_valid_std DESC
"""

SALES_VS_WEATHER_SQL = f"""
SELECT * FROM ({DAILY_CITY_METRICS_VIEW_SQL}) m
WHERE country_desc = 'Berelja' AND city_name = 'Monpaja'
  AND date BETWEEN DATE '2022-02-01' AND DATE '2022-02-28'
ORDER BY date
"""

WEATHER_UNIT_CONVERSION_SQL = """
SELECT postal_code, country, date_valid_std,
       CAST(CAST(sign(n) * ((abs(n) * 2 + 9) // 18) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(35,4))
         AS temperature_celsius,
       CAST(tot_precipitation_in * 25.4 AS DECIMAL(35,4)) AS precipitation_millimeters
FROM (SELECT *, (CAST(avg_temperature_air_2m_f * 10 AS BIGINT) - 320) * 5000 AS n
      FROM weather_day) w
"""

ZERO_SALES_DAYS_SQL = f"""
SELECT date, city_name, country_desc, avg_temperature_fahrenheit, avg_precipitation_inches,
       max_wind_speed_100m_mph
FROM ({DAILY_CITY_METRICS_VIEW_SQL}) m WHERE daily_sales = 0
"""

SALES_WEATHER_CORRELATION_SQL = f"""
WITH m AS ({DAILY_CITY_METRICS_VIEW_SQL})
SELECT city_name, country_desc, COUNT(*) AS day_count,
       CASE WHEN COUNT(avg_temperature_fahrenheit) >= 2 AND NOT isnan(corr(
            CAST(daily_sales AS DOUBLE), CAST(avg_temperature_fahrenheit AS DOUBLE)))
            THEN corr(CAST(daily_sales AS DOUBLE), CAST(avg_temperature_fahrenheit AS DOUBLE))
            END AS corr_temperature,
       CASE WHEN COUNT(avg_precipitation_inches) >= 2 AND NOT isnan(corr(
            CAST(daily_sales AS DOUBLE), CAST(avg_precipitation_inches AS DOUBLE)))
            THEN corr(CAST(daily_sales AS DOUBLE), CAST(avg_precipitation_inches AS DOUBLE))
            END AS corr_precipitation,
       CASE WHEN COUNT(max_wind_speed_100m_mph) >= 2 AND NOT isnan(corr(
            CAST(daily_sales AS DOUBLE), CAST(max_wind_speed_100m_mph AS DOUBLE)))
            THEN corr(CAST(daily_sales AS DOUBLE), CAST(max_wind_speed_100m_mph AS DOUBLE))
            END AS corr_wind
FROM m GROUP BY city_name, country_desc
"""

WEATHER_CLOSURE_CANDIDATES_SQL = f"""
SELECT date, city_name, country_desc, max_wind_speed_100m_mph, avg_precipitation_inches,
       CASE WHEN COALESCE(max_wind_speed_100m_mph >= 40, false)
                 AND COALESCE(avg_precipitation_inches >= 1, false) THEN 'wind_and_rain'
            WHEN COALESCE(max_wind_speed_100m_mph >= 40, false) THEN 'wind'
            ELSE 'rain' END AS reason
FROM ({ZERO_SALES_DAYS_SQL}) z
WHERE COALESCE(max_wind_speed_100m_mph >= 40, false)
   OR COALESCE(avg_precipitation_inches >= 1, false)
"""
