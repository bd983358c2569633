"""Per-city models of daily sales on weather: least-squares fit and a forecast.

Training data is the city-day metrics table, whose size is fixed by the
weather span (cities x days), not by the order history; each city's days
form one bounded group.  Spark builds that table and groups it; numpy
solves each city's small least-squares problem inside ``applyInPandas``
(Arrow batches), which Spark's built-in aggregates cannot express.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans.weather import daily_city_metrics_view
from fleetlake.sources.tables import Tables

MEASURES = ("avg_temperature_fahrenheit", "avg_precipitation_inches", "max_wind_speed_100m_mph")
MIN_TRAINING_DAYS = 5

REGRESSION_SCHEMA = ("city_name string, country_desc string, n_days bigint, intercept double, "
                     "b_temperature double, b_precipitation double, b_wind double, r2 double")


def training_days(metrics: DataFrame) -> DataFrame:
    """City-days with sales and all three measures present, as doubles."""
    cols = ("daily_sales",) + MEASURES
    complete = metrics
    for c in cols:
        complete = complete.where(F.col(c).isNotNull())
    return complete.select("city_name", "country_desc", "date",
                           *[F.col(c).cast("double").alias(c) for c in cols])


def fit_city(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ordinary least squares of sales on the three measures for one city."""
    n = len(pdf)
    out = {"city_name": [pdf["city_name"].iloc[0]], "country_desc": [pdf["country_desc"].iloc[0]],
           "n_days": [n], "intercept": [None], "b_temperature": [None],
           "b_precipitation": [None], "b_wind": [None], "r2": [None]}
    y = pdf["daily_sales"].to_numpy(dtype="float64")
    x = np.column_stack([np.ones(n)] + [pdf[m].to_numpy(dtype="float64") for m in MEASURES])
    if n >= MIN_TRAINING_DAYS and np.linalg.matrix_rank(x) == x.shape[1]:
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        for name, value in zip(("intercept", "b_temperature", "b_precipitation", "b_wind"), coef):
            out[name] = [float(value)]
        resid = y - x @ coef
        tss = float(np.sum((y - y.mean()) ** 2))
        out["r2"] = [None if tss == 0 else 1.0 - float(resid @ resid) / tss]
    return pd.DataFrame(out)


def sales_weather_regression_report(metrics: DataFrame) -> DataFrame:
    return training_days(metrics).groupBy("city_name", "country_desc") \
        .applyInPandas(fit_city, REGRESSION_SCHEMA)


def sales_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per-city linear model of daily sales on temperature, rain and wind."""
    return sales_weather_regression_report(daily_city_metrics_view(Tables(spark, data_dir)))


FORECAST_SCHEMA = ("city_name string, country_desc string, date date, forecast_sales double, "
                   "training_days bigint")


def _design(dates: pd.Series, weather: np.ndarray, origin: pd.Timestamp) -> np.ndarray:
    days = (pd.to_datetime(dates) - origin).dt.days.to_numpy(dtype="float64")
    dow = pd.to_datetime(dates).dt.dayofweek.to_numpy()
    dummies = np.column_stack([(dow == k).astype("float64") for k in range(1, 7)])
    return np.column_stack([np.ones(len(days)), days / 365.25, dummies, weather])


def forecast_city(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Forecast one city's next ``horizon`` days after its last training day.

    Model: intercept, linear trend, day of week and the three weather
    measures, fitted by least squares.  Weather of the coming days is the
    city's mean for that calendar month over the training history.
    """
    pdf = pdf.sort_values("date")
    dates = pd.to_datetime(pdf["date"])
    origin = dates.iloc[0]
    weather = pdf[list(MEASURES)].to_numpy(dtype="float64")
    y = pdf["daily_sales"].to_numpy(dtype="float64")
    x = _design(pdf["date"], weather, origin)
    future = pd.Series(pd.date_range(dates.iloc[-1] + pd.Timedelta(days=1), periods=horizon))
    by_month = pdf.assign(_m=dates.dt.month).groupby("_m")[list(MEASURES)].mean()
    overall = pdf[list(MEASURES)].mean()
    fw = np.array([by_month.loc[m].to_numpy() if m in by_month.index else overall.to_numpy()
                   for m in future.dt.month], dtype="float64").reshape(horizon, len(MEASURES))
    if len(pdf) >= x.shape[1]:
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        pred = _design(future, fw, origin) @ coef
    else:
        pred = np.full(horizon, float(y.mean()))
    return pd.DataFrame({
        "city_name": pdf["city_name"].iloc[0], "country_desc": pdf["country_desc"].iloc[0],
        "date": future.dt.date, "forecast_sales": pred.astype("float64"),
        "training_days": len(pdf)})


def daily_sales_forecast_report(metrics: DataFrame, horizon: int = 14,
                                train_end: dt.date | None = None) -> DataFrame:
    """Per city, sales forecasts for ``horizon`` days after the training window.

    ``train_end`` cuts the history (for back-testing against held-out days).
    """
    days = training_days(metrics)
    if train_end is not None:
        days = days.where(F.col("date") <= F.lit(train_end))
    return days.groupBy("city_name", "country_desc").applyInPandas(
        lambda pdf: forecast_city(pdf, horizon), FORECAST_SCHEMA)


def daily_sales_forecast(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Job: forecast each city's daily sales for the coming days."""
    return daily_sales_forecast_report(daily_city_metrics_view(Tables(spark, data_dir)), horizon)
