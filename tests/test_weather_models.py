import datetime as dt

import numpy as np

from fleetlake.plans import weather, weather_models
from fleetlake.sources.tables import Tables
from tests.oracle import duck_rows


def test_regression_matches_numpy_least_squares(spark, small_dir):
    got = {(r.city_name, r.country_desc): r
           for r in weather_models.sales_weather_regression(spark, small_dir).collect()}
    _, rows = duck_rows(small_dir, f"""
        SELECT city_name, country_desc, CAST(daily_sales AS DOUBLE),
               CAST(avg_temperature_fahrenheit AS DOUBLE),
               CAST(avg_precipitation_inches AS DOUBLE), CAST(max_wind_speed_100m_mph AS DOUBLE)
        FROM ({weather.DAILY_CITY_METRICS_VIEW_SQL}) m
        WHERE daily_sales IS NOT NULL AND avg_temperature_fahrenheit IS NOT NULL
          AND avg_precipitation_inches IS NOT NULL AND max_wind_speed_100m_mph IS NOT NULL""")
    by_city = {}
    for city, country, *vals in rows:
        by_city.setdefault((city, country), []).append(vals)
    assert set(got) == set(by_city)
    for key, vals in by_city.items():
        a = np.array(vals)
        y, x = a[:, 0], np.column_stack([np.ones(len(a)), a[:, 1:]])
        r = got[key]
        assert r.n_days == len(a)
        # exact solution of the normal equations, solved independently
        beta = np.linalg.solve(x.T @ x, x.T @ y)
        for value, want in zip((r.intercept, r.b_temperature, r.b_precipitation, r.b_wind), beta):
            assert abs(value - want) <= 1e-6 * max(1.0, abs(want))
        resid = y - x @ beta
        r2 = 1 - resid @ resid / np.sum((y - y.mean()) ** 2)
        assert abs(r.r2 - r2) <= 1e-6


def test_regression_needs_five_days(spark):
    import pandas as pd
    pdf = pd.DataFrame({"city_name": ["A"] * 4, "country_desc": ["B"] * 4,
                        "daily_sales": [1.0, 2.0, 3.0, 4.0],
                        "avg_temperature_fahrenheit": [1.0, 2.0, 3.0, 5.0],
                        "avg_precipitation_inches": [0.0, 1.0, 0.0, 1.0],
                        "max_wind_speed_100m_mph": [3.0, 1.0, 2.0, 2.0]})
    out = weather_models.fit_city(pdf)
    assert out.n_days[0] == 4 and out.intercept[0] is None and out.r2[0] is None


def test_forecast_stays_near_flat_mean_on_held_out_days(spark, small_dir):
    metrics = weather.daily_city_metrics_view(Tables(spark, small_dir))
    cut = dt.date(2022, 11, 30)
    fc = weather_models.daily_sales_forecast_report(metrics, horizon=31, train_end=cut)
    rows = fc.collect()
    assert rows and all(r.date > cut for r in rows)
    assert len({r.date for r in rows}) == 31
    actual = {(r.city_name, r.date): float(r.daily_sales) for r in metrics.collect()}
    history = {}
    for (city, day), v in actual.items():
        if day <= cut:
            history.setdefault(city, []).append(v)
    err_model = err_flat = 0.0
    for r in rows:
        truth = actual.get((r.city_name, r.date))
        if truth is None:
            continue
        err_model += abs(r.forecast_sales - truth)
        err_flat += abs(np.mean(history[r.city_name]) - truth)
    assert err_model <= 1.05 * err_flat
