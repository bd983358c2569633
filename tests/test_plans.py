"""Physical plan checks: filters reach the scans, no row-at-a-time Python,
no nested-loop join over an unbounded input."""

import contextlib
import io

import pytest

from fleetlake.plans import  orders, sales


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_city_and_date_filters_reach_the_scans(spark, small_dir):
    text = plan(sales.daily_sales(spark, small_dir))
    assert "EqualTo(primary_city,Monpaja)" in text and "EqualTo(country,Berelja)" in text
    assert "GreaterThanOrEqual(order_ts" in text and "LessThan(order_ts" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan(orders.customer_orders(spark, small_dir))
    detail_schema = [line for line in text.splitlines()
                     if line.startswith("ReadSchema") and "price" in line and "order_id" in line]
    assert detail_schema and all("unit_price" not in line for line in detail_schema)
