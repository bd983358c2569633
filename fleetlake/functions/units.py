"""Typed unit conversions, as Column expressions and as SQL functions.

Both conversions keep exact decimal arithmetic: Fahrenheit to Celsius
multiplies by 5 and divides by 9 (a rounded constant such as 0.5556 would
turn 212 °F into 100.0008), and inches to millimetres multiply by 25.4.
Results are decimal(35,4), rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

RESULT_TYPE = "decimal(35,4)"

#: The SQL definitions registered by ``register_sql_functions``.
SQL_FUNCTIONS = {
    "fahrenheit_to_celsius":
        "CREATE OR REPLACE TEMPORARY FUNCTION fahrenheit_to_celsius(temp_f DECIMAL(35,4)) "
        "RETURNS DECIMAL(35,4) RETURN CAST((temp_f - 32) * 5 / 9 AS DECIMAL(35,4))",
    "inch_to_millimeter":
        "CREATE OR REPLACE TEMPORARY FUNCTION inch_to_millimeter(inch DECIMAL(35,4)) "
        "RETURNS DECIMAL(35,4) RETURN CAST(inch * 25.4 AS DECIMAL(35,4))",
}


def fahrenheit_to_celsius(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return ((c.cast(RESULT_TYPE) - 32) * 5 / 9).cast(RESULT_TYPE)


def inch_to_millimeter(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast(RESULT_TYPE) * F.lit(25.4).cast("decimal(3,1)")).cast(RESULT_TYPE)


def register_sql_functions(spark: SparkSession) -> None:
    """Define both conversions as session SQL functions (Catalyst inlines them)."""
    for statement in SQL_FUNCTIONS.values():
        spark.sql(statement)


def drop_sql_functions(spark: SparkSession) -> None:
    for name in SQL_FUNCTIONS:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
