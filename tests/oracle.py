"""Compare a Spark result with DuckDB running reference SQL over the same files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from fleetlake.sources import schemas

EXTRA_TABLES = ("region", "nation")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in schemas.ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return round(float(value), places)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(_norm(v, places) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    return value


def normalize(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _tolerant_equal(got: Counter, want: Counter) -> bool:
    """Multisets equal up to float noise (values straddling a rounding step)."""
    a, b = sorted(got.elements(), key=repr), sorted(want.elements(), key=repr)
    if len(a) != len(b):
        return False
    coarse = lambda rows: sorted(rows, key=lambda r: repr(tuple(_norm(v, 2) for v in r)))
    return all(_close(x, y) for x, y in zip(coarse(a), coarse(b)))


def assert_same(spark_df, data_dir: str, sql: str, places: int = 6, ordered: bool = False):
    """Same column names, same multiset of rows (and order, if asked)."""
    cols, expected = duck_rows(data_dir, sql)
    actual = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got, want = normalize(actual, places), normalize(expected, places)
    if got != want and not _tolerant_equal(got, want):
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}")
    if ordered:
        a = [tuple(_norm(v, places) for v in r) for r in actual]
        e = [tuple(_norm(v, places) for v in r) for r in expected]
        assert a == e, "row order differs"
    return len(actual)
