"""Date helpers written as native Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_label(date_col: str | Column) -> Column:
    """Four-digit year, '-', two-digit month."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy-MM")


def date_range_filter(ts_col: str, start: dt.date | str, end: dt.date | str) -> Column:
    """Calendar date of a timestamp_ntz column within [start, end], as a range on the column.

    Written as ``ts >= start`` and ``ts < end + 1 day`` so the predicate
    reaches the Parquet scan (row-group statistics) and partition pruning,
    which ``to_date(ts) BETWEEN`` would not.
    """
    lo = dt.datetime.combine(as_date(start), dt.time())
    hi = dt.datetime.combine(as_date(end) + dt.timedelta(days=1), dt.time())
    col = F.col(ts_col)
    return ((col >= F.lit(lo.isoformat(" ")).cast("timestamp_ntz"))
            & (col < F.lit(hi.isoformat(" ")).cast("timestamp_ntz")))


def year_filter(ts_col: str, year: int) -> Column:
    """Calendar year of a timestamp_ntz column equals ``year``, as a range."""
    return date_range_filter(ts_col, dt.date(year, 1, 1), dt.date(year, 12, 31))


def as_of_date(value: dt.date | str | None) -> Column:
    """A reference date literal; ``None`` means today (``current_date()``)."""
    return F.current_date() if value is None else F.lit(as_date(value))


def calendar_years_between(earlier: Column, as_of: Column) -> Column:
    """Calendar years between two dates: year(as_of) - year(earlier).

    Counts calendar years, not completed ones: 31 December to 1 January is 1.
    """
    return F.year(as_of) - F.year(earlier)
