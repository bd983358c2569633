"""Spherical geography as native Column expressions and aggregates.

Points are ``struct<longitude: double, latitude: double>`` in degrees.  The
earth is a sphere of radius 6,371,008.8 m; boxes follow meridians and
parallels and do not wrap at +-180 degrees.  Everything here compiles into
whole-stage code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean earth radius in metres.
EARTH_RADIUS_M = 6371008.8

#: A decimal number, optionally signed, optionally with an exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def point(lon: Column | str, lat: Column | str) -> Column:
    """A point struct; NULL when a coordinate is NULL or out of range."""
    lo, la = _c(lon).cast("double"), _c(lat).cast("double")
    valid = lo.between(-180.0, 180.0) & la.between(-90.0, 90.0)
    return F.when(valid, F.struct(lo.alias("longitude"), la.alias("latitude")))


def wkt_point(text: Column | str) -> Column:
    """Parse ``POINT(lon lat)`` text (any case and spacing, exponents allowed)."""
    pattern = rf"(?i)^\s*POINT\s*\(\s*({NUMBER})\s+({NUMBER})\s*\)\s*$"
    t = _c(text)
    lon = F.regexp_extract(t, pattern, 1)
    lat = F.regexp_extract(t, pattern, 2)
    return F.when(t.rlike(pattern), point(lon.cast("double"), lat.cast("double")))


def haversine_m(lon1: Column | str, lat1: Column | str,
                lon2: Column | str, lat2: Column | str) -> Column:
    """Great-circle distance in metres; NULL when any coordinate is NULL."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # cap rounding overshoot at 1; F.when keeps NULL as NULL (least(1, NULL) would not)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(h))


def box_area_m2(min_lon: Column | str, min_lat: Column | str,
                max_lon: Column | str, max_lat: Column | str) -> Column:
    """Area of a longitude-latitude box on the sphere, in square metres."""
    dlon = F.radians(_c(max_lon)) - F.radians(_c(min_lon))
    band = F.sin(F.radians(_c(max_lat))) - F.sin(F.radians(_c(min_lat)))
    return F.lit(EARTH_RADIUS_M * EARTH_RADIUS_M) * dlon * band


def unit_vector_sums(lon: Column | str, lat: Column | str) -> list[Column]:
    """Aggregates: sums of the points' 3-D unit vectors (x, y, z)."""
    lo, la = F.radians(_c(lon)), F.radians(_c(lat))
    return [F.sum(F.cos(la) * F.cos(lo)).alias("_vx"),
            F.sum(F.cos(la) * F.sin(lo)).alias("_vy"),
            F.sum(F.sin(la)).alias("_vz")]


def centroid_from_sums(x: Column | str = "_vx", y: Column | str = "_vy",
                       z: Column | str = "_vz") -> tuple[Column, Column]:
    """Centre longitude and latitude (degrees) of summed unit vectors.

    NULL when there were no points or the vectors cancel out.
    """
    x, y, z = _c(x), _c(y), _c(z)
    norm = F.sqrt(x * x + y * y + z * z)
    ok = norm.isNotNull() & (norm > 1e-12)
    lon = F.when(ok, F.degrees(F.atan2(y, x)))
    lat = F.when(ok, F.degrees(F.atan2(z, F.sqrt(x * x + y * y))))
    return lon, lat


def polygon_coordinates(text: Column | str) -> tuple[Column, Column, Column]:
    """(valid, x array, y array) of ``POLYGON ((x y, ...))`` text."""
    t = _c(text)
    pair = rf"{NUMBER}\s+{NUMBER}"
    shape = rf"(?i)^\s*POLYGON\s*\(\s*\(\s*{pair}(?:\s*,\s*{pair})*+\s*\)\s*\)\s*$"
    valid = t.rlike(shape)
    capture = rf"({NUMBER})\s+({NUMBER})"
    xs = F.transform(F.regexp_extract_all(t, F.lit(capture), 1), lambda v: v.cast("double"))
    ys = F.transform(F.regexp_extract_all(t, F.lit(capture), 2), lambda v: v.cast("double"))
    return valid, xs, ys
