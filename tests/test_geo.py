import math

import pytest
from pyspark.sql import functions as F

from fleetlake.functions import geo as g
from fleetlake.plans import geo
from tests.oracle import assert_same

CASES = [
    (geo.poi_search, geo.POI_SEARCH_SQL, False),
    (geo.orders_poi, geo.ORDERS_POI_VIEW_SQL, False),
    (geo.top_locations, geo.TOP_LOCATIONS_SQL, True),
    (geo.location_distances, geo.LOCATION_DISTANCES_SQL, True),
    (geo.location_distances_lag, geo.LOCATION_DISTANCES_LAG_SQL, True),
    (geo.location_footprint, geo.LOCATION_FOOTPRINT_SQL, False),
    (geo.location_center, geo.LOCATION_CENTER_SQL, False),
    (geo.farthest_locations, geo.FARTHEST_LOCATIONS_SQL, True),
    (geo.city_footprints, geo.CITY_FOOTPRINTS_SQL, False),
    (geo.poi_polygon_bounds, geo.POI_POLYGON_BOUNDS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_geo_job_matches_sql(spark, small_dir, job, sql, ordered):
    assert_same(job(spark, small_dir), small_dir, sql, ordered=ordered, places=5)


def test_geo_jobs_on_odd_data(spark, odd_dir):
    for job, sql, _ in CASES:
        assert_same(job(spark, odd_dir), odd_dir, sql, places=5)


def test_known_distances_areas_and_centres(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 180.0, 0.0),
                                (0.0, 0.0, None, 0.0)], "a double, b double, c double, d double")
    d = [r[0] for r in df.select(g.haversine_m("a", "b", "c", "d")).collect()]
    assert round(d[0], 2) == 111195.08
    assert round(d[1], 2) == 20015114.44
    assert d[2] is None
    area = spark.range(1).select(g.box_area_m2(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(1.0))
                                 / 1e6).first()[0]
    assert round(area, 2) == 12363.72
    pts = spark.createDataFrame([(0.0, 0.0), (90.0, 0.0)], "lon double, lat double")
    lon, lat = g.centroid_from_sums()
    c = pts.agg(*g.unit_vector_sums("lon", "lat")).select(lon, lat).first()
    assert math.isclose(c[0], 45.0) and abs(c[1]) < 1e-9


def test_wkt_point_accepts_exponents(spark):
    row = spark.range(1).select(g.wkt_point(F.lit("point( 2.364853e+00  4.8856815E1 )"))
                                .alias("p")).first().p
    assert math.isclose(row.longitude, 2.364853) and math.isclose(row.latitude, 48.856815)
    assert spark.range(1).select(g.wkt_point(F.lit("POINT(1)"))).first()[0] is None


def test_polygon_bounds(spark):
    # Made-up outlines: one valid, one malformed.
    df = spark.createDataFrame(
        [(1, "polygon ((1 2, 3.5 -4e0, 1 2))"), (2, "POLYGON ((1 2, 3))")],
        "location_id long, polygon_wkt string")
    valid, xs, ys = g.polygon_coordinates("polygon_wkt")
    rows = {r.location_id: r for r in df.select(
        "location_id", valid.alias("ok"), F.size(xs).alias("n"), F.array_min(ys).alias("lo"))
        .collect()}
    assert rows[1].ok and rows[1].n == 3 and rows[1].lo == -4.0
    assert not rows[2].ok


def test_distances_are_symmetric(spark, small_dir):
    pairs = geo.location_distances_lag(spark, small_dir)
    full = geo._pairs(geo.top_locations_report(geo.Tables(spark, small_dir), "Fenzitor", 2022),
                      ordered=True).collect()
    d = {(r.location_id_a, r.location_id_b): r.geography_distance_kilometers for r in full}
    assert all(d[(a, b)] == d[(b, a)] for a, b in d)
    assert pairs.count() <= len(d) - 1


def test_pair_forms_on_the_equator(spark):
    top = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 3.0, 0.0)],
                                "location_id long, longitude double, latitude double")
    full = geo._pairs(top, ordered=False).collect()
    assert sorted((r.location_id_a, r.location_id_b) for r in full) == [(1, 2), (1, 3), (2, 3)]
    kept = {(r.location_id_a, r.location_id_b) for r in geo.lag_pairs_report(top).collect()}
    assert (1, 2) not in kept and (2, 1) not in kept
