import pytest
from pyspark.sql import functions as F

from fleetlake.operators.array_overlap import overlap_join


def test_overlap_join_equals_naive_pairs(spark):
    rows = [(1, ["a", "a", "b"]), (2, ["a", "a"]), (3, ["c", None]), (4, [None, "c", "b"]),
            (4, ["b"]), (5, None)]
    df = spark.createDataFrame(rows, "id long, arr array<string>")
    left = df.toDF("a_id", "a_arr")
    right = df.toDF("b_id", "b_arr")
    fast = overlap_join(left, right, "a_arr", "b_arr", F.col("a_id") != F.col("b_id"))
    naive = left.crossJoin(right).where(
        (F.col("a_id") != F.col("b_id"))
        & (F.size(F.filter(F.array_intersect("a_arr", "b_arr"), lambda x: x.isNotNull())) > 0))
    key = ["a_id", "b_id"]
    assert sorted(map(tuple, fast.select(*key).collect())) == \
        sorted(map(tuple, naive.select(*key).collect()))
    shared = {(r.a_id, r.b_id): r.shared for r in fast.collect()}
    assert shared[(1, 2)] == ["a"]
    assert shared[(3, 4)] == ["c"]
