"""Randomized checks of the operators against brute-force versions."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators.array_overlap import overlap_join
from fleetlake.operators.thresholds import first_crossings, running_sum

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

arrays = st.lists(st.one_of(st.none(), st.sampled_from("abcde")), max_size=4)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), arrays)), max_size=8))
def test_overlap_join_equals_nested_loop(spark, rows):
    df = spark.createDataFrame(rows, "id long, arr array<string>")
    left, right = df.toDF("a_id", "a_arr"), df.toDF("b_id", "b_arr")
    fast = overlap_join(left, right, "a_arr", "b_arr", F.col("a_id") != F.col("b_id"))
    got = sorted((r.a_id, r.b_id, tuple(r.shared)) for r in fast.collect())
    want = []
    for a_id, a in rows:
        for b_id, b in rows:
            if a_id == b_id or a is None or b is None:
                continue
            shared = sorted({x for x in a if x is not None} & {x for x in b if x is not None})
            if shared:
                want.append((a_id, b_id, tuple(shared)))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["w1", "w2"]), st.integers(0, 72),
                          st.integers(0, 40)), min_size=1, max_size=30, unique_by=lambda r: r[1]))
def test_bucketed_running_sum_and_crossings(spark, rows):
    base = dt.datetime(2022, 1, 1)
    data = [(w, base + dt.timedelta(hours=h, minutes=7 * i % 60), f"q{i:03d}", Decimal(c))
            for i, (w, h, c) in enumerate(rows)]
    df = spark.createDataFrame(data, "wh string, ts timestamp_ntz, qid string, credits decimal(38,6)")
    got = running_sum(df, ["wh"], F.date_trunc("hour", "ts"), ["ts", "qid"], "credits", "run")
    window = Window.partitionBy("wh").orderBy("ts", "qid").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("credits").over(window))
    key = ["wh", "ts", "qid", "run"]
    assert sorted(map(tuple, got.select(*key).collect())) == \
        sorted(map(tuple, want.select(*key).collect()))
    levels = [("low", Decimal(30)), ("high", Decimal(100))]
    crossed = first_crossings(got, ["wh"], ["ts", "qid"], "run", levels, "action", "level",
                              "decimal(38,6)", carry=[]).collect()
    for r in crossed:
        rows_w = sorted((x for x in want.collect() if x.wh == r.wh), key=lambda x: (x.ts, x.qid))
        first = next(x for x in rows_w if x.run >= r.level)
        assert (first.ts, first.qid) == (r.ts, r.qid)
