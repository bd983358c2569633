"""First row at which a running sum reaches each of several thresholds.

A running sum over a whole partition (say, a busy warehouse's month) would
put all of that partition's rows in one window task.  Instead rows are cut
into time buckets: a window computes the running sum inside each bucket,
a second window over the (few) bucket totals gives each bucket's starting
offset, and the two add up to the exact running sum.  Crossings are then one
grouped minimum per level, which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                value: str, out: str = "running") -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``keys`` in ``order``.

    ``bucket`` must be monotone in ``order`` (a truncated timestamp when
    ordering by time), so buckets partition the ordered rows into runs.
    """
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = b.withColumn("_within", F.sum(value).over(inner))
    totals = b.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.sum("_bucket_total").over(before)) \
        .select(*keys, "_bucket", "_offset")
    result_type = df.schema[value].dataType
    return (
        within.join(offsets, [*keys, "_bucket"])
        .withColumn(out, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_within"))
                    .cast(result_type))
        .drop("_bucket", "_within", "_offset")
    )


def first_crossings(rows: DataFrame, keys: list[str], order: list[str], running: str,
                    levels: list[tuple[str, object]], label: str, level_col: str,
                    level_type: str, carry: list[str]) -> DataFrame:
    """Per key and level: the first row (by ``order``) whose running sum reaches it.

    ``levels`` is a short list of (label, threshold).  One grouped aggregate
    takes, for every level, the minimum ordering struct over the rows at or
    above it, so the rows are neither joined nor multiplied by the levels.
    Levels never reached give no row.
    """
    row = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry],
                   F.col(running).alias("_running"))
    firsts = [F.min(F.when(F.col(running) >= F.lit(value).cast(level_type), row)).alias(f"_l{i}")
              for i, (_, value) in enumerate(levels)]
    grouped = rows.groupBy(*keys).agg(*firsts)
    per_level = F.explode(F.array(*[
        F.struct(F.lit(name).alias(label), F.lit(value).cast(level_type).alias(level_col),
                 F.col(f"_l{i}").alias("_first"))
        for i, (name, value) in enumerate(levels)])).alias("_x")
    picked = [F.col(f"_x._first.{c}").alias(c) for c in dict.fromkeys(order + carry)]
    return (
        grouped.select(*keys, per_level)
        .where(F.col("_x._first").isNotNull())
        .select(*keys, F.col(f"_x.{label}").alias(label), F.col(f"_x.{level_col}").alias(level_col),
                *picked, F.col("_x._first._running").alias(running))
    )
