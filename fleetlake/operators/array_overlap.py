"""Pairs of rows whose arrays share an element, as an equi-join.

A join on ``arrays_overlap(a, b)`` has no equality key, so Spark plans it as
a nested loop over all pairs.  Exploding each row's distinct non-NULL
elements and joining on the element turns it into a hash or sort-merge
join.  A pair sharing several elements meets once per shared element; only
the meeting on the smallest shared element is kept, which restores exactly
one output row per pair without a second shuffle.  Repeated input rows
still multiply, as they would in the nested loop.

A very common element makes the output itself quadratic in the rows that
hold it; adaptive execution splits such a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def non_null_distinct(arr: Column) -> Column:
    return F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))


def shared_elements(a: Column, b: Column) -> Column:
    """Distinct non-NULL elements in both arrays, sorted ascending."""
    return F.array_sort(non_null_distinct(F.array_intersect(a, b)))


def overlap_join(left: DataFrame, right: DataFrame, left_array: str, right_array: str,
                 condition: Column | None = None) -> DataFrame:
    """Every (left, right) row pair sharing a non-NULL element, plus ``shared``.

    Column names of the two sides must not collide (rename first).
    ``condition`` is any extra pair predicate, applied in the join.
    """
    lx = left.withColumn("_elem", F.explode(non_null_distinct(F.col(left_array))))
    rx = right.withColumn("_elem_r", F.explode(non_null_distinct(F.col(right_array))))
    on = F.col("_elem") == F.col("_elem_r")
    if condition is not None:
        on = on & condition
    shared = shared_elements(F.col(left_array), F.col(right_array))
    return (
        lx.join(rx, on)
        .withColumn("shared", shared)
        .where(F.col("_elem") == F.element_at(F.col("shared"), 1))
        .drop("_elem", "_elem_r")
    )
