"""Connected components of a link table, by stars that grow and merge."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import checkpointed


def forest(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> None:
    """Join the trees of positions ``a`` and ``b`` in ``root``, which gives each position's parent."""
    for i, j in zip(a.tolist(), b.tolist()):
        while root[i] != i:
            i = root[i]
        while root[j] != j:
            j = root[j]
        root[max(i, j)] = min(i, j)
    while not np.array_equal(up := root[root], root):
        root[:] = up


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, from long columns ``a`` and ``b``.

    Each round links every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours to the smallest of them.  It ends when
    the links no longer change; they are then stars around the roots.  Roots
    themselves have no row.  Every round is checkpointed.
    """
    def linked(rows: DataFrame) -> DataFrame:
        return rows.where("a > b").distinct()

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = checkpointed(linked(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before, now = None, state(current)
    while now != before and now[0]:
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = linked(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = checkpointed(linked(small.union(smallest)))
        before, now = now, state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
