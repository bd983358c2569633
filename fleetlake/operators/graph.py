"""Transitive closure of a directed edge table, by breadth-first iteration.

Each round joins the newest reachable pairs (the frontier) to the edges and
keeps only pairs not seen before, so the loop ends after as many rounds as
the longest shortest path, cycles included.  Every round's state is
checkpointed to the shared checkpoint folder, which cuts the growing
lineage and lets a lost executor recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import checkpoint_root


def transitive_closure(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Pairs reachable through chains of edges, with the shortest chain length.

    ``start`` holds ``(src_kind, src, dst, depth)`` rows of length 1 (a
    holder ``src`` reaches ``dst`` directly).  ``edges`` holds ``(src, dst)``
    rows between nodes that can be chained: a holder of ``src`` also reaches
    ``dst``.  Pairs whose holder is the node itself are dropped.
    """
    spark = start.sparkSession
    checkpoint_root(spark)
    not_self = ~((F.col("src_kind") == "ROLE") & (F.col("src") == F.col("dst")))
    keys = ["src_kind", "src", "dst"]
    seen = start.where(not_self).groupBy(*keys).agg(F.min("depth").alias("depth")).checkpoint()
    frontier = seen
    step = edges.select(F.col("src").alias("_via"), F.col("dst").alias("_next")).distinct()
    # each round adds only pairs never seen before and pairs are finite, so
    # the loop ends; it runs as many rounds as the longest shortest chain
    while True:
        candidates = (
            frontier.join(step, F.col("dst") == F.col("_via"))
            .select("src_kind", "src", F.col("_next").alias("dst"),
                    (F.col("depth") + 1).alias("depth"))
            .where(not_self)
            .join(seen.select(*keys), keys, "left_anti")
            .groupBy(*keys).agg(F.min("depth").alias("depth"))
        ).checkpoint()
        if candidates.isEmpty():
            break
        seen = seen.unionByName(candidates).checkpoint()
        frontier = candidates
    return seen


def groups_by_shared_keys(memberships: DataFrame) -> DataFrame:
    """``node`` and ``root``: the smallest node linked with it, directly or through chains.

    ``memberships`` holds ``(node, key)`` rows; nodes with a common key are linked.  Nodes
    that share no key with another have no row.  In each round every key takes the
    smallest root among its nodes, every node the smallest among its keys, and roots
    are followed one step further, so no pairs within a key are formed and long chains
    shrink fast.  Roots only ever get smaller, so an unchanged sum ends the loop.
    """
    checkpoint_root(memberships.sparkSession)
    shared = memberships.groupBy("key").agg(F.min("node").alias("_low"), F.max("node").alias("_high")).where("_low < _high")
    links = memberships.join(shared.select("key"), "key", "left_semi").distinct().checkpoint()
    total = lambda rows: rows.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
    roots = links.select("node", F.col("node").alias("root")).distinct().checkpoint()
    before, now = None, total(roots)
    while now != before:
        per_key = links.join(roots, "node").groupBy("key").agg(F.min("root").alias("root"))
        lower = links.join(per_key, "key").groupBy("node").agg(F.min("root").alias("root")).checkpoint()
        further = lower.select(F.col("node").alias("_at"), F.col("root").alias("_next"))
        roots = lower.join(further, F.col("root") == F.col("_at")).select("node", F.col("_next").alias("root")).checkpoint()
        before, now = now, total(roots)
    return roots
