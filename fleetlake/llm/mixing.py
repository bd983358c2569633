"""Mix sources to target weights by weighted fair queueing.

Every source's documents queue in shuffled order.  A document's virtual finish
time is the number of words its source has sent when it is through, divided by
the source's target, so sources with large targets advance faster.  All
documents are then served in order of finish time until the total budget is
used.  A source may send its documents twice.

Running sums are taken inside slices of the shuffled order and added to the
slices' totals, so no task holds a whole source.  Since the order within a source
is fixed, the cut is one position per source, and whole documents are chosen by
comparing with it: their texts are never moved.

A null source is a source of its own, served last in the order of weights.  Null
and empty texts have no words and are never taken.  Rows with the same id and
text share a place in the queue and are taken alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import read, small, stored, words
from fleetlake.operators.thresholds import running_sum

#: Slices of the shuffled order, and of the virtual time from 0 to 1.
SLICES = 4096


def queued(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The rows as ``document`` with their source, size in words and place in the shuffled order."""
    return docs.select(F.struct("*").alias("document"), F.col(source).alias("source"),
                       F.size(words(F.col(text))).cast("long").alias("size"),
                       F.xxhash64(F.lit("queue"), key, text).alias("place"))


def targets(queue: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5,
            repeats: int = 2) -> DataFrame:
    """Per source: its size and its target.

    Sources in code point order get the ``weights`` in turn and share
    ``budget`` times all words by them; none gets more than ``repeats`` times its
    size, and what is over goes to the others by weight.  All sources below their
    cap stand at one level of words per weight, which is found by ranking the caps.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = (queue.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("_weight", F.get(F.array(*map(F.lit, weights)), turn))
            .withColumn("_cap", F.col("source_size") * repeats))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    before = F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(all_rows) * budget - before) / rest
    rows = rows.withColumn("_level", level)
    reached = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))).over(all_rows)
    return rows.select("source", "source_size", F.coalesce(
        F.least(F.col("_cap").cast("double"), reached * F.col("_weight")), F.col("_cap")).alias("target"))


def served(queue: DataFrame, shares: DataFrame, repeats: int = 2) -> DataFrame:
    """``shares`` with ``cuts``: for each pass over a source, the last place that is still served."""
    named = shares.select(F.col("source").alias("_source"), "source_size", "target")
    slim = queue.where("size > 0").select(
        F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"), "size", "place")
    sent = running_sum(slim, ["unnamed", "name"], F.shiftright("place", 52), ["place"], "size", "sent")
    timed = sent.join(small(named), (F.col("name") == F.coalesce("_source", F.lit("")))
                      & (F.col("unnamed") == F.col("_source").isNull()))
    times = stored(timed.select("_source", "place", "size", F.posexplode(F.array(*[
        (F.col("sent") + k * F.col("source_size")) / F.col("target") for k in range(repeats)]))
        .alias("turn", "finish")), "finish-times")
    total = running_sum(times, [], F.floor(F.col("finish") * SLICES), ["finish", "place"], "size", "total")
    budget = shares.agg(F.sum("target").alias("budget"))
    last = total.join(F.broadcast(budget), F.col("total") <= F.col("budget") + 0.5).agg(
        F.max("finish").alias("last"))
    cuts = times.join(F.broadcast(last), F.col("finish") <= F.col("last")).groupBy("_source").agg(
        *[F.max(F.when(F.col("turn") == k, F.col("place"))).alias(f"cut{k}") for k in range(repeats)])
    return shares.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", F.array(*[f"cut{k}" for k in range(repeats)]).alias("cuts"))


def mix(queue: DataFrame) -> DataFrame:
    """The ``queue`` with its sources' sizes and targets, and ``copies``: how often each row is taken."""
    slim = stored(queue.select("source", "size", "place"), "queue")
    shares = stored(targets(slim), "targets")
    plan = stored(served(slim, shares), "cuts").withColumnRenamed("source", "_source")
    copies = F.size(F.filter("cuts", lambda cut: F.coalesce(F.col("place") <= cut, F.lit(False))))
    return (queue.join(small(plan), F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0)).drop("_source", "cuts"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    queue = queued(read(spark, data_dir, "documents", "doc_id", "source", "text"))
    rows = stored(queue.select(F.struct("document.doc_id").alias("document"), "source", "size", "place"),
                  "sizes")
    return mix(rows).select("document.doc_id", "size", "source_size", "target",
                            (F.col("size") * F.col("copies")).alias("taken"))
