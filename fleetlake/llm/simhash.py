"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Two fingerprints are linked when at most ``max_bits`` of their 64 bits differ.
In a tree over all 64 bits, nearly every fingerprint lies about 32 bits from
every vantage point, so a search of radius 4 would visit nearly every branch.
The bits are therefore cut into ``max_bits`` + 2 groups.  Any linked pair
agrees on two groups at least, so for each pair of groups there is one tree whose
distances count those bits only.  In the right tree a linked pair is at distance
zero: by the triangle inequality both have the same distance to every vantage
point, all other branches are pruned, and one shard holds both.  Inside a shard,
pairs are compared on all 64 bits, which makes the links exact.

Equal fingerprints are folded before the search, so a text copied any number of
times is searched once.  A null or empty text has fingerprint zero and is linked
like any other.  Rows without an id take no part in naming a component; one whose
component has no id at all gets none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlake.llm.common import checkpointed, read, small, stored
from fleetlake.llm.components import components, forest

SEED = 42
#: Vantage points of a tree; each gives five bits of a shard's address.
VANTAGE_POINTS = 11


def fingerprint_of(text: str | None, size: int) -> int:
    """The fingerprint as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) >= size else \
        iter([b" ".join(words)] if words else [])
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, size: int = 4) -> Column:
    """SimHash of the lower-cased text's shingles of ``size`` words."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(t.as_py(), size) for t in texts), pa.int64())

    return hashed(text)


def shards(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint ``f`` and tree: the address of its shard, made of its distances."""
    groups = np.array_split(np.arange(64), max_bits + 2)
    rng = np.random.default_rng(SEED)
    signed = lambda bits: int(np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)[0])
    addresses = []
    for tree, kept in enumerate(combinations(groups, 2)):
        inside = np.isin(np.arange(64), np.concatenate(kept))
        address = F.lit(tree).cast("long")
        for _ in range(VANTAGE_POINTS):
            point = signed(inside & (rng.random(64) < 0.5))
            near = F.bit_count((F.col("f").bitwiseAND(F.lit(signed(inside)))).bitwiseXOR(F.lit(point)))
            address = F.shiftleft(address, 5).bitwiseXOR(near.cast("long"))
        addresses.append(address)
    return fingerprints.select("f", F.explode(F.array(*addresses)).alias("shard"))


def shard_links(shard: np.ndarray, f: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links inside each shard; rows must be sorted by shard."""
    last = np.searchsorted(shard, shard, side="right") - 1
    root = np.arange(len(f))
    bits = f.view(np.uint64)  # of a signed number, bitwise_count takes the absolute value
    at, step = np.flatnonzero(last > root), 1
    while len(at):
        near = np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits
        a = at[near]
        a = a[root[a] != root[a + step]]
        if len(a):
            forest(a, a + step, root)
        step += 1
        at = at[at + step <= last[at]]
    child = np.flatnonzero(root != np.arange(len(f)))
    return f[child], f[root[child]]


def link(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``f`` within ``max_bits`` of each other.

    They are real links, but only as many of each shard as connect its groups.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, [batch.column("shard").to_numpy(), batch.column("f").to_numpy()]], axis=1)
            whole = int(np.searchsorted(held[0], held[0][-1])) if held.size else 0  # the last shard may go on
            if whole:
                yield links(held[:, :whole])
                held = held[:, whole:]
        if held.size:
            yield links(held)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, shard_links(rows[0], rows[1].copy(), max_bits))], ["a", "b"])

    return (shards(fingerprints, max_bits).repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(search, "a long, b long"))


def group(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``prints`` (columns doc_id and f) with component_id: the smallest id reachable over links."""
    distinct = checkpointed(prints.groupBy("f").agg(F.min("doc_id").alias("first")))
    roots = stored(components(link(distinct.select("f"), max_bits)), "roots")
    placed = distinct.join(roots, F.col("f") == F.col("node"), "left").select(
        "f", "first", F.coalesce("root", "f").alias("root"))
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    member = stored(placed.join(named, "root").select(F.col("f").alias("_f"), "component_id"), "members")
    return prints.join(small(member), F.col("f") == F.col("_f")).drop("_f")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest doc_id among its near-duplicates."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    prints = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("f")), "fingerprints")
    return group(prints).select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of rows that share an id, one stays.  Rows without an id all stay.
    """
    prints = stored(docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("doc_id"), fingerprint(F.col(text), size).alias("f")), "fingerprints")
    dropped = stored(group(prints, max_bits).where("doc_id <> component_id").select(
        F.col("doc_id").alias("_dropped")), "dropped")
    kept = docs.join(small(dropped), F.col(key) == F.col("_dropped"), "left_anti")
    again = stored(prints.groupBy(F.col("doc_id").alias("_again")).count().where("count > 1"), "repeated-ids")
    if again.isEmpty():
        return kept
    shared = small(again)
    return kept.join(shared, F.col(key) == F.col("_again"), "left_anti").unionByName(
        kept.join(shared, F.col(key) == F.col("_again"), "left_semi").dropDuplicates([key]))
