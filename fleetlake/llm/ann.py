"""Approximate nearest neighbours by cosine, over balanced posting lists.

A bounded sample of vectors is halved again and again, which gives lists of equal
size and their centroids.  The centroids form a graph in memory, and a search
walks it from neighbour to neighbour instead of scanning all of them.  Every
vector enters its nearest list and, if it lies near a boundary, those of other
centroids that are hardly farther.  A query reads the lists whose distance is
within a ratio of the nearest one's: few in a dense cluster, many where everything
is about equally far.  The candidates' cosines are exact, in double precision.

Equal vectors are folded before they are listed: only as many of their smallest
ids are kept as a result can hold, so a vector repeated any number of times is
compared once and ties still go to the smallest ids.  Vectors that are null, zero
or hold a null or non-finite component take no part; so do rows without an id and
vectors whose length is not the usual one.  Rows that share an id count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import read, stored

#: Vectors that the centroids are fitted on, and centroids at most.
SAMPLE = 20_000
MAX_LISTS = 2_048
#: Vectors that a list should hold, and that one task compares at once.
LIST_ROWS = 400
BLOCK_ROWS = 8_192


def unit(rows: np.ndarray) -> np.ndarray:
    rows = np.asarray(rows, np.float64)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def balanced_centroids(points: np.ndarray, lists: int, seed: int = 7) -> np.ndarray:
    """Centres of ``lists`` equal parts: each part is halved between its two far ends."""
    rng = np.random.default_rng(seed)
    parts = [points]
    while len(parts) < lists and len(parts[0]) > 1:
        part = parts.pop(0)
        ends = part[[int(np.argmin(part @ part[rng.integers(len(part))]))] * 2]
        ends[1] = part[int(np.argmin(part @ ends[0]))]
        for _ in range(4):
            near = np.argsort(part @ (ends[0] - ends[1]), kind="stable")
            halves = np.array_split(near, 2)
            ends = np.stack([part[h].mean(axis=0) for h in halves])
        parts += [part[h] for h in halves]
    centres = np.stack([p.mean(axis=0) for p in parts])
    return unit(centres + 1e-12)


class CentroidGraph:
    """Centroids, each joined to its nearest ones and to a few far ones."""

    def __init__(self, centroids: np.ndarray, near: int = 12, far: int = 4, seed: int = 7):
        self.centroids = centroids
        n = len(centroids)
        rng = np.random.default_rng(seed)
        closest = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, :near + 1]
        self.links = np.hstack([closest, rng.integers(n, size=(n, far))])
        self.doors = rng.permutation(n)[:max(1, int(n**0.5))]

    def search(self, points: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (point, centroid) whose distance is within ``ratio`` of the point's nearest one.

        All points walk at once: each visits the links of its best centroid not
        yet visited, until that one is out of the ratio; ``most`` bounds the pairs.
        """
        n = len(points)
        distance = np.full((n, len(self.centroids)), np.inf)
        visited = np.zeros(distance.shape, bool)
        distance[:, self.doors] = self.measure(points, np.broadcast_to(self.doors, (n, len(self.doors))))
        active = np.arange(n)
        while len(active):
            open_ = np.where(visited[active], np.inf, distance[active])
            best = open_.argmin(axis=1)
            at = open_[np.arange(len(active)), best]
            limit = distance[active].min(axis=1) * ratio
            going = (at <= np.maximum(limit, 1e-9)) & (at < np.inf)
            active, best = active[going], best[going]
            visited[active, best] = True
            links = self.links[best]
            distance[active[:, None], links] = self.measure(points[active], links)
        nearest = distance.min(axis=1, keepdims=True)
        rank = np.argsort(np.argsort(distance, axis=1, kind="stable"), axis=1, kind="stable")
        return np.nonzero((distance <= np.maximum(nearest * ratio, 1e-9)) & (rank < most))

    def measure(self, points: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nd,nkd->nk", points, self.centroids[at])))


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows ``id`` and ``v`` that can take part, one per id."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("v").alias("v"))
    usual = F.mode(F.size("v")).alias("size")
    return stored(rows, "vectors").join(F.broadcast(stored(rows, "vector-sizes").agg(usual)), F.size("v") == F.col("size")).drop("size")


def listed(rows: DataFrame, graph: CentroidGraph, ratio: float, most: int) -> DataFrame:
    """A row per vector and posting list that it belongs to or reads."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                points = unit(np.stack(part.column("v").to_numpy(zero_copy_only=False)))
                point, centroid = graph.search(points, ratio, most)
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(point)).columns, pa.array(centroid, pa.int32())], [*part.schema.names, "list"])

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(place, f"{schema}, list int")


def best_of_block(k: int):
    """Compare the queries and vectors of one block; the ``k`` best of each query stay."""
    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            v, ids = np.stack(vectors["v"]), vectors["ids"].to_numpy()
            norm = np.sqrt((v * v).sum(axis=1))
            first = np.array([i[0] for i in ids])
            for query, q in zip(queries["id"], queries["v"]):
                score = (v * q).sum(axis=1) / (norm * np.sqrt((q * q).sum()))
                near = np.flatnonzero(score >= np.partition(score, -min(k + 1, len(score)))[-min(k + 1, len(score))])
                near = near[np.lexsort((first[near], -score[near]))]
                found = [(query, int(i), float(score[j])) for j in near for i in ids[j] if i != query]
                out += sorted(found, key=lambda r: (-r[2], r[1]))[:k]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return compare


def nearest(vectors: DataFrame, is_query: str, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            replicas: int = 4, replica_ratio: float = 1.05, search_ratio: float = 1.3) -> DataFrame:
    """The ``k`` nearest rows of each row for which the condition ``is_query`` on ``id`` holds.

    Raise ``search_ratio`` for more recall.  Columns: query_id, rank from 1,
    vec_id, score; ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors, key, vector), "usable-vectors")
    same = Window.partitionBy("v").orderBy("id")
    folded = stored(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
                    .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "folded-vectors")
    count = folded.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = folded.orderBy(F.xxhash64(F.get("ids", F.lit(0)))).limit(SAMPLE).select("v").toArrow()
    points = unit(np.stack(sample.column("v").to_numpy()))
    lists = min(MAX_LISTS, len(points), -(-count // LIST_ROWS))
    graph = CentroidGraph(balanced_centroids(points, lists))
    posting = stored(listed(folded, graph, replica_ratio, replicas), "posting-lists")
    sizes = posting.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = F.broadcast(stored(sizes, "list-sizes"))  # a row per list, MAX_LISTS at most
    held = posting.join(blocks, "list").withColumn(
        "block", F.pmod(F.xxhash64(F.get("ids", F.lit(0))), F.col("blocks"))).drop("blocks")
    asked = listed(rows.where(is_query), graph, search_ratio, lists).join(blocks, "list").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))).drop("blocks")
    found = asked.groupBy("list", "block").cogroup(held.groupBy("list", "block")).applyInPandas(
        best_of_block(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    return nearest(read(spark, data_dir, "embeddings", "vec_id", "embedding"), "id % 50 = 0")
