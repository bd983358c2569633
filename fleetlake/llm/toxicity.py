"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Moderators confirm toxic texts; the rest of the corpus is unlabelled and holds
toxic texts too.  A linear classifier is fitted with the non-negative
positive-unlabelled risk: the loss of unlabelled texts as harmless is corrected
by the share of toxic ones among them, and never counts below zero.

Inputs are words and beginnings of words that are far more frequent in confirmed
texts than in all others.  At most ``CONFIRMED`` confirmed texts are used, picked by a
hash of their ids, and all unlabelled ones: these are dealt into shares of about
``SHARE`` texts, a classifier is fitted to each share beside the confirmed texts, and
the weights are averaged.  Without confirmed texts, every score is the toxic share, 0.
A null or empty text gets the score of a text without any known word.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.common import read, stored

CONFIRMED = 4_000
SHARE = 8_000
#: Confirmed texts that a feature must be in.
LEAST = 6
#: Features that the classifier may use, and lengths of the beginnings of words among them.
FEATURES = 500
BEGINNINGS = (4, 5)
WORD = re.compile(r"[^\W\d_]+")


def features_of(text: str | None) -> set[str]:
    """Words of a text, and beginnings of words, marked by a hyphen."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in BEGINNINGS))


@F.arrow_udf(T.ArrayType(T.StringType()))
def features(texts: pa.Array) -> pa.Array:
    return pa.array((sorted(features_of(t.as_py())) for t in texts), pa.list_(pa.string()))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from learning, to measure on."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def fit_risk(x: np.ndarray, confirmed: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
             shrink: float = 1e-4) -> np.ndarray:
    """Weights, the last one constant, that minimise the non-negative risk of the logistic loss."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    toxic, rest = x[confirmed], x[~confirmed]
    w, m, v = (np.zeros(x.shape[1], x.dtype) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        zt, zr = toxic @ w, rest @ w
        pt, pr = sigmoid(zt), sigmoid(zr)
        as_toxic = -prior * (1 - pt) @ toxic / len(toxic)
        as_harmless = pr @ rest / len(rest) - prior * pt @ toxic / len(toxic)
        risk = np.logaddexp(0, zr).mean() - prior * np.logaddexp(0, zt).mean()
        gradient = as_toxic + as_harmless if risk >= 0 else -as_harmless  # below zero, the fit goes back
        gradient[:-1] += shrink * w[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(x.dtype)
    return w


def known_features(text: Column, names: list[str]) -> Column:
    """The positions in ``names`` of a text's features."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def found(texts: pa.Array) -> pa.Array:
        at = {name: i for i, name in enumerate(names)}
        return pa.array((sorted(at[f] for f in at.keys() & features_of(t.as_py())) for t in texts), pa.list_(pa.int32()))

    return found(text)


def design(found: pa.Array, columns: np.ndarray) -> np.ndarray:
    """A row per document, with ones in the columns of its features."""
    x = np.zeros((len(found), len(columns)), np.float32)
    row = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
    x[row, np.searchsorted(columns, found.flatten().to_numpy())] = 1
    return x


def fit(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """A weight per feature and the constant, from rows that are not held out."""
    learned = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = learned.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    if not 0 < prior < 1:
        return {}, -30.0 if prior == 0 else 30.0
    picked = learned.where("toxic = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(CONFIRMED)
    confirmed = stored(docs.join(F.broadcast(picked), "doc_id").select(features("text").alias("found")), "confirmed-toxic")
    n_confirmed = confirmed.count()
    frequent = confirmed.select(F.explode("found").alias("feature")).groupBy("feature").count().where(
        F.col("count") >= LEAST).orderBy("feature").collect()
    names, toxic = [r["feature"] for r in frequent], np.array([r["count"] for r in frequent], float)
    rest = stored(docs.where(~held_out(F.col("doc_id"))).select("doc_id", known_features(F.col("text"), names).alias("found")),
                  "unlabelled")
    n_rest = rest.count()
    if not n_confirmed or not n_rest:
        return {}, -30.0
    by_chance = np.ones(len(names))  # confirmed texts that would have the feature, were it neutral
    for r in rest.select(F.explode("found").alias("at")).groupBy("at").count().collect():
        by_chance[r["at"]] += r["count"]
    by_chance *= n_confirmed / n_rest
    telling = np.flatnonzero((toxic > 5 * by_chance) & (toxic - by_chance > 5 * np.sqrt(by_chance + 1)))
    gain = toxic[telling] * np.log(toxic[telling] / by_chance[telling])
    columns = np.sort(telling[np.argsort(-gain, kind="stable")[:FEATURES]])
    column_of = {names[c]: int(c) for c in columns}
    telling_names = F.array(*map(F.lit, column_of)) if column_of else F.array().cast("array<string>")
    known = pa.array([sorted(column_of[f] for f in r["found"]) for r in
                      confirmed.select(F.array_intersect("found", telling_names).alias("found")).collect()],
                     pa.list_(pa.int32()))

    def fit_share(share: pa.Table) -> pa.Table:
        x = np.vstack([design(known, columns), design(share["found"].combine_chunks(), columns)])
        weights = fit_risk(x, np.arange(len(x)) < len(known), prior)
        return pa.table({"at": np.arange(len(weights)), "weight": weights.astype(float)})

    shares = max(1, round(n_rest / SHARE))
    chosen = F.array(*map(F.lit, columns.tolist())) if len(columns) else F.array().cast("array<int>")
    fitted = rest.select(F.pmod(F.xxhash64("doc_id"), F.lit(shares)).alias("share"), F.array_sort(
        F.array_intersect("found", chosen)).alias("found")).repartition(shares, "share").groupBy("share").applyInArrow(
        fit_share, "at long, weight double")
    weights = [r["weight"] for r in fitted.groupBy("at").agg(F.avg("weight").alias("weight")).orderBy("at").collect()]
    return dict(zip([names[c] for c in columns], weights[:-1])), weights[-1]


def score(text: Column, weights: dict[str, float], constant: float) -> Column:
    """The probability that a text is toxic."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        sums = [constant + sum(weights[f] for f in sorted(weights.keys() & features_of(t.as_py()))) for t in texts]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))), pa.float64())

    return scored(text)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it was held out of learning, its toxicity score and the decision at 0.5."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    weights, constant = fit(docs, read(spark, data_dir, "labels", "doc_id", "toxic"))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                       score(F.col("text"), weights, constant).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
