"""Spelling variants: words one letter apart, each pointed to a much more frequent neighbour.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Counting the letters of each word in ``GROUPS`` groups gives a vector, and the vectors of
near words differ by one surplus and one deficit at most.  Words are arranged in a trie by
their successive group counts.  A depth-first search descends it with all words at once,
spends that budget on the way down, and compares the words that meet in a leaf.

The top of the trie is split among tasks: a shard holds the words with the same first
counts, as many of them as it takes for shards of about ``SHARD_WORDS`` words.  A word is
also sent to the shards that the budget lets it reach, in one direction only, so every
pair of near words meets once.  Shards of an uneven vocabulary are larger but complete.

Null words are left out.  Words are compared by code points, as given: fold case before.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import stored

#: Letter groups, that is levels of the trie.
GROUPS = 16
#: Words that a shard should hold.
SHARD_WORDS = 30_000
#: Pairs of words that the search carries down at once.
PAIRS_AT_ONCE = 500_000
#: Letters of Latin scripts, accented ones included.
LETTERS = r"A-Za-zÀ-ÿ"


def spelled_words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case."""
    runs = F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[^{LETTERS}]+"), "")
    return F.transform(runs, lambda w: F.translate(w, string.ascii_uppercase, string.ascii_lowercase))


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words as rows of code points, filled up with zeros, and their lengths."""
    lengths = np.array([len(w) for w in words], np.int32)
    rows = np.zeros((len(words), max(lengths, default=0)), np.uint32)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return rows.astype(np.uint8) if rows.max(initial=0) < 256 else rows, lengths


def vectors(points: np.ndarray) -> np.ndarray:
    """How many letters of each group every word has."""
    group = np.where(points > 0, points % GROUPS, GROUPS).astype(np.int64)
    cells = np.arange(len(points))[:, None] * (GROUPS + 1) + group
    return np.bincount(cells.ravel(), minlength=len(points) * (GROUPS + 1)).reshape(-1, GROUPS + 1)[:, :GROUPS]


def shard_keys(vector: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that each word reaches, as hashes of their first counts; the word's own one is first.

    Of two shards that differ, words go from the one with less in the first count that differs.
    """
    changes = [np.zeros(depth, np.int64)]
    for i in range(depth):
        for j in (None, *range(i + 1, depth)):
            change = np.zeros(depth, np.int64)
            change[i] = 1
            if j is not None:
                change[j] = -1
            changes.append(change)
    reached = vector[:, None, :depth] + np.array(changes)
    base = np.uint64(0x9E3779B97F4A7C15)
    key = np.zeros(reached.shape[:2], np.uint64)
    for k in range(depth):
        key = (key ^ reached[:, :, k].astype(np.uint64)) * base
        key ^= key >> np.uint64(29)
    return key.view(np.int64), (reached >= 0).all(axis=2)


def one_apart(points: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns word ``a`` into word ``b``, which is no shorter."""
    same = points[a] == points[b]
    longer = lengths[b] - lengths[a]
    found = np.zeros(len(a), bool)
    found[longer == 0] = same[longer == 0].sum(axis=1) == points.shape[1] - 1
    at = np.flatnonzero(longer == 1)
    # What follows the last difference of the shifted words must begin where the unshifted ones first differ, or before.
    shifted = points[a[at], :-1] == points[b[at], 1:]
    width = shifted.shape[1]
    rest = np.where(shifted.all(axis=1), 0, width - shifted[:, ::-1].argmin(axis=1)) if width else at
    found[at] = rest <= same[at].argmin(axis=1)
    return found


def near_pairs(points: np.ndarray, lengths: np.ndarray, guest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All near pairs of a shard's own words, and of a guest with an own word, each pair once.

    The trie is the list of the own words, sorted by vector: a node is a stretch of them with equal first counts.
    """
    vector = vectors(points).astype(np.int16)
    own = np.flatnonzero(~guest)
    own = own[np.lexsort(vector[own].T[::-1])]
    sorted_vectors = vector[own]
    # Per level, where each node begins, and which node every own word is in.
    opened = np.concatenate([np.ones((1, GROUPS), bool), sorted_vectors[1:] != sorted_vectors[:-1]])
    node = np.cumsum(np.logical_or.accumulate(opened, axis=1), axis=0) - 1
    starts = [np.flatnonzero(np.concatenate([[True], node[1:, k] != node[:-1, k]])) for k in range(GROUPS)]
    # The children of node n of level k - 1 are nodes children[k][n] up to children[k][n + 1] of level k.
    children = [np.array([0, len(starts[0])])] + [
        np.append(node[starts[k - 1], k], len(starts[k])) for k in range(1, GROUPS)]
    words = np.arange(len(points))
    stack = [(0, words, np.zeros_like(words), np.zeros_like(words, np.int8), np.zeros_like(words, np.int8))]
    while stack:
        level, word, at, surplus, deficit = stack.pop()
        if len(word) > PAIRS_AT_ONCE:
            half = len(word) // 2
            stack += [(level, word[s], at[s], surplus[s], deficit[s]) for s in (slice(half, None), slice(half))]
            continue
        if level < GROUPS:
            first, size = children[level][at], np.diff(children[level])[at]
            word, child = np.repeat(word, size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
            change = sorted_vectors[starts[level][child], level] - vector[word, level]
            surplus = np.repeat(surplus, size) + np.maximum(change, 0)
            deficit = np.repeat(deficit, size) + np.maximum(-change, 0)
            within = (surplus <= 1) & (deficit <= 1)
            if within.any():
                stack.append((level + 1, *(x[within] for x in (word, child, surplus, deficit))))
            continue
        begin = starts[-1][at]
        size = np.append(starts[-1], len(own))[at + 1] - begin
        for part in np.array_split(np.arange(len(word)), max(1, int(size.sum()) // PAIRS_AT_ONCE)):
            each = size[part]
            a = np.repeat(word[part], each)
            b = own[np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - begin[part], each)]
            once = guest[a] | (a < b)  # two own words find each other twice
            a, b = a[once], b[once]
            swap = lengths[a] > lengths[b]
            a, b = np.where(swap, b, a), np.where(swap, a, b)
            near = one_apart(points, lengths, a, b)
            yield a[near], b[near]


def near_words(words: DataFrame) -> DataFrame:
    """Per word with a near one: how many there are (n_near), and the most frequent of them (form, form_n)."""
    depth = min(GROUPS, max(2, ceil(log(max(1, words.count()) / SHARD_WORDS, 3)) + 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, valid = shard_keys(vectors(code_points(batch.column("word").to_pylist())[0]), depth)
            row, reach = np.nonzero(valid)
            yield pa.RecordBatch.from_arrays([pa.array(keys[row, reach]), pa.array(reach > 0), *(
                batch.column(c).take(pa.array(row)) for c in ("word", "n"))], ["shard", "guest", "word", "n"])

    def search(shard: pa.Table) -> pa.Table:
        guest, n, words = shard["guest"].to_numpy(), shard["n"].to_numpy(), shard["word"]
        points, lengths = code_points(words.to_pylist())
        pairs = list(near_pairs(points, lengths, guest)) if not guest.all() else []
        a, b = (np.concatenate([p[k] for p in pairs] or [np.empty(0, np.int64)]) for k in (0, 1))
        word, other = np.concatenate([a, b]), np.concatenate([b, a])
        by_rank = np.lexsort((*points.T[::-1], -n))  # the most frequent first, then in order of code points
        rank = np.empty(len(n), np.int64)
        rank[by_rank] = np.arange(len(n))
        best = np.full(len(n), len(n))
        np.minimum.at(best, word, rank[other])
        near = np.bincount(word, minlength=len(n))
        some = np.flatnonzero(near)
        form = by_rank[best[some]]
        return pa.table({"word": words.take(pa.array(some)), "n_near": near[some],
                         "form": words.take(pa.array(form)), "form_n": n[form]})

    placed = words.select("word", "n").mapInArrow(place, "shard long, guest boolean, word string, n long")
    found = placed.groupBy("shard").applyInArrow(search, "word string, n_near long, form string, form_n long")
    first = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", "first.form", (-F.col("first.less")).alias("form_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (columns word, n and form) with root: the last word reached by following forms.

    A form is at least twice as frequent as its word, so 64 steps reach every end; each round doubles the steps.
    """
    step = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = step.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        joined = stored(step.join(further, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "roots")
        step = joined.drop("moved")
        if joined.where("moved").isEmpty():
            break
    return forms.join(step, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The distinct words of column ``word``, each with its count n, n_near, form, form_n and root.

    Only words of ``least_letters`` that occur ``least_count`` times take part.  A word's
    form is its most frequent near word (ties: the first in code-point order), if that
    is ``ratio`` times as frequent at least.
    """
    known = stored(words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= least_count), "words")
    is_form = F.col("form_n") >= ratio * F.col("n")
    forms = stored(known.join(near_words(known), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "near-words")
    return with_roots(forms)


def document_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Spelling variants among the words of all texts."""
    return group_variants(docs.select(F.explode(spelled_words(F.col(text))).alias("word")))
