"""Spelling variants against a brute-force version on small rows."""

import random
from collections import Counter

import pytest

from fleetlake.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words: list[str]) -> dict:
    n = {w: c for w, c in Counter(words).items() if c >= 3 and len(w) >= 5}
    around = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, found in around.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (n[w], len(around[w]), form[w], n.get(form[w]), root(w)) for w in n}


@pytest.fixture(scope="module")
def words() -> list[str]:
    """Made-up words over few letters, so that many are near each other, and chains of ever rarer ones."""
    rng = random.Random(8)
    found = [w for _ in range(700) for w in ["".join(rng.choices("abcdépq", k=rng.randint(4, 7)))] * rng.choice((1, 3, 4, 7, 20))]
    chain = ["mnopqrst", "mnopqrs", "mnopqr", "mnopq", "mnop"]
    found += [w for k, w in enumerate(chain) for _ in range(3 * 2 ** k)]
    return found + ["aaaaa"] * 3 + ["aaaaaa"] * 6 + ["aaaaaaa"] * 6 + ["x" * 300] * 4 + ["x" * 301] * 9


@pytest.mark.parametrize("shard_words", [10, 10_000])
def test_variants_match_brute_force(spark, words, monkeypatch, shard_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(spelling, "PAIRS_AT_ONCE", 5_000)
    rows = spelling.group_variants(spark.createDataFrame([(w, 1) for w in words] + [(None, 1)], "word string, n long")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == brute_force(words)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([("Große große GROßE, groÿe-grose2grosE",), (None,), ("",), ("7 !",)], "text string")
    found = [w for r in docs.select(spelling.spelled_words(docs.text).alias("w")).collect() for w in r.w]
    assert found == ["große", "große", "große", "groÿe", "grose", "grose"]
    assert [r.word for r in spelling.document_variants(docs).collect()] == ["große"]
    assert spelling.document_variants(docs.where("false")).count() == 0
