"""Tokenizer alignment against a brute-force version on small rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetlake.llm import alignment
from fleetlake.llm.bpe import read_ranks


@pytest.fixture(scope="module")
def texts() -> dict:
    """Made-up texts, some of which no tokenizer gives back whole."""
    rng = random.Random(3)
    some = ["the", "Größe", "naïve", "x" * 40, "日本語の", "🙂🙂", "1234567", "\n\n", "\t", "  ", "déjà-vu", "token=ab", "<|endoftext|>", "</s>"]
    found = {i: " ".join(rng.choices(some, k=rng.randint(1, 60))) for i in range(40)}
    return found | {40: None, 41: "", 42: " ", 43: "a▁b", 44: found[3], 45: "word " * 5000, 46: "\0 \r\n x", 47: "é" * 9000}


def brute_force(texts: dict) -> dict:
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    byte = {chr(b): b for b in range(256) if b not in hidden} | {chr(256 + i): b for i, b in enumerate(hidden)}
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    groups = {}
    for i, text in texts.items():
        groups[i] = []
        if not text:
            continue
        a = [(t, bytes(byte[c] for c in bpe.id_to_token(t)))
             for t in bpe.encode(" " + text, add_special_tokens=False).ids]
        b = [(t, bytes([int(p[3:5], 16)]) if pieces.is_byte(t) else p.replace("▁", " ").encode())
             for t in pieces.encode(text) for p in [pieces.id_to_piece(t)]]
        if any(b"".join(x for _, x in side) != b" " + text.encode() for side in (a, b)):
            continue
        cuts = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
        for cut in sorted(cuts[0] & cuts[1]):
            group = []
            for side in (a, b):
                held = []
                while cut > sum(len(x) for _, x in held) + (groups[i][-1][2] if groups[i] else 0):
                    held.append(side.pop(0))
                group.append([t for t, _ in held])
            groups[i].append((*group, cut))
    links = {i: Counter((x, y) for a, b, _ in found for x in a for y in b) for i, found in groups.items()}
    count = Counter(pair for found in links.values() for pair in found)
    most = {x: max(n for (a, _), n in count.items() if a == x) for x in {a for a, _ in count}}
    join = lambda ids: ",".join(map(str, ids))
    return {i: (sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), links[i].total(),
                sum(n for p, n in links[i].items() if count[p] == most[p[0]]),
                sum(n * count[p] for p, n in links[i].items()),
                hashlib.sha256(";".join(f"{join(a)}|{join(b)}" for a, b, _ in found).encode()).hexdigest() if found else "")
            for i, found in groups.items()}


def test_alignment_matches_brute_force(spark, texts, tmp_path):
    spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, pair string") \
        .repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    want = brute_force(texts)
    rows = alignment.align_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows} == want
    assert want[43][0] == 0 and want[44][0] > 0


def test_repeated_rows_null_ids_and_empty_tables(spark):
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as f:
        files = read_ranks(), f.read()
    chunks = alignment.align(spark.createDataFrame([(1, "so be it"), (1, "so be it"), (None, "so")], "doc_id long, text string"), *files)
    found = alignment.correspondences(chunks, 32_000)
    assert {r.documents for r in found.collect()} == {2, 3} and found.where("id_b >= 32000").isEmpty()
    assert sorted((r.doc_id or 0, r.n_a) for r in alignment.score(chunks, found).collect()) == [(0, 1), (1, 3), (1, 3)]
    none = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.score(none, alignment.correspondences(none, 32_000)).count() == 0


def test_wide_groups_are_folded_exactly():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 9, 300), rng.integers(0, 5, 400)
    group_a, group_b = np.sort(rng.integers(0, 3, 300)), np.sort(rng.integers(0, 3, 400))
    found = Counter()
    for group, x, y, n in zip(*alignment.link(group_a, a, group_b, b, 3)):
        found[int(group), int(x), int(y)] += int(n)
    assert found == Counter((int(g), int(x), int(y)) for g, x in zip(group_a, a) for h, y in zip(group_b, b) if g == h)


def test_few_chunks_are_held_at_once(spark):
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as f:
        files = read_ranks(), f.read()
    many = alignment.CHUNKS_TOGETHER + 1
    long_texts = spark.range(0, many, 1, 1).selectExpr("id as doc_id", f"repeat('so be it ', {alignment.CHUNK_CHARS // 9 + 1}) as text")
    chunks = alignment.align(long_texts, *files)
    groups = [g for path in chunks.inputFiles() for m in [pq.ParquetFile(path.removeprefix("file://")).metadata]
              for g in (m.row_group(i).num_rows for i in range(m.num_row_groups))]
    assert sum(groups) == many and max(groups) <= alignment.CHUNKS_TOGETHER
