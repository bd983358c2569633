"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers cut the same bytes.  All their tokens are sorted by start, and the
furthest end so far is carried along; a group closes where the next token starts at
that end.  Inside a group every token of one side is linked with every one of the
other.  How many documents link a pair of ids, over the whole corpus, tells good
correspondences from chance ones.

Documents are tokenised once, in chunks of bounded size.  A chunk keeps each distinct
pair of ids once; only these are shuffled to be counted, and their counts return to
the chunk.  A pair that every document holds is thus shuffled once per chunk.

A text that is null or empty, or that a tokenizer does not give back byte for byte,
has no tokens.  Rows are handled one by one: repeated rows count as documents of their
own, and null ids stay.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.bpe import codec, read_ranks
from fleetlake.llm.common import read, stored

#: Where the byte-level vocabulary's pieces begin and end.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk; a longer text is a chunk of its own.
CHUNK_CHARS = 1_000_000
#: Chunks that a task holds at once when it writes or reads them; otherwise it would hold a whole file of them.
CHUNKS_TOGETHER = 4
#: Links of a group above which repeated ids are folded before they are paired.
WIDE = 4_096

CHUNK_SCHEMA = """doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,
    groups_sha256 array<string>, n_pairs array<int>, pair_at array<int>, links array<int>,
    pairs array<long>, holders array<int>"""
DOCUMENT_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


class Tokenizers:
    """A byte-level BPE vocabulary (side a) and a sentence-piece model (side b)."""

    def __init__(self, rank_file: bytes, piece_model: bytes):
        self.own = codec(rank_file)
        self.bpe = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=self.own.ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        tokens = [self.own.tokens.get(i, b"") for i in range(len(self.own.lengths))]
        count = self.pieces.get_piece_size()
        self.bytes_a = pa.array(tokens, pa.binary())
        self.bytes_b = pa.array([piece_bytes(self.pieces.id_to_piece(i), self.pieces.is_byte(i))
                                 for i in range(count)], pa.binary())
        self.pair_range = len(tokens) * count

    def ids_a(self, text: str) -> np.ndarray:
        try:
            return self.bpe.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # the library's pattern gives up on very long white space
            return np.frombuffer(self.own.encode([text])[0], np.int32).astype(np.int64)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Per text the ids of both sides and where each token ends, or nothing if bytes are lost."""
        nothing = (np.empty(0, np.int64),) * 4
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1)):
            if not text:
                yield nothing
                continue
            raw, a, b = b" " + text.encode(), self.ids_a(" " + text), np.array(b, np.int64)
            ends_a, ends_b = ends(self.bytes_a, a, raw), ends(self.bytes_b, b, raw)
            yield nothing if ends_a is None or ends_b is None else (a, b, ends_a, ends_b)


def ends(vocabulary: pa.Array, ids: np.ndarray, raw: bytes) -> np.ndarray | None:
    """Where each token ends in ``raw``; None if the tokens are not those bytes."""
    held = vocabulary.take(pa.array(ids))
    stops = np.frombuffer(held.buffers()[1], np.int32, len(ids) + 1)[1:].astype(np.int64)
    same = len(ids) and stops[-1] == len(raw) and memoryview(held.buffers()[2]).cast("B")[:len(raw)] == raw
    return stops if same else None


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, from 0, for two sides that cover the same bytes."""
    if not len(ends_a):
        return ends_a, ends_b
    start = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]])
    stop = np.concatenate([ends_a, ends_b])
    order = np.lexsort((stop, start))
    reach = np.maximum.accumulate(stop[order])
    group = np.zeros(len(stop), np.int64)
    group[order[1:]] = np.cumsum(start[order[1:]] >= reach[:-1])
    return group[:len(ends_a)], group[len(ends_a):]


def fold(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct id of a group once, with how often it occurs there."""
    width = int(ids.max(initial=0)) + 1
    keys, times = np.unique(group * width + ids, return_counts=True)
    return keys // width, keys % width, times


def link(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray,
         groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All links as group, id a, id b and how many occurrences they stand for."""
    times_a = times_b = None
    if groups and (np.bincount(group_a, minlength=groups) * np.bincount(group_b, minlength=groups)).max() > WIDE:
        (group_a, a, times_a), (group_b, b, times_b) = fold(group_a, a), fold(group_b, b)
    size_b = np.bincount(group_b, minlength=groups)
    first_b = np.cumsum(size_b) - size_b
    each = size_b[group_a]
    from_a = np.repeat(np.arange(len(a)), each)
    from_b = np.arange(len(from_a)) - np.repeat(np.cumsum(each) - each - first_b[group_a], each)
    times = np.ones(len(from_a), np.int64) if times_a is None else times_a[from_a] * times_b[from_b]
    return group_a[from_a], a[from_a], b[from_b], times


def grouped_text(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray,
                 upto: np.ndarray) -> pa.Array:
    """Per document its groups as text: ids joined by commas, sides by a bar, groups by semicolons."""
    def side(group: np.ndarray, ids: np.ndarray) -> pa.Array:
        bounds = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=upto[-1]))])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids).cast("string")), ",")

    both = pc.binary_join_element_wise(side(group_a, a), side(group_b, b), "|")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(upto, pa.int32()), both), ";")


def align_chunk(own: Tokenizers, doc_ids: list, texts: list[str]) -> pa.RecordBatch:
    """One row: the chunk's documents side by side, and its distinct pairs of ids with the documents that hold each."""
    coded = list(own.encode(texts))
    a, b = (np.concatenate([c[k] for c in coded]) for k in (0, 1))
    n_a, n_b = (np.array([len(c[k]) for c in coded]) for k in (0, 1))
    offset = np.cumsum([0] + [int(c[2][-1]) if len(c[2]) else 0 for c in coded])
    ends_a, ends_b = (np.concatenate([c[k] + at for c, at in zip(coded, offset)]) for k in (2, 3))
    group_a, group_b = coalesce(ends_a, ends_b)
    upto = np.concatenate([[0], np.append(group_a + 1, 0)[np.cumsum(n_a) - 1]])  # groups up to each document's end
    groups = int(upto[-1])
    document = np.repeat(np.arange(len(texts)), np.diff(upto))
    group, link_a, link_b, times = link(group_a, a, group_b, b, groups)
    keys = document[group] * own.pair_range + link_a * len(own.bytes_b) + link_b
    keys, where = np.unique(keys, return_inverse=True)
    links = np.bincount(where, times, len(keys)).astype(np.int64)
    holder = keys // own.pair_range
    pairs, pair_at, holders = np.unique(keys % own.pair_range, return_inverse=True, return_counts=True)
    text = grouped_text(group_a, a, group_b, b, upto)
    row = {"doc_id": doc_ids, "n_a": n_a, "n_b": n_b, "n_groups": np.diff(upto),
           "n_links": np.bincount(holder, links, len(texts)).astype(np.int64),
           "groups_sha256": [hashlib.sha256(t.as_buffer()).hexdigest() if n else "" for t, n in zip(text, n_a)],
           "n_pairs": np.bincount(holder, minlength=len(texts)), "pair_at": pair_at, "links": links,
           "pairs": pairs, "holders": holders}
    narrow = ("n_pairs", "pair_at", "links", "holders")
    kinds = {name: pa.string() if name == "groups_sha256" else pa.int32() if name in narrow else pa.int64() for name in row}
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v, kinds[name]))
         for name, v in row.items()], list(row))


def chunked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts in chunks; a null text is an empty one."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHUNK_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


_loaded: dict[tuple[bytes, bytes], Tokenizers] = {}


def loaded(*files: bytes) -> Tokenizers:
    """One pair of tokenizers per worker process, kept from task to task."""
    if files not in _loaded:
        _loaded.clear()
        _loaded[files] = Tokenizers(*files)
    return _loaded[files]


def align(docs: DataFrame, rank_file: bytes, piece_model: bytes) -> DataFrame:
    """Chunks of aligned documents (columns doc_id and text), stored once; see ``align_chunk``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = loaded(rank_file, piece_model)
        for ids, texts in chunked(batches):
            yield align_chunk(own, ids, texts)
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, CHUNK_SCHEMA)
    return stored(rows.withColumn("chunk", F.monotonically_increasing_id()), "aligned-chunks", CHUNKS_TOGETHER)


def pairs_of(chunks: DataFrame) -> DataFrame:
    """The distinct pairs of every chunk: chunk, at (its place there), pair and holders."""
    return chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("at", "held")).select(
        "chunk", "at", "held.pairs", "held.holders").withColumnRenamed("pairs", "pair")


def correspondences(chunks: DataFrame, size_b: int) -> DataFrame:
    """Every linked pair of ids: id_a, id_b, documents that link them, and whether none links id_a more often."""
    counts = pairs_of(chunks).groupBy("pair").agg(F.sum("holders").alias("documents")).withColumn(
        "id_a", F.expr(f"pair div {size_b}"))
    most = counts.groupBy(F.col("id_a").alias("_a")).agg(F.max("documents").alias("_most"))
    return counts.join(most, F.col("id_a") == F.col("_a")).select(
        "pair", "id_a", (F.col("pair") % size_b).alias("id_b"), "documents",
        (F.col("documents") == F.col("_most")).alias("is_best"))


def score(chunks: DataFrame, found: DataFrame) -> DataFrame:
    """Per document its sizes, n_best (links to an id's most frequent partners) and count_sum (over all links)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].values for name in batch.schema.names if name != "counts"}
                sizes, at, links = (row.pop(c).to_numpy() for c in ("n_pairs", "pair_at", "links"))
                upto = np.concatenate([[0], np.cumsum(sizes)])
                for name, field in (("n_best", "is_best"), ("count_sum", "documents")):
                    value = pc.struct_field(batch.column("counts")[i].values, field).cast("int64").to_numpy() if len(at) else at
                    total = np.concatenate([[0], np.cumsum(value[at] * links, dtype=np.int64)])
                    row[name] = pa.array(np.diff(total[upto]))
                yield pa.RecordBatch.from_arrays([row[c] for c in (*DOCUMENT_COLUMNS, "n_best", "count_sum")],
                                                 [*DOCUMENT_COLUMNS, "n_best", "count_sum"])

    counts = (pairs_of(chunks).join(found.select("pair", "documents", "is_best"), "pair").groupBy("chunk")
              .agg(F.sort_array(F.collect_list(F.struct("at", "documents", "is_best"))).alias("counts")))
    return chunks.drop("pairs", "holders").join(counts, "chunk", "left").drop("chunk").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "n_best long, count_sum long")


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens of both sides, groups, links, and how common its links are in the corpus."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    chunks = align(read(spark, data_dir, "documents", "doc_id", "text"), read_ranks(tokenizer_dir), model)
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    return score(chunks, correspondences(chunks, size_b))
