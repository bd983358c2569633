"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces (contractions, words, numbers, symbol runs, white
space) by a transducer over classes of characters, not by a regular
expression.  Each distinct piece is merged once, pair by pair in order of rank,
and kept in a bounded cache.  Encoding also gives every token's end in the
text's bytes, so any span of tokens decodes without the rest.

Null and empty texts have no tokens.  Rows are handled one by one: repeated
rows and null ids keep their own results.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.common import read
from fleetlake.llm.transducer import Transducer

#: Distinct pieces whose tokens a worker keeps.
CACHED_PIECES = 200_000
#: Characters that are cut into pieces at once; a longer text goes alone.
SLICE_CHARS = 400_000
#: Bytes above which a piece is merged with a queue.
LONG_PIECE = 1_000

LETTER, NUMBER, OTHER, SHORT, LONG, GLUE, LONE, SPACE, END = range(9)
WHITE = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
         0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


@cache
def char_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[list(WHITE)] = SPACE
    return table


@cache
def piece_cutter() -> Transducer:
    """Emits 1 where a piece begins.

    States: nothing open, a run of letters, numbers, others or white space, a
    space that belongs to what follows, and one or two letters of a
    contraction still to come.
    """
    fresh, letters, numbers, others, spaces, glued, last, last_two = range(8)
    opened = {LETTER: letters, NUMBER: numbers, OTHER: others, SHORT: last, LONG: last_two,
              GLUE: glued, LONE: fresh, SPACE: spaces, END: fresh}
    step = np.array([[opened[c] for c in range(9)]] * 8)
    emit = np.ones((8, 9), int)
    for state, symbol in ((letters, LETTER), (numbers, NUMBER), (others, OTHER), (spaces, SPACE),
                          (glued, LETTER), (glued, NUMBER), (glued, OTHER)):
        emit[state, symbol] = 0
    for state in (others, glued):  # an apostrophe inside a run of symbols opens no contraction
        step[state, [SHORT, LONG]], emit[state, [SHORT, LONG]] = others, 0
    step[last_two, LETTER], emit[last_two, LETTER] = last, 0
    step[last, LETTER], emit[last, LETTER] = fresh, 0
    return Transducer(step, emit)


def symbols(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The transducer's input: a class per code point, with what must be known of the next ones."""
    found = char_classes()[points]
    found[ends] = END
    space = np.flatnonzero(found == SPACE)
    space = space[space + 1 < len(found)]
    before_text = space[~np.isin(found[space + 1], (SPACE, END))]
    found[before_text] = np.where(points[before_text] == ord(" "), GLUE, LONE)
    quote = np.flatnonzero((points == ord("'")) & (found == OTHER))
    if len(quote):
        following = np.append(points, [0, 0])
        one, two = following[quote + 1], following[quote + 2]
        found[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        for a, b in ("re", "ve", "ll"):
            found[quote[(one == ord(a)) & (two == ord(b))]] = LONG
    return found


def cut(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All pieces of the texts, in order, and the number of pieces up to each text's end."""
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = np.flatnonzero(piece_cutter().run(symbols(points, ends)))
    closing = np.searchsorted(starts, ends)  # the separator after each text is a piece of its own
    stops = np.append(starts[1:], len(joined))
    pieces = [joined[a:b] for a, b in zip(np.delete(starts, closing).tolist(),
                                          np.delete(stops, closing).tolist())]
    return pieces, closing - np.arange(len(texts))


def merge(parts: list[bytes], rank: Callable[[bytes, bytes], float]) -> list[bytes]:
    """Join neighbours, the lowest rank first and the leftmost of equals, until none has a rank.

    ``rank`` gives infinity for a pair that is never joined.
    """
    if len(parts) > LONG_PIECE:
        return merge_long(parts, rank)
    pairs = list(map(rank, parts, parts[1:]))
    while pairs and (lowest := min(pairs)) < inf:
        i = pairs.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = rank(parts[i - 1], parts[i])
        if i < len(pairs):
            pairs[i] = rank(parts[i], parts[i + 1])
    return parts


def merge_long(parts: list[bytes], rank: Callable[[bytes, bytes], float]) -> list[bytes]:
    """The same with a queue of pairs: a piece of a million bytes takes seconds, not days."""
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    whole: list[bytes | None] = list(parts)
    queue = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a, b)) < inf]
    heapq.heapify(queue)
    while queue:
        _, i, a, b = heapq.heappop(queue)
        j = after[i]
        if whole[i] is not a or j >= len(parts) or whole[j] is not b:
            continue
        whole[i], whole[j] = a + b, None
        after[i] = after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for left in (before[i], i):
            right = after[left] if left >= 0 else len(parts)
            if right < len(parts) and (r := rank(whole[left], whole[right])) < inf:
                heapq.heappush(queue, (r, left, whole[left], whole[right]))
    return [w for w in whole if w is not None]


class Codec(dict):
    """Vocabulary of a rank file; as a dict, the cache of each piece's ids as packed int32."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = np.zeros(max(self.tokens, default=0) + 1, np.int32)
        self.lengths[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.single = [bytes([b]) for b in range(256)]

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "surrogatepass")
        if raw in self.ranks:
            parts = [raw]
        else:
            get = self.ranks.get
            parts = merge([self.single[b] for b in raw], lambda a, b: get(a + b, inf))
        ids = np.array([self.ranks[p] for p in parts], np.int32).tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, packed as int32."""
        pieces, upto = cut(texts)
        found = [self[p] for p in pieces]
        return [b"".join(found[a:b]) for a, b in zip([0, *upto.tolist()], upto.tolist())]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the decoded bytes."""
        return np.cumsum(self.lengths[ids], dtype=np.int64)


_codecs: dict[bytes, Codec] = {}


def codec(rank_file: bytes) -> Codec:
    """One codec per worker process and vocabulary, kept from task to task."""
    if rank_file not in _codecs:
        _codecs.clear()
        _codecs[rank_file] = Codec(rank_file)
    return _codecs[rank_file]


def slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded size; a null text is an empty one."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode(docs: DataFrame, rank_file: bytes, text: str = "text", restore: bool = False) -> DataFrame:
    """The columns of ``docs`` but the text, then token_ids and token_ends.

    ``token_ends`` counts bytes of the text.  With ``restore``, ``decoded``
    holds the bytes that the ids decode to.  A column of ``docs`` with one of
    these names is replaced.
    """
    made = ["token_ids", "token_ends"] + ["decoded"] * restore
    kept = [c for c in docs.columns if c not in (text, *made)]
    schema = T.StructType([docs.schema[c] for c in kept]
                          + [T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                             T.StructField("token_ends", T.ArrayType(T.LongType()))]
                          + [T.StructField("decoded", T.BinaryType())] * restore)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        for batch in batches:
            at = 0
            for part in slices(t.as_py() for t in batch.column(text)):
                packed = own.encode(part)
                ids = np.frombuffer(b"".join(packed), np.int32)
                bounds = np.cumsum([0] + [len(p) // 4 for p in packed])
                each = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
                offsets = pa.array(bounds, pa.int32())
                ends = np.concatenate([own.ends(x) for x in each])
                out = [*(batch.column(c).slice(at, len(part)) for c in kept),
                       pa.ListArray.from_arrays(offsets, pa.array(ids)),
                       pa.ListArray.from_arrays(offsets, pa.array(ends))]
                if restore:
                    out.append(pa.array([own.decode(x) for x in each], pa.binary()))
                at += len(part)
                yield pa.RecordBatch.from_arrays(out, [*kept, *made])
        pa.default_memory_pool().release_unused()  # the worker may idle while other stages need the memory

    return docs.select(*kept, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: bytes, first: int = 0, count: int | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of ``count`` tokens from number ``first`` on, or of all."""
    @F.arrow_udf("binary")
    def restore(ids: pa.Array) -> pa.Array:
        own = codec(rank_file)
        return pa.array([None if x is None else own.decode(np.array(x, np.int32)) for x in ids.to_pylist()],
                        pa.binary())

    span = F.slice("token_ids", first + 1, F.size("token_ids") if count is None else count)
    return encoded.withColumn("decoded", restore(span))


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file's bytes, which travel to the workers with the job."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text decoded from them."""
    coded = encode(read(spark, data_dir, "documents", "doc_id", "text"), read_ranks(tokenizer_dir),
                   restore=True)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
