"""Token counts of whole texts by a compiled tokenizer, without building the tokens.

The tokenizer file is compiled into transducers.  One reads classes of
characters and cuts the text into pieces; its chunks are run at once and
composed by a prefix scan (see ``transducer``).  The transition that closes a
piece carries the number of tokens that the piece emits, found by merging the
piece when it is first met.  A text's count is the sum over its transitions.

The tokenizer's special strings count as one token each, wherever they stand
in a text, as its library does by default.  Null and empty texts have none.
"""

from __future__ import annotations

import json
import os
import re
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.bpe import CACHED_PIECES, cut, merge, slices
from fleetlake.llm.common import read

#: Bytes that the file writes as the character of the same number; the others follow from 256 on.
PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class TokenCounts(dict):
    """A byte-level BPE file; as a dict, the tokens that each closed piece emits."""

    def __init__(self, tokenizer_json: bytes):
        super().__init__()
        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("a byte-level BPE tokenizer file is needed")
        hidden = [b for b in range(256) if b not in PRINTABLE]
        byte = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(hidden)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {tuple(bytes(map(byte.__getitem__, side)) for side in pair): rank
                       for rank, pair in enumerate(pairs)}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.single = [bytes([b]) for b in range(256)]

    def __missing__(self, piece: str) -> int:
        get = self.merges.get
        parts = merge([self.single[b] for b in piece.encode("utf-8", "surrogatepass")],
                      lambda a, b: get((a, b), inf))
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = len(parts)
        return len(parts)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        between = [self.special.split(t) for t in texts]
        sizes = np.array([len(x) for x in between])
        pieces, upto = cut([part for x in between for part in x])
        emitted = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        total = np.concatenate([[0], np.cumsum(emitted)])[np.concatenate([[0], upto])]
        return np.diff(total[np.concatenate([[0], np.cumsum(sizes)])]) + sizes - 1


_compiled: dict[bytes, TokenCounts] = {}


def compiled(tokenizer_json: bytes) -> TokenCounts:
    """One compiled tokenizer per worker process, kept from task to task."""
    if tokenizer_json not in _compiled:
        _compiled.clear()
        _compiled[tokenizer_json] = TokenCounts(tokenizer_json)
    return _compiled[tokenizer_json]


def token_count(text: Column, tokenizer_json: bytes) -> Column:
    """The number of tokens of each text."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        own = compiled(tokenizer_json)
        parts = [own.count(part) for part in slices(t.as_py() for t in texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return count(text)


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Per document: its bytes, its tokens, and whether they exceed a context of ``limit`` tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        tokenizer = f.read()
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
