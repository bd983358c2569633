"""Prepare a text corpus for training: filter, deduplicate, mix and tokenise documents.

Each stage takes all documents that the one before kept, and its result is
written as Parquet before the next one reads it, so a lost executor repeats one
stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bpe, mixing, quality, simhash, substrings
from fleetlake.llm.common import bound_batches, read, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows' documents with their cleaned text, and its length in n_chars if they have one."""
    new = {"text": F.col("cleaned"), "n_chars": F.when(
        F.col("cleaned").eqNullSafe(F.col("document.text")), F.col("document.n_chars")).otherwise(
        F.char_length("cleaned")) if "n_chars" in columns else None}
    return rows.select(*(new[c].alias(c) if c in new else F.col("document").getField(c).alias(c) for c in columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that a host repeats everywhere; drop repetitive, short and emptied documents."""
    return with_text(quality.assess(docs).where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of nothing else goes."""
    rows = substrings.remove_repeats(docs)
    emptied = (F.col("cleaned") == "") & (F.col("document.text") != "")
    return with_text(rows.where(~F.coalesce(emptied, F.lit(False))), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix to target weights does."""
    taken = mixing.mix(mixing.queued(docs)).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the texts, with each token's end in the text's bytes."""
    bound_batches(spark)
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    docs = read(spark, data_dir, "documents", *COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
