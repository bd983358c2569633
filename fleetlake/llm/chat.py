"""Collapse logged conversations to their last state and render them for training.

A chat service logs a conversation again after every turn, so most logged
conversations are the beginning of a longer one.  A rolling hash gives every
conversation a value for each of its beginnings.  Those whose whole value is a
proper beginning of another are dropped by an anti-join; of equal conversations
the one with the smallest id stays.  The rest are rendered.

Repeated rows count once.  Turns are ordered by number, then role, then text; a
null number comes last.  A null role is rendered as ``user``, a null text as an
empty one.  Rows without a conversation id belong to no conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import read, stored

#: Marks around a turn: before its role, between role and text, and after it.
MARKS = ("<|im_start|>", "\n", "<|im_end|>\n")


def beginnings(turns: DataFrame) -> DataFrame:
    """The turns with their position, the conversation's length, and two hashes of all turns so far."""
    clean = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = clean.withColumn("position", F.row_number().over(order))
    hashed = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "position", "role", "text")).over(so_far)
    return (placed.withColumn("h1", hashed(1)).withColumn("h2", hashed(2))
            .withColumn("n_turns", F.count("*").over(Window.partitionBy("conv_id"))))


def maximal(rows: DataFrame) -> DataFrame:
    """Ids of conversations that begin no other, with the number of equal ones."""
    whole = rows.where("position = n_turns").groupBy("h1", "h2", "n_turns").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    begun = rows.where("position < n_turns").select("h1", "h2").distinct()
    return whole.join(begun, ["h1", "h2"], "left_anti").select("conv_id", "n_equal")


def rendered(role: Column, text: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """One turn between its marks.

    Marks that a user typed become a space, in the role as well, so that what stands around
    one cannot join into another; marks must not hold blanks inside.  A role is one line.
    """
    typed = " ?(?:" + "|".join(rf"\Q{m.strip()}\E" for m in marks if m.strip()) + ")"
    one_line = F.regexp_replace(F.regexp_replace(role, typed, " "), r"\s+", " ")
    return F.concat(F.lit(marks[0]), one_line, F.lit(marks[1]), F.regexp_replace(text, typed, " "), F.lit(marks[2]))


def collapse(turns: DataFrame, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row per maximal conversation: its id, turns, equal copies and rendered text."""
    rows = stored(beginnings(turns), "conversations")
    turn = F.struct("position", rendered(F.col("role"), F.col("text"), marks).alias("part"))
    return (rows.join(maximal(rows), "conv_id").groupBy("conv_id", "n_turns", "n_equal")
            .agg(F.array_sort(F.collect_list(turn)).alias("parts"))
            .select("conv_id", "n_turns", "n_equal", F.array_join("parts.part", "").alias("text")))


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation's last logged state as one training text."""
    return collapse(read(spark, data_dir, "conversations", "conv_id", "turn", "role", "text"))
