"""Helpers shared by the text operators: words, stored results, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import checkpoint_root, work_dir

#: The characters that separate words: space and tab to carriage return.
BREAKS = " \t\n\x0b\f\r"
#: Rows that a broadcast side may have; wider inputs are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Bytes of rows that a Python worker gets at once, unless the session sets its own bound.
BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Bound Arrow batches by size too: ten thousand long texts at once may not fit in memory."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_BYTES)


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Only the named columns of one table, whatever else the table carries."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def stored(df: DataFrame, name: str, rows_together: int | None = None) -> DataFrame:
    """``df`` written once to the shared folder and read back, so nothing above recomputes it.

    Rows of a megabyte or more need ``rows_together``: no more of them are then held in memory
    at once, neither to be written nor to be read.
    """
    bound_batches(df.sparkSession)
    path = work_dir(df.sparkSession, name)
    bound = {"parquet.block.row.count.limit": rows_together} if rows_together else {}
    df.write.options(**bound).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored join side, marked for broadcast if it was counted at no more than ``rows``."""
    return F.broadcast(df) if df.count() <= rows else df
