"""Read the fleet's tables from a folder of Parquet files.

A data folder holds one ``<table>.parquet`` file or folder per table.  Reads
are lazy: nothing is scanned until an action runs, and Catalyst prunes
columns and pushes filters into each scan.  Columns are conformed to the
declared schema (a no-op cast when the file already has the declared types).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns, in declared order, with declared types."""
    declared = schemas.schema(name)
    present = set(df.columns)
    cols = []
    for field in declared.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One declared table from ``data_dir``, read with its declared schema.

    Giving the schema skips footer-based schema inference when the
    DataFrame is built; the Parquet reader maps columns by name.
    """
    return spark.read.schema(schemas.schema(name)).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder.

    ``Tables(spark, path).order_detail`` returns the DataFrame; repeated
    access returns the same (lazy) DataFrame object.  ``override`` swaps in
    a replacement, which is how governed reads pass a masked or filtered
    customer table into every view built on it.
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def override(self, **frames: DataFrame) -> "Tables":
        """A copy of this accessor with some tables replaced."""
        merged = dict(self._cache)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged)
