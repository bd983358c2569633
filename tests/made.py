"""Made-up tables in which the rows of one number belong together."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetlake.sources import schemas


def made_tables(spark: SparkSession, folder: str, rows: int, names=schemas.ALL_TABLES) -> str:
    """Write tables whose every value is the row's number, or one moment for dates and times."""
    for name in names:
        values = [(F.lit("2022-05-01 10:00:00") if f.dataType.typeName().startswith(("date", "timestamp")) else F.col("id"))
                  .cast(f.dataType).alias(f.name) for f in schemas.schema(name).fields]
        spark.range(0, rows, 1, 1).select(*values).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
