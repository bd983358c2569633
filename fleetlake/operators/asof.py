"""As-of join: give each row the latest version that was valid at its time.

Rows and versions are put in one order per key, and the last version seen is carried
forward.  This takes one shuffle and one sort, with no pairs of rows and versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, out: str) -> DataFrame:
    """``rows`` with struct ``out``: the ``versions`` row of the same ``key`` with the latest ``valid_from`` up to ``at``.

    ``out`` is null where there is none.  Versions must be unique in ``key`` and
    ``valid_from``, and rows should be few per key: reduce them first.
    """
    version = F.struct(*versions.columns)
    columns = [F.struct(*rows.columns).alias("_row"), F.col(key).alias("_key"), F.col(at).alias("_at")]
    both = rows.select(*columns, F.lit(None).cast(versions.select(version).schema[0].dataType).alias("_version")).union(
        versions.select(F.lit(None).cast(rows.select(columns[0]).schema[0].dataType), key, valid_from, version))
    # At the same time, the version comes first.
    order = Window.partitionBy("_key").orderBy("_at", F.col("_version").isNull())
    carried = both.withColumn(out, F.last("_version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return carried.where("_row is not null").select("_row.*", out)
