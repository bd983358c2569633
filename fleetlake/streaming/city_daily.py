"""Daily order counts and totals per city, kept up to date from arriving order headers.

The landing folder is read as a file stream, whose checkpoint remembers the files taken in.
Every batch goes to ``deliveries.take_delivery``, which counts each order once however late
it comes.  A restart may hand over its last batch again; that changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.streaming.deliveries import city_sales, take_delivery
from fleetlake.streaming.file_load import csv_stream


def run_city_daily(spark: SparkSession, header_landing: str, trucks: DataFrame, state_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = 1000) -> None:
    """Take in the header files that have arrived, then stop."""
    query = (csv_stream(spark, header_landing, "order_header", max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, _: take_delivery(spark, batch, None, trucks, state_dir))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName("orders_city_daily").start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_city_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct orders and the sum of their totals per city and day."""
    return city_sales(spark, state_dir).select("primary_city", "date", "order_count", "order_total_sum")
