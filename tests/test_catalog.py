import pytest

from fleetlake.plans import orders
from fleetlake.sources import catalog
from fleetlake.sources.tables import Tables
from tests.oracle import assert_same


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_attach_and_detach_weather(spark, odd_dir):
    rows = catalog.attach_external_weather(spark, odd_dir)
    assert_same(rows, odd_dir, "SELECT * FROM weather_day")
    assert not spark.catalog.databaseExists(catalog.WEATHER_DATABASE)
    again = catalog.attach_external_weather(spark, odd_dir)
    assert again.count() == rows.count()


def test_managed_tables_of_the_same_name_keep_their_rows(spark, odd_dir):
    for layer in ("raw_pos", catalog.WEATHER_DATABASE):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    names = ["raw_pos.truck", f"{catalog.WEATHER_DATABASE}.{catalog.WEATHER_TABLE}"]
    spark.sql("DROP TABLE IF EXISTS raw_pos.truck")
    for name in names:
        spark.sql(f"CREATE TABLE {name} AS SELECT 1 AS own")
    for job in (catalog.publish_layered_views, catalog.attach_external_weather):
        with pytest.raises(ValueError, match="not an external table"):
            job(spark, odd_dir)
    for name in names:
        assert spark.table(name).first().own == 1
        spark.sql(f"DROP TABLE {name}")


def test_other_tables_of_the_weather_database_stay(spark, odd_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog.WEATHER_DATABASE}")
    spark.sql(f"CREATE TABLE {catalog.WEATHER_DATABASE}.notes AS SELECT 1 AS own")
    assert catalog.attach_external_weather(spark, odd_dir).count() > 0
    assert spark.table(f"{catalog.WEATHER_DATABASE}.notes").count() == 1
    spark.sql(f"DROP DATABASE {catalog.WEATHER_DATABASE} CASCADE")
