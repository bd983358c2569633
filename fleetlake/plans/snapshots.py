"""Repair of the truck table in a development copy, which is then promoted to production.

The copy is corrected, extended with an age column, given a wrong age, restored to the rows
before that update (found in the log of changes), given the right age and exchanged with
production; production is then dropped by mistake and recovered.

Each step is a DataFrame saved as new Parquet files, to which the table's name, a view, is
turned.  Files are never changed or removed, so earlier states stay readable.  Each job runs
the steps up to its own in a new folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.dates import as_of_date
from fleetlake.plans.usage import statement_history_search_report
from fleetlake.session import work_dir
from fleetlake.sources.tables import read_table, table_path

DEFAULT_AS_OF = dt.date(2024, 1, 1)
PROD, DEV = "truck", "truck_dev"
#: The development table's full name in logged statements.
DEV_NAME = "pos_db.raw_pos.truck_dev"
CHANGES = ("query_id string, query_text string, user_name string, query_type string, start_time timestamp_ntz, "
           "table_name string, files string")
AGE_TYPE = "decimal(4,0)"
#: The known misspelling of a truck make and its correction.
MAKE_TYPO, MAKE_FIXED = "Ford_", "Ford"


def truck_age_report(trucks: DataFrame, as_of: dt.date) -> DataFrame:
    return trucks.select(
        "truck_id", "year", "make", "model",
        (F.year(as_of_date(as_of)).cast("bigint") - F.col("year"))
        .alias("truck_age_year")).orderBy("truck_id")


def truck_age(spark: SparkSession, data_dir: str,
              as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Job: fleet listing with each truck's age in calendar years at ``as_of``."""
    return truck_age_report(read_table(spark, data_dir, "truck"), as_of)


def right_age(as_of: dt.date) -> Column:
    return F.year(as_of_date(as_of)) - F.col("year")


def wrong_age(as_of: dt.date) -> Column:
    """The mistaken formula: the year of ``as_of`` divided by the model year."""
    return F.round(F.try_divide(F.year(as_of_date(as_of)), F.col("year")))


def make_fixed(trucks: DataFrame) -> DataFrame:
    right = F.when(F.col("make") == MAKE_TYPO, F.lit(MAKE_FIXED)).otherwise(F.col("make"))
    return trucks.withColumn("make", right)


def with_age(trucks: DataFrame, age: Column | None = None) -> DataFrame:
    """The trucks with ``truck_age`` set to ``age``, or empty."""
    return trucks.withColumn("truck_age", (F.lit(None) if age is None else age).cast(AGE_TYPE))


@dataclass(frozen=True)
class Workspace:
    """The names truck and truck_dev of one repair: views of ``database`` over files in ``folder``."""

    spark: SparkSession
    folder: str
    database: str = "truck_repair"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    def changes(self) -> DataFrame:
        """The log: one row per changed table and statement, with the files that the table had from then on."""
        return self.spark.read.schema(CHANGES).parquet(f"{self.folder}/changes")

    def log(self, query_type: str, text: str, files: dict[str, str | None]) -> None:
        now, query_id = dt.datetime.now(), str(uuid.uuid4())
        rows = [(query_id, text, "fleetlake", query_type, now, table, path) for table, path in files.items()]
        self.spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").parquet(f"{self.folder}/changes")

    def point(self, query_type: str, text: str, files: dict[str, str]) -> None:
        """Log the statement, then turn each table's name to its files."""
        self.log(query_type, text, files)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for table, path in files.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{table} AS SELECT * FROM parquet.`{path}`")

    def save(self, table: str, rows: DataFrame, query_type: str, text: str) -> None:
        """Write the table's new rows beside its earlier ones, which stay readable."""
        path = f"{self.folder}/{table}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        self.point(query_type, text, {table: path})

    def files(self, table: str) -> str:
        """Where the table's last rows are, even if its name was dropped."""
        return self.changes().where((F.col("table_name") == table) & F.col("files").isNotNull()).orderBy(
            F.col("start_time").desc()).first().files

    def read_before(self, table: str, query_id: str) -> DataFrame:
        """The table's rows just before a statement."""
        earlier = F.lag("files").over(Window.partitionBy("table_name").orderBy("start_time"))
        found = self.changes().withColumn("_earlier", earlier).where(
            (F.col("query_id") == query_id) & (F.col("table_name") == table)).first()
        return self.spark.read.parquet(found._earlier)


def workspace(spark: SparkSession, data_dir: str, folder: str | None = None) -> Workspace:
    """A new repair, in which truck is the production table of ``data_dir`` as it stands."""
    w = Workspace(spark, folder or work_dir(spark, "truck-repair"))
    w.point("CREATE_TABLE", f"register {PROD}", {PROD: table_path(data_dir, "truck")})
    return w


def clone(w: Workspace) -> Workspace:
    """truck_dev starts from truck's files; both are only ever replaced, so neither sees the other's changes."""
    w.point("CREATE_TABLE_CLONE", f"clone {PROD} as {DEV}", {DEV: w.files(PROD)})
    return w


def fix_make(w: Workspace) -> Workspace:
    clone(w).save(DEV, make_fixed(w.read(DEV)), "UPDATE", f"update {DEV_NAME}: make {MAKE_TYPO} is {MAKE_FIXED}")
    return w


def add_age(w: Workspace) -> Workspace:
    fix_make(w).save(DEV, with_age(w.read(DEV)), "ALTER_TABLE_ADD_COLUMN", f"add truck_age to {DEV_NAME}")
    return w


def set_age(w: Workspace, age: Column, how: str) -> Workspace:
    w.save(DEV, with_age(w.read(DEV), age), "UPDATE", f"update {DEV_NAME}: truck_age is {how}")
    return w


def set_wrong_age(w: Workspace, as_of: dt.date | None) -> Workspace:
    return set_age(add_age(w), wrong_age(as_of), "this year divided by the model year")


def last_update(w: Workspace) -> str:
    """Id of the latest update of truck_dev."""
    return statement_history_search_report(w.changes(), "UPDATE", DEV_NAME).first().query_id


def restore(w: Workspace, as_of: dt.date | None = DEFAULT_AS_OF) -> Workspace:
    """Set a wrong age, then bring back the rows before that update as the newest ones."""
    wrong = last_update(set_wrong_age(w, as_of))
    w.save(DEV, w.read_before(DEV, wrong), "CREATE_TABLE_AS_SELECT", f"restore {DEV_NAME} to before {wrong}")
    return w


def swap(w: Workspace) -> Workspace:
    w.point("ALTER_TABLE_SWAP", f"swap {PROD} and {DEV}", {PROD: w.files(DEV), DEV: w.files(PROD)})
    return w


def promote(w: Workspace, as_of: dt.date | None) -> Workspace:
    """Restore, set the right age, and exchange the development table with production."""
    return swap(set_age(restore(w, as_of), right_age(as_of), "this year less the model year"))


def drop(w: Workspace, table: str) -> Workspace:
    """Remove the name, if it is there; the rows stay where they are."""
    if w.spark.catalog.tableExists(f"{w.database}.{table}"):
        w.log("DROP", f"drop {table}", {table: None})
        w.spark.sql(f"DROP VIEW {w.database}.{table}")
    return w


def undrop(w: Workspace, table: str) -> Workspace:
    w.point("UNDROP", f"undrop {table}", {table: w.files(table)})
    return w


def clone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: truck_dev right after cloning the production truck table."""
    return clone(workspace(spark, data_dir)).read(DEV)


def fix_truck_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: truck_dev after correcting the misspelt make."""
    return fix_make(workspace(spark, data_dir)).read(DEV)


def add_truck_age_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: truck_dev with an empty four-digit age column."""
    return add_age(workspace(spark, data_dir)).read(DEV)


def backfill_truck_age(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Job: truck_dev with ages filled from the model year."""
    return set_age(add_age(workspace(spark, data_dir)), right_age(as_of), "this year less the model year").read(DEV)


def read_before_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: truck_dev as it was just before the wrong backfill."""
    w = set_wrong_age(workspace(spark, data_dir), DEFAULT_AS_OF)
    return w.read_before(DEV, last_update(w))


def restore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: truck_dev after restoring the rows before the wrong backfill."""
    return restore(workspace(spark, data_dir)).read(DEV)


def swap_tables(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Job: the rows named truck after promoting the repaired copy."""
    return promote(workspace(spark, data_dir), as_of).read(PROD)


def drop_undrop(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Job: production trucks after a mistaken drop and the undrop."""
    return undrop(drop(promote(workspace(spark, data_dir), as_of), PROD), PROD).read(PROD)


def drop_truck_age_column(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Job: production trucks with the age column removed again."""
    w = promote(workspace(spark, data_dir), as_of)
    w.save(PROD, w.read(PROD).drop("truck_age"), "ALTER_TABLE_DROP_COLUMN", f"drop truck_age from {PROD}")
    return w.read(PROD)


def truck_repair(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Job: the whole repair; Ford trucks of the final production table."""
    w = drop(undrop(drop(promote(workspace(spark, data_dir), as_of), PROD), PROD), DEV)
    return w.read(PROD).where(F.col("make") == MAKE_FIXED).select("truck_id", "year", "make", "truck_age")


# Reference SQL (DuckDB dialect) for the states of the workflow.
_TRUCK_COLS = ("truck_id, menu_type_id, primary_city, region, iso_region, country, "
               "iso_country_code, franchise_flag, year, {make}, model, ev_flag, franchise_id, "
               "truck_opening_date")
_FIXED = _TRUCK_COLS.format(make="CASE WHEN make = 'Ford_' THEN 'Ford' ELSE make END AS make")
_PLAIN = _TRUCK_COLS.format(make="make")

TRUCK_AGE_SQL = """
SELECT truck_id, year, make, model, 2024 - year AS truck_age_year FROM truck ORDER BY truck_id
"""
CLONE_TABLE_SQL = f"SELECT {_PLAIN} FROM truck"
FIX_TRUCK_MAKE_SQL = f"SELECT {_FIXED} FROM truck"
ADD_TRUCK_AGE_COLUMN_SQL = f"SELECT {_FIXED}, CAST(NULL AS DECIMAL(4,0)) AS truck_age FROM truck"
READ_BEFORE_STATEMENT_SQL = ADD_TRUCK_AGE_COLUMN_SQL
RESTORE_TABLE_SQL = ADD_TRUCK_AGE_COLUMN_SQL
BACKFILL_TRUCK_AGE_SQL = \
    f"SELECT {_FIXED}, CAST(2024 - year AS DECIMAL(4,0)) AS truck_age FROM truck"
SWAP_TABLES_SQL = BACKFILL_TRUCK_AGE_SQL
DROP_UNDROP_SQL = BACKFILL_TRUCK_AGE_SQL
DROP_TRUCK_AGE_COLUMN_SQL = FIX_TRUCK_MAKE_SQL
TRUCK_REPAIR_SQL = """
SELECT truck_id, year, 'Ford' AS make, CAST(2024 - year AS DECIMAL(4,0)) AS truck_age
FROM truck WHERE make IN ('Ford', 'Ford_')
"""
