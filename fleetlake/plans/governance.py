"""Data governance: column tags and masks, row policies, role and grant audits.

A governed read replaces the customer table with the rows and values a role
may see, then passes that DataFrame into the same view functions everything
else uses, so policies follow the data into every view and aggregate.  The
policy order is: filter rows on stored values, then mask, then query.

The tag and policy tables are small configuration tables; the customer and
order tables they apply to are never collected.  Row policies become a
broadcast semi join against the role's permitted cities.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions import masks
from fleetlake.functions.dates import as_of_date, calendar_years_between
from fleetlake.operators.graph import transitive_closure
from fleetlake.plans.orders import ORDERS_VIEW_COLUMNS, ORDERS_VIEW_SQL, loyalty_metrics_view, \
    orders_dated_view
from fleetlake.session import work_dir
from fleetlake.sources.tables import Tables, table_path

DEFAULT_ROLE = "POS_TEST_ROLE"
DEFAULT_CITY = "Fenzitor"
DEFAULT_COUNTRIES = ("Majasal", "Jakalu", "Monpalin")
DEFAULT_AS_OF = dt.date(2024, 1, 1)


@dataclass(frozen=True)
class TagAssignment:
    tag_database: str
    tag_schema: str
    tag_name: str
    column_name: str
    tag_value: str


#: Personal-data tags of the customer table: (database, schema, tag, column, value).
CUSTOMER_TAGS = (
    TagAssignment("pos_db", "public", "pii_name_tag", "first_name", "First Name"),
    TagAssignment("pos_db", "public", "pii_name_tag", "last_name", "Last Name"),
    TagAssignment("pos_db", "public", "pii_phone_number_tag", "phone_number", "Phone Number"),
    TagAssignment("pos_db", "public", "pii_email_tag", "e_mail", "E-mail"),
)

TAG_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("tag_database", "tag_schema", "tag_name", "column_name",
                            "tag_value")])

POLICY_SCHEMA = T.StructType([T.StructField("role", T.StringType()),
                              T.StructField("city_permissions", T.StringType())])

#: Default row-policy mapping: the test role sees one city.
DEFAULT_POLICY_ROWS = ((DEFAULT_ROLE, DEFAULT_CITY),)


def tag_table(spark: SparkSession, tags=CUSTOMER_TAGS) -> DataFrame:
    """The column-to-tag table."""
    return spark.createDataFrame([tuple(t.__dict__.values()) for t in tags], TAG_SCHEMA)


def set_tags(tags: DataFrame, assignments: DataFrame) -> DataFrame:
    """Set tags on columns (a new assignment of a tag to a column replaces the old)."""
    keep = tags.join(assignments.select("tag_name", "column_name"),
                     ["tag_name", "column_name"], "left_anti")
    return keep.unionByName(assignments)


def drop_tag(tags: DataFrame, tag_name: str) -> DataFrame:
    """Drop a tag: its column assignments go with it."""
    return tags.where(F.col("tag_name") != tag_name)


def column_tag_report(spark: SparkSession, data_dir: str, tags: DataFrame | None = None
                      ) -> DataFrame:
    """Job: tags set on the customer table's existing columns, with their values."""
    stored = spark.read.parquet(table_path(data_dir, "customer_loyalty")).columns
    columns = spark.createDataFrame([(c,) for c in stored], "column_name string")
    tags = tags if tags is not None else tag_table(spark)
    return tags.join(F.broadcast(columns), "column_name", "left_semi").select(
        "tag_database", "tag_schema", "tag_name", "column_name", "tag_value")


def _tag_map(tags) -> dict[str, str]:
    rows = tags.collect() if isinstance(tags, DataFrame) else tags
    return {r.column_name: r.tag_name for r in rows}


def mask_by_tag_view(customers: DataFrame, role: str, tags=CUSTOMER_TAGS,
                     rules=masks.MASKS) -> DataFrame:
    """The table with every tagged column masked by its tag's rule, unless exempt.

    One ``select`` over the table; the tag configuration only decides which
    expression each column gets, so row count and order are unchanged.
    """
    if masks.is_exempt(role):
        return customers
    tagged = _tag_map(tags)
    cols = []
    for name in customers.columns:
        rule = rules.get(tagged.get(name, ""))
        cols.append(rule(F.col(name)).alias(name) if rule else F.col(name))
    return customers.select(*cols)


def mask_by_tag(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Job: the customer table as ``role`` sees it under the tag masks."""
    return mask_by_tag_view(Tables(spark, data_dir).customer_loyalty, role)


def masked_customers(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                     countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Job: contact details of chosen countries as ``role`` sees them."""
    return mask_by_tag(spark, data_dir, role).where(F.col("country").isin(list(countries))) \
        .select("customer_id", "first_name", "last_name", "phone_number", "e_mail", "city",
                "country")


def policy_table(spark: SparkSession, rows=DEFAULT_POLICY_ROWS) -> DataFrame:
    """The row-policy mapping table (role, city_permissions)."""
    return spark.createDataFrame(list(rows), POLICY_SCHEMA)


def row_policy_view(customers: DataFrame, role: str, mapping: DataFrame,
                    column: str = "city") -> DataFrame:
    """Rows whose ``column`` value is mapped to ``role``; exempt roles see every row.

    The role's cities are a small distinct list, joined by broadcast semi
    join, so duplicates in the mapping change nothing.
    """
    if masks.is_exempt(role):
        return customers
    cities = (mapping.where(F.upper("role") == role.upper())
              .select(F.col("city_permissions").alias("_city")).distinct())
    return customers.join(F.broadcast(cities), F.col(column) == F.col("_city"), "left_semi")


def insert_policy_rows(mapping: DataFrame, rows) -> DataFrame:
    """The mapping table with more (role, city_permissions) rows appended."""
    return mapping.unionByName(mapping.sparkSession.createDataFrame(list(rows), POLICY_SCHEMA))


def row_policy_filter(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                      mapping: DataFrame | None = None) -> DataFrame:
    """Job: the customer rows visible to ``role`` under the row policy.

    The policy is a mapping table of roles and cities, by default one with the test role's city.
    """
    if mapping is None:
        mapping = insert_policy_rows(spark.createDataFrame([], POLICY_SCHEMA),
                                     DEFAULT_POLICY_ROWS)
    return row_policy_view(Tables(spark, data_dir).customer_loyalty, role, mapping, "city")


def governed_customers(t: Tables, role: str, mapping: DataFrame | None,
                       row_policy: bool = True) -> DataFrame:
    """Customer rows and values ``role`` may see: row policy first, then masks."""
    customers = t.customer_loyalty
    if row_policy:
        customers = row_policy_view(customers, role, mapping if mapping is not None else policy_table(t.spark), "city")
    return mask_by_tag_view(customers, role)


def governed_top_customers(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                           city: str = DEFAULT_CITY, k: int = 10) -> DataFrame:
    """Job: a city's top members by lifetime sales, read through masked views."""
    t = Tables(spark, data_dir)
    governed = t.override(customer_loyalty=governed_customers(t, role, None, row_policy=False))
    metrics = loyalty_metrics_view(governed).where(F.col("city") == city)
    keys = ("customer_id", "first_name", "last_name", "phone_number", "e_mail")
    order = [F.col("lifetime_sales_usd").desc_nulls_last(), F.col("customer_id").asc(),
             F.col("phone_number").asc_nulls_last(), F.col("e_mail").asc_nulls_last()]
    top = metrics.groupBy(*keys).agg(F.sum("total_sales").alias("lifetime_sales_usd")) \
        .orderBy(*order).limit(k)
    # the window numbers the k rows left after the limit
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *keys, "lifetime_sales_usd")


def governed_customer_ages(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                           as_of: dt.date | None = DEFAULT_AS_OF,
                           mapping: DataFrame | None = None) -> DataFrame:
    """Job: visible members with their age in calendar years at ``as_of``."""
    visible = governed_customers(Tables(spark, data_dir), role, mapping)
    age = calendar_years_between(F.col("birthday_date"), as_of_date(as_of))
    return visible.select("customer_id", "first_name", "last_name", "city", "marital_status",
                          age.cast("int").alias("age")).distinct()


def governed_city_sales(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                        mapping: DataFrame | None = None) -> DataFrame:
    """Job: member sales per visible home city."""
    t = Tables(spark, data_dir)
    governed = t.override(customer_loyalty=governed_customers(t, role, mapping))
    return loyalty_metrics_view(governed).groupBy("city") \
        .agg(F.sum("total_sales").alias("total_sales_usd"))


EXPORT_COLUMNS = ("date",) + ORDERS_VIEW_COLUMNS


def governed_orders_view(t: Tables, role: str, mapping: DataFrame | None = None,
                         arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Dated order lines with the member join over the governed customer rows.

    The member join is optional, so lines of hidden members stay, with NULL
    member columns; governance never adds or drops a line.
    """
    governed = t.override(customer_loyalty=governed_customers(t, role, mapping))
    return orders_dated_view(governed, arrange=arrange)


def by_date(lines: DataFrame) -> DataFrame:
    """Deal order lines by date, to be written to one subfolder per date.

    Range partitioning on (date, line id) keeps each task's rows within a
    contiguous run of dates and splits a busy date over several tasks, so
    files stay near the adaptive target size: about one file per task plus
    one per date boundary, with no task holding a whole hot date.
    """
    date = F.to_date("order_ts")
    return lines.repartitionByRange(date, "order_detail_id").sortWithinPartitions(date)


def governed_orders_export(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                           out_dir: str | None = None, mapping: DataFrame | None = None
                           ) -> DataFrame:
    """Job: export governed dated order lines as date-partitioned Parquet.

    Each export goes to a new folder (``export-<id>`` under ``out_dir``, or
    under the shared checkpoint folder); earlier exports are left in place
    and the newest one supersedes them.  Returns the exported rows read back
    from the folder, in view column order.
    """
    t = Tables(spark, data_dir)
    lines = governed_orders_view(t, role, mapping, arrange=by_date)
    if out_dir:
        target = f"{out_dir.rstrip('/')}/export-{uuid.uuid4().hex[:12]}"
    else:
        target = work_dir(spark, "orders-export")
    lines.write.mode("errorifexists").partitionBy("date").parquet(target)
    return spark.read.schema(lines.schema).parquet(target).select(*EXPORT_COLUMNS)


# ---------------------------------------------------------------------------
# Roles and grants.

def _role_name(col: str):
    return F.upper(F.trim(F.col(col)))


def _grantee(kind_col: str = "grantee_kind", name_col: str = "grantee_name"):
    return F.when(F.col(kind_col) == "ROLE", _role_name(name_col)).otherwise(F.col(name_col))


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the largest grant_seq per key (a per-key max, not a full sort)."""
    latest = df.groupBy(*keys).agg(F.max(F.struct("grant_seq", "action")).alias("_last"))
    return latest.select(*keys, F.col("_last.action").alias("action"))


def active_role_edges(grants: DataFrame) -> DataFrame:
    """(role_name, grantee_kind, grantee_name) role grants in force."""
    roles = grants.where(F.col("object_kind") == "ROLE").select(
        "grant_seq", "action", _role_name("object_name").alias("role_name"),
        "grantee_kind", _grantee().alias("grantee_name"))
    latest = _latest(roles, ["role_name", "grantee_kind", "grantee_name"])
    return latest.where(F.col("action") == "GRANT").drop("action")


def role_closure_report(grants: DataFrame) -> DataFrame:
    edges = active_role_edges(grants)
    start = edges.select(F.col("grantee_kind").alias("src_kind"),
                         F.col("grantee_name").alias("src"),
                         F.col("role_name").alias("dst"), F.lit(1).alias("depth"))
    chain = edges.where(F.col("grantee_kind") == "ROLE").select(
        F.col("grantee_name").alias("src"), F.col("role_name").alias("dst"))
    closed = transitive_closure(start, chain)
    return closed.select(F.col("src_kind").alias("grantee_kind"),
                         F.col("src").alias("grantee_name"), F.col("dst").alias("role_name"),
                         F.col("depth").cast("int").alias("depth"))


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: every role each user or role holds, directly or through chains."""
    return role_closure_report(Tables(spark, data_dir).access_grant)


PRIVILEGE_KEYS = ["privilege", "object_kind", "object_name", "grant_mode", "grantee_kind",
                  "grantee_name"]


def active_privileges(grants: DataFrame) -> DataFrame:
    privs = grants.where(F.col("object_kind") != "ROLE").select(
        "grant_seq", "granted_at", "action", "privilege", "object_kind", "object_name",
        "grant_mode", "grantee_kind", _grantee().alias("grantee_name"))
    latest = privs.groupBy(*PRIVILEGE_KEYS).agg(
        F.max(F.struct("grant_seq", "action", "granted_at")).alias("_last"))
    return latest.where(F.col("_last.action") == "GRANT").select(
        *PRIVILEGE_KEYS, F.col("_last.granted_at").alias("granted_at"),
        F.col("_last.grant_seq").alias("grant_seq"))


def _holders(privileges: DataFrame, closure: DataFrame) -> DataFrame:
    """Each active role grant, held by the role itself and by everyone holding it."""
    to_roles = privileges.where(F.col("grantee_kind") == "ROLE")
    itself = to_roles.select("*", F.lit("ROLE").alias("principal_kind"),
                             F.col("grantee_name").alias("principal_name"))
    inherited = to_roles.join(
        closure.select(F.col("role_name").alias("_held"),
                       F.col("grantee_kind").alias("principal_kind"),
                       F.col("grantee_name").alias("principal_name")),
        F.col("grantee_name") == F.col("_held")).drop("_held")
    return itself.unionByName(inherited).withColumn("via_role", F.col("grantee_name"))


AUDIT_COLUMNS = ("principal_kind", "principal_name", "privilege", "object_kind", "object_name",
                 "grant_mode", "via_role")


def privilege_audit_report(grants: DataFrame) -> DataFrame:
    closure = role_closure_report(grants)
    return _holders(active_privileges(grants), closure).select(*AUDIT_COLUMNS).distinct()


def privilege_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: who can do what on which object, directly or through inherited roles."""
    return privilege_audit_report(Tables(spark, data_dir).access_grant)


_CREATED_KIND = {"CREATE_TABLE": "TABLE", "CREATE_TABLE_AS_SELECT": "TABLE",
                 "CREATE_VIEW": "VIEW"}


def known_objects(grants: DataFrame, statements: DataFrame) -> DataFrame:
    """Objects with their schema and first-seen time.

    Tables and views come from successful create statements in the log;
    objects of any kind named by direct grants count as existing from the
    first grant naming them.
    """
    kind = F.lit(None).cast("string")
    for qtype, k in _CREATED_KIND.items():
        kind = F.when(F.col("query_type") == qtype, F.lit(k)).otherwise(kind)
    created = statements.where(F.col("execution_status") == "SUCCESS").select(
        kind.alias("object_kind"),
        F.lower(F.concat_ws(".", "database_name", "schema_name", "object_name")).alias("name"),
        F.col("start_time").alias("seen_at")).where(F.col("object_kind").isNotNull())
    granted = grants.where((F.col("grant_mode") == "DIRECT")
                           & F.col("object_kind").isin("TABLE", "VIEW", "FUNCTION", "PROCEDURE")) \
        .select("object_kind", F.lower("object_name").alias("name"),
                F.col("granted_at").alias("seen_at"))
    objects = created.unionByName(granted).groupBy("object_kind", "name") \
        .agg(F.min("seen_at").alias("created_at"))
    return objects.withColumn("schema", F.regexp_extract("name", r"^(.*)\.[^.]+$", 1)) \
        .where(F.col("schema") != "")


def future_grants_audit_report(grants: DataFrame, statements: DataFrame) -> DataFrame:
    """Objects reached by schema-wide grants, per principal.

    ``ALL`` reaches objects of the kind in the schema that existed when it
    was granted; ``FUTURE`` reaches those created afterwards.  The grant is
    an equi-join on (schema, kind) with a time condition, so neither side is
    paired with unrelated schemas.
    """
    privileges = active_privileges(grants).where(F.col("grant_mode").isin("ALL", "FUTURE"))
    objects = known_objects(grants, statements)
    reached = privileges.join(
        objects.select(F.col("object_kind").alias("_kind"), F.col("schema").alias("_schema"),
                       F.col("name").alias("reached_object"), "created_at"),
        (F.lower("object_name") == F.col("_schema")) & (F.col("object_kind") == F.col("_kind"))
        & F.when(F.col("grant_mode") == "ALL", F.col("created_at") <= F.col("granted_at"))
        .otherwise(F.col("created_at") > F.col("granted_at")))
    closure = role_closure_report(grants)
    held = _holders(reached.drop("_kind", "_schema"), closure)
    return held.select("principal_kind", "principal_name", "privilege", "object_kind",
                       "reached_object", F.col("object_name").alias("schema_name"),
                       "grant_mode", "via_role", "created_at",
                       F.col("granted_at").alias("grant_time")).distinct()


def future_grants_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: objects reached by grants on all or future objects of a schema."""
    t = Tables(spark, data_dir)
    return future_grants_audit_report(t.access_grant, t.statement_log)


def role_listing_report(grants: DataFrame, pattern: str = "%POS%") -> DataFrame:
    """Known roles matching a LIKE pattern, with grant events and users granted to.

    Callers that filter the listing repeatedly ``persist()`` it once.
    """
    mentions = grants.select(
        "grant_seq", "action", "grantee_kind", "grantee_name",
        F.array_compact(F.array(
            F.when(F.col("object_kind") == "ROLE", _role_name("object_name")),
            F.when(F.col("grantee_kind") == "ROLE", _role_name("grantee_name")))).alias("_r"),
        F.when(F.col("object_kind") == "ROLE", _role_name("object_name")).alias("_granted"))
    per_role = mentions.select("grant_seq", F.explode(F.array_distinct("_r")).alias("name")) \
        .groupBy("name").agg(F.count(F.lit(1)).alias("grant_events"))
    users = mentions.where((F.col("grantee_kind") == "USER") & (F.col("action") == "GRANT")
                           & F.col("_granted").isNotNull()) \
        .groupBy(F.col("_granted").alias("name")) \
        .agg(F.count_distinct("grantee_name").alias("granted_to_users"))
    return (
        per_role.where(F.col("name").like(pattern))
        .join(users, "name", "left")
        .select("name", "grant_events",
                F.coalesce("granted_to_users", F.lit(0)).cast("bigint").alias("granted_to_users"))
    )


def role_listing(spark: SparkSession, data_dir: str, pattern: str = "%POS%") -> DataFrame:
    """Job: roles matching a name pattern, for later filtering and reuse."""
    return role_listing_report(Tables(spark, data_dir).access_grant, pattern)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _masked_select(alias: str = "c") -> str:
    return (f"{alias}.customer_id, '{masks.MASK_TEXT}' AS first_name, "
            f"'{masks.MASK_TEXT}' AS last_name, {alias}.city, {alias}.country, "
            f"{alias}.postal_code, {alias}.preferred_language, {alias}.gender, "
            f"{alias}.favourite_brand, {alias}.marital_status, {alias}.children_count, "
            f"{alias}.sign_up_date, {alias}.birthday_date, "
            f"'{masks.MASK_TEXT}@' || split_part({alias}.e_mail, '@', -1) AS e_mail, "
            f"left({alias}.phone_number, 3) || '-***-****' AS phone_number")


MASK_BY_TAG_SQL = f"SELECT {_masked_select()} FROM customer_loyalty c"

MASKED_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, phone_number, e_mail, city, country
FROM ({MASK_BY_TAG_SQL}) m WHERE country IN ('Majasal', 'Jakalu', 'Monpalin')
"""

ROW_POLICY_FILTER_SQL = "SELECT * FROM customer_loyalty WHERE city = 'Fenzitor'"

_VISIBLE_MASKED = f"SELECT {_masked_select()} FROM customer_loyalty c WHERE c.city = 'Fenzitor'"


def _metrics_sql(customers: str) -> str:
    return f"""
SELECT c.customer_id, c.city, c.country, c.first_name, c.last_name, c.phone_number, c.e_mail,
       SUM(h.order_total) AS total_sales
FROM ({customers}) c JOIN order_header h ON h.customer_id = c.customer_id
GROUP BY c.customer_id, c.city, c.country, c.first_name, c.last_name, c.phone_number, c.e_mail
"""


GOVERNED_TOP_CUSTOMERS_SQL = f"""
WITH g AS (
  SELECT customer_id, first_name, last_name, phone_number, e_mail,
         SUM(total_sales) AS lifetime_sales_usd
  FROM ({_metrics_sql(MASK_BY_TAG_SQL)}) m WHERE city = 'Fenzitor'
  GROUP BY customer_id, first_name, last_name, phone_number, e_mail)
SELECT CAST(row_number() OVER (ORDER BY lifetime_sales_usd DESC NULLS LAST, customer_id,
            phone_number NULLS LAST, e_mail NULLS LAST) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 10
"""

GOVERNED_CUSTOMER_AGES_SQL = f"""
SELECT DISTINCT customer_id, first_name, last_name, city, marital_status,
       CAST(2024 - year(birthday_date) AS INTEGER) AS age
FROM ({_VISIBLE_MASKED}) v
"""

GOVERNED_CITY_SALES_SQL = f"""
SELECT city, SUM(total_sales) AS total_sales_usd FROM ({_metrics_sql(_VISIBLE_MASKED)}) m
GROUP BY city
"""

COLUMN_TAG_REPORT_SQL = """
SELECT * FROM (VALUES
  ('pos_db', 'public', 'pii_name_tag', 'first_name', 'First Name'),
  ('pos_db', 'public', 'pii_name_tag', 'last_name', 'Last Name'),
  ('pos_db', 'public', 'pii_phone_number_tag', 'phone_number', 'Phone Number'),
  ('pos_db', 'public', 'pii_email_tag', 'e_mail', 'E-mail'))
  AS t(tag_database, tag_schema, tag_name, column_name, tag_value)
"""

_ROLE_EDGES_SQL = """
SELECT role_name, grantee_kind, grantee_name
FROM (SELECT upper(trim(object_name)) AS role_name, grantee_kind,
             CASE WHEN grantee_kind = 'ROLE' THEN upper(trim(grantee_name))
                  ELSE grantee_name END AS grantee_name,
             action, row_number() OVER (PARTITION BY upper(trim(object_name)), grantee_kind,
                 CASE WHEN grantee_kind = 'ROLE' THEN upper(trim(grantee_name))
                      ELSE grantee_name END ORDER BY grant_seq DESC) AS rn
      FROM access_grant WHERE object_kind = 'ROLE') e
WHERE rn = 1 AND action = 'GRANT'
"""

ROLE_CLOSURE_SQL = f"""
WITH RECURSIVE edges AS ({_ROLE_EDGES_SQL}),
walk(grantee_kind, grantee_name, role_name, depth) AS (
  SELECT grantee_kind, grantee_name, role_name, 1 FROM edges
  UNION
  SELECT w.grantee_kind, w.grantee_name, e.role_name, w.depth + 1
  FROM walk w JOIN edges e ON e.grantee_kind = 'ROLE' AND e.grantee_name = w.role_name
  WHERE w.depth < (SELECT COUNT(DISTINCT role_name) + 1 FROM edges))
SELECT grantee_kind, grantee_name, role_name, CAST(MIN(depth) AS INTEGER) AS depth
FROM walk WHERE NOT (grantee_kind = 'ROLE' AND grantee_name = role_name)
GROUP BY grantee_kind, grantee_name, role_name
"""

_PRIVILEGES_SQL = """
SELECT privilege, object_kind, object_name, grant_mode, grantee_kind, grantee_name
FROM (SELECT privilege, object_kind, object_name, grant_mode, grantee_kind,
             CASE WHEN grantee_kind = 'ROLE' THEN upper(trim(grantee_name))
                  ELSE grantee_name END AS grantee_name, action,
             row_number() OVER (PARTITION BY privilege, object_kind, object_name, grant_mode,
                 grantee_kind, CASE WHEN grantee_kind = 'ROLE' THEN upper(trim(grantee_name))
                                    ELSE grantee_name END ORDER BY grant_seq DESC) AS rn
      FROM access_grant WHERE object_kind <> 'ROLE') g
WHERE rn = 1 AND action = 'GRANT'
"""

PRIVILEGE_AUDIT_SQL = f"""
WITH p AS ({_PRIVILEGES_SQL}), c AS (SELECT * FROM ({ROLE_CLOSURE_SQL}) x)
SELECT 'ROLE' AS principal_kind, grantee_name AS principal_name, privilege, object_kind,
       object_name, grant_mode, grantee_name AS via_role
FROM p WHERE grantee_kind = 'ROLE'
UNION
SELECT c.grantee_kind, c.grantee_name, p.privilege, p.object_kind, p.object_name, p.grant_mode,
       p.grantee_name
FROM p JOIN c ON c.role_name = p.grantee_name WHERE p.grantee_kind = 'ROLE'
"""

ROLE_LISTING_SQL = """
WITH m AS (
  SELECT grant_seq, action, grantee_kind, grantee_name,
         CASE WHEN object_kind = 'ROLE' THEN upper(trim(object_name)) END AS obj_role,
         CASE WHEN grantee_kind = 'ROLE' THEN upper(trim(grantee_name)) END AS grantee_role
  FROM access_grant),
names AS (SELECT grant_seq, obj_role AS name FROM m WHERE obj_role IS NOT NULL
          UNION SELECT grant_seq, grantee_role FROM m WHERE grantee_role IS NOT NULL),
ev AS (SELECT name, COUNT(*) AS grant_events FROM names GROUP BY name),
us AS (SELECT obj_role AS name, COUNT(DISTINCT grantee_name) AS n FROM m
       WHERE grantee_kind = 'USER' AND action = 'GRANT' AND obj_role IS NOT NULL
       GROUP BY obj_role)
SELECT ev.name, ev.grant_events, COALESCE(us.n, 0) AS granted_to_users
FROM ev LEFT JOIN us ON us.name = ev.name WHERE ev.name LIKE '%POS%'
"""

GOVERNED_ORDERS_EXPORT_SQL = "SELECT CAST(o.order_ts AS DATE) AS date, o.* FROM ({}) o".format(
    ORDERS_VIEW_SQL.replace("LEFT JOIN customer_loyalty c",
                            f"LEFT JOIN ({_VISIBLE_MASKED}) c"))
