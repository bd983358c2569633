"""Secrets in texts, and parts of credentials that tell only together.

Assigned passwords and tokens, access keys and long hexadecimal strings are reported
wherever they stand.  Other parts are too common for that: short passwords, mixed strings
without a label, account names and addresses.  They are weak candidates.  A part's scope
reaches ``SCOPE`` characters to either side.  A weak secret is reported if an identifier
lies in its scope, an identifier if a secret does, and an endpoint if both do.

All is done with DataFrame expressions.  Patterns give each match and the text between
matches, whose summed lengths are the positions.  Only the lengths leave the text, so no
secret is written anywhere.  The parts of a text are then joined by interval in one pass
over their order: the nearest part of each role before and after decides.

Positions count code points; ends are exclusive.  Null and empty texts hold nothing.  Rows
are handled one by one: repeated rows and rows without an id keep their own results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import read, stored

SCOPE = 200
#: Kinds of spans in the order in which those of one start are listed; the first three need no other part.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
SURE = KINDS[:3]
ROLES = {"identifier": ("access", "identifier"), "secret": ("assign", "hex", "secret"), "endpoint": ("endpoint",)}
#: What complements a weak candidate of each kind.
NEEDS = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}

GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
PATTERNS = {
    "assign": rf"(?i:password|passwd|secret|token|api_?key){GIVEN}([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "identifier": rf"(?i:access_?key_?id|client_?id|account|username|user|login){GIVEN}[A-Za-z0-9+/_.@-]{{3,}}",
    "secret": r"[A-Za-z0-9+/_-]{20,}",
    "endpoint": r"[A-Za-z]{2,12}://[^\s\"'<>]+|[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?",
}
#: Fewest characters of an assigned value that is a secret by itself, or beside an identifier.
ASSIGNED, ASSIGNED_WEAK = 12, 6


def kind_of(pattern: str, match: Column) -> Column:
    """The kind of span that a match is, or null if it is none."""
    if pattern == "assign":
        size = F.char_length(F.regexp_extract(match, PATTERNS[pattern], 1))
        return F.when(size >= ASSIGNED, "assign").when(size >= ASSIGNED_WEAK, "secret")
    if pattern == "secret":
        return F.when(match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]"), "secret")
    return F.lit(pattern)


def matches(docs: DataFrame, text: str) -> DataFrame:
    """One row per document: ``row``, the ``document`` without its text, and the lengths of all matches and gaps."""
    found = docs.select(
        F.struct(*[c for c in docs.columns if c != text]).alias("document"), F.col(text).alias("text"),
        *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(name) for name, p in PATTERNS.items()])

    def parts(pattern: str) -> Column:
        gaps = F.split("text", PATTERNS[pattern], -1)
        pairs = F.transform(F.arrays_zip(F.col(pattern).alias("match"), gaps.alias("gap")), lambda x, i: F.struct(
            F.lit(pattern).alias("pattern"), i.alias("at"), F.char_length(x["gap"]).alias("gap"),
            F.char_length(x["match"]).alias("size"), kind_of(pattern, x["match"]).alias("kind")))
        return F.when(F.size(pattern) > 0, F.filter(pairs, lambda x: x["size"].isNotNull()))

    nothing = F.array().cast("array<struct<pattern:string,at:int,gap:int,size:int,kind:string>>")
    return stored(found.select(F.monotonically_increasing_id().alias("row"), "document",
                               F.concat(*[F.coalesce(parts(p), nothing) for p in PATTERNS]).alias("parts")), "matches")


def reported(found: DataFrame) -> DataFrame:
    """The spans to report: row, kind, start and end."""
    one_by_one = Window.partitionBy("row", "pattern").orderBy("at")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    placed = (found.select("row", F.inline("parts")).repartition("row")
              .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(one_by_one))
              .withColumn("start", F.col("end") - F.col("size"))
              .where("kind is not null").withColumn("rank", rank))
    order = Window.partitionBy("row").orderBy("start", "rank", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank"), F.desc("end")).rowsBetween(
        Window.unboundedPreceding, -1)
    sure = F.col("kind").isin(*SURE)
    held = F.coalesce(F.max(F.when(sure, F.col("end"))).over(before) >= F.col("end"), F.lit(False))
    parts = placed.withColumn("held", held & ~sure).where("not held")  # a weak part of a sure span adds nothing
    near = {role: F.coalesce(F.max(F.when(F.col("kind").isin(*kinds), F.col("end"))).over(before)
                             > F.col("start") - SCOPE, F.lit(False))
            | F.coalesce(F.min(F.when(F.col("kind").isin(*kinds), F.col("start"))).over(after)
                         < F.col("end") + SCOPE, F.lit(False)) for role, kinds in ROLES.items() if role != "endpoint"}
    linked = parts.select("row", "kind", "rank", "start", "end", *[c.alias(f"near_{role}") for role, c in near.items()])
    complete = F.lit(False)
    for kind, roles in NEEDS.items():
        both = F.lit(True)
        for role in roles:
            both = both & F.col(f"near_{role}")
        complete = complete | ((F.col("kind") == kind) & both)
    return linked.where(sure | complete).select("row", "kind", "rank", "start", "end")


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``: the row without its text as ``document``, and ``spans`` in order of start, then kind."""
    found = matches(docs, text)
    spans = reported(found).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    return found.select("row", "document").join(spans, "row", "left").select("document", F.transform(
        F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many sure secrets of each kind it holds, a digest of their places, and all spans."""
    found = scan(read(spark, data_dir, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("document.doc_id", *[count(kind).alias(f"n_{kind}") for kind in SURE],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*SURE))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
