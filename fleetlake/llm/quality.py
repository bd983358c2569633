"""Quality rules: repetition inside a document, and lines that a host repeats everywhere.

A host's menus, notices and licence lines recur in many of its documents.
Lines are normalised and hashed, and for each host the distinct documents that
hold a line are counted.  Lines above the limit are boilerplate and are removed;
a document left with too little text is rejected.  Copies of one document count
once: a document is told from others by what it holds besides its host's frequent
lines, however many of those there are.  Of that rest the window with the smallest
hash stands for the document, which most near copies share.

The rules are DataFrame expressions over one row at a time, save the line
counts, which are combined before they are shuffled.  A null or empty text has
no words and fails the base rules; null hosts form a host of their own; repeated
rows each get the same verdict.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import BREAKS, read, small, stored, words

#: Words in a window that counts as repeated when the text has it twice.
WINDOW = 5
#: Words in a window that tells one document's own lines from another's.
OWN_WINDOW = 3


def lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(BREAKS)) != "")


def normal(line: Column) -> Column:
    """Equal for lines that differ in case, digits and white space only."""
    return F.lower(F.btrim(F.regexp_replace(line, r"[\x20\x09-\x0D0-9]+", " ")))


def line_hash(line: Column) -> Column:
    return F.xxhash64(normal(line))


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, wherever the optimiser moves the expression."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def repeated_words(tokens: Column) -> Column:
    """How many words lie in windows that occur twice or more.

    Window hashes are sorted together with their positions, which take the
    low bits, so that equal windows become neighbours.
    """
    def hashes(held: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(held) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(held, i + k) for k in range(WINDOW)]))

    def positions(found: Column, low: Column) -> Column:
        at = lambda x: F.get(found, x.bitwiseAND(low).cast("int"))
        packed = F.sort_array(F.transform(
            found, lambda x, i: x.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))))
        return bound(packed, lambda rows: F.sort_array(F.transform(F.filter(
            rows, lambda x, i: F.coalesce(at(x) == at(F.get(rows, i - 1)), F.lit(False))
            | F.coalesce(at(x) == at(F.get(rows, i + 1)), F.lit(False))), lambda x: x.bitwiseAND(low))))

    def covered(starts: Column) -> Column:
        each = F.transform(starts, lambda x, i: F.least(
            F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"))
        return F.aggregate(each, F.lit(0).cast("long"), lambda total, x: total + x)

    def count(found: Column) -> Column:
        bits = F.length(F.bin(F.size(found)))
        low = F.pow(F.lit(2), bits).cast("long") - 1
        return F.when(F.size(F.array_distinct(found)) < F.size(found),
                      bound(low, lambda mask: bound(positions(found, mask), covered)))

    return F.coalesce(bound(tokens, lambda held: F.when(F.size(held) >= WINDOW, bound(hashes(held), count))),
                      F.lit(0).cast("long"))


def smallest_window(line: Column) -> Column:
    """The smallest hash of a normalised line's windows; a shorter line is one window."""
    return bound(F.split(line, " "), lambda held: F.array_min(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(held) - OWN_WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(held, i + k) for k in range(OWN_WINDOW)]))))


def boilerplate(docs: DataFrame, text: str = "text", host: str = "source", share: float = 0.05,
                least: int = 20) -> DataFrame:
    """Per host, the hashes of lines in more than ``share`` of its documents and ``least`` at least.

    Frequent lines are found first, with copies counted each time.  They are
    then counted again by distinct documents, told apart by their other lines, or
    by all lines where a document has no others.  The number of distinct smallest
    windows, which is at most about that of distinct documents, bounds how many
    lines are frequent, so the result is small however many documents there are.
    """
    held = F.transform(F.array_distinct(F.transform(lines(F.col(text)), normal)),
                       lambda x: F.struct(F.xxhash64(x).alias("line"), smallest_window(x).alias("window")))
    rows = stored(docs.select(F.col(host).alias("host"), held.alias("held")), "lines")
    rows = rows.where(F.size("held") > 0)
    fewest = (rows.select("host", F.array_min("held.window").alias("window")).distinct()
              .groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("fewest")))
    frequent = stored(
        rows.select("host", F.explode("held.line").alias("line")).groupBy("host", "line").count()
        .where(F.col("count") >= least)
        .join(fewest, F.col("host").eqNullSafe(F.col("_host"))).where(F.col("count") > share * F.col("fewest"))
        .groupBy("_host").agg(F.collect_list("line").alias("frequent")), "frequent-lines")
    is_frequent = lambda x: F.coalesce(F.array_contains("frequent", x["line"]), F.lit(False))
    own = F.filter("held", lambda x: ~is_frequent(x))
    documents = rows.join(small(frequent), F.col("host").eqNullSafe(F.col("_host")), "left").select(
        "host", F.coalesce(F.array_min(F.transform(own, lambda x: x["window"])),
                           F.xxhash64(F.sort_array("held.line"))).alias("document"),
        F.transform(F.filter("held", is_frequent), lambda x: x["line"]).alias("lines"))
    # The null line stands for the document itself.
    counted = stored(documents.select("host", "document", F.explode(F.array_append("lines", F.lit(None))).alias("line"))
                     .distinct().groupBy("host", "line").agg(F.count("*").alias("documents")), "line-counts")
    all_of = counted.where("line is null").select(F.col("host").alias("_host"), F.col("documents").alias("all"))
    return (counted.where(F.col("line").isNotNull() & (F.col("documents") >= least))
            .join(all_of, F.col("host").eqNullSafe(F.col("_host")))
            .where(F.col("documents") > share * F.col("all"))
            .groupBy("host").agg(F.collect_list("line").alias("boilerplate")))


def assess(docs: DataFrame, text: str = "text", host: str = "source", min_words: int = 10,
           max_repeated: int = 20, min_left: float = 0.3) -> DataFrame:
    """One row per document: the row itself as ``document``, its measures and the verdict.

    ``cleaned`` is the text without boilerplate lines.  ``base_failed`` marks
    texts with fewer than ``min_words`` words or more than ``max_repeated``
    percent of them in repeated windows.  ``kept`` also needs ``min_words``
    words and the ``min_left`` part of all words to remain after cleaning.
    """
    common = small(stored(boilerplate(docs, text, host), "boilerplate"))
    rows = docs.select(F.struct("*").alias("document"), F.col(text).alias("_text"), F.col(host).alias("_host"),
                       words(F.col(text)).alias("_words"), lines(F.col(text)).alias("_lines"))
    rows = rows.withColumns({"n_repeat_words": repeated_words(F.col("_words")),
                             "_hashes": F.transform("_lines", line_hash)})
    rows = rows.join(common, F.col("_host").eqNullSafe(F.col("host")), "left")
    known = lambda x, i: F.array_contains("boilerplate", F.get("_hashes", i))
    left = F.when(F.exists("_hashes", lambda x: F.array_contains("boilerplate", x)),
                  F.array_join(F.filter("_lines", lambda x, i: ~known(x, i)), "\n"))
    joined = F.array_join("_words", "")
    n_removed = F.size(words(F.array_join(F.filter("_lines", known), "\n")))
    rows = rows.select(
        "document", F.size("_words").cast("long").alias("n_words"),
        F.char_length(joined).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(joined, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.coalesce(left, "_text").alias("cleaned"),
        (F.size("_words") - n_removed).cast("long").alias("n_left"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    enough = F.col("n_left") >= F.greatest(F.lit(float(min_words)), min_left * F.col("n_words"))
    # As one condition, a filter on it stays above the join and reads the counts instead of repeating them.
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", F.forall(F.array(~F.col("base_failed"), enough), lambda x: x))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether it stays in the corpus."""
    return assess(read(spark, data_dir, "documents", "doc_id", "source", "text")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
