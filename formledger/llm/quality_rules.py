"""Quality rules: text statistics per document, and lines that many documents of a host share.

Menus, notices and licence lines come back on page after page of a host.  Every line is
normalised and hashed, the distinct documents of each host that hold it are counted, and lines
above the limit are taken as page furniture and removed.  A document with too few words left
without them is rejected.

Copies of one document share all their lines without any being furniture.  Exact copies count as one
document.  Near copies each differ a little, but what is left of them without their common lines is mostly
nothing, or an edited form of such a line; pages around a menu or notice have something of their own left.
So a line is furniture only when most documents that hold it differ in what is left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.llm.staging import staged
from formledger.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 5

TEXT_STATISTICS_SQL = r"""
WITH t AS (SELECT doc_id, coalesce(text, '') AS text,
                  list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words,
                  list_filter(string_split(coalesce(text, ''), chr(10)),
                              lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines FROM documents),
spots AS (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS i FROM t),
win AS (SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, words[i:i + 4]) AS n FROM spots),
rep AS (SELECT doc_id, count(DISTINCT p) AS n FROM
        (SELECT doc_id, unnest(range(i, i + 5)) AS p FROM win WHERE n > 1) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(list_aggregate(words, 'string_agg', '')), 0) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(rep.n, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(rep.n, 0) > 20 * len(words) AS base_failed
FROM t LEFT JOIN rep USING (doc_id)
"""


@dataclass(frozen=True)
class LineLimits:
    """A line is furniture from ``min_docs`` documents and ``min_share`` of its host's documents on.

    At least ``min_own`` of these documents must also differ in their other lines.  A document is depleted when fewer than ``min_words`` words are left without its furniture.
    """

    min_docs: int = 20
    min_share: float = 0.002
    min_own: float = 0.5
    min_words: int = 10


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text; adds them to the columns of ``docs`` kept by the caller.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts lines with a word
    that equal an earlier line, ``n_repeat_words`` the words in five-word windows that occur
    twice or more.  NULL texts have no words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    trimmed = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    df = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS)),
        "_lines": lines, "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")})
    df = df.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    count = F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))
    shifted = F.arrays_zip(*[F.slice("_hashes", k + 1, count).alias(f"w{k}") for k in range(WINDOW)])
    df = df.withColumn("_windows", F.transform(shifted, lambda w: F.xxhash64(w)))
    # equal windows stand together once sorted with their places
    in_order = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.array_sort(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    df = df.withColumn("_sorted", in_order)
    twice = F.filter("_sorted", lambda w, k: (F.get("_sorted", k - 1)["h"] == w["h"])
                     | (F.get("_sorted", k + 1)["h"] == w["h"]))
    df = df.withColumn("_twice", F.sort_array(F.transform(twice, lambda w: w["i"])))
    covered = F.aggregate("_twice", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, i: F.struct(
        (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")), lambda a: a["n"])
    return df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_twice")


def _host() -> Column:
    """Documents without a host form a host of their own."""
    return F.xxhash64(F.coalesce("source", F.lit("")))


def _even_lines(text: Column) -> Column:
    """The lines of a text in lower case, with digits and white space evened out."""
    even = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]+", " ")
    return F.transform(F.split(even, "\n"), lambda line: F.trim(line))


def shared_lines(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """Page furniture of each host: ``host`` and ``furniture``, the hashes of its evened lines.

    A line needs a share of its host's documents, so the list of a host is bounded by the mean
    number of lines in a document, not by the number of documents.
    """
    lines = F.filter(F.array_distinct(_even_lines(F.col("text"))), lambda line: line != "")
    texts = docs.filter("text is not null").select(_host().alias("host"), lines.alias("lines"))
    # a line with one word changed mostly keeps its word with the least hash
    least = F.array_min(F.transform(F.split("line", " "), lambda w: F.xxhash64(w)))
    rows = staged(texts.select("host", F.xxhash64("lines").alias("document"), F.explode("lines").alias("line")).select(
        "host", "document", F.xxhash64("line").alias("line"), least.alias("word")).distinct(), "lines")
    per_host = rows.groupBy("host").agg(F.approx_count_distinct("document", 0.02).alias("host_docs"))
    enough = F.greatest(F.lit(float(limits.min_docs)), limits.min_share * F.col("host_docs"))
    common = staged(rows.groupBy("host", "line").agg(F.count("*").alias("docs"), F.min("word").alias("word"))
                    .filter(F.col("docs") >= limits.min_docs).join(per_host, "host").filter(F.col("docs") >= enough), "common-lines")

    holders = rows.join(common.select("host", "line", F.lit(True).alias("is_common")), ["host", "line"], "left")
    words = common.select("host", "word", F.lit(True).alias("is_edited")).distinct()
    rest = F.min(F.when(F.col("is_common").isNull() & F.col("is_edited").isNull(), F.col("line")))
    left = holders.join(words, ["host", "word"], "left").groupBy("host", "document").agg(
        rest.alias("rest"), F.count("is_common").alias("n")).filter("n > 0").select("host", "document", "rest")
    differ = (holders.filter("is_common").join(left, ["host", "document"]).select("host", "line", "rest").distinct()
              .groupBy("host", "line").agg(F.count("rest").alias("differ")))
    shared = common.join(differ, ["host", "line"]).filter(F.col("differ") >= limits.min_own * F.col("docs"))
    return staged(shared.groupBy("host").agg(F.collect_set("line").alias("furniture")), "shared-lines")


def without_shared_lines(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """Add ``own_text``, the text less the lines shared across its host, and ``own_words``, its words."""
    shared = shared_lines(docs, limits).withColumnRenamed("host", "_host")
    df = docs.withColumn("_host", _host()).join(shared, "_host", "left")
    df = df.withColumn("_hashes", F.when(F.col("furniture").isNotNull(), F.transform(
        _even_lines(F.col("text")), lambda line: F.xxhash64(line))))
    df = df.withColumn("_found", F.array_intersect("_hashes", "furniture"))  # few, however long the host's list is
    own = F.filter(F.arrays_zip(F.split("text", "\n").alias("raw"), F.col("_hashes").alias("hash")),
                   lambda line: ~F.array_contains("_found", line["hash"]))
    own_text = F.when(F.size("_found") > 0, F.array_join(F.transform(own, lambda line: line["raw"]), "\n")).otherwise(F.col("text"))
    return (df.withColumn("own_text", own_text)
            .withColumn("own_words", F.coalesce(F.regexp_count("own_text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)))
            .drop("_host", "furniture", "_hashes", "_found"))


def depleted_documents(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """``doc_id`` and ``own_words`` of the rows that lines shared across their host leave too few words."""
    return without_shared_lines(docs, limits).filter(
        (F.col("own_text") != F.col("text")) & (F.col("own_words") < limits.min_words)).select("doc_id", "own_words")


def _judged(docs: DataFrame, limits: LineLimits) -> DataFrame:
    """``docs`` with its statistics, ``own_text``, ``base_failed`` and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_statistics(without_shared_lines(docs, limits)).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("own_words") >= limits.min_words))


def quality_rules(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """Judge each document (``doc_id``, ``text``, ``source``): statistics, ``base_failed``, ``kept``, ``own_text``.

    A document fails the base rules with under ten words, or with over a fifth of its words in
    repeated five-word windows; of the rest, depleted documents are rejected.  ``own_text`` is the
    text without the lines shared across its host.  One row per input row; a NULL or empty text
    fails; an empty table gives no rows.
    """
    return _judged(docs.select("doc_id", "text", "source"), limits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "own_text")


def good_documents(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns and without shared lines.

    ``n_chars``, where there is one, follows the text.
    """
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text", "source")
    judged = _judged(rows, limits)
    fresh = {"text": F.col("own_text"), "n_chars": F.length("own_text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    row = F.struct(*[fresh.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])
    # a filter on the verdicts would repeat their long expressions; a list of one row or none does not
    return judged.select(F.explode(F.when(F.col("kept"), F.array(row))).alias("row")).select("row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality rules over the whole ``documents`` table."""
    return quality_rules(read_table(spark, tables, "documents", ["doc_id", "text", "source"]))
