"""Exact duplicates by naming: equal texts end up with the same integer, different ones never do.

A text is cut into blocks of a fixed number of characters.  The distinct blocks are dealt out by hash,
sorted and numbered; then neighbouring numbers are paired, the distinct pairs are sorted and numbered, and
so on until one number is left for the whole text.  Two texts get the same number exactly when
they are equal, so no hash collision can join them.

A 64-bit hash of the text comes first: a document whose hash nobody shares has no equal and needs
no name, so only texts that are probably repeated are cut up and moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.llm.staging import staged
from formledger.sources.tables import read_table

BLOCK_CHARS = 4096

EXACT_DEDUP_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM t WINDOW w AS (PARTITION BY norm)
"""


def normalised(text: Column) -> Column:
    """Each run of ASCII white space becomes one space; NULL becomes ''."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def integer_names(values: DataFrame, name: str) -> DataFrame:
    """The distinct rows of ``values``, each with its own number in ``name``.

    The rows are sorted within the partitions that telling them apart has dealt them to, and numbered there, so
    a partition that is computed again gives the same names.  Which of two rows has the smaller number means nothing.
    """
    ordered = values.distinct().sortWithinPartitions(*values.columns)
    return staged(ordered.withColumn(name, F.monotonically_increasing_id()), "names")


def text_names(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Name each text of ``texts`` (``row``, ``norm``): returns ``row``, ``level``, ``name``.

    (``level``, ``name``) is equal for two rows exactly when their texts are equal.
    """
    cut = F.regexp_extract_all("norm", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = texts.select("row", F.posexplode(F.when(F.col("norm") == "", F.array(F.lit(""))).otherwise(cut))
                          .alias("pos", "block"))
    names = integer_names(blocks.select("block"), "name")
    slots = staged(blocks.join(names, "block").select("row", "pos", "name").distinct(), "slots")
    done, level = None, 0
    while True:
        last = slots.agg(F.max("pos")).first()[0] or 0
        long_rows = slots.filter("pos = 1").select("row")
        ready = slots.join(long_rows, "row", "left_anti") if last else slots
        ready = ready.select("row", F.lit(level).alias("level"), "name")
        done = ready if done is None else done.union(ready)
        if not last:
            return done
        pairs = (slots.join(long_rows, "row", "left_semi")
                 .groupBy("row", F.expr("pos div 2").cast("int").alias("pos"))
                 .agg(F.max(F.expr("if(pos % 2 = 0, name, null)")).alias("left"),
                      F.coalesce(F.max(F.expr("if(pos % 2 = 1, name, null)")), F.lit(-1)).alias("right")))
        names = integer_names(pairs.select("left", "right"), "name")
        slots = staged(pairs.join(names, ["left", "right"]).select("row", "pos", "name"), "slots")
        level += 1


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents with equal text; the smallest ``doc_id`` of each group stays.

    Texts are equal when they are identical after each run of ASCII white space becomes one
    space; NULL counts as empty.  Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size`` (rows), ``kept`` and ``text_sha256`` of the normalised text.  A row that
    repeats the ``doc_id`` of the one that stays is marked kept too.  NULL ids count in the
    group but only stay when the group has no other id.  An empty table gives no rows.
    """
    norm = docs.select("doc_id", normalised(F.col("text")).alias("norm"))
    row = F.struct("doc_id", "fp").alias("row")
    keys = staged(norm.select("doc_id", F.xxhash64("norm").alias("fp"), F.sha2("norm", 256).alias("text_sha256")),
                  "text-keys")
    shared = staged(keys.groupBy("fp").agg(F.count("*").alias("n")).filter("n > 1").select("fp"), "shared-hashes")
    texts = norm.withColumn("fp", F.xxhash64("norm")).join(shared, "fp", "left_semi")
    named = staged(text_names(texts.select(row, "norm"), block_chars), "text-names")
    member = staged(keys.join(shared, "fp", "left_semi").select("doc_id", row).join(named, "row"), "members")
    groups = staged(member.groupBy("level", "name")
                    .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    found = member.join(groups, ["level", "name"]).select("row", "keep_id", "group_size").distinct()
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return (keys.select("doc_id", row, "text_sha256").join(found, "row", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicate groups of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, tables, "documents", ["doc_id", "text"]))
