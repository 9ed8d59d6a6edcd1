"""Cutting a table of documents into contiguous shards of equal size in bytes.

The documents are put into one global order; each document's first byte in that order is the
total of the partitions before its own plus a running sum inside its partition.  Shards are cut at
equal byte targets, so each is one contiguous stretch of the order.  Equal texts lie next to each
other in it, and a cut that would part a small group of them moves to the group's nearer edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formledger.llm.staging import staged
from formledger.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8
GROUP_SHARE = 0.05


def _global_positions(docs: DataFrame) -> DataFrame:
    """Add ``start`` (bytes before the row) and ``row_no`` (rows before it) in the global order."""
    order = ["h", "doc_id", "text_crc32", "size"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged(docs.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("n_bytes"), F.count("*").alias("n_rows"))
    offsets = totals.select("part", F.coalesce(F.sum("n_bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("rows_before"))
    inside = Window.partitionBy("part").orderBy(*order)
    run = inside.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({"upto": F.sum("size").over(run), "nth": F.row_number().over(inside)})
    # one row per partition, so this side is as small as the number of partitions
    return staged(local.join(F.broadcast(offsets), "part").select(
        "doc_id", "size", "text_crc32", "h", (F.col("bytes_before") + F.col("upto") - F.col("size")).alias("start"),
        (F.col("rows_before") + F.col("nth") - 1).alias("row_no")), "positions")


def _cuts(placed: DataFrame, shards: int, group_share: float) -> list[float]:
    """Byte positions of the ``shards - 1`` cuts; the driver sees at most two rows per cut."""
    total = placed.agg(F.sum("size")).first()[0]
    if not total:
        return []
    target = total / shards
    cuts = [target * k for k in range(1, shards)]
    on_cut = (F.floor((F.col("start") + F.col("size")) / F.lit(target)) > F.floor(F.col("start") / F.lit(target)))
    hashes = [r.h for r in placed.filter(on_cut).select("h").distinct().collect()]
    groups = (placed.filter(F.col("h").isin(hashes)).groupBy("h")
              .agg(F.min("start").alias("lo"), F.max(F.col("start") + F.col("size")).alias("hi")).collect())
    small = [(g.lo, g.hi) for g in groups if g.hi - g.lo <= group_share * target]
    for k, cut in enumerate(cuts):
        for lo, hi in small:
            if lo < cut < hi:
                cuts[k] = float(lo if cut - lo < hi - cut else hi)
    return cuts


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, row_bytes: int = ROW_BYTES,
                   group_share: float = GROUP_SHARE) -> DataFrame:
    """Put each document into one of ``shards`` shards of nearly equal size in bytes.

    A document's size is the UTF-8 bytes of its text (NULL: none) plus ``row_bytes``.  A
    document lies in the shard that holds its middle byte, so a shard's size is off its target
    by less than one document, or by less than a group of equal texts of at most
    ``group_share`` of a shard, which stays together.  Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` (from 0) and ``slot``, the place in the shard, without gaps.
    Repeated rows and NULL ids are rows like any other; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + row_bytes).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("h"))
    placed = _global_positions(rows)
    middle: Column = F.col("start") + F.col("size") / 2
    shard = sum(((middle > F.lit(c)).cast("int") for c in _cuts(placed, shards, group_share)), F.lit(0))
    cut = placed.withColumn("shard", shard)
    firsts = cut.groupBy("shard").agg(F.min("row_no").alias("first_row"))  # one row per shard
    return cut.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row_no") - F.col("first_row")).alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shards of the whole ``documents`` table; ``law`` names what the shards keep equal."""
    sharded = shard_by_bytes(read_table(spark, tables, "documents", ["doc_id", "text"]))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
