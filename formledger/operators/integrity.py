"""Integrity audits that a database would enforce and Parquet does not.

Each audit returns violations as rows, so a job can write them next to the
data they describe instead of failing on the first one.  Every audit is a
single pass per table plus, for references, a pre-aggregated anti join: the
referencing side is first reduced to one row per distinct value, so a value
held by a third of all rows costs one row in the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formledger.operators.joins import bounded_broadcast


def null_violations(df: DataFrame, table: str, columns: list[str], id_col: str = "id") -> DataFrame:
    """(table_name, column_name, id, n): rows holding NULL in a required column."""
    checks = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").isNull().alias("is_null"))
                       for c in columns])
    return (df.select(F.col(id_col).cast("long").alias("id"), F.inline(checks))
            .filter("is_null")
            .groupBy(F.lit(table).alias("table_name"), "column_name", "id")
            .agg(F.count(F.lit(1)).alias("n")))


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """(table_name, column_name, value, n): non-NULL values held by more than one row."""
    return (df.filter(F.col(f"`{column}`").isNotNull())
            .groupBy(F.col(f"`{column}`").cast("long").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .filter("n > 1")
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n"))


def orphan_references(df: DataFrame, table: str, column: str, target: DataFrame,
                      target_col: str) -> DataFrame:
    """(table_name, column_name, value, n): non-NULL references with no target row."""
    counts = (df.filter(F.col(f"`{column}`").isNotNull())
              .groupBy(F.col(f"`{column}`").cast("long").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    keys = target.select(F.col(f"`{target_col}`").cast("long").alias("value")).distinct()
    return (counts.join(keys, "value", "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n"))


def too_long_values(df: DataFrame, table: str, limits: dict[str, int], id_col: str = "id") -> DataFrame:
    """(table_name, column_name, id, rule, n): text longer (in characters) than its limit."""
    checks = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                (F.length(F.col(f"`{c}`")) > F.lit(limit)).alias("bad"))
                       for c, limit in limits.items()])
    return (df.select(F.col(id_col).cast("long").alias("id"), F.inline(checks))
            .filter("bad")
            .groupBy(F.lit(table).alias("table_name"), "column_name", "id")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("table_name", "column_name", "id", F.lit("too_long").alias("rule"), "n"))


def negative_values(df: DataFrame, table: str, column: str, id_col: str = "id") -> DataFrame:
    """(table_name, column_name, id, rule, n): values below zero."""
    return (df.filter(F.col(column) < 0)
            .groupBy(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.col(id_col).cast("long").alias("id"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("table_name", "column_name", "id", F.lit("negative").alias("rule"), "n"))


def _keys(df: DataFrame, column: str) -> DataFrame:
    """The non-NULL values of a whole-number column as ``key``, with the ``bucket`` of the bitmap they are in."""
    keys = df.select(F.col(column).cast("long").alias("key")).filter("key is not null")
    return keys.withColumn("bucket", F.bitmap_bucket_number("key"))


def missing_keys(refs: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """The distinct values of ``column`` (as ``key``) that no row of ``target`` has.

    Both sides are first reduced to bitmaps, one bit per key and 4 KB per 32,768 neighbouring keys, on the
    tasks that read them.  Where adding the references sets no further bit, none is missing.  Only keys of the
    other bitmaps are compared one by one, so rows with good references are never shuffled.
    """
    def known(of_target: bool) -> Column:
        return F.lit(of_target).alias("known")

    both = _keys(refs, column).select("*", known(False)).union(_keys(target, target_column).select("*", known(True)))
    bit = F.bitmap_bit_position("key")
    count = lambda place: F.bitmap_count(F.bitmap_construct_agg(place))
    broken = (both.groupBy("bucket").agg(count(bit).alias("n_all"), count(F.when(F.col("known"), bit)).alias("n_known"))
              .filter("n_all > n_known").select("bucket"))
    broken = bounded_broadcast(broken)
    found, there = (_keys(df, c).join(broken, "bucket", "left_semi").select("key").distinct()
                    for df, c in ((refs, column), (target, target_column)))
    return found.join(there, "key", "left_anti")


def repeated_keys(df: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` (as ``key``) that several rows have; only bitmaps with fewer bits than rows are searched."""
    keys = _keys(df, column)
    full = keys.groupBy("bucket").agg(F.count("*").alias("n"), F.bitmap_count(
        F.bitmap_construct_agg(F.bitmap_bit_position("key"))).alias("n_keys")).filter("n > n_keys").select("bucket")
    return keys.join(bounded_broadcast(full), "bucket", "left_semi").groupBy("key").count().filter("count > 1").select("key")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
