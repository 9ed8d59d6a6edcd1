"""Gap-free sequential numbers in a global order, without a single-task window.

``Window.orderBy(...)`` with no partition key pulls every row into one task.
Here the rows are range-partitioned on the ordering columns and sorted inside
each partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, row index in
the low bits), and a tiny table of per-partition totals - one row per
partition, so its size is bounded by the partition count - gives each
partition its starting offset.  The sorted rows are checkpointed to the shared
checkpoint folder first, so the numbering is computed once and survives the
loss of an executor.

``prefix_sums`` generalises the same plan to running totals of a column.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formledger.session import shared_dir

_PID = "_seq_pid"
_POS = "_seq_pos"


def _sorted_partitions(df: DataFrame, order_by: list[Column | str], partitions: int | None) -> DataFrame:
    """Range-partition on the ordering, by default into as many ranges as shuffles have partitions.

    Asking the input for its own partition count would run its shuffles once more."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)


def _offsets(totals: DataFrame, value: str) -> DataFrame:
    """Exclusive running sum over partition ids; one row per partition."""
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.withColumn("_seq_start", F.coalesce(F.sum(value).over(before), F.lit(0))))


def sequential_ids(df: DataFrame, order_by: list[Column | str], id_col: str = "id",
                   start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ascending ``order_by`` order.

    Ties in ``order_by`` are numbered in an arbitrary but fixed order; pass a
    unique ordering for a deterministic result.  NULLs sort first, text by code
    point.
    """
    shared_dir(df.sparkSession)
    ranged = (_sorted_partitions(df, order_by, partitions)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_seq_n"), F.min(_POS).alias("_seq_first"))
    numbered = ranged.join(_offsets(totals, "_seq_n"), _PID)
    first = start if isinstance(start, Column) else F.lit(start)
    ident = first + F.col("_seq_start") + (F.col(_POS) - F.col("_seq_first"))
    return numbered.select(*df.columns, ident.cast("long").alias(id_col))


def _running_sum(value: str, out: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = 0
        for pdf in batches:
            sums = pdf[value].fillna(0).astype("int64").cumsum() + carried
            if len(sums):
                carried = int(sums.iloc[-1])
            pdf[out] = sums
            yield pdf
    return run


def prefix_sums(df: DataFrame, order_by: list[Column | str], value: str, out_col: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over all rows strictly before each row.

    Rows are in ascending ``order_by`` order (make it unique).  The running sum
    inside each range partition is computed on Arrow batches in the partition's
    sort order; partition offsets come from the bounded per-partition totals.
    """
    shared_dir(df.sparkSession)
    ranged = _sorted_partitions(df, order_by, partitions).withColumn(_PID, F.spark_partition_id())
    schema = T.StructType([*ranged.schema.fields, T.StructField("_seq_incl", T.LongType())])
    local = ranged.mapInPandas(_running_sum(value, "_seq_incl"), schema).checkpoint(eager=True)
    totals = local.groupBy(_PID).agg(F.max("_seq_incl").alias("_seq_total"))
    joined = local.join(_offsets(totals, "_seq_total"), _PID)
    before = F.col("_seq_start") + F.col("_seq_incl") - F.coalesce(F.col(value).cast("long"), F.lit(0))
    return joined.select(*df.columns, before.cast("long").alias(out_col))
