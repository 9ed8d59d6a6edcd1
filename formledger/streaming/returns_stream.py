"""Applying returned counts continuously as keyed records stream in.

Spark's state store keeps one running row count per (workbook, parsed batch id) -
the same pre-aggregation the batch job uses - so state grows with workbooks and
batches, not with records.  Each micro-batch adds the pairs it changed to a table
and settles only what they touch: the workbooks with new rows are judged again,
and of each batch these workbooks hold, the last accepted workbook by
``received_at`` and file name is looked up, never by arrival order.  A workbook that a late
bad row turns into a reject gives its batches back to earlier workbooks.

Batches whose settled count, return date or deciding workbook changed go to the
``ledger_changes`` table; ``current_ledger`` applies them to the batch ledger.
Progress, state and the tables live under one state folder, so a stopped stream
resumes without double counting.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formledger.plans.returns import (LEDGER_BATCH_COLUMNS, as_of_date, resolve_batches, workbook_batch_counts,
                                      workbook_status)
from formledger.session import shared_dir
from formledger.sources.sinks import new_version
from formledger.sources.tables import Tables
from formledger.streaming.tables import ChangeTable, stream_table

CHANGE_SCHEMA = ("idbatches long, previous_final_item_count int, final_item_count int, "
                 "return_date date, set_by string")


class ReturnsSettler:
    """foreachBatch body: add the changed pairs, then settle the workbooks and batches they touch."""

    def __init__(self, spark: SparkSession, batches: DataFrame, root: str, pair_schema: T.StructType,
                 as_of: datetime.date | str | None):
        self.batches = batches
        self.as_of = as_of
        self.pairs = ChangeTable(spark, f"{root}/pairs", ["source_file", "batch_id"], pair_schema)
        self.workbooks = ChangeTable(spark, f"{root}/workbooks", ["source_file"],
                                     "source_file string, received_at timestamp, accepted boolean")
        self.changes = ChangeTable(spark, f"{root}/ledger_changes", ["idbatches"], CHANGE_SCHEMA)

    def __call__(self, updates: DataFrame, epoch: int) -> None:
        self.pairs.add(updates, epoch)
        workbooks = self.pairs.rows().filter(F.col("epoch") == epoch).select("source_file").distinct()
        if workbooks.isEmpty():
            return
        resolved = resolve_batches(self.pairs.current(workbooks), self.batches)
        self.workbooks.add(workbook_status(resolved), epoch)
        touched = resolved.filter("known").select("batch_id").distinct()
        self.changes.add(self._changed(touched), epoch)

    def _changed(self, touched: DataFrame) -> DataFrame:
        """The batches of ``touched`` (``batch_id``) whose count, date or deciding workbook is another one now."""
        accepted = self.workbooks.current().filter("accepted").select("source_file", F.col("received_at").alias("_at"))
        last = F.max_by(F.struct("records", "source_file"), F.struct("_at", "source_file")).alias("last")
        latest = self.pairs.current(touched).join(accepted, "source_file").groupBy("batch_id").agg(last)
        ids = touched.withColumnRenamed("batch_id", "idbatches")
        before = self.changes.current(ids).select("idbatches", F.struct("final_item_count", "return_date", "set_by").alias("old"))
        rows = (self.batches.join(ids, "idbatches", "left_semi")
                .select("idbatches", F.col("final_item_count").alias("previous_final_item_count"), F.col("return_date").alias("_date"))
                .join(latest.withColumnRenamed("batch_id", "idbatches"), "idbatches", "left").join(before, "idbatches", "left"))
        returned = F.col("last").isNotNull()
        # a batch that no accepted workbook holds any more goes back to its ledger values
        count = F.when(returned, F.col("last.records").cast("int")).otherwise(F.col("previous_final_item_count"))
        same = count.eqNullSafe(F.col("old.final_item_count")) & F.col("last.source_file").eqNullSafe(F.col("old.set_by"))
        known = F.when(F.col("old").isNull(), ~returned).otherwise(same)
        return rows.filter(~known).select(
            "idbatches", "previous_final_item_count", count.alias("final_item_count"),
            F.when(returned, as_of_date(self.as_of)).otherwise(F.col("_date")).alias("return_date"),
            F.col("last.source_file").alias("set_by"))

    def settled(self) -> DataFrame:
        """The batches that returned workbooks decide now, as ``apply_return_counts`` gives them."""
        return self.changes.current().filter("set_by is not null")


def current_ledger(batches: DataFrame, changes: DataFrame) -> DataFrame:
    """The batch ledger with the newest settled change of each batch applied."""
    c = changes.select(F.col("idbatches"), F.col("final_item_count").alias("_count"),
                       F.col("return_date").alias("_date"), F.lit(True).alias("_changed"))
    joined = batches.join(c, "idbatches", "left")
    return joined.select(*[
        F.when(F.col("_changed"), F.col("_count")).otherwise(F.col(x)).alias(x) if x == "final_item_count"
        else F.when(F.col("_changed"), F.col("_date")).otherwise(F.col(x)).alias(x) if x == "return_date"
        else F.col(x) for x in LEDGER_BATCH_COLUMNS])


def run_returns_stream(spark: SparkSession, tables: str, state_root: str, as_of=None,
                       max_files: int | None = None, available_now: bool = True) -> ReturnsSettler:
    """Run the returns stream into ``state_root``; returns the settler holding its tables."""
    root = state_root.rstrip("/")
    batches = Tables(spark, tables)("ledger_batches")
    records = stream_table(spark, tables, "keyed_records", max_files).select(
        "source_file", "received_at", "row_no", "Batch_ID")
    pairs = workbook_batch_counts(records)
    settler = ReturnsSettler(spark, batches, root, pairs.schema, as_of)
    writer = (pairs.writeStream.outputMode("update").foreachBatch(settler)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return settler


def returns_stream(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Returned counts applied by a stream; the settled result once all rows arrived."""
    root = f"{shared_dir(spark).rstrip('/')}/formledger-returns-stream-{new_version()}"
    return run_returns_stream(spark, tables, root, as_of).settled().select(
        "idbatches", "previous_final_item_count", "final_item_count", "return_date", "set_by")
