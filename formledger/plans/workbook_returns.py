"""Returns from a folder of workbooks, each with the columns its sender chose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.operators.joins import bounded_broadcast
from formledger.plans.qc import Geography, qc_records
from formledger.plans.returns import Returns, apply_return_counts_from
from formledger.schemas import COMBINED_FIELDS, QC_FLAGS, RETURNS_QC_EXPORT_COLUMNS
from formledger.session import shared_dir
from formledger.sources.sinks import LedgerStore, fixed_columns, new_version, write_csv
from formledger.sources.tables import Tables, spread
from formledger.sources.workbooks import open_sheets


def _csv_line(cells: Column) -> Column:
    """One CSV line: cells with a comma, a quote or a line break are quoted."""
    return F.array_join(F.transform(cells, lambda c: F.when(
        c.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)), ",", "")


class WorkbookReturns:
    """Returned workbooks (``path``, ``modificationTime``, ``content``) against one batch ledger.

    The batch column is the one headed Batch_ID, else the leftmost whose header contains "batch".
    A workbook that cannot be read, has no such column, or names a batch that is unreadable or
    unknown is rejected whole.  One workbook is decoded by one task: the format holds at most
    1,048,576 rows.
    """

    def __init__(self, files: DataFrame, batches: DataFrame):
        shared_dir(files.sparkSession)
        named = F.col("path").startswith("returns/") & F.lower("path").endswith(".xlsx")
        sheets = open_sheets(spread(files.filter(named))).checkpoint()
        heads = sheets.filter("row_no = 0")
        place = F.array_position("cells", "Batch_ID")
        other = F.array_position(F.transform("cells", lambda c: F.contains(F.lower(c), F.lit("batch"))), True)
        self.heads = heads.select("source_file", F.col("cells").alias("header"),
                                  F.when(place > 0, place).otherwise(other).cast("int").alias("place"))
        rows = sheets.join(bounded_broadcast(self.heads), "source_file", "left")
        problem = F.coalesce("problem", F.when(F.col("place") == 0, F.lit("no_batch_column")))
        rows = rows.withColumn("problem", problem).withColumn("Batch_ID", F.when(
            F.col("problem").isNull(), F.get("cells", F.col("place") - 1)))
        # a workbook's problem counts as a record without a batch, so it is rejected like one
        self.problems = rows.filter("problem is not null").groupBy("source_file").agg(F.min("problem").alias("problem"))
        self.returns = Returns(rows.filter("row_no > 0 or problem is not null"), batches)

    def changed_batches(self) -> DataFrame:
        """Every returned batch with its previous and new count and the workbook that set it."""
        return apply_return_counts_from(self.returns).drop("return_date")

    def rejects(self) -> DataFrame:
        """Rejected workbooks and the reason."""
        unread = self.returns.resolved.groupBy("source_file").agg(F.bool_or(F.col("batch_id").isNull()).alias("unread"))
        bad = self.returns.status.filter("not accepted").select("source_file")
        return bad.join(unread, "source_file").join(self.problems, "source_file", "left").select(
            "source_file", F.coalesce("problem", F.when(F.col("unread"), "unreadable_batch").otherwise("unknown_batch"))
            .alias("reason"))

    def export_lines(self) -> DataFrame:
        """CSV lines of accepted workbooks: ``source_file``, ``row_no`` (0 is the header) and ``value``."""
        heads = self.heads.join(self.rejects(), "source_file", "left_anti").select(
            "source_file", F.lit(0).cast("long").alias("row_no"),
            _csv_line(F.concat(F.array(F.lit("Batch_Name")), "header")).alias("value"))
        # short rows are filled up to the header's width
        missing = F.greatest(F.size("header") - F.size("cells"), F.lit(0))
        cells = F.concat(F.array("Batch_Name"), "cells", F.array_repeat(F.lit(""), missing))
        return heads.union(self.returns.named_records(["cells", "header"]).select(
            "source_file", "row_no", _csv_line(cells).alias("value")))

    def qc_export(self, geo: Geography) -> DataFrame:
        """The records of accepted workbooks with QC flags and combined fields, in the 69-column layout."""
        named = self.returns.named_records(["cells", "header"])
        sheet = [c for c in RETURNS_QC_EXPORT_COLUMNS if c not in {"Batch_Name", *COMBINED_FIELDS, *QC_FLAGS}]
        cells = [F.get("cells", F.array_position("header", c).cast("int") - 1).alias(c) for c in sheet]
        flagged = qc_records(named.select("source_file", "row_no", "Batch_Name", *cells), geo)
        return fixed_columns(flagged, [*RETURNS_QC_EXPORT_COLUMNS, "source_file"], keep=["row_no"])


def run_workbook_returns_job(spark: SparkSession, files: DataFrame, batches: DataFrame, out_root: str, as_of=None,
                             geo: Geography | None = None) -> tuple[str, DataFrame]:
    """Apply a folder of returned workbooks; returns the version and the batches it changed.

    Writes the rejected workbooks with the reason, one CSV per accepted workbook (Batch_Name, then
    its own columns; with ``geo`` the QC export) and the next ledger_batches version, published last.
    ``batches`` is the ledger to start from when ``out_root`` holds none yet.
    """
    store, version = LedgerStore(spark, out_root), new_version()
    job = WorkbookReturns(files, store.read("ledger_batches", base=batches))
    store.write(job.rejects(), "returns_rejects", version)
    if geo:
        write_csv(job.qc_export(geo), store.path("returns_export", version), partition_by=["source_file"],
                  order_by="row_no", keep_order_column=False)
    else:
        (job.export_lines().repartition("source_file").sortWithinPartitions("source_file", "row_no").drop("row_no")
         .write.partitionBy("source_file").text(store.path("returns_export", version)))
    store.write(job.returns.next_ledger(as_of), "ledger_batches", version, sort_by=["idbatches"])
    store.publish(version, ["returns_rejects", "ledger_batches"], note="returned workbooks")
    return version, job.changed_batches()


def returns_from_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the workbooks of the ``returned_files`` table, with the whole job's outputs in a new folder."""
    t = Tables(spark, tables)
    return run_workbook_returns_job(
        spark, t("returned_files", "path", "modificationTime", "content"), t("ledger_batches"),
        f"{shared_dir(spark).rstrip('/')}/formledger-workbook-returns-{new_version()}")[1]
