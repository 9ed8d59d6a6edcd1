"""Running QC counts per workbook while keyed records arrive as a stream.

Records may arrive in any order, a workbook split over several files and
arriving late; Spark's state store keeps one running count row per workbook,
so every row is counted once.  Progress and state live in the checkpoint
folder: after a stop the query resumes where it was, without losing or
counting a file twice.  Each micro-batch adds the workbooks it changed to a
table whose newest rows are the current counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formledger.plans.qc import _FLAG_INPUTS, Geography, flag_counts, flag_records
from formledger.session import shared_dir
from formledger.sources.sinks import new_version
from formledger.streaming.tables import ChangeTable, stream_table


def qc_counts_stream(records: DataFrame, geo: Geography) -> DataFrame:
    """Streaming per-workbook flag counts; the geography is a static broadcast side."""
    return flag_counts(flag_records(records.select("source_file", *_FLAG_INPUTS), geo), ["source_file"])


def run_qc_stream(spark: SparkSession, tables: str, state_root: str,
                  max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """Run the counting stream into ``state_root``; returns the current counts table.

    With ``available_now`` the query processes everything that has landed and
    stops; otherwise it keeps running (every 10 seconds) and the caller stops it.
    """
    root = state_root.rstrip("/")
    counts = qc_counts_stream(stream_table(spark, tables, "keyed_records", max_files),
                              Geography.load(spark, tables))
    table = ChangeTable(spark, f"{root}/qc_counts", ["source_file"], counts.schema)
    writer = (counts.writeStream.outputMode("update").foreachBatch(table.add)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return table.current()


def qc_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Per-workbook QC counts kept by a stream over the keyed records."""
    root = f"{shared_dir(spark).rstrip('/')}/formledger-qc-stream-{new_version()}"
    return run_qc_stream(spark, tables, root)
