"""Registering intake drops continuously as their files land.

The landing table is read as a file stream.  Each micro-batch appends its file
rows to a landing copy under the state folder
and then registers every drop that is ready: its request
has landed and no file of the drop is newer than ``settle_seconds`` before the
newest file seen.  Paths and times are compared first; content is read only of files that
no earlier published run registered, and only from the micro-batches that brought them, so each
file is registered exactly once even across restarts.  When an
``available_now`` run ends, the drops still settling are registered too; a scan that
lands later becomes a further batch on its drop's order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.plans.intake import BATCH_OUTPUT, run_intake_job, unregistered_files
from formledger.session import shared_dir
from formledger.sources.sinks import LedgerStore, new_version
from formledger.streaming.tables import ChangeTable, stream_table

_DROP = r"^intake/([^/]+)/"

BATCH_SCHEMA = ("drop string, idbatches long, parts_idparts long, client_filename string, "
                "original_filename string, vendor_filename string, initial_item_count int, "
                "final_item_count int, submission_date date, processed_date date, return_date date")


def ready_files(landed: DataFrame, settle_seconds: int) -> DataFrame:
    """Files of drops whose request has landed and whose newest file has settled."""
    with_drop = landed.withColumn("_drop", F.regexp_extract("path", _DROP, 1)).filter(F.col("_drop") != "")
    newest = landed.agg(F.max("modificationTime").alias("now")).collect()[0].now
    drops = (with_drop.groupBy("_drop").agg(
        F.max("modificationTime").alias("_last"),
        F.max(F.col("path").endswith("/request.csv").cast("int")).alias("_has_request"))
        .filter((F.col("_has_request") == 1)
                & (F.col("_last") <= F.lit(newest) - F.make_interval(secs=F.lit(settle_seconds))))
        .select("_drop"))
    return with_drop.join(drops, "_drop", "left_semi").drop("_drop")


class IntakeRegistrar:
    """foreachBatch body: land the files, then register the drops that are ready."""

    def __init__(self, spark: SparkSession, tables: str, root: str, as_of, settle_seconds: int,
                 schema):
        self.spark = spark
        self.tables = tables
        self.root = root
        self.as_of = as_of
        self.settle_seconds = settle_seconds
        self.landing = ChangeTable(spark, f"{root}/landing", ["path"], schema)

    def register(self, settle_seconds: int) -> None:
        landed = self.landing.rows().select("path", "modificationTime", "epoch")
        if landed.isEmpty():
            return
        ready = ready_files(landed, settle_seconds)
        store = LedgerStore(self.spark, f"{self.root}/ledger")
        done = store.read("intake_log")
        if done is not None:
            ready = unregistered_files(ready, done, store.read("intake_batches"))
        wanted = ready.select("path", "epoch").distinct()
        epochs = [r.epoch for r in wanted.select("epoch").distinct().collect()]
        if epochs:
            files = self.landing.rows().filter(F.col("epoch").isin(epochs)).join(wanted, ["path", "epoch"], "left_semi")
            run_intake_job(self.spark, self.tables, f"{self.root}/ledger", self.as_of, files=files.dropDuplicates(["path"]))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.landing.add(batch, epoch)
        self.register(self.settle_seconds)


def run_intake_stream(spark: SparkSession, tables: str, state_root: str, as_of=None,
                      settle_seconds: int = 3600, max_files: int | None = None,
                      available_now: bool = True) -> DataFrame:
    """Run the intake stream into ``state_root``; returns every batch registered so far."""
    root = state_root.rstrip("/")
    files = stream_table(spark, tables, "inbound_files", max_files)
    registrar = IntakeRegistrar(spark, tables, root, as_of, settle_seconds, files.schema)
    writer = (files.writeStream.foreachBatch(registrar)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        registrar.register(0)
    store = LedgerStore(spark, f"{root}/ledger")
    batches = store.read("intake_batches")
    if batches is None:
        return spark.createDataFrame([], BATCH_SCHEMA)
    return batches.select(*BATCH_OUTPUT)


def intake_stream(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Drops registered by a stream over the landing table; all of them once it has landed."""
    root = f"{shared_dir(spark).rstrip('/')}/formledger-intake-stream-{new_version()}"
    return run_intake_stream(spark, tables, root, as_of)
