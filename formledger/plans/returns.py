"""Returns: reconcile the records a vendor keys back with the batch ledger.

Every record names its batch in a ``Batch_ID`` cell.  A returned workbook is
accepted only when every one of its rows names an existing batch; otherwise it
is set aside whole.  Accepted workbooks overwrite - never add to - the final
count of each batch they contain, in order of arrival (``received_at``, then
file name), so the last accepted workbook holding a batch decides its count.

Scale: records are first summed per (workbook, batch) on every map task, so the
ledger joins and the ordering logic see one row per workbook and batch, not
one per record.  One batch may hold a third of all records; after this
pre-aggregation it is one row per workbook.  Only the per-record outputs
(names attached to each record, the export) join records back, through a
broadcast when the lookup is small or a salted join when it is not.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.functions.ids import parse_batch_id
from formledger.operators.joins import skew_safe_join
from formledger.plans.billing import BILLING_LINES_SQL, REPORT_SQL_TEMPLATE, billing_report_for_batches
from formledger.schemas import SHEET_COLUMNS
from formledger.session import shared_dir
from formledger.sources.sinks import LedgerStore, fixed_columns, new_version, write_csv, write_csv_files
from formledger.sources.tables import Tables, spread

LEDGER_BATCH_COLUMNS = [
    "idbatches", "parts_idparts", "client_filename", "vendor_filename", "initial_item_count",
    "final_item_count", "submission_date", "processed_date", "return_date",
]


def as_of_date(as_of: datetime.date | str | None) -> Column:
    """The stamp date of a run: the given date, or today (session time zone)."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date")


class NoBatchColumn(ValueError):
    """The records have no column naming their batch."""


def select_batch_column(columns: list[str], explicit: str | None = None) -> str:
    """The column holding each record's batch id.

    An explicit name wins; otherwise ``Batch_ID``; otherwise the leftmost
    column whose name contains "batch" in any case.  No such column is an error.
    """
    if explicit is not None:
        if explicit not in columns:
            raise NoBatchColumn(f"records have no column {explicit!r}")
        return explicit
    if "Batch_ID" in columns:
        return "Batch_ID"
    for name in columns:
        if "batch" in name.lower():
            return name
    raise NoBatchColumn("records have no column whose name contains 'batch'")


def with_batch_cell(records: DataFrame, batch_column: str | None = None) -> DataFrame:
    """Records with their batch id cell available as ``Batch_ID``."""
    name = select_batch_column(records.columns, batch_column)
    return records if name == "Batch_ID" else records.withColumnRenamed(name, "Batch_ID")


def workbook_batch_counts(records: DataFrame) -> DataFrame:
    """Rows per (workbook, parsed batch id); unparsable ids form the NULL batch.

    Also keeps the workbook's arrival time and the first row number, which is
    all the later steps need from the records.
    """
    return records.groupBy("source_file", parse_batch_id(F.col("Batch_ID")).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max("received_at").alias("received_at"),
        F.min("row_no").alias("first_row"),
    )


def resolve_batches(pairs: DataFrame, batches: DataFrame) -> DataFrame:
    """Mark each (workbook, batch) pair known when the batch exists in the ledger."""
    ids = batches.select(F.col("idbatches").alias("batch_id"), F.lit(True).alias("known")).distinct()
    return (pairs.join(ids, "batch_id", "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))


def workbook_status(resolved: DataFrame) -> DataFrame:
    """One row per workbook: rows, bad rows, first bad row and whether it is accepted."""
    bad = ~F.col("known")
    return resolved.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.sum("records").alias("n_rows"),
        F.coalesce(F.sum(F.when(bad, F.col("records"))), F.lit(0)).alias("bad_rows"),
        F.min(F.when(bad, F.col("first_row"))).alias("first_bad_row"),
    ).withColumn("accepted", F.col("bad_rows") == 0)


class Returns:
    """The returns computation over one set of records and one batch ledger."""

    def __init__(self, records: DataFrame | None, batches: DataFrame,
                 pairs: DataFrame | None = None):
        """``pairs`` (from ``workbook_batch_counts``) may be given instead of records,
        e.g. when a stream keeps them as running state."""
        self.records = records
        self.batches = batches
        counted = pairs if pairs is not None else workbook_batch_counts(records)
        shared_dir(batches.sparkSession)
        # one row per (workbook, batch): small, and read by every output below,
        # so it is computed once and kept in the shared checkpoint folder
        self.resolved = resolve_batches(counted, batches).checkpoint(eager=True)
        self.status = workbook_status(self.resolved)

    def accepted_pairs(self) -> DataFrame:
        """(source_file, received_at, batch_id, records) of accepted workbooks."""
        ok = self.status.filter("accepted").select("source_file", F.col("received_at").alias("wb_at"))
        return (self.resolved.join(ok, "source_file")
                .select("source_file", F.col("wb_at").alias("received_at"), "batch_id", "records"))

    def latest_counts(self) -> DataFrame:
        """Per returned batch: its row count in the last accepted workbook holding it."""
        return self.accepted_pairs().groupBy("batch_id").agg(
            F.max_by(F.struct("records", "source_file"),
                     F.struct("received_at", "source_file")).alias("last"),
        ).select("batch_id", F.col("last.records").alias("records"),
                 F.col("last.source_file").alias("set_by"))

    def rejects(self) -> DataFrame:
        return (self.status.filter("bad_rows > 0")
                .select("source_file", "n_rows", "bad_rows", "first_bad_row"))

    def named_pairs(self) -> DataFrame:
        """(source_file, batch_id, Batch_Name) for accepted workbooks."""
        names = self.batches.select(F.col("idbatches").alias("_bid"),
                                    F.col("client_filename").alias("Batch_Name"))
        return (self.accepted_pairs().select("source_file", F.col("batch_id").alias("_bid"), "records")
                .join(names, "_bid"))

    def named_records(self, columns: list[str]) -> DataFrame:
        """Records of accepted workbooks with their batch id (``_bid``) and name attached.

        The id column is named ``_bid`` because Spark resolves names without
        regard to case, and the sheet already has a ``Batch_ID`` column.
        """
        keep = [c for c in dict.fromkeys(columns) if c not in ("source_file", "row_no")]
        recs = self.records.select("source_file", "row_no", *keep,
                                   parse_batch_id(F.col("Batch_ID")).alias("_bid"))
        return skew_safe_join(recs, self.named_pairs(), ["source_file", "_bid"],
                              row_id=["source_file", "row_no"], weight="records").drop("records")

    def next_ledger(self, as_of: datetime.date | str | None = None) -> DataFrame:
        """The next ledger_batches version: returned batches get their new count and date.

        Every other column of the version read stays as it was.
        """
        latest = self.latest_counts().select(F.col("batch_id").alias("idbatches"),
                                             F.col("records").alias("_new"))
        joined = self.batches.join(latest, "idbatches", "left")
        returned = F.col("_new").isNotNull()
        return joined.select(
            *[F.when(returned, F.col("_new").cast("int")).otherwise(F.col(c)).alias(c)
              if c == "final_item_count" else
              F.when(returned, as_of_date(as_of)).otherwise(F.col(c)).alias(c)
              if c == "return_date" else F.col(c)
              for c in self.batches.columns])


def _load(spark: SparkSession, tables: str, record_columns: list[str] | None = None) -> Returns:
    t = Tables(spark, tables)
    cols = ["source_file", "received_at", "row_no", "Batch_ID", *(record_columns or [])]
    return Returns(spread(t("keyed_records", *dict.fromkeys(cols))), t("ledger_batches"))


def attach_batch_name(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of an accepted workbook with its parsed batch id and batch name."""
    return _load(spark, tables).named_records([]).select(
        "source_file", "row_no", F.col("_bid").alias("batch_id"), "Batch_Name")


def batch_record_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Returned records per batch in each accepted workbook."""
    return _load(spark, tables).accepted_pairs().select("source_file", "received_at", "batch_id",
                                                         "records")


def apply_return_counts_from(r: Returns, as_of: datetime.date | str | None = None) -> DataFrame:
    latest = r.latest_counts()
    prev = r.batches.select(F.col("idbatches").alias("batch_id"),
                            F.col("final_item_count").alias("previous_final_item_count"))
    return latest.join(prev, "batch_id").select(
        F.col("batch_id").alias("idbatches"), "previous_final_item_count",
        F.col("records").cast("int").alias("final_item_count"),
        as_of_date(as_of).alias("return_date"), "set_by")


def apply_return_counts(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """The batches whose final count and return date the returns change."""
    return apply_return_counts_from(_load(spark, tables), as_of)


def returns_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Workbooks that cannot be applied because a record's batch is unreadable or unknown."""
    return _load(spark, tables).rejects()


def returns_export_from(r: Returns) -> DataFrame:
    cols = [c for c in SHEET_COLUMNS if c in r.records.columns]
    return r.named_records(cols).select("source_file", "row_no", "Batch_Name", *cols)


def returns_export(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of accepted workbooks: batch name first, vendor columns unchanged.

    Also writes them into a new folder under the session's shared checkpoint folder: once as a
    table, and from it as one CSV folder per workbook.
    """
    root = f"{shared_dir(spark).rstrip('/')}/formledger-returns-export-{new_version()}"
    returns_export_from(_load(spark, tables, SHEET_COLUMNS)).write.parquet(f"{root}/records")
    rows = spark.read.parquet(f"{root}/records")
    write_csv(fixed_columns(rows, ["Batch_Name", *SHEET_COLUMNS, "source_file"], keep=["row_no"]), f"{root}/csv",
              partition_by=["source_file"], order_by="row_no", keep_order_column=False)
    return rows


def returns_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Write each accepted workbook as one CSV file for the client, and list the files with their digests.

    The files lie in a new folder under the session's shared checkpoint folder.
    """
    rows = returns_export_from(_load(spark, tables, SHEET_COLUMNS))
    folder = f"{shared_dir(spark).rstrip('/')}/formledger-returns-delivery-{new_version()}"
    return write_csv_files(rows, folder, "source_file", "row_no", ["Batch_Name", *SHEET_COLUMNS])


def return_reconciliation_from(r: Returns) -> DataFrame:
    latest = r.latest_counts().select(F.col("batch_id").alias("idbatches"),
                                      F.col("records").alias("returned_records"))
    return r.batches.join(latest, "idbatches", "left").select(
        "idbatches", "initial_item_count",
        F.col("final_item_count").alias("ledger_final_count"),
        "returned_records",
        (F.col("returned_records") - F.col("initial_item_count")).alias("difference"),
        F.when(F.col("returned_records").isNotNull(), F.lit("returned"))
        .otherwise(F.lit("outstanding")).alias("status"))


def return_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Every ledger batch: submitted count, returned count and their difference."""
    return return_reconciliation_from(_load(spark, tables))


def run_returns(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Process all returned workbooks and return the next ledger_batches version.

    Runs the whole job (rejects, exports, ledger version) into a new folder
    under the session's shared checkpoint folder; use ``run_returns_job`` to
    keep a ledger folder across runs.
    """
    root = f"{shared_dir(spark).rstrip('/')}/formledger-returns-{new_version()}"
    return run_returns_job(spark, tables, root, as_of)[1].select(*LEDGER_BATCH_COLUMNS)


def billing_after_returns(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """The billing report over the batch ledger that the returns produce."""
    return billing_report_for_batches(spark, tables, _load(spark, tables).next_ledger(as_of))


# Reference SQL for returns, written for DuckDB over keyed_records and ledger_batches.
PARSED_BATCH_SQL = ("CASE WHEN regexp_full_match(trim(Batch_ID, ' '), '[0-9]+(\\.[0-9]*)?') "
                    "THEN TRY_CAST(regexp_extract(trim(Batch_ID, ' '), '^([0-9]+)', 1) AS BIGINT) END")

_RETURNS_BASE_SQL = f"""
WITH recs AS (
  SELECT source_file, received_at, row_no, {PARSED_BATCH_SQL} AS pb FROM keyed_records),
pairs AS (
  SELECT r.source_file, r.pb, count(*) AS records, max(r.received_at) AS received_at,
         min(r.row_no) AS first_row, bool_or(b.idbatches IS NOT NULL) AS known
  FROM recs r LEFT JOIN ledger_batches b ON r.pb = b.idbatches GROUP BY r.source_file, r.pb),
status AS (
  SELECT source_file, max(received_at) AS received_at, sum(records) AS n_rows,
         coalesce(sum(CASE WHEN NOT known THEN records END), 0) AS bad_rows,
         min(CASE WHEN NOT known THEN first_row END) AS first_bad_row
  FROM pairs GROUP BY source_file),
acc AS (
  SELECT p.source_file, s.received_at, p.pb AS batch_id, p.records
  FROM pairs p JOIN status s USING (source_file) WHERE s.bad_rows = 0),
latest AS (
  SELECT batch_id, arg_max(records, (received_at, source_file)) AS records,
         arg_max(source_file, (received_at, source_file)) AS set_by
  FROM acc GROUP BY batch_id)
"""

BATCH_RECORD_COUNTS_SQL = _RETURNS_BASE_SQL + """
SELECT source_file, received_at, batch_id, CAST(records AS BIGINT) AS records FROM acc"""

RETURNS_REJECTS_SQL = _RETURNS_BASE_SQL + """
SELECT source_file, CAST(n_rows AS BIGINT) AS n_rows, CAST(bad_rows AS BIGINT) AS bad_rows,
       first_bad_row FROM status WHERE bad_rows > 0"""

APPLY_RETURN_COUNTS_SQL = _RETURNS_BASE_SQL + """
SELECT l.batch_id AS idbatches, b.final_item_count AS previous_final_item_count,
       CAST(l.records AS INTEGER) AS final_item_count, current_date AS return_date, l.set_by
FROM latest l JOIN ledger_batches b ON l.batch_id = b.idbatches"""

ATTACH_BATCH_NAME_SQL = _RETURNS_BASE_SQL + """
SELECT r.source_file, r.row_no, r.pb AS batch_id, b.client_filename AS Batch_Name
FROM recs r JOIN status s ON r.source_file = s.source_file AND s.bad_rows = 0
JOIN ledger_batches b ON r.pb = b.idbatches"""

RETURNS_EXPORT_SQL = _RETURNS_BASE_SQL + f"""
SELECT k.source_file, k.row_no, b.client_filename AS Batch_Name,
       {', '.join('k.' + c for c in SHEET_COLUMNS)}
FROM keyed_records k JOIN status s ON k.source_file = s.source_file AND s.bad_rows = 0
JOIN ledger_batches b ON {PARSED_BATCH_SQL.replace('Batch_ID', 'k.Batch_ID')} = b.idbatches"""

RETURN_RECONCILIATION_SQL = _RETURNS_BASE_SQL + """
SELECT b.idbatches, b.initial_item_count, b.final_item_count AS ledger_final_count,
       CAST(l.records AS BIGINT) AS returned_records,
       CAST(l.records AS BIGINT) - b.initial_item_count AS difference,
       CASE WHEN l.records IS NOT NULL THEN 'returned' ELSE 'outstanding' END AS status
FROM ledger_batches b LEFT JOIN latest l ON b.idbatches = l.batch_id"""

RUN_RETURNS_SQL = _RETURNS_BASE_SQL + """
SELECT b.idbatches, b.parts_idparts, b.client_filename, b.vendor_filename, b.initial_item_count,
       CASE WHEN l.records IS NOT NULL THEN CAST(l.records AS INTEGER) ELSE b.final_item_count END
         AS final_item_count,
       b.submission_date, b.processed_date,
       CASE WHEN l.records IS NOT NULL THEN current_date ELSE b.return_date END AS return_date
FROM ledger_batches b LEFT JOIN latest l ON b.idbatches = l.batch_id"""

BILLING_AFTER_RETURNS_SQL = REPORT_SQL_TEMPLATE.format(lines=BILLING_LINES_SQL.replace(
    "JOIN ledger_batches b", f"JOIN ({RUN_RETURNS_SQL}) b"))


def rejected_rows_with_reason(r: Returns) -> DataFrame:
    """(source_file, row_no, Batch_ID, reason) for every bad row of a rejected workbook.

    reason is ``unreadable`` when the cell does not parse as a batch id and
    ``unknown_batch`` when it names no ledger batch.
    """
    bad = rejected_rows(r)
    parsed = parse_batch_id(F.col("Batch_ID"))
    return bad.select("source_file", "row_no", "Batch_ID",
                      F.when(parsed.isNull(), F.lit("unreadable")).otherwise(F.lit("unknown_batch"))
                      .alias("reason"))


def returns_rejected_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The rows that keep each rejected workbook from being applied, with the reason."""
    return rejected_rows_with_reason(_load(spark, tables))


def duplicate_keyings_from(records: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row of the same workbook in every sheet column.

    A form keyed twice is returned twice and counted twice.  Each row's sheet
    values are reduced to a digest; groups are counted with a partial
    aggregation, and rows are matched back to their group through a
    size-checked or salted join, so one huge group never lands on one task.
    """
    cols = [c for c in SHEET_COLUMNS if c in records.columns]
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
    keyed = records.select("source_file", "row_no", "Batch_ID", digest.alias("_digest"))
    groups = (keyed.groupBy("source_file", "_digest")
              .agg(F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1"))
    joined = skew_safe_join(keyed, groups, ["source_file", "_digest"], row_id=["source_file", "row_no"],
                            weight="copies")
    return joined.filter(F.col("row_no") > F.col("first_row_no")).select(
        "source_file", "row_no", "first_row_no", "copies",
        parse_batch_id(F.col("Batch_ID")).alias("batch_id"))


def duplicate_keyings(spark: SparkSession, tables: str) -> DataFrame:
    """Forms keyed twice or more in one returned workbook."""
    records = spread(Tables(spark, tables)("keyed_records", "source_file", "row_no", *SHEET_COLUMNS))
    return duplicate_keyings_from(records)


def rejected_rows(r: Returns) -> DataFrame:
    """The bad rows of rejected workbooks: unreadable or unknown batch ids.

    Bad (workbook, batch) pairs are few and small; records meet them through a
    broadcast or salted join, so a rejected workbook full of one hot batch does
    not land on one task.
    """
    bad = (r.resolved.filter(~F.col("known"))
           .select("source_file", F.coalesce(F.col("batch_id"), F.lit(-1)).alias("_k"), "records"))
    recs = r.records.withColumn("_k", F.coalesce(parse_batch_id(F.col("Batch_ID")), F.lit(-1)))
    return skew_safe_join(recs, bad, ["source_file", "_k"], row_id=["source_file", "row_no"],
                          weight="records").drop("_k", "records")


def run_returns_job(spark: SparkSession, tables: str, out_root: str, as_of=None,
                    with_qc: bool = False, records: DataFrame | None = None) -> tuple[str, DataFrame]:
    """Apply every returned workbook; returns (version, the new ledger_batches).

    Writes, under ``out_root``: the rejected workbooks and their bad rows, one
    export CSV folder per accepted workbook (Batch_Name first, the vendor's
    columns, then row_no; or with ``with_qc`` the 69-column QC export), rows in
    workbook order, then the next
    ledger_batches version, sorted by id, and publishes it last.  The version
    read is never overwritten; a rerun after a stop starts again from the last
    published version and, since counts overwrite, gives the same ledger.
    ``records`` (e.g. from ``read_workbooks``) replaces the keyed_records table when given; its
    batch column may have any name that contains "batch".
    """
    from formledger.plans import qc
    from formledger.schemas import RETURNS_QC_EXPORT_COLUMNS

    t = Tables(spark, tables)
    store = LedgerStore(spark, out_root)
    batches = store.read("ledger_batches", base=t("ledger_batches"))
    records = with_batch_cell(records) if records is not None else spread(t("keyed_records"))
    if with_qc:
        qc.require_columns(records, "CurrentState")
    r = Returns(records, batches)
    version = new_version()
    store.write(r.rejects(), "returns_rejects", version)
    store.write(rejected_rows(r), "returns_rejected_rows", version)
    cols = [c for c in records.columns if c not in ("source_file", "received_at", "row_no")]
    named = r.named_records(cols).drop("_bid")
    if with_qc:
        export = qc.qc_records(named, qc.Geography.load(spark, tables))
        header = RETURNS_QC_EXPORT_COLUMNS
    else:
        export = named
        header = ["Batch_Name", *cols]
    ordered = fixed_columns(export, [*header, "source_file"], keep=["row_no"])
    write_csv(ordered, store.path("returns_export", version), partition_by=["source_file"],
              order_by="row_no", keep_order_column=not with_qc)
    store.write(r.next_ledger(as_of), "ledger_batches", version, sort_by=["idbatches"])
    store.publish(version, ["returns_rejects", "returns_rejected_rows", "ledger_batches"],
                  note="returns")
    return version, spark.read.parquet(store.path("ledger_batches", version))


RETURNS_REJECTED_ROWS_SQL = _RETURNS_BASE_SQL + """
SELECT r.source_file, r.row_no, k.Batch_ID,
       CASE WHEN r.pb IS NULL THEN 'unreadable' ELSE 'unknown_batch' END AS reason
FROM recs r JOIN keyed_records k USING (source_file, row_no)
JOIN status s ON r.source_file = s.source_file AND s.bad_rows > 0
WHERE r.pb IS NULL OR r.pb NOT IN (SELECT idbatches FROM ledger_batches)"""

_SHEET_LIST = ", ".join(SHEET_COLUMNS)

DUPLICATE_KEYINGS_SQL = f"""
WITH g AS (
  SELECT source_file, row_no, Batch_ID,
         min(row_no) OVER (PARTITION BY source_file, {_SHEET_LIST}) AS first_row_no,
         count(*) OVER (PARTITION BY source_file, {_SHEET_LIST}) AS copies
  FROM keyed_records)
SELECT source_file, row_no, first_row_no, copies, {PARSED_BATCH_SQL} AS batch_id
FROM g WHERE row_no > first_row_no"""
