"""Intake: register every drop of scanned files or paper bundles in the ledger.

A drop is a folder ``intake/<drop>/`` of the landing table holding one
``request.csv`` (client, order, form type, state, four service answers and
the method, D for digital or P for paper), then either a ``scans/`` tree or a
``manifest.csv`` of paper batch names.  Accepted requests get an order (a new
one when they ask for order 0) and an order line; every scan file or manifest
row becomes a batch with the next free batch id of its id space.

Scale:

* The file bytes are read once.  ``file_index`` keeps only metadata, the text
  of the small request and manifest files, and the page count of each PDF
  (counted on the executors, Arrow-batched); it is checkpointed and every later
  step reads that small index.
* Numbering never uses a global single-task window: ids come from the
  range-partitioned numbering and prefix sums of ``formledger.operators.keys``,
  so a drop or a client with a third of all files is spread over many tasks.
* Request checks are joins of one row per drop against the ledger lookups.
"""

from __future__ import annotations

import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.functions.ids import digits_or_null, file_extension, vendor_filename
from formledger.operators.joins import bounded_broadcast
from formledger.operators.keys import prefix_sums, sequential_ids
from formledger.operators.pdf import page_count
from formledger.plans.billing import latest_projects_from
from formledger.plans.lookups import project_batches_from
from formledger.plans.returns import as_of_date
from formledger.schemas import BATCH_ID_BASE
from formledger.session import shared_dir
from formledger.sources.inbound import inbound_files, manifest_rows
from formledger.sources.sinks import LedgerStore, new_version, write_csv
from formledger.sources.tables import Tables, spread

REQUEST_FIELDS = ["client_id", "order_id", "form_type_id", "state", "rush", "van", "match", "quad",
                  "method"]

BATCH_OUTPUT = ["drop", "idbatches", "parts_idparts", "client_filename", "original_filename",
                "vendor_filename", "initial_item_count", "final_item_count", "submission_date",
                "processed_date", "return_date"]

INDEX_SCHEMA = ("path string, drop string, kind string, relpath string, extension string, "
                "pages int, readable boolean, text string")


def _index_batches(batches):
    """mapInPandas body: count PDF pages; other rows pass through without bytes."""
    for pdf in batches:
        pages = pd.Series([1 if k == "scan" else None for k in pdf["kind"]], dtype="Int32")
        readable = pd.Series([None] * len(pdf), dtype="boolean")
        for i, data in enumerate(pdf["pdf_bytes"]):
            if data is not None:
                count = page_count(bytes(data))
                pages.iat[i] = count if count is not None else 1
                readable.iat[i] = count is not None
        yield pd.DataFrame({
            "path": pdf["path"], "drop": pdf["drop"], "kind": pdf["kind"], "relpath": pdf["relpath"],
            "extension": pdf["extension"], "pages": pages, "readable": readable, "text": pdf["text"],
        })


def file_index(files: DataFrame, checkpoint: bool = True, count: bool = True) -> DataFrame:
    """One pass over the landing files: what each file is, and what intake needs of it.

    kind is request, manifest, scan or other; relpath is the path below
    ``scans/``; extension is the lower-cased text after the file name's last
    dot ('' when none).  A scan with extension ``pdf`` gets its declared page
    count (readable true) or 1 when it does not open (readable false); other
    scans get 1 page (readable NULL).  Only request and manifest files keep
    their text (UTF-8 with invalid bytes replaced, a leading byte-order mark dropped).
    With ``count=False`` no PDF is opened, and pages and readable are NULL.
    """
    path = F.col("path")
    drop = F.regexp_extract(path, r"^intake/([^/]+)/", 1)
    rest = F.regexp_extract(path, r"(?s)^intake/[^/]+/(.*)\z", 1)
    kind = (F.when(rest == "request.csv", F.lit("request"))
            .when(rest == "manifest.csv", F.lit("manifest"))
            .when(F.startswith(rest, F.lit("scans/")), F.lit("scan"))
            .otherwise(F.lit("other")))
    staged = spread(files.select("path", "content")).select(
        "path", drop.alias("drop"), kind.alias("kind"), rest.alias("_rest"), "content"
    ).filter(F.col("drop") != "")
    is_scan = F.col("kind") == "scan"
    ext = F.when(is_scan, file_extension(F.col("path")))
    staged = staged.select(
        "path", "drop", "kind",
        F.when(is_scan, F.expr("substring(_rest, 7)")).alias("relpath"),
        ext.alias("extension"),
        F.when(is_scan & (ext == "pdf"), F.col("content")).alias("pdf_bytes"),
        F.when(F.col("kind").isin("request", "manifest"),
               F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "^\uFEFF", "")).alias("text"),
    )
    if count:
        index = staged.mapInPandas(_index_batches, INDEX_SCHEMA)
    else:
        index = staged.select("path", "drop", "kind", "relpath", "extension", F.lit(None).cast("int").alias("pages"),
                              F.lit(None).cast("boolean").alias("readable"), "text")
    if checkpoint:
        shared_dir(files.sparkSession)
        index = index.checkpoint(eager=True)
    return index


def count_pages_from(index: DataFrame) -> DataFrame:
    return index.filter(F.col("kind") == "scan").select("path", "extension", "pages", "readable")


def _yes_no(c: Column) -> Column:
    up = F.upper(c)
    return F.when(up == "Y", F.lit(True)).when(up == "N", F.lit(False))


def parse_requests(index: DataFrame) -> DataFrame:
    """(drop, has_request, <nine raw fields>) for every drop folder."""
    drops = index.select("drop").distinct()
    lines = F.transform(F.split(F.col("text"), "\n"), lambda line: F.regexp_replace(line, "\r$", ""))
    req = index.filter(F.col("kind") == "request").select("drop", lines.alias("lines"))
    header = F.split(F.element_at("lines", 1), ",")
    values = F.when(F.size("lines") >= 2, F.split(F.element_at("lines", 2), ","))

    def field(name: str) -> Column:
        pos = F.array_position(header, F.lit(name))
        return F.when(pos > 0, F.try_element_at(values, pos.cast("int"))).alias(name)

    parsed = req.select("drop", F.lit(True).alias("has_request"), *[field(f) for f in REQUEST_FIELDS])
    return drops.join(parsed, "drop", "left").withColumn(
        "has_request", F.coalesce(F.col("has_request"), F.lit(False)))


def validate_requests_from(index: DataFrame, clients: DataFrame, projects: DataFrame,
                           orders: DataFrame, types: DataFrame) -> DataFrame:
    """Check each drop's request against the ledger; normalise its answers or reject it."""
    raw = parse_requests(index)
    known = clients.select(F.col("idclients").alias("client_id"), F.lit(True).alias("_client")).distinct()
    latest = latest_projects_from(clients, projects).select("client_id", "project_id")
    order_ok = orders.select(F.col("idorders").alias("order_id"),
                             F.col("projects_idprojects").alias("project_id"),
                             F.lit(True).alias("_order")).distinct()
    type_ok = types.select(F.col("idtypes").alias("form_type_id"),
                           F.col("projects_idprojects").alias("project_id"),
                           F.lit(True).alias("_type")).distinct()
    r = raw.select(
        "drop", "has_request",
        digits_or_null(F.col("client_id")).alias("client_id"),
        digits_or_null(F.col("order_id")).alias("order_id"),
        digits_or_null(F.col("form_type_id")).alias("form_type_id"),
        F.upper(F.col("state")).alias("state"),
        *[_yes_no(F.col(f)).alias(f) for f in ("rush", "van", "match", "quad")],
        F.when(F.upper(F.col("method")).isin("D", "P"), F.upper(F.col("method"))).alias("method"),
    )
    r = (r.join(known, "client_id", "left")
         .join(latest, "client_id", "left")
         .withColumn("project_id", F.when(F.col("_client"), F.col("project_id")))
         .join(order_ok, ["order_id", "project_id"], "left")
         .join(type_ok, ["form_type_id", "project_id"], "left"))
    reason = (F.when(~F.col("has_request"), F.lit("no_request"))
              .when(F.col("_client").isNull(), F.lit("unknown_client"))
              .when(F.col("project_id").isNull(), F.lit("no_project"))
              .when(F.col("order_id").isNull()
                    | ((F.col("order_id") != 0) & F.col("_order").isNull()), F.lit("unknown_order"))
              .when(F.col("_type").isNull(), F.lit("unknown_type"))
              .when(F.col("rush").isNull() | F.col("van").isNull() | F.col("match").isNull()
                    | F.col("quad").isNull(), F.lit("bad_answer"))
              .when(F.col("method").isNull(), F.lit("bad_method")))
    return r.select("drop", "client_id", "project_id", "order_id", "form_type_id", "state", "rush",
                    "van", "match", "quad", "method", reason.isNull().alias("accepted"),
                    reason.alias("reject_reason"))


def _scalar_max(df: DataFrame, column: str) -> int:
    """The largest value of a key column (0 for an empty table); one number to the driver."""
    value = df.agg(F.max(column).alias("m")).collect()[0].m
    return int(value) if value is not None else 0


DROP_LOG = ["drop", "client_id", "project_id", "method", "idpieces"]


def unregistered_files(files: DataFrame, drops: DataFrame, batches: DataFrame) -> DataFrame:
    """Landing files that intake has still to look at.

    These are all files of drops not in ``drops`` (``DROP_LOG`` columns), and the scans of
    registered digital drops whose path is not in ``batches``: they landed late.  The choice is
    made on paths alone, before any file is opened.
    """
    paths = files.select("path", F.regexp_extract("path", r"^intake/([^/]+)/", 1).alias("drop"))
    log = drops.select("drop", "method").distinct()
    open_drop = F.col("method").isNull()
    late = (F.col("method") == "D") & F.col("path").startswith(F.concat(F.lit("intake/"), "drop", F.lit("/scans/")))
    wanted = (paths.join(log, "drop", "left").filter(open_drop | late)
              .join(batches.select("path").filter("path is not null"), "path", "left_anti"))
    return files.join(bounded_broadcast(wanted.select("path").distinct()), "path", "left_semi")


class Intake:
    """Every intake step over one landing table and one ledger version.

    ``registered`` holds the drops (``DROP_LOG`` columns) that earlier runs registered.  Scans
    of such drops among ``files`` become further batches on the drop's order line.
    ``count=False`` leaves the pages of scans uncounted.
    """

    def __init__(self, files: DataFrame, ledger: dict[str, DataFrame],
                 as_of: datetime.date | str | None = None, registered: DataFrame | None = None,
                 count: bool = True):
        self.ledger = ledger
        self.as_of = as_of
        self.index = new = file_index(files, count=count)
        self.reopened = None
        if registered is not None:
            new = self.index.join(registered.select("drop"), "drop", "left_anti")
            self.reopened = (registered.select(*DROP_LOG).distinct()
                             .join(self.index.select("drop"), "drop", "left_semi").checkpoint(eager=True))
        self.requests = validate_requests_from(
            new, ledger["ledger_clients"], ledger["ledger_projects"], ledger["ledger_orders"],
            ledger["ledger_types"]).checkpoint(eager=True)
        self.accepted = self.requests.filter("accepted")
        self.drops = self.accepted.select("drop", "client_id", "project_id", "method")
        if self.reopened is not None:
            self.drops = self.drops.unionByName(self.reopened.drop("idpieces"))
        self._orders = self._parts = self._ranges = self._registered = None

    @classmethod
    def load(cls, spark: SparkSession, tables: str, as_of=None, count: bool = True) -> "Intake":
        t = Tables(spark, tables)
        ledger = {n: t(n) for n in ("ledger_clients", "ledger_projects", "ledger_orders",
                                    "ledger_types", "ledger_parts", "ledger_batches")}
        return cls(inbound_files(spark, tables, "path", "content"), ledger, as_of, count=count)

    def new_orders(self) -> DataFrame:
        if self._orders is None:
            ask = self.accepted.filter(F.col("order_id") == 0).select("drop", "project_id")
            start = _scalar_max(self.ledger["ledger_orders"], "idorders") + 1
            self._orders = sequential_ids(ask, ["drop"], "idorders", start=start).select(
                "drop", "idorders", F.col("project_id").alias("projects_idprojects"),
                as_of_date(self.as_of).alias("order_date"), F.lit(1).alias("digital"),
                F.lit(None).cast("date").alias("bill_date"), F.lit(None).cast("date").alias("paid_date"))
        return self._orders

    def new_parts(self) -> DataFrame:
        if self._parts is None:
            start = _scalar_max(self.ledger["ledger_parts"], "idpieces") + 1
            numbered = sequential_ids(self.accepted, ["drop"], "idpieces", start=start)
            orders = self.new_orders().select("drop", F.col("idorders").alias("_new_order"))
            self._parts = numbered.join(orders, "drop", "left").select(
                "drop", "idpieces",
                F.when(F.col("order_id") == 0, F.col("_new_order")).otherwise(F.col("order_id"))
                .alias("orders_idorders"),
                F.col("form_type_id").alias("types_idtypes"), "state",
                F.lit(0).alias("item_count"), F.lit(None).cast("string").alias("extras"),
                *[F.col(c).cast("int").alias(c) for c in ("rush", "van", "quad", "match")],
                F.lit(0).alias("destroy_files"), F.lit(0).alias("return_files"))
        return self._parts

    def scans(self) -> DataFrame:
        """Scan files of accepted digital drops, and late ones of registered drops."""
        digital = self.drops.filter(F.col("method") == "D").select("drop")
        return self.index.filter(F.col("kind") == "scan").join(digital, "drop", "left_semi")

    def manifest_entries(self) -> DataFrame:
        """Manifest rows of accepted paper drops, numbered in file order."""
        paper = self.accepted.filter(F.col("method") == "P").select("drop")
        manifests = self.index.filter(F.col("kind") == "manifest").join(paper, "drop", "left_semi")
        return manifest_rows(manifests)

    def id_ranges(self) -> DataFrame:
        """Per accepted drop: number of batches and its first and last batch id."""
        if self._ranges is None:
            n_scans = self.scans().groupBy("drop").agg(F.count(F.lit(1)).alias("_n_scan"))
            n_rows = self.manifest_entries().groupBy("drop").agg(F.count(F.lit(1)).alias("_n_row"))
            # one row per part meets the joins, however many batches it has
            highest = self.ledger["ledger_batches"].groupBy("parts_idparts").agg(F.max("idbatches").alias("idbatches"))
            project_max = (project_batches_from(self.ledger["ledger_orders"], self.ledger["ledger_parts"], highest)
                           .groupBy("project_id").agg(F.max("idbatches").alias("_project_max")))
            drops = (self.drops.join(n_scans, "drop", "left").join(n_rows, "drop", "left")
                     .join(project_max, "project_id", "left"))
            has = F.col("_project_max").isNotNull()
            n = F.coalesce(F.when(F.col("method") == "D", F.col("_n_scan")).otherwise(F.col("_n_row")),
                           F.lit(0)).cast("long")
            drops = drops.select(
                "drop", "client_id", n.alias("n_batches"),
                F.when(has, F.lit("project")).otherwise(F.lit("client")).alias("_space"),
                F.when(has, F.col("project_id")).otherwise(F.col("client_id")).alias("_space_id"),
                F.when(has, F.col("_project_max") + 1)
                .otherwise(F.col("client_id").cast("long") * F.lit(BATCH_ID_BASE) + 1).alias("_base"))
            before = prefix_sums(drops, ["_space", "_space_id", "drop"], "n_batches", "_before")
            first = before.groupBy("_space", "_space_id").agg(F.min("_before").alias("_first"))
            start = F.col("_base") + F.col("_before") - F.col("_first")
            self._ranges = (before.join(first, ["_space", "_space_id"])
                            .select("drop", "client_id", "n_batches", start.alias("start_id"),
                                    (start + F.col("n_batches") - 1).alias("end_id"))
                            .checkpoint(eager=True))
        return self._ranges

    def digital_batches(self) -> DataFrame:
        files = self.scans().select("drop", "path", "relpath", "extension", "pages")
        ranked = sequential_ids(files, ["drop", "relpath"], "_g", start=0)
        first = ranked.groupBy("drop").agg(F.min("_g").alias("_g0"))
        ident = (F.col("start_id") + F.col("_g") - F.col("_g0")).alias("idbatches")
        joined = ranked.join(bounded_broadcast(first.join(self._drop_keys(), "drop")), "drop")
        return joined.select(
            "drop", "path", ident, F.col("idpieces").alias("parts_idparts"),
            F.col("relpath").alias("client_filename"), F.col("relpath").alias("original_filename"),
            "extension", F.col("pages").alias("initial_item_count")
        ).select(*[c for c in ("drop", "path", "idbatches", "parts_idparts", "client_filename",
                               "original_filename")],
                 vendor_filename(F.col("idbatches"), F.col("extension")).alias("vendor_filename"),
                 "initial_item_count", *self._stamps())

    def physical_batches(self) -> DataFrame:
        rows = self.manifest_entries()
        ident = (F.col("start_id") + F.col("row_no") - 1).alias("idbatches")
        return rows.join(bounded_broadcast(self._drop_keys()), "drop").select(
            "drop", ident, F.col("idpieces").alias("parts_idparts"),
            F.col("batch_name").alias("client_filename"), F.col("batch_name").alias("original_filename")
        ).select("drop", "idbatches", "parts_idparts", "client_filename", "original_filename",
                 F.col("idbatches").cast("string").alias("vendor_filename"),
                 F.lit(None).cast("int").alias("initial_item_count"), *self._stamps())

    def _drop_keys(self) -> DataFrame:
        """(drop, start_id, idpieces): one row per drop that gets batches.

        The batch rows of a drop meet this through a size-checked broadcast, so
        a drop holding a third of all files is not one task of a shuffle join.
        """
        ranges = self.id_ranges().select("drop", "start_id")
        parts = self.new_parts().select("drop", "idpieces")
        if self.reopened is not None:
            parts = parts.unionByName(self.reopened.select("drop", "idpieces"))
        return ranges.join(parts, "drop")

    def _stamps(self) -> list[Column]:
        day = as_of_date(self.as_of)
        return [F.lit(None).cast("int").alias("final_item_count"), day.alias("submission_date"),
                day.alias("processed_date"), F.lit(None).cast("date").alias("return_date")]

    def registered(self) -> DataFrame:
        """Every new batch with its drop and, for scans, the landing path (checkpointed)."""
        if self._registered is None:
            paper = self.physical_batches().withColumn("path", F.lit(None).cast("string"))
            self._registered = (self.digital_batches().select("path", *BATCH_OUTPUT)
                                .unionByName(paper.select("path", *BATCH_OUTPUT))
                                .checkpoint(eager=True))
        return self._registered

    def new_batches(self) -> DataFrame:
        return self.registered().select(*BATCH_OUTPUT)

    def rename_manifest(self, output_root: str) -> DataFrame:
        root = output_root.rstrip("/")
        return self.registered().filter(F.col("path").isNotNull()).select(
            F.col("path").alias("source_path"),
            F.concat(F.lit(root + "/"), F.col("vendor_filename")).alias("target_path"), "idbatches")

    def paper_manifests(self) -> DataFrame:
        """Per paper batch: the ten-digit Batch ID and its Batch Name, for the vendor."""
        return self.registered().filter(F.col("path").isNull()).select(
            "drop", vendor_filename(F.col("idbatches")).alias("Batch ID"),
            F.col("client_filename").alias("Batch Name"), "idbatches")

    def drop_log(self) -> DataFrame:
        """The newly registered drops, as later runs need them (``DROP_LOG`` columns)."""
        return self.accepted.join(self.new_parts().select("drop", "idpieces"), "drop").select(*DROP_LOG)

    def summary(self) -> DataFrame:
        per_drop = self.new_batches().groupBy("drop").agg(
            F.min("idbatches").alias("first_id"), F.max("idbatches").alias("last_id"),
            F.count(F.lit(1)).alias("n_batches"),
            F.sum(F.col("initial_item_count").cast("long")).alias("_pages"))
        return self.drops.select("drop", "method").join(per_drop, "drop", "left").select(
            "drop", "method", "first_id", "last_id",
            F.coalesce(F.col("n_batches"), F.lit(0)).alias("n_batches"),
            F.when(F.col("method") == "D", F.coalesce(F.col("_pages"), F.lit(0)))
            .alias("total_pages"))

    def collisions(self) -> DataFrame:
        existing = self.ledger["ledger_batches"].select("idbatches").distinct()
        return self.registered().select("drop", "idbatches").join(existing, "idbatches").select(
            "drop", "idbatches")


# registered queries ---------------------------------------------------------------------

def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Each drop's request checked against the ledger, or the reason it is rejected."""
    return Intake.load(spark, tables, count=False).requests


def create_orders(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """New orders for accepted requests that ask for order 0."""
    return Intake.load(spark, tables, as_of, count=False).new_orders()


def create_parts(spark: SparkSession, tables: str) -> DataFrame:
    """One order line per accepted request."""
    return Intake.load(spark, tables, count=False).new_parts()


def next_batch_id(spark: SparkSession, tables: str) -> DataFrame:
    """The batch id range each accepted drop takes."""
    return Intake.load(spark, tables, count=False).id_ranges()


def count_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages of every scanned file in the intake drops."""
    return count_pages_from(file_index(inbound_files(spark, tables, "path", "content")))


def register_digital_batches(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """One batch per scanned file of accepted digital drops."""
    return Intake.load(spark, tables, as_of).digital_batches().select(*BATCH_OUTPUT)


def register_physical_batches(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """One batch per manifest row of accepted paper drops."""
    return Intake.load(spark, tables, as_of, count=False).physical_batches().select(*BATCH_OUTPUT)


def rename_manifest(spark: SparkSession, tables: str, output_root: str = "outbound") -> DataFrame:
    """Every registered scan paired with the vendor-side path it is copied to."""
    return Intake.load(spark, tables, count=False).rename_manifest(output_root)


def intake_summary(spark: SparkSession, tables: str) -> DataFrame:
    """First id, last id, batch count and pages of each accepted drop."""
    return Intake.load(spark, tables).summary()


def batch_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Per paper batch: the ten-digit Batch ID and Batch Name sent to the vendor."""
    return Intake.load(spark, tables, count=False).paper_manifests()


def batch_id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """New batch ids that already exist in the ledger."""
    return Intake.load(spark, tables, count=False).collisions()


LEDGER_TABLES = ["ledger_clients", "ledger_projects", "ledger_orders", "ledger_types", "ledger_parts",
                 "ledger_batches"]


def run_intake_job(spark: SparkSession, tables: str, out_root: str, as_of=None,
                   vendor_root: str = "outbound",
                   files: DataFrame | None = None) -> tuple[str | None, DataFrame]:
    """Register every drop not yet registered under ``out_root``; returns (version, new batches).

    Scans that landed after their drop was registered become further batches on the same order
    line.  Files registered before are not opened again.  When there is nothing to register and
    no new reject, nothing is published and the version is None.

    Reads the base ledger from ``tables`` plus every run already published
    under ``out_root``.  Writes the rejected requests, the appended orders,
    parts and batches (batches gain ``original_filename``), the rename
    manifest, one Batch ID / Batch Name CSV folder per paper drop, the per-drop
    summary and the intake log, then publishes them together.  Existing ledger
    rows are never rewritten.  ``files`` replaces the landing table when given.  After a stop
    nothing of the stopped run is published, so a rerun registers exactly the files no published
    run holds.
    """
    t = Tables(spark, tables)
    store = LedgerStore(spark, out_root)
    ledger = {n: store.read(n, base=t(n)) for n in LEDGER_TABLES}
    done = store.read("intake_log")
    landing = (files if files is not None else inbound_files(spark, tables, "path", "content")).select("path", "content")
    if done is not None:
        landing = unregistered_files(landing, done, store.read("intake_batches"))
    run = Intake(landing, ledger, as_of, registered=done)
    rejects = run.requests.filter(~F.col("accepted"))
    rejected_before = store.read("intake_rejects")
    if run.drops.isEmpty() and (rejects if rejected_before is None else rejects.exceptAll(rejected_before)).isEmpty():
        return None, run.new_batches()
    version = new_version()
    store.write(run.registered(), "intake_batches", version, sort_by=["idbatches"])
    batches = spark.read.parquet(store.path("intake_batches", version))
    store.write(rejects, "intake_rejects", version)
    store.write(run.new_orders().drop("drop"), "ledger_orders", version)
    store.write(run.new_parts().drop("drop"), "ledger_parts", version)
    store.write(batches.drop("drop", "path"), "ledger_batches", version)
    store.write(run.rename_manifest(vendor_root), "rename_manifest", version)
    place = (F.col("idbatches") - F.col("start_id") + 1).alias("row_no")
    write_csv(run.paper_manifests().join(bounded_broadcast(run.id_ranges().select("drop", "start_id")), "drop")
              .select("drop", "Batch ID", "Batch Name", place),
              store.path("batch_manifests", version), partition_by=["drop"], order_by="row_no",
              keep_order_column=False)
    store.write(run.summary(), "intake_summary", version)
    store.write(run.drop_log().withColumn("version", F.lit(version)), "intake_log", version)
    store.publish(version, ["intake_rejects", "rename_manifest", "intake_summary"],
                  appended=["ledger_orders", "ledger_parts", "ledger_batches", "intake_batches",
                            "intake_log"],
                  note="intake")
    return version, batches.select(*BATCH_OUTPUT)


def run_intake(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Register every intake drop and return every new batch, digital and paper.

    Runs the whole job - ledger appends, rename manifest, paper manifests,
    summary - into a new folder under the session's shared checkpoint folder;
    use ``run_intake_job`` to keep a ledger folder across runs.
    """
    root = f"{shared_dir(spark).rstrip('/')}/formledger-intake-{new_version()}"
    return run_intake_job(spark, tables, root, as_of)[1]


# Reference SQL for the request checks, written for DuckDB over inbound_files and
# the ledger tables.
def _field_sql(name: str) -> str:
    return f"CASE WHEN list_position(h, '{name}') > 0 THEN v[list_position(h, '{name}')] END AS {name}"


def _digits_sql(name: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, '[0-9]+') THEN TRY_CAST({name} AS BIGINT) END"


def _yn_sql(name: str) -> str:
    return f"CASE upper({name}) WHEN 'Y' THEN true WHEN 'N' THEN false END"


VALIDATE_REQUESTS_SQL = f"""
WITH f AS (SELECT path, regexp_extract(path, '^intake/([^/]+)/', 1) AS d FROM inbound_files),
drops AS (SELECT DISTINCT d FROM f WHERE d <> ''),
req AS (
  SELECT d, list_transform(string_split(decode(content), chr(10)),
                           lambda l: regexp_replace(l, chr(13) || '$', '')) AS lines
  FROM (SELECT regexp_extract(path, '^intake/([^/]+)/', 1) AS d, content FROM inbound_files
        WHERE regexp_full_match(path, 'intake/[^/]+/request[.]csv'))),
p AS (SELECT d, string_split(lines[1], ',') AS h,
             CASE WHEN len(lines) >= 2 THEN string_split(lines[2], ',') END AS v FROM req),
raw AS (SELECT d, {', '.join(_field_sql(x) for x in REQUEST_FIELDS)} FROM p),
r AS (
  SELECT drops.d, raw.d IS NOT NULL AS has_request,
         {_digits_sql('client_id')} AS client_id, {_digits_sql('order_id')} AS order_id,
         {_digits_sql('form_type_id')} AS form_type_id, upper(state) AS state,
         {_yn_sql('rush')} AS rush, {_yn_sql('van')} AS van, {_yn_sql('match')} AS "match",
         {_yn_sql('quad')} AS quad,
         CASE WHEN upper(method) IN ('D', 'P') THEN upper(method) END AS method
  FROM drops LEFT JOIN raw USING (d)),
lp AS (SELECT c.idclients AS client_id, max(p.idprojects) AS project_id
       FROM ledger_clients c JOIN ledger_projects p ON c.idclients = p.clients_idclients GROUP BY 1),
j AS (
  SELECT r.*, r.client_id IN (SELECT idclients FROM ledger_clients) AS client_ok,
         CASE WHEN r.client_id IN (SELECT idclients FROM ledger_clients) THEN lp.project_id END
           AS project_id
  FROM r LEFT JOIN lp USING (client_id)),
jj AS (
  SELECT j.*,
    EXISTS (SELECT 1 FROM ledger_orders o WHERE o.idorders = j.order_id
            AND o.projects_idprojects = j.project_id) AS order_ok,
    EXISTS (SELECT 1 FROM ledger_types t WHERE t.idtypes = j.form_type_id
            AND t.projects_idprojects = j.project_id) AS type_ok
  FROM j),
k AS (
  SELECT jj.*,
    CASE WHEN NOT has_request THEN 'no_request'
         WHEN NOT coalesce(client_ok, false) THEN 'unknown_client'
         WHEN project_id IS NULL THEN 'no_project'
         WHEN order_id IS NULL OR (order_id <> 0 AND NOT order_ok) THEN 'unknown_order'
         WHEN NOT type_ok THEN 'unknown_type'
         WHEN rush IS NULL OR van IS NULL OR "match" IS NULL OR quad IS NULL THEN 'bad_answer'
         WHEN method IS NULL THEN 'bad_method' END AS reject_reason
  FROM jj)
SELECT d AS "drop", client_id, project_id, order_id, form_type_id, state, rush, van, "match", quad,
       method, reject_reason IS NULL AS accepted, reject_reason
FROM k"""

CREATE_ORDERS_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL})
SELECT "drop", (SELECT coalesce(max(idorders), 0) FROM ledger_orders)
         + row_number() OVER (ORDER BY "drop") AS idorders,
       project_id AS projects_idprojects, current_date AS order_date, 1 AS digital,
       CAST(NULL AS DATE) AS bill_date, CAST(NULL AS DATE) AS paid_date
FROM v WHERE accepted AND order_id = 0"""

CREATE_PARTS_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL}),
o AS ({CREATE_ORDERS_SQL})
SELECT v."drop", (SELECT coalesce(max(idpieces), 0) FROM ledger_parts)
         + row_number() OVER (ORDER BY v."drop") AS idpieces,
       CASE WHEN v.order_id = 0 THEN o.idorders ELSE v.order_id END AS orders_idorders,
       v.form_type_id AS types_idtypes, v.state, 0 AS item_count, CAST(NULL AS VARCHAR) AS extras,
       CAST(v.rush AS INTEGER) AS rush, CAST(v.van AS INTEGER) AS van,
       CAST(v.quad AS INTEGER) AS quad, CAST(v."match" AS INTEGER) AS "match",
       0 AS destroy_files, 0 AS return_files
FROM v LEFT JOIN o ON v."drop" = o."drop" WHERE v.accepted"""
