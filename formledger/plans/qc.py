"""Quality control of keyed records against the geography files.

Each record gets fifteen flags (state, ZIP and county present and valid) and
seven combined fields (full street addresses, phones and dates).  The
geography lookups are small and fixed-size; they are broadcast after a size
check, so the records - by far the largest table - are never shuffled for QC.
Only partial counts cross the network when the flags are summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.functions.geo import county_label
from formledger.functions.ids import parse_batch_id
from formledger.functions.text import not_blank, or_empty, strip_ws
from formledger.operators.joins import bounded_broadcast, skew_safe_join
from formledger.plans.geography import (COUNTY_CODES_SQL, ZIP_LOOKUP_SQL, county_codes_from,
                                        county_lines_from, zip_lookup_from)
from formledger.schemas import COMBINED_FIELDS, QC_CHECKS, QC_FLAGS
from formledger.session import shared_dir
from formledger.sources.inbound import inbound_files
from formledger.sources.sinks import new_version
from formledger.sources.tables import Tables, spread

KEY = ["source_file", "row_no"]


class MissingColumn(ValueError):
    """The records lack a column that QC cannot run without."""


def require_columns(records: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in records.columns]
    if missing:
        raise MissingColumn(f"records have no {', '.join(missing)} column")


def _col_or_null(records: DataFrame, name: str) -> Column:
    return F.col(name) if name in records.columns else F.lit(None).cast("string")


def combined_field_columns(records: DataFrame) -> list[Column]:
    """The seven combined fields as Column expressions (NULL counts as '')."""
    def c(name: str) -> Column:
        return or_empty(_col_or_null(records, name))

    def street(a: str, b: str) -> Column:
        return strip_ws(F.concat(strip_ws(c(a)), F.lit(" "), strip_ws(c(b))))

    def phone(area: str, number: str) -> Column:
        if area in records.columns and number in records.columns:
            return F.concat(strip_ws(c(area)), strip_ws(c(number)))
        return F.lit(None).cast("string")

    def date(mm: str, dd: str, yy: str) -> Column:
        parts = [c(mm), c(dd), c(yy)]
        present = (parts[0] != "") & (parts[1] != "") & (parts[2] != "")
        return F.when(present, F.concat_ws("/", *parts))

    return [
        street("CurrentStreetAddress1", "CurrentStreetAddress2").alias("FullCurrentStreetAddress"),
        street("MailingAddress1", "MailingAddress2").alias("FullMailingStreetAddress"),
        street("PreviousStreetAddress1", "PreviousStreetAddress2").alias("FullPreviousStreetAddress"),
        phone("HomeAreaCode", "HomePhone").alias("FullHomePhone"),
        phone("MobilePhoneAreaCode", "MobilePhone").alias("FullMobilePhone"),
        date("DOBmm", "DOBdd", "DOByy").alias("FullDOB"),
        date("DateSignedmm", "Datesigneddd", "Datesignedyy").alias("FullDateSigned"),
    ]


def combined_fields_from(records: DataFrame) -> DataFrame:
    return records.select(*KEY, *combined_field_columns(records))


class Geography:
    """The broadcastable QC lookups: known states, and states and counties per ZIP."""

    def __init__(self, states: DataFrame, zips: DataFrame):
        self.states = states
        self.zips = zips

    @classmethod
    def from_files(cls, files: DataFrame, crosswalk: DataFrame) -> "Geography":
        lines = county_lines_from(files)
        # parsed once: the state set, the code check and the ZIP lookup all read it
        shared_dir(files.sparkSession)
        codes = county_codes_from(lines).checkpoint()
        states = codes.select("state").where(F.col("state") != "").distinct()
        zips = zip_lookup_from(crosswalk, codes)
        return cls(bounded_broadcast(states), bounded_broadcast(zips))

    @classmethod
    def load(cls, spark: SparkSession, tables: str) -> "Geography":
        return cls.from_files(inbound_files(spark, tables, "path", "content"),
                              Tables(spark, tables)("zip_crosswalk", "zip", "county"))


def flag_records(records: DataFrame, geo: Geography) -> DataFrame:
    """Add the fifteen QC flags to every record; rows and other columns are unchanged.

    With no current state, the other fourteen flags are NULL.  States are
    upper-cased but never trimmed, ZIPs match exactly, and CIS is never set.
    """
    require_columns(records, "CurrentState")
    df = records
    for prefix, state_col in (("c", "CurrentState"), ("m", "MailingState"), ("p", "PreviousState")):
        known = geo.states.select(F.col("state").alias(f"_{prefix}_state"),
                                  F.lit(True).alias(f"_{prefix}_known"))
        df = df.join(known, F.upper(_col_or_null(df, state_col)) == F.col(f"_{prefix}_state"), "left")
    for prefix, zip_col in (("c", "CurrentZip"), ("m", "MailingZip"), ("p", "PreviousZip")):
        z = geo.zips.select(F.col("zip").alias(f"_{prefix}_zip"),
                            F.col("states").alias(f"_{prefix}_states"),
                            F.col("counties").alias(f"_{prefix}_counties"))
        df = df.join(z, _col_or_null(df, zip_col) == F.col(f"_{prefix}_zip"), "left")

    def col(name: str) -> Column:
        return _col_or_null(records, name)

    ics = not_blank(col("CurrentState"))

    def gate(e: Column) -> Column:
        return F.when(ics, e)

    def exists(state: str, prefix: str) -> Column:
        return not_blank(col(state)) & F.coalesce(F.col(f"_{prefix}_known"), F.lit(False))

    def zip_in_state(state: str, prefix: str) -> Column:
        return F.coalesce(F.array_contains(F.col(f"_{prefix}_states"), F.upper(or_empty(col(state)))),
                          F.lit(False))

    has_county = "County" in records.columns
    county_flags = {
        "IC": gate(not_blank(col("County"))) if has_county else F.lit(None).cast("boolean"),
        "CZIC": gate(F.coalesce(F.array_contains(
            F.col("_c_counties"), county_label(col("County"), col("CurrentState"))), F.lit(False)))
        if has_county else F.lit(None).cast("boolean"),
    }
    flags = {
        "ICS": ics,
        "ICZ": gate(not_blank(col("CurrentZip"))),
        "IMS": gate(not_blank(col("MailingState"))),
        "IMZ": gate(not_blank(col("MailingZip"))),
        "IPS": gate(not_blank(col("PreviousState"))),
        "IPZ": gate(not_blank(col("PreviousZip"))),
        "ECS": gate(exists("CurrentState", "c")),
        "EMS": gate(exists("MailingState", "m")),
        "EPS": gate(exists("PreviousState", "p")),
        "CIS": F.lit(None).cast("boolean"),
        "CZIS": gate(zip_in_state("CurrentState", "c")),
        "MZIS": gate(zip_in_state("MailingState", "m")),
        "PZIS": gate(zip_in_state("PreviousState", "p")),
        **county_flags,
    }
    return df.select(*records.columns, *[flags[f].alias(f) for f in QC_FLAGS])


def qc_records(records: DataFrame, geo: Geography) -> DataFrame:
    """Flags plus combined fields on every record (all input columns kept)."""
    flagged = flag_records(records, geo)
    return flagged.select("*", *combined_field_columns(records))


def _records(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return spread(Tables(spark, tables)("keyed_records", *columns))


def run_qc(spark: SparkSession, tables: str) -> DataFrame:
    """Flag every keyed record and add its combined fields.

    Runs the whole job - a CSV per workbook and the report - into a new folder under the
    session's shared checkpoint folder; use ``run_qc_job`` to choose the folder.
    """
    root = f"{shared_dir(spark).rstrip('/')}/formledger-qc-{new_version()}"
    flagged, _ = _write_qc(spark, tables, root)
    return flagged.select(*KEY, *QC_FLAGS, *COMBINED_FIELDS)


def combined_fields(spark: SparkSession, tables: str) -> DataFrame:
    """The seven combined street address, phone and date fields of each record."""
    return combined_fields_from(_records(spark, tables))


def flag_counts(flagged: DataFrame, group: list[Column | str], count_name: str = "n_rows") -> DataFrame:
    """Rows and rows-with-flag-true per group, summed partially on each task."""
    return flagged.groupBy(*group).agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.count_if(F.col(f).eqNullSafe(True)).alias(f) for f in QC_FLAGS])


def qc_counts_from(flagged: DataFrame) -> DataFrame:
    return flag_counts(flagged, ["source_file"])


def qc_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per returned workbook: rows, and rows on which each of the fifteen flags is true."""
    records = _records(spark, tables, "source_file", *_FLAG_INPUTS)
    return qc_counts_from(flag_records(records, Geography.load(spark, tables)))


def checks_long(counts: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """Seven (check, included, valid) rows per input row of flag counts."""
    pairs = F.array(*[F.struct(F.lit(name).alias("check"), F.col(inc).alias("included"),
                               F.col(val).alias("valid")) for name, inc, val in QC_CHECKS])
    return counts.select(*keys, *extra, F.inline(pairs))


def qc_report_from(counts: DataFrame) -> DataFrame:
    return checks_long(counts, ["source_file"])


def qc_report(spark: SparkSession, tables: str) -> DataFrame:
    """Seven included-versus-valid check pairs per returned workbook."""
    records = _records(spark, tables, "source_file", *_FLAG_INPUTS)
    return qc_report_from(qc_counts_from(flag_records(records, Geography.load(spark, tables))))


# Columns the flags read; QC summaries project to these so the scan stays narrow.
_FLAG_INPUTS = ["CurrentState", "CurrentZip", "MailingState", "MailingZip", "PreviousState",
                "PreviousZip", "County"]


def batch_flag_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per parsed batch id (NULL is one group): records and flag counts."""
    records = _records(spark, tables, "Batch_ID", *_FLAG_INPUTS)
    flagged = flag_records(records, Geography.load(spark, tables))
    return flag_counts(flagged, [parse_batch_id(F.col("Batch_ID")).alias("batch_id")], "records")


def qc_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The seven QC check pairs per ledger batch, to spot badly keyed batches."""
    return checks_long(batch_flag_counts(spark, tables), ["batch_id"], ["records"])


def qc_by_client(spark: SparkSession, tables: str) -> DataFrame:
    """The seven QC check pairs per client, reached through batch, part, order and project.

    Records are first summed per batch id, so only one row per batch - not per
    record - meets the ledger joins; a batch holding a third of all records
    costs no more than any other.  Broken chains form the NULL client group.
    """
    t = Tables(spark, tables)
    per_batch = batch_flag_counts(spark, tables)
    batches = t("ledger_batches", "idbatches", "parts_idparts")
    owners = (t("ledger_parts", "idpieces", "orders_idorders")
              .join(t("ledger_orders", "idorders", "projects_idprojects"),
                    F.col("orders_idorders") == F.col("idorders"))
              .join(t("ledger_projects", "idprojects", "clients_idclients"),
                    F.col("projects_idprojects") == F.col("idprojects"))
              .select(F.col("idpieces").alias("parts_idparts"), F.col("clients_idclients").alias("client_id"))
              .join(batches.groupBy("parts_idparts").agg(F.count("*").alias("part_batches")), "parts_idparts"))
    chain = (skew_safe_join(batches, owners, ["parts_idparts"], row_id=["idbatches"], weight="part_batches")
             .select(F.col("idbatches").alias("batch_id"), "client_id"))
    with_client = per_batch.join(chain, "batch_id", "left")
    sums = with_client.groupBy("client_id").agg(
        F.sum("records").alias("records"), *[F.sum(f).alias(f) for f in QC_FLAGS])
    return checks_long(sums, ["client_id"], ["records"])


# Reference SQL for QC, written for DuckDB over keyed_records, inbound_files
# and zip_crosswalk.
_WS_RE2 = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g')"


def _nb(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


def _flags_sql() -> str:
    ics = _nb("k.CurrentState")
    kind = ("CASE upper(coalesce(k.CurrentState, '')) WHEN 'AK' THEN 'BOROUGH' "
            "WHEN 'LA' THEN 'PARISH' ELSE 'COUNTY' END")
    label = f"upper(coalesce(k.County, '') || ' ' || {kind} || ', ' || coalesce(k.CurrentState, ''))"

    def g(e: str) -> str:
        return f"CASE WHEN {ics} THEN ({e}) END"

    def zis(state: str, z: str) -> str:
        return f"coalesce(list_contains({z}.states, upper(coalesce(k.{state}, ''))), false)"

    return ",\n".join([
        f"{g(_nb('k.County'))} AS IC", f"{ics} AS ICS",
        f"{g(_nb('k.CurrentZip'))} AS ICZ", f"{g(_nb('k.MailingState'))} AS IMS",
        f"{g(_nb('k.MailingZip'))} AS IMZ", f"{g(_nb('k.PreviousState'))} AS IPS",
        f"{g(_nb('k.PreviousZip'))} AS IPZ",
        f"{g(_nb('k.CurrentState') + ' AND s1.state IS NOT NULL')} AS ECS",
        f"{g(_nb('k.MailingState') + ' AND s2.state IS NOT NULL')} AS EMS",
        f"{g(_nb('k.PreviousState') + ' AND s3.state IS NOT NULL')} AS EPS",
        "CAST(NULL AS BOOLEAN) AS CIS",
        f"{g(zis('CurrentState', 'z1'))} AS CZIS", f"{g(zis('MailingState', 'z2'))} AS MZIS",
        f"{g(zis('PreviousState', 'z3'))} AS PZIS",
        f"{g(f'coalesce(list_contains(z1.counties, {label}), false)')} AS CZIC",
    ])


def _combined_sql() -> str:
    def e(c: str) -> str:
        return f"coalesce(k.{c}, '')"

    def street(a: str, b: str) -> str:
        return _strip_sql(f"{_strip_sql(e(a))} || ' ' || {_strip_sql(e(b))}")

    def phone(a: str, b: str) -> str:
        return f"{_strip_sql(e(a))} || {_strip_sql(e(b))}"

    def date(a: str, b: str, c: str) -> str:
        return (f"CASE WHEN {e(a)} <> '' AND {e(b)} <> '' AND {e(c)} <> '' "
                f"THEN {e(a)} || '/' || {e(b)} || '/' || {e(c)} END")

    return ",\n".join([
        f"{street('CurrentStreetAddress1', 'CurrentStreetAddress2')} AS FullCurrentStreetAddress",
        f"{street('MailingAddress1', 'MailingAddress2')} AS FullMailingStreetAddress",
        f"{street('PreviousStreetAddress1', 'PreviousStreetAddress2')} AS FullPreviousStreetAddress",
        f"{phone('HomeAreaCode', 'HomePhone')} AS FullHomePhone",
        f"{phone('MobilePhoneAreaCode', 'MobilePhone')} AS FullMobilePhone",
        f"{date('DOBmm', 'DOBdd', 'DOByy')} AS FullDOB",
        f"{date('DateSignedmm', 'Datesigneddd', 'Datesignedyy')} AS FullDateSigned",
    ])


def _qc_base_sql() -> str:
    return f"""
WITH zl AS ({ZIP_LOOKUP_SQL}),
st AS ({COUNTY_STATES_SQL}),
flagged AS (
  SELECT k.source_file, k.row_no, k.Batch_ID,
  {_flags_sql()}
  FROM keyed_records k
  LEFT JOIN st s1 ON upper(k.CurrentState) = s1.state
  LEFT JOIN st s2 ON upper(k.MailingState) = s2.state
  LEFT JOIN st s3 ON upper(k.PreviousState) = s3.state
  LEFT JOIN zl z1 ON k.CurrentZip = z1.zip
  LEFT JOIN zl z2 ON k.MailingZip = z2.zip
  LEFT JOIN zl z3 ON k.PreviousZip = z3.zip)
"""


def _counts_sql(group: str, count_name: str) -> str:
    flags = ", ".join(f"count_if(coalesce({f}, false)) AS {f}" for f in QC_FLAGS)
    return f"SELECT {group}, count(*) AS {count_name}, {flags} FROM flagged GROUP BY ALL"


def _long_sql(inner: str, keys: str, extra: str = "") -> str:
    parts = " UNION ALL ".join(
        f"SELECT {keys}, {extra}'{name}' AS \"check\", {inc} AS included, {val} AS valid FROM c"
        for name, inc, val in QC_CHECKS)
    return f"{inner.rstrip()}, c AS ({{counts}}) {parts}"


COUNTY_STATES_SQL = f"SELECT DISTINCT state FROM ({COUNTY_CODES_SQL}) WHERE state <> ''"

RUN_QC_SQL = _qc_base_sql() + f"""
SELECT f.source_file, f.row_no, {', '.join('f.' + x for x in QC_FLAGS)},
{_combined_sql()}
FROM flagged f JOIN keyed_records k USING (source_file, row_no)
"""

COMBINED_FIELDS_SQL = f"SELECT k.source_file, k.row_no, {_combined_sql()} FROM keyed_records k"

QC_COUNTS_SQL = _qc_base_sql() + _counts_sql("source_file", "n_rows")

QC_REPORT_SQL = _long_sql(_qc_base_sql(), "source_file").replace(
    "{counts}", _counts_sql("source_file", "n_rows"))

_BATCH_ID_SQL = ("CASE WHEN regexp_full_match(trim(Batch_ID, ' '), '[0-9]+(\\.[0-9]*)?') "
                 "THEN TRY_CAST(regexp_extract(trim(Batch_ID, ' '), '^([0-9]+)', 1) AS BIGINT) END")

QC_BY_BATCH_SQL = _long_sql(_qc_base_sql(), "batch_id", "records, ").replace(
    "{counts}", _counts_sql(f"{_BATCH_ID_SQL} AS batch_id", "records"))

QC_BY_CLIENT_SQL = _long_sql(_qc_base_sql() + """,
chain AS (
  SELECT b.idbatches AS batch_id, p.clients_idclients AS client_id
  FROM ledger_batches b JOIN ledger_parts pt ON b.parts_idparts = pt.idpieces
  JOIN ledger_orders o ON pt.orders_idorders = o.idorders
  JOIN ledger_projects p ON o.projects_idprojects = p.idprojects),
fb AS (SELECT f.*, chain.client_id FROM
       (SELECT *, """ + _BATCH_ID_SQL + """ AS parsed_batch FROM flagged) f
       LEFT JOIN chain ON f.parsed_batch = chain.batch_id)""", "client_id", "records, ").replace(
    "{counts}", _counts_sql("client_id", "records").replace("FROM flagged", "FROM fb"))


def qc_export_from(records: DataFrame, geo: Geography) -> DataFrame:
    """The 67-column QC export of every record as text, plus source_file and row_no.

    Flags print as True, False or empty; columns the records lack (Batch_Name
    before returns) are empty; values are otherwise unchanged.
    """
    from formledger.schemas import QC_EXPORT_COLUMNS
    from formledger.sources.sinks import fixed_columns
    return fixed_columns(qc_records(records, geo), QC_EXPORT_COLUMNS, keep=["source_file", "row_no"])


def qc_export(spark: SparkSession, tables: str) -> DataFrame:
    """The QC export rows, as the per-workbook QC CSV files hold them."""
    return qc_export_from(_records(spark, tables), Geography.load(spark, tables))


def run_qc_job(spark: SparkSession, tables: str, out_root: str, records: DataFrame | None = None) -> DataFrame:
    """QC every keyed record; write the flagged records, one CSV folder per workbook and the report.

    Fails before writing anything when the records have no CurrentState
    column.  The export has the 67 QC columns (flags as True, False or empty)
    and is partitioned by workbook, so each workbook's rows are written by the
    tasks that hold them - no workbook is gathered into one task.  Returns the
    per-workbook report, which is also written.  ``records`` (e.g. from ``read_records_csv``
    or ``read_workbooks``) replaces the keyed_records table when given; columns it lacks are
    empty.
    """
    return _write_qc(spark, tables, out_root, records)[1]


def _write_qc(spark: SparkSession, tables: str, out_root: str, records: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Flag the records once and write them; the CSVs and the report are made from the written rows."""
    from formledger.schemas import QC_EXPORT_COLUMNS
    from formledger.sources.sinks import fixed_columns, write_csv

    if records is None:
        records = _records(spark, tables)
    require_columns(records, "CurrentState")
    geo = Geography.load(spark, tables)
    version = new_version()
    root = out_root.rstrip("/")
    qc_records(records, geo).write.mode("errorifexists").parquet(f"{root}/qc_records/v={version}")
    flagged = spark.read.parquet(f"{root}/qc_records/v={version}")
    write_csv(fixed_columns(flagged, [*QC_EXPORT_COLUMNS, "source_file"], keep=["row_no"]),
              f"{root}/qc_export/v={version}", partition_by=["source_file"], order_by="row_no",
              keep_order_column=False)
    report = qc_report_from(qc_counts_from(flagged))
    report.write.mode("errorifexists").parquet(f"{root}/qc_report/v={version}")
    return flagged, spark.read.parquet(f"{root}/qc_report/v={version}")
