"""Quality control of record files as they arrive: headed CSV files and the crosswalk workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.operators.joins import bounded_broadcast
from formledger.plans.qc import Geography, qc_counts_from, qc_records, qc_report_from
from formledger.schemas import COMBINED_FIELDS, QC_EXPORT_COLUMNS, QC_FLAGS, SHEET_COLUMNS
from formledger.session import shared_dir
from formledger.sources.inbound import inbound_files
from formledger.sources.records_csv import decode_record_files
from formledger.sources.sinks import fixed_columns, new_version, write_csv
from formledger.sources.tables import Tables, spread
from formledger.sources.workbooks import open_sheets

CROSSWALK_WORKBOOK = "geo/zip_county.xlsx"

# Flags and combined fields that stay NULL when a file lacks one of these columns.
NEEDED_COLUMNS = {
    "IC": ["County"], "CZIC": ["County"], "FullHomePhone": ["HomeAreaCode", "HomePhone"],
    "FullMobilePhone": ["MobilePhoneAreaCode", "MobilePhone"],
}


def crosswalk_from_workbook(files: DataFrame, path: str = CROSSWALK_WORKBOOK) -> DataFrame:
    """``zip`` and ``county``: the first two columns of the crosswalk workbook among ``files``."""
    def cell(place: int):
        return F.coalesce(F.get("cells", F.lit(place)), F.lit(""))

    rows = open_sheets(files.filter(F.col("path") == path))
    # a crosswalk cut off in transfer must not pass as a short one
    checked = F.when(F.col("problem").isNull(), cell(0)).otherwise(
        F.raise_error(F.concat(F.lit("cannot read "), F.col("source_file"))).cast("string"))
    return rows.filter("row_no > 0 or problem is not null").select(checked.alias("zip"), cell(1).alias("county"))


def qc_record_files(files: DataFrame, geo: Geography) -> tuple[DataFrame, DataFrame]:
    """QC the CSV files among ``files``; returns the flagged records and the files set aside.

    A file without a CurrentState column is set aside whole, with the reason.
    """
    shared_dir(files.sparkSession)
    named = F.lower("path").endswith(".csv") & F.col("path").startswith("records/")
    rows = decode_record_files(spread(files.filter(named)), SHEET_COLUMNS).checkpoint()
    heads = rows.filter("row_no = 0").select("source_file", F.col("header").alias("_header"))
    usable = F.array_contains("_header", "CurrentState")
    aside = heads.filter(~usable).select("source_file", F.lit("no CurrentState column").alias("reason"))
    records = rows.filter("row_no > 0").drop("header").join(bounded_broadcast(heads.filter(usable)), "source_file")
    flagged = qc_records(records, geo)
    complete = {name: F.when(F.forall(F.array(*map(F.lit, needs)), lambda c: F.array_contains("_header", c)), F.col(name))
                for name, needs in NEEDED_COLUMNS.items()}
    return flagged.withColumns(complete).drop("_header"), aside


def run_file_qc_job(spark: SparkSession, files: DataFrame, county_files: DataFrame, out_root: str) -> DataFrame:
    """QC record files; write a CSV of 67 columns per file, the report and the files set aside.

    ``files`` lists the returned files with their content, ``county_files`` the landing folder with
    the county code file.  Returns the flagged records.
    """
    root = f"{out_root.rstrip('/')}/v={new_version()}"
    flagged, aside = qc_record_files(files, Geography.from_files(county_files, crosswalk_from_workbook(files)))
    write_csv(fixed_columns(flagged, [*QC_EXPORT_COLUMNS, "source_file"], keep=["row_no"]), f"{root}/qc_export",
              partition_by=["source_file"], order_by="row_no", keep_order_column=False)
    qc_report_from(qc_counts_from(flagged)).write.parquet(f"{root}/qc_report")
    aside.write.parquet(f"{root}/set_aside")
    return flagged


def qc_from_files(spark: SparkSession, tables: str) -> DataFrame:
    """QC the record files of the ``returned_files`` table, with the whole job's outputs in a new folder."""
    files = Tables(spark, tables)("returned_files", "path", "modificationTime", "content")
    flagged = run_file_qc_job(spark, files, inbound_files(spark, tables, "path", "content"),
                              f"{shared_dir(spark).rstrip('/')}/formledger-file-qc")
    return flagged.select("source_file", "row_no", *QC_FLAGS, *COMBINED_FIELDS)
