"""Migration of the legacy ledger from its SQL text dump."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formledger.plans.migration import Migration, write_snapshot
from formledger.session import shared_dir
from formledger.sources.sinks import LedgerStore, new_version
from formledger.sources.sql_dump import read_sql_dump

# Columns of the legacy tables in the order in which a dump lists their values.
LEGACY_COLUMNS = {
    "ledger_contacts": "idcontacts long, name string, email string, work_phone string, cell_phone string, fax string, "
                       "added_date date, modified_date date",
    "ledger_billables": "idtable1 long, contacts_idcontacts long, billable_org string, billing_address string, city string, "
                        "state string, zip string, tax_status string, added_date date, modified_date date",
    "ledger_clients": "idclients long, org_name string, shipping_address string, city string, state string, zip string, "
                      "added_date timestamp, modified_date timestamp",
    "ledger_client_contacts": "clients_idclients long, contacts_idcontacts long, `order` int",
    "ledger_projects": "idprojects long, clients_idclients long, billable_idtable1 long, start_date date, end_date date, "
                       "order_frequency int, estimated_item_count int, notes string, added_date date, modified_date date, "
                       "invoice_date date",
    "ledger_types": "idtypes long, projects_idprojects long, type_name string, field_notes string, cost_rate decimal(4,2), "
                    "cost_to_noi decimal(5,3)",
    "ledger_orders": "idorders long, projects_idprojects long, order_date date, digital int, bill_date date, paid_date date",
    "ledger_parts": "idpieces long, orders_idorders long, types_idtypes long, state string, item_count int, extras string, "
                    "rush int, van int, quad int, `match` int, destroy_files int, return_files int",
    "ledger_batches": "idbatches long, parts_idparts long, client_filename string, vendor_filename string, "
                      "initial_item_count int, final_item_count int, submission_date date, processed_date date, return_date date",
}


def typed_table(rows: DataFrame, name: str) -> DataFrame:
    """The dumped rows of one legacy table with its columns and types; timestamps are UTC.

    A row with more or fewer values than the table has columns stops the job."""
    fields = T._parse_datatype_string(LEGACY_COLUMNS[name]).fields
    problem = F.concat(F.lit(f"{name}: expected {len(fields)} values, found "), F.size("cells").cast("string"))
    cells = F.when(F.size("cells") == len(fields), F.col("cells")).otherwise(F.raise_error(problem))

    def column(i: int, field: T.StructField):
        text = F.col("cells")[i]
        if isinstance(field.dataType, T.TimestampType):
            text = F.concat(text, F.lit("Z"))
        return text.cast(field.dataType).alias(field.name)

    return (rows.filter(F.col("table_name") == name).select(cells.alias("cells"))
            .select(*[column(i, field) for i, field in enumerate(fields)]))


def run_dump_migration_job(spark: SparkSession, dump: str, snapshot_root: str, as_of: datetime.date | None = None) -> DataFrame:
    """Migrate the ledger in the SQL dump at ``dump`` into a new snapshot; returns the dumped rows.

    The dump is parsed once, into a table with a folder per legacy table, from which the
    migration and the result are read.
    """
    parsed = f"{shared_dir(spark).rstrip('/')}/formledger-dump-{uuid.uuid4().hex}"
    read_sql_dump(spark, dump).write.partitionBy("table_name").parquet(parsed)
    rows = spark.read.schema("cells array<string>, table_name string").parquet(parsed).select("table_name", "cells")
    legacy = {name: typed_table(rows, name) for name in LEGACY_COLUMNS}
    write_snapshot(Migration(legacy), LedgerStore(spark, snapshot_root), new_version(), as_of)
    return rows
