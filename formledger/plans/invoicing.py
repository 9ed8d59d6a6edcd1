"""Billing the orders whose batches have all come back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.plans.returns import as_of_date
from formledger.session import shared_dir
from formledger.sources.sinks import LedgerStore, new_version
from formledger.sources.tables import Tables

MONEY = "decimal(25,2)"
LEDGER_TABLES = ("billables", "projects", "orders", "parts", "types", "batches")


@dataclass
class Billing:
    """What to bill in one version of the ledger: open orders with their state, and their lines per form type."""

    orders: DataFrame
    lines: DataFrame


def open_orders(billables: DataFrame, projects: DataFrame, orders: DataFrame, parts: DataFrame, types: DataFrame,
                batches: DataFrame) -> Billing:
    """Judge every order that is neither billed nor paid.

    ``status`` says what keeps an order from being billed: ``no_payer``, ``no_batches``, ``no_price``,
    ``waiting`` (a batch has no final count yet), else ``billed``.  Batches are summed per part before any
    join, so a part with a third of all batches is one row there.
    """
    due = orders.filter("bill_date is null and paid_date is null").select(
        F.col("idorders").cast("long").alias("order_id"), "projects_idprojects")
    per_part = batches.groupBy(F.col("parts_idparts").alias("idpieces")).agg(
        F.count("*").alias("n_batches"), F.count_if(F.col("final_item_count").isNull()).alias("batches_out"),
        F.coalesce(F.sum(F.col("final_item_count").cast("long")), F.lit(0)).alias("item_count"))
    names = types.select("idtypes", "type_name", "cost_rate")
    # one row per order and form type; a type's name and rate follow from its id
    lines = (parts.select("idpieces", F.col("orders_idorders").alias("order_id"), F.col("types_idtypes").alias("type_id"))
             .join(due.select("order_id"), "order_id", "left_semi").join(per_part, "idpieces").groupBy("order_id", "type_id")
             .agg(*[F.sum(c).alias(c) for c in ("n_batches", "batches_out", "item_count")])
             .join(names, F.col("type_id") == F.col("idtypes"), "left")
             .withColumn("amount", (F.col("item_count").cast("decimal(20,0)") * F.col("cost_rate")).cast(MONEY)))
    per_order = lines.groupBy("order_id").agg(
        *[F.sum(c).alias(c) for c in ("n_batches", "batches_out", "item_count")], F.sum("amount").cast(MONEY).alias("amount"),
        F.bool_or(F.col("cost_rate").isNull()).alias("no_price"))
    payers = projects.select("idprojects", "billable_idtable1").join(
        billables.select(F.col("idtable1").cast("long").alias("billable_id"), "billable_org"),
        F.col("billable_idtable1") == F.col("billable_id"))
    status = (F.when(F.col("billable_id").isNull(), "no_payer").when(F.col("n_batches").isNull(), "no_batches")
              .when(F.col("no_price"), "no_price").when(F.col("batches_out") > 0, "waiting").otherwise("billed"))
    judged = (due.join(payers, F.col("projects_idprojects") == F.col("idprojects"), "left").join(per_order, "order_id", "left")
              .withColumn("status", status))
    return Billing(judged.select(
        "order_id", "status", "billable_id", "billable_org",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_batches", "batches_out", "item_count")],
        F.when(F.col("status") == "billed", F.col("amount")).alias("amount")), lines)


def run_billing_job(spark: SparkSession, tables: str, out_root: str, as_of=None) -> DataFrame:
    """Bill every order that is ready, and return the state of every open order.

    Writes, under ``out_root``: ``billing_status``, one row per open order; ``invoices``, one row per billable with
    billed orders; ``invoice_lines``, one per order and form type with count, rate and amount; and the next
    ``ledger_orders`` version, in which billed orders have the day of the run as ``bill_date``.  All are published
    together at the end, and the next run starts from the orders published last, so an order is billed once,
    also when a run stops half way.
    """
    t, store, version = Tables(spark, tables), LedgerStore(spark, out_root), new_version()
    ledger = {name: store.read(f"ledger_{name}", base=t(f"ledger_{name}")) for name in LEDGER_TABLES}
    billing = open_orders(**ledger)
    store.write(billing.orders, "billing_status", version, sort_by=["order_id"])
    status = spark.read.parquet(store.path("billing_status", version))
    billed = status.filter("status = 'billed'")
    payer = billed.select("order_id", "billable_id", "billable_org")
    store.write(billing.lines.join(payer, "order_id").select(
        "billable_id", "order_id", "type_id", "type_name", "item_count", F.col("cost_rate").alias("rate"), "amount"),
        "invoice_lines", version, sort_by=["billable_id", "order_id", "type_id"])
    store.write(billed.groupBy("billable_id", "billable_org").agg(
        F.count("*").alias("n_orders"), F.sum("item_count").alias("item_count"), F.sum("amount").cast(MONEY).alias("amount"))
        .withColumn("invoice_date", as_of_date(as_of)), "invoices", version, sort_by=["billable_id"])
    orders = ledger["orders"]
    stamped = orders.join(billed.select(F.col("order_id").alias("idorders"), F.lit(True).alias("_billed")), "idorders", "left")
    kind = dict(orders.dtypes)["bill_date"]
    store.write(stamped.select(*[
        F.when(F.col("_billed"), as_of_date(as_of).cast(kind)).otherwise(F.col(c)).alias(c) if c == "bill_date" else F.col(c)
        for c in orders.columns]), "ledger_orders", version, sort_by=["idorders"])
    store.publish(version, ["ledger_orders"], appended=["billing_status", "invoices", "invoice_lines"], note="billing")
    return status


def run_billing(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Bill the ledger's open orders into a new folder under the session's shared checkpoint folder."""
    return run_billing_job(spark, tables, f"{shared_dir(spark).rstrip('/')}/formledger-billing-{new_version()}", as_of)


# Reference SQL for DuckDB over the ledger tables.
RUN_BILLING_SQL = """
WITH b AS (
  SELECT p.orders_idorders AS o, b.final_item_count AS n, t.cost_rate AS rate
  FROM ledger_batches b JOIN ledger_parts p ON b.parts_idparts = p.idpieces
  LEFT JOIN ledger_types t ON p.types_idtypes = t.idtypes),
s AS (
  SELECT o, count(*) AS n_batches, count(*) - count(n) AS batches_out, coalesce(sum(n), 0) AS items,
         count(*) > count(rate) AS no_price, sum(n::DECIMAL(20,0) * rate) AS money
  FROM b GROUP BY o),
j AS (
  SELECT o.idorders AS order_id, x.idtable1 AS billable_id, x.billable_org, s.*,
         CASE WHEN x.idtable1 IS NULL THEN 'no_payer' WHEN s.o IS NULL THEN 'no_batches' WHEN no_price THEN 'no_price'
              WHEN batches_out > 0 THEN 'waiting' ELSE 'billed' END AS status
  FROM ledger_orders o LEFT JOIN ledger_projects p ON o.projects_idprojects = p.idprojects
  LEFT JOIN ledger_billables x ON p.billable_idtable1 = x.idtable1 LEFT JOIN s ON s.o = o.idorders
  WHERE o.bill_date IS NULL AND o.paid_date IS NULL)
SELECT order_id, status, billable_id, billable_org, coalesce(n_batches, 0)::BIGINT AS n_batches,
       coalesce(batches_out, 0)::BIGINT AS batches_out, coalesce(items, 0)::BIGINT AS item_count,
       CASE WHEN status = 'billed' THEN money::DECIMAL(25,2) END AS amount
FROM j"""
