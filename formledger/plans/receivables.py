"""Open receivables: what each billable organisation owes for orders billed but not paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.sources.tables import Tables


def open_receivables_from(billables: DataFrame, projects: DataFrame, orders: DataFrame, parts: DataFrame,
                          types: DataFrame, batches: DataFrame) -> DataFrame:
    """Open orders, their oldest bill date, item count and amount per billable organisation.

    Open orders whose project or billable is missing share one row without a billable, so no
    money is lost.  Counts are summed per part, then per order, project and billable, each before
    the next join, so a part or an order with a third of all batches is one row there.
    """
    unpaid = orders.filter("bill_date is not null and paid_date is null").select(
        F.col("idorders").alias("order_id"), F.col("projects_idprojects").alias("idprojects"), "bill_date")
    per_part = batches.groupBy(F.col("parts_idparts").alias("idpieces")).agg(
        F.sum(F.col("final_item_count").cast("long")).alias("items"))
    per_type = (parts.select("idpieces", F.col("orders_idorders").alias("order_id"), F.col("types_idtypes").alias("idtypes"))
                .join(unpaid.select("order_id"), "order_id", "left_semi").join(per_part, "idpieces")
                .groupBy("order_id", "idtypes").agg(F.sum("items").alias("items")))
    amount = (F.col("items").cast("decimal(20,0)") * F.col("cost_rate")).cast("decimal(25,2)")
    per_order = (per_type.join(types.select("idtypes", "cost_rate"), "idtypes", "left").groupBy("order_id")
                 .agg(F.sum("items").alias("items"), F.sum(amount).alias("amount")))

    def sums(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("orders").alias("orders"), F.min("bill_date").alias("bill_date"),
                                     F.sum("items").alias("items"),
                                     F.sum("amount").cast("decimal(25,2)").alias("amount"))

    per_project = sums(unpaid.join(per_order, "order_id", "left").withColumn("orders", F.lit(1).cast("long")), "idprojects")
    per_billable = sums(per_project.join(projects.select("idprojects", F.col("billable_idtable1").alias("named")),
                                         "idprojects", "left"), "named")
    owners = billables.select(F.col("idtable1").alias("billable_id"), "billable_org")
    owed = sums(per_billable.join(owners, F.col("named") == F.col("billable_id"), "left"), "billable_id", "billable_org")
    return owed.select("billable_id", "billable_org", F.col("orders").alias("open_orders"),
                       F.col("bill_date").alias("oldest_bill_date"), F.coalesce("items", F.lit(0)).alias("item_count"),
                       F.coalesce("amount", F.lit(0)).cast("decimal(25,2)").alias("amount"))


def open_receivables(spark: SparkSession, tables: str) -> DataFrame:
    """What each billable organisation owes, from the ledger tables."""
    t = Tables(spark, tables)
    return open_receivables_from(*[t(f"ledger_{name}") for name in (
        "billables", "projects", "orders", "parts", "types", "batches")])


OPEN_RECEIVABLES_SQL = """
WITH lines AS (
  SELECT p.orders_idorders AS o, coalesce(b.final_item_count, 0)::BIGINT AS n,
         coalesce(b.final_item_count::DECIMAL(20,0) * t.cost_rate, 0) AS money
  FROM ledger_batches b JOIN ledger_parts p ON b.parts_idparts = p.idpieces
  LEFT JOIN ledger_types t ON p.types_idtypes = t.idtypes),
due AS (
  SELECT o.idorders, o.bill_date, x.idtable1, x.billable_org
  FROM ledger_orders o LEFT JOIN ledger_projects j ON o.projects_idprojects = j.idprojects
  LEFT JOIN ledger_billables x ON j.billable_idtable1 = x.idtable1
  WHERE o.bill_date IS NOT NULL AND o.paid_date IS NULL)
SELECT idtable1 AS billable_id, billable_org, count(DISTINCT idorders) AS open_orders,
       min(bill_date) AS oldest_bill_date, coalesce(sum(n), 0)::BIGINT AS item_count,
       coalesce(sum(money), 0)::DECIMAL(25,2) AS amount
FROM due LEFT JOIN lines ON due.idorders = lines.o GROUP BY ALL
"""
