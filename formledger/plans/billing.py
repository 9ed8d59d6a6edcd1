"""Billing: one billable line per batch, and revenue and cost per client.

A line follows batch -> part -> form type (through the part, even when the type
belongs to another project) and part -> order -> project -> client.  The report
groups lines by client name, type name, order date and rate, exactly as the
office has always billed: same-name clients and same-day orders merge.

All joins are equi-joins between ledger tables.  The dimension tables (clients,
projects, orders, types, parts) are joined first; ``batches`` is the largest
table.  The report sums batches per part before joining, so a part holding a
third of all batches is one row in the join.  The per-batch lines join every
batch to the dimensions: broadcast when their size allows, otherwise a
shuffle join that salts the parts with the most batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.operators.joins import skew_safe_join
from formledger.sources.tables import Tables

LINE_COLUMNS = [
    "idbatches", "client_id", "client", "project_id", "order_id", "order_date", "part_id",
    "type_id", "type_name", "rate", "cost", "final_item_count",
]


def billing_lines_from(clients: DataFrame, projects: DataFrame, orders: DataFrame,
                       parts: DataFrame, types: DataFrame, batches: DataFrame) -> DataFrame:
    """Join each batch to its part, type, order, project and client (inner joins).

    The dimensions, one row per part, carry each part's batch count, so the
    join can salt a part holding a third of all batches instead of sending it
    to one task.
    """
    b = batches.select("idbatches", F.col("parts_idparts").alias("part_id"), "final_item_count")
    per_part = b.groupBy("part_id").agg(F.count(F.lit(1)).alias("_batches"))
    dims = _dimensions(clients, projects, orders, parts, types).join(per_part, "part_id")
    return skew_safe_join(b, dims, ["part_id"], row_id=["idbatches"], weight="_batches").select(
        *LINE_COLUMNS)


def _dimensions(clients: DataFrame, projects: DataFrame, orders: DataFrame, parts: DataFrame,
                types: DataFrame) -> DataFrame:
    """One row per part whose order, project, client and type exist."""
    c = clients.select(F.col("idclients").alias("client_id"), F.col("org_name").alias("client"))
    p = projects.select(F.col("idprojects").alias("project_id"),
                        F.col("clients_idclients").alias("client_id"))
    o = orders.select(F.col("idorders").alias("order_id"),
                      F.col("projects_idprojects").alias("project_id"), "order_date")
    pt = parts.select(F.col("idpieces").alias("part_id"), F.col("orders_idorders").alias("order_id"),
                      F.col("types_idtypes").alias("type_id"))
    t = types.select(F.col("idtypes").alias("type_id"), "type_name",
                     F.col("cost_rate").alias("rate"), F.col("cost_to_noi").alias("cost"))
    return c.join(p, "client_id").join(o, "project_id").join(pt, "order_id").join(t, "type_id")


def billing_report_by_part(clients: DataFrame, projects: DataFrame, orders: DataFrame,
                           parts: DataFrame, types: DataFrame, batches: DataFrame) -> DataFrame:
    """The report with batches summed per part before any join.

    Every line of a part shares its order, type and price, so summing the
    batches of each part first (a partial-then-final aggregation, safe for a
    part holding a third of all batches) leaves one row per part to join with
    the ledger dimensions.  The result equals ``billing_report_from`` over the
    per-batch lines.
    """
    per_part = batches.groupBy(F.col("parts_idparts").alias("part_id")).agg(
        F.sum(F.col("final_item_count").cast("long")).alias("final_item_count"))
    lines = per_part.join(_dimensions(clients, projects, orders, parts, types), "part_id")
    return billing_report_from(lines)


def billing_by_client_month_from(clients: DataFrame, projects: DataFrame, orders: DataFrame,
                                 parts: DataFrame, types: DataFrame, batches: DataFrame) -> DataFrame:
    """Item count, revenue and cost per client name and calendar month of the order date.

    Batches are summed per part first; each part's count is priced at its own
    type's rate and cost, exactly, and the products are summed per month.
    NULL counts are skipped; a month with only NULL counts has NULL totals.
    """
    per_part = batches.groupBy(F.col("parts_idparts").alias("part_id")).agg(
        F.sum(F.col("final_item_count").cast("long")).alias("part_count"))
    lines = per_part.join(_dimensions(clients, projects, orders, parts, types), "part_id")
    count = F.col("part_count")
    return lines.groupBy("client", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(count).alias("item_count"),
        F.sum(_exact_product(count, F.col("rate"), 25, 2)).cast("decimal(35,2)").alias("total"),
        F.sum(_exact_product(count, F.col("cost"), 26, 3)).cast("decimal(36,3)").alias("total_cost"),
    )


def billing_by_client_month(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and cost per client and month, the figures invoices are cut from."""
    return billing_by_client_month_from(**_ledger_frames(Tables(spark, tables))).orderBy(
        "month", "client")


def billing_report_from(lines: DataFrame) -> DataFrame:
    """Group billable lines into the report; money stays exact decimal.

    ``order_id`` and ``cost`` come from the group's line with the lowest
    (order id, type id), which makes the report deterministic.  The grouping is a
    partial-then-final aggregation, so a client with a huge share of the lines
    is pre-combined on every map task before the shuffle.
    """
    pick = F.min(F.struct(F.col("order_id"), F.col("type_id"), F.col("cost")))
    grouped = lines.groupBy("client", "type_name", "order_date", "rate").agg(
        F.sum(F.col("final_item_count").cast("long")).alias("item_count"),
        pick.alias("first_line"),
    )
    item_count = F.col("item_count")
    return grouped.select(
        "client",
        "type_name",
        F.col("first_line.order_id").alias("order_id"),
        "order_date",
        item_count,
        "rate",
        _exact_product(item_count, F.col("rate"), 25, 2).alias("total"),
        F.col("first_line.cost").alias("cost"),
        _exact_product(item_count, F.col("first_line.cost"), 26, 3).alias("total_cost"),
    )


def _exact_product(count: Column, price: Column, precision: int, scale: int) -> Column:
    return (count.cast("decimal(20,0)") * price).cast(f"decimal({precision},{scale})")


def sort_billing_report(report: DataFrame) -> DataFrame:
    """Ascending order date; the other keys break ties so output is stable."""
    return report.orderBy("order_date", "client", "type_name", "rate")


def _ledger_frames(t: Tables, batches: DataFrame | None = None):
    return dict(
        clients=t("ledger_clients", "idclients", "org_name"),
        projects=t("ledger_projects", "idprojects", "clients_idclients"),
        orders=t("ledger_orders", "idorders", "projects_idprojects", "order_date"),
        parts=t("ledger_parts", "idpieces", "orders_idorders", "types_idtypes"),
        types=t("ledger_types", "idtypes", "type_name", "cost_rate", "cost_to_noi"),
        batches=batches if batches is not None else t(
            "ledger_batches", "idbatches", "parts_idparts", "final_item_count"),
    )


def billing_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One billable line per batch whose whole chain exists."""
    return billing_lines_from(**_ledger_frames(Tables(spark, tables)))


def billing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Item count, revenue and cost per client, type, order date and rate, by date."""
    return sort_billing_report(billing_report_by_part(**_ledger_frames(Tables(spark, tables))))


def latest_projects_from(clients: DataFrame, projects: DataFrame) -> DataFrame:
    """Each client's highest project id and its number of projects."""
    c = clients.select(F.col("idclients").alias("client_id"))
    p = projects.select(F.col("clients_idclients").alias("client_id"), "idprojects")
    return c.join(p, "client_id").groupBy("client_id").agg(
        F.max("idprojects").alias("project_id"), F.count(F.lit(1)).alias("n_projects"))


def billing_report_migrated(spark: SparkSession, tables: str) -> DataFrame:
    """The report as the migrated ledger can compute it: each client reaches only
    its latest project, so lines through older projects drop out."""
    t = Tables(spark, tables)
    frames = _ledger_frames(t)
    latest = latest_projects_from(frames["clients"], frames["projects"])
    frames["projects"] = latest.select(F.col("project_id").alias("idprojects"),
                                       F.col("client_id").alias("clients_idclients"))
    return sort_billing_report(billing_report_by_part(**frames))


def billing_report_for_batches(spark: SparkSession, tables: str, batches: DataFrame) -> DataFrame:
    """The report over another version of the batch ledger (e.g. after returns)."""
    return sort_billing_report(billing_report_by_part(
        **_ledger_frames(Tables(spark, tables), batches=batches)))


# Reference SQL for the report, written for DuckDB over the ledger tables.
BILLING_LINES_SQL = """
SELECT b.idbatches, c.idclients AS client_id, c.org_name AS client, p.idprojects AS project_id,
       o.idorders AS order_id, o.order_date, pt.idpieces AS part_id, t.idtypes AS type_id,
       t.type_name, t.cost_rate AS rate, t.cost_to_noi AS cost, b.final_item_count
FROM ledger_clients c
JOIN ledger_projects p ON p.clients_idclients = c.idclients
JOIN ledger_orders o ON o.projects_idprojects = p.idprojects
JOIN ledger_parts pt ON pt.orders_idorders = o.idorders
JOIN ledger_types t ON pt.types_idtypes = t.idtypes
JOIN ledger_batches b ON pt.idpieces = b.parts_idparts
"""

REPORT_SQL_TEMPLATE = """
WITH lines AS ({lines}),
g AS (
  SELECT client, type_name, order_date, rate,
         CAST(sum(final_item_count) AS BIGINT) AS item_count,
         min(struct_pack(order_id := order_id, type_id := type_id, cost := cost)) AS first_line
  FROM lines GROUP BY client, type_name, order_date, rate)
SELECT client, type_name, first_line.order_id AS order_id, order_date, item_count, rate,
       CAST(item_count * rate AS DECIMAL(25,2)) AS total, first_line.cost AS cost,
       CAST(item_count * first_line.cost AS DECIMAL(26,3)) AS total_cost
FROM g ORDER BY order_date, client, type_name, rate
"""

BILLING_REPORT_SQL = REPORT_SQL_TEMPLATE.format(lines=BILLING_LINES_SQL)

BILLING_REPORT_MIGRATED_SQL = REPORT_SQL_TEMPLATE.format(lines=BILLING_LINES_SQL.replace(
    "JOIN ledger_projects p ON p.clients_idclients = c.idclients",
    "JOIN (SELECT clients_idclients, max(idprojects) AS idprojects FROM ledger_projects "
    "WHERE clients_idclients IN (SELECT idclients FROM ledger_clients) GROUP BY 1) p "
    "ON p.clients_idclients = c.idclients"))

BILLING_BY_CLIENT_MONTH_SQL = f"""
WITH lines AS ({BILLING_LINES_SQL})
SELECT client, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(final_item_count) AS BIGINT) AS item_count,
       CAST(sum(CAST(final_item_count * rate AS DECIMAL(25,2))) AS DECIMAL(35,2)) AS total,
       CAST(sum(CAST(final_item_count * cost AS DECIMAL(26,3))) AS DECIMAL(36,3)) AS total_cost
FROM lines GROUP BY 1, 2 ORDER BY 2, 1
"""
