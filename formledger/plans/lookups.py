"""Ledger lookups used by intake: clients, their orders, form types and batches.

These replace one-client-at-a-time lookups with set-based joins over every
client, so one job answers them for all intake drops at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.operators.joins import skew_safe_join
from formledger.plans.billing import latest_projects_from
from formledger.sources.tables import Tables


def list_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Id and name of every client; names keep their trailing spaces."""
    t = Tables(spark, tables)
    return t("ledger_clients").select(F.col("idclients").alias("client_id"), "org_name")


def project_orders_from(projects: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of existing projects; orphan orders are left out (semi join)."""
    p = projects.select(F.col("idprojects").alias("project_id"))
    o = orders.select(F.col("projects_idprojects").alias("project_id"),
                      F.col("idorders").alias("order_id"), "order_date")
    return o.join(p, "project_id", "left_semi")


def project_orders(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return project_orders_from(t("ledger_projects", "idprojects"),
                               t("ledger_orders", "idorders", "projects_idprojects", "order_date"))


def project_form_types_from(projects: DataFrame, types: DataFrame) -> DataFrame:
    """Form types of existing projects (semi join)."""
    p = projects.select(F.col("idprojects").alias("project_id"))
    ty = types.select(F.col("projects_idprojects").alias("project_id"),
                      F.col("idtypes").alias("type_id"), "type_name")
    return ty.join(p, "project_id", "left_semi")


def project_form_types(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return project_form_types_from(t("ledger_projects", "idprojects"),
                                   t("ledger_types", "idtypes", "projects_idprojects", "type_name"))


def latest_part_from(parts: DataFrame) -> DataFrame:
    """Highest part id and number of parts of each order (orphan orders too)."""
    return parts.groupBy(F.col("orders_idorders").alias("order_id")).agg(
        F.max("idpieces").alias("latest_part_id"), F.count(F.lit(1)).alias("n_parts"))


def latest_part(spark: SparkSession, tables: str) -> DataFrame:
    return latest_part_from(Tables(spark, tables)("ledger_parts", "idpieces", "orders_idorders"))


def latest_project(spark: SparkSession, tables: str) -> DataFrame:
    """Each client's highest-numbered project: the one the new ledger links it to."""
    t = Tables(spark, tables)
    return latest_projects_from(t("ledger_clients", "idclients"),
                                t("ledger_projects", "idprojects", "clients_idclients"))


def project_batches_from(orders: DataFrame, parts: DataFrame, batches: DataFrame) -> DataFrame:
    """(project_id, idbatches) for every batch whose part and order exist."""
    o = orders.select(F.col("idorders").alias("order_id"),
                      F.col("projects_idprojects").alias("project_id"))
    pt = parts.select(F.col("idpieces").alias("part_id"), F.col("orders_idorders").alias("order_id"))
    b = batches.select("idbatches", F.col("parts_idparts").alias("part_id"))
    sizes = b.groupBy("part_id").agg(F.count("*").alias("part_batches"))
    # a part can hold a third of all batches, so its join key is split by its size
    return skew_safe_join(b, pt.join(o, "order_id").join(sizes, "part_id"), ["part_id"], row_id=["idbatches"],
                          weight="part_batches").select("project_id", "idbatches")


def client_batches_from(clients: DataFrame, projects: DataFrame, orders: DataFrame,
                        parts: DataFrame, batches: DataFrame) -> DataFrame:
    """Batches under each client's current (highest) project."""
    current = latest_projects_from(clients, projects).select("client_id", "project_id")
    return (project_batches_from(orders, parts, batches).join(current, "project_id")
            .select("client_id", "project_id", "idbatches"))


def client_batches(spark: SparkSession, tables: str) -> DataFrame:
    """The batch set that decides each client's next batch id."""
    t = Tables(spark, tables)
    return client_batches_from(
        t("ledger_clients", "idclients"),
        t("ledger_projects", "idprojects", "clients_idclients"),
        t("ledger_orders", "idorders", "projects_idprojects"),
        t("ledger_parts", "idpieces", "orders_idorders"),
        t("ledger_batches", "idbatches", "parts_idparts"))


# Reference SQL for the lookups, written for DuckDB over the ledger tables.
LIST_CLIENTS_SQL = "SELECT idclients AS client_id, org_name FROM ledger_clients"

PROJECT_ORDERS_SQL = """
SELECT projects_idprojects AS project_id, idorders AS order_id, order_date
FROM ledger_orders WHERE projects_idprojects IN (SELECT idprojects FROM ledger_projects)
"""

PROJECT_FORM_TYPES_SQL = """
SELECT projects_idprojects AS project_id, idtypes AS type_id, type_name
FROM ledger_types WHERE projects_idprojects IN (SELECT idprojects FROM ledger_projects)
"""

LATEST_PART_SQL = """
SELECT orders_idorders AS order_id, max(idpieces) AS latest_part_id, count(*) AS n_parts
FROM ledger_parts GROUP BY orders_idorders
"""

LATEST_PROJECT_SQL = """
SELECT c.idclients AS client_id, max(p.idprojects) AS project_id, count(*) AS n_projects
FROM ledger_clients c JOIN ledger_projects p ON c.idclients = p.clients_idclients
GROUP BY c.idclients
"""

CLIENT_BATCHES_SQL = """
WITH cur AS (
  SELECT c.idclients AS client_id, max(p.idprojects) AS project_id
  FROM ledger_clients c JOIN ledger_projects p ON c.idclients = p.clients_idclients
  GROUP BY c.idclients)
SELECT cur.client_id, cur.project_id, b.idbatches
FROM cur
JOIN ledger_orders o ON o.projects_idprojects = cur.project_id
JOIN ledger_parts pt ON pt.orders_idorders = o.idorders
JOIN ledger_batches b ON b.parts_idparts = pt.idpieces
"""
