"""Migration of the legacy ledger (nine tables) into the normalised ledger.

Users and addresses are new entities built from distinct values; their keys
are numbered in a fixed order (NULLs first, text by code point) with the
range-partitioned numbering of ``formledger.operators.keys``, so the same input
always gets the same keys however it is partitioned.  Contacts, billables,
projects and clients keep their legacy ids and find their new references by
plain equality joins - NULL never matches NULL, and text compares exactly -
so rows with NULL or mismatched parts drop out; ``dropped_rows`` lists them.
Integer flags become booleans: 0 is false and anything else, NULL included,
is true.

Every step is a join, a distinct or a projection; Spark shuffles each on its
keys.  Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.operators import integrity
from formledger.operators.joins import grid_join
from formledger.operators.keys import sequential_ids
from formledger.plans.billing import latest_projects_from
from formledger.session import shared_dir
from formledger.sources.sinks import LedgerStore, new_version
from formledger.sources.tables import Tables

LEGACY_TABLES = [
    "ledger_contacts", "ledger_billables", "ledger_clients", "ledger_client_contacts",
    "ledger_projects", "ledger_types", "ledger_orders", "ledger_parts", "ledger_batches",
]

TARGET_TABLES = [
    "user", "address", "contact", "billable", "project", "client", "client_contact",
    "form_type", "order", "part", "batch",
]

# Migrated tables whose rows are found through other migrated tables.
BUILT_FROM = {
    "contact": ["user"],
    "billable": ["user", "contact", "address"],
    "project": ["billable"],
    "client": ["address"],
}

# Migrated tables whose new keys come from ``sequential_ids``, which checkpoints them.
NUMBERED = {"user", "address", "client_contact"}

ADDRESS_KEY = ["street1", "city", "state", "zipcode"]


def legacy_flag(c: Column) -> Column:
    """Legacy integer flag to boolean: 0 is false; any other value, NULL included, is true."""
    return F.when(c == F.lit(0), F.lit(False)).otherwise(F.lit(True))


class Migration:
    """The migrated ledger, built lazily from the nine legacy tables."""

    def __init__(self, legacy: dict[str, DataFrame]):
        self.legacy = legacy
        self._users: DataFrame | None = None
        self._addresses: DataFrame | None = None
        self._written: dict[str, DataFrame] = {}

    @classmethod
    def load(cls, spark: SparkSession, tables: str) -> "Migration":
        t = Tables(spark, tables)
        return cls({name: t(name) for name in LEGACY_TABLES})

    # new entities -----------------------------------------------------------------
    def user_values(self) -> DataFrame:
        return self.legacy["ledger_contacts"].select("name", "email").distinct()

    def users(self) -> DataFrame:
        if self._users is None:
            self._users = sequential_ids(self.user_values(), ["name", "email"]).select("id", "name", "email")
        return self._users

    def address_values(self) -> DataFrame:
        """Distinct billing addresses (``_part`` 0), then client shipping addresses not already among them (1)."""
        billing = (self.legacy["ledger_billables"]
                   .select(F.col("billing_address").alias("street1"), "city", "state",
                           F.col("zip").alias("zipcode")).distinct())
        shipping = (self.legacy["ledger_clients"]
                    .select(F.col("shipping_address").alias("street1"), "city", "state",
                            F.col("zip").alias("zipcode")).distinct())
        new = shipping.alias("s").join(
            billing.alias("b"), [F.col(f"s.{k}") == F.col(f"b.{k}") for k in ADDRESS_KEY], "left_anti")
        return billing.withColumn("_part", F.lit(0)).unionByName(new.withColumn("_part", F.lit(1)))

    def addresses(self) -> DataFrame:
        if self._addresses is None:
            numbered = sequential_ids(self.address_values(), ["_part", *ADDRESS_KEY])
            self._addresses = numbered.select(
                "id", "street1", F.lit(None).cast("string").alias("street2"), "city", "state",
                "zipcode")
        return self._addresses

    # tables keeping legacy ids ------------------------------------------------------
    def contacts(self) -> DataFrame:
        c = self.legacy["ledger_contacts"].alias("c")
        u = self.table("user").alias("u")
        return (c.join(u, (F.col("c.name") == F.col("u.name")) & (F.col("c.email") == F.col("u.email")))
                .select(F.col("c.idcontacts").alias("id"), F.col("u.id").alias("user_id"),
                        *[F.col(f"c.{x}").alias(x) for x in (
                            "work_phone", "cell_phone", "fax", "added_date", "modified_date")])
                .distinct())

    def billables(self) -> DataFrame:
        b = self.legacy["ledger_billables"].alias("b")
        c = self.legacy["ledger_contacts"].alias("c")
        u = self.table("user").alias("u")
        n = self.table("contact").select("id", "user_id").alias("n")
        a = self.table("address").alias("a")
        joined = (b.join(c, F.col("c.idcontacts") == F.col("b.contacts_idcontacts"))
                  .join(u, (F.col("u.email") == F.col("c.email")) & (F.col("u.name") == F.col("c.name")))
                  .join(n, F.col("n.user_id") == F.col("u.id"))
                  .join(a, (F.col("a.street1") == F.col("b.billing_address"))
                        & (F.col("a.city") == F.col("b.city")) & (F.col("a.state") == F.col("b.state"))
                        & (F.col("a.zipcode") == F.col("b.zip"))))
        return joined.select(
            F.col("b.idtable1").alias("id"), F.col("n.id").alias("contact_id"),
            F.col("a.id").alias("address_id"), F.col("b.tax_status").alias("tax_status"),
            F.col("b.added_date").alias("added_date"), F.col("b.modified_date").alias("modified_date"),
            F.col("b.billable_org").alias("org_name")).distinct()

    def projects(self) -> DataFrame:
        """Each project once per new billable with the organisation name of its old one.

        A name can stand for many billables and many projects, so their pairs are spread over tasks."""
        named = self.legacy["ledger_billables"].select(F.col("idtable1").alias("billable_idtable1"),
                                                       F.col("billable_org").alias("org_name"))
        old = self.legacy["ledger_projects"].select(F.col("idprojects").alias("id"), "billable_idtable1").join(
            named, "billable_idtable1").distinct()
        new = self.table("billable").select(F.col("id").alias("billable_id"), "org_name").distinct()
        pairs = grid_join(old, new, "org_name").drop("org_name").distinct()
        columns = ["start_date", "end_date", "order_frequency", "estimated_item_count", "notes", "added_date", "modified_date",
                   "invoice_date"]
        rows = self.legacy["ledger_projects"].select(F.col("idprojects").alias("id"), "billable_idtable1", *columns)
        return rows.join(pairs, ["id", "billable_idtable1"]).select("id", "billable_id", *columns).distinct()

    def latest_projects(self) -> DataFrame:
        return latest_projects_from(self.legacy["ledger_clients"], self.legacy["ledger_projects"])

    def clients(self) -> DataFrame:
        c = self.legacy["ledger_clients"].alias("c")
        a = self.table("address").select("id", *ADDRESS_KEY).alias("a")
        lp = self.latest_projects().select("client_id", "project_id").alias("lp")
        joined = (c.join(a, (F.col("a.street1") == F.col("c.shipping_address"))
                         & (F.col("a.city") == F.col("c.city")) & (F.col("a.state") == F.col("c.state"))
                         & (F.col("a.zipcode") == F.col("c.zip")))
                  .join(lp, F.col("lp.client_id") == F.col("c.idclients")))
        return joined.select(
            F.col("c.idclients").alias("id"), F.col("a.id").alias("address_id"),
            F.col("lp.project_id").alias("project_id"), F.col("c.org_name").alias("org_name"),
            F.col("c.added_date").alias("added_date"),
            F.col("c.modified_date").alias("modified_date")).distinct()

    def client_contact_values(self) -> DataFrame:
        return (self.legacy["ledger_client_contacts"]
                .select(F.col("clients_idclients").alias("client_id"),
                        F.col("contacts_idcontacts").alias("contact_id"), "order").distinct())

    def client_contacts(self) -> DataFrame:
        return sequential_ids(self.client_contact_values(), ["client_id", "contact_id", "order"]).select(
            "id", "client_id", "contact_id", "order")

    # renamed tables -----------------------------------------------------------------
    def form_types(self) -> DataFrame:
        return self.legacy["ledger_types"].distinct().select(
            F.col("idtypes").alias("id"), F.col("projects_idprojects").alias("project_id"),
            "type_name", "field_notes", "cost_rate",
            F.col("cost_to_noi").alias("cost_noi"))

    def orders(self) -> DataFrame:
        return self.legacy["ledger_orders"].distinct().select(
            F.col("idorders").alias("id"), F.col("projects_idprojects").alias("project_id"),
            "order_date", legacy_flag(F.col("digital")).alias("digital"), "bill_date",
            "paid_date")

    def parts(self) -> DataFrame:
        return self.legacy["ledger_parts"].distinct().select(
            F.col("idpieces").alias("id"), F.col("orders_idorders").alias("order_id"),
            F.col("types_idtypes").alias("form_type_id"), legacy_flag(F.col("rush")).alias("rush"),
            "state", "item_count", F.lit(0).alias("batch_count"),
            legacy_flag(F.col("van")).alias("van"), legacy_flag(F.col("quad")).alias("quad"),
            legacy_flag(F.col("match")).alias("match"),
            legacy_flag(F.col("destroy_files")).alias("destroy_files"),
            legacy_flag(F.col("return_files")).alias("return_files"), "extras")

    def batches(self) -> DataFrame:
        return self.legacy["ledger_batches"].distinct().select(
            F.col("idbatches").alias("id"), F.col("parts_idparts").alias("part_id"),
            F.lit(None).cast("long").alias("committee_id"), "client_filename", "vendor_filename",
            F.col("initial_item_count").alias("item_count"), "final_item_count", "submission_date",
            "processed_date", "return_date", F.lit(None).cast("string").alias("original_filename"))

    def table(self, name: str) -> DataFrame:
        """One migrated table; a copy this run already wrote (see ``use_written``) wins,
        so a table built from another reads it instead of repeating its joins."""
        if name in self._written:
            return self._written[name]
        builders = {
            "user": self.users, "address": self.addresses, "contact": self.contacts,
            "billable": self.billables, "project": self.projects, "client": self.clients,
            "client_contact": self.client_contacts, "form_type": self.form_types,
            "order": self.orders, "part": self.parts, "batch": self.batches,
        }
        return builders[name]()

    def use_written(self, name: str, df: DataFrame) -> None:
        self._written[name] = df

    def checkpointed(self, names: list[str] = TARGET_TABLES, columns: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
        """The named tables, each computed once: they and the tables they are built
        from are checkpointed to the shared checkpoint folder in build order, and
        later tables read those copies.  Tables numbered by ``sequential_ids`` are
        already checkpointed there and are not copied again.  ``columns`` names the
        columns to keep of each table, for callers that need only some."""
        shared_dir(self.legacy["ledger_clients"].sparkSession)
        wanted = set(names)
        for name in reversed(TARGET_TABLES):
            if name in wanted:
                wanted.update(BUILT_FROM.get(name, []))
        for name in TARGET_TABLES:
            if name in wanted and name not in NUMBERED and name not in self._written:
                table = self.table(name)
                self.use_written(name, (table.select(*columns[name]) if columns else table).checkpoint(eager=True))
        return {name: self.table(name) for name in names}

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TARGET_TABLES}

    # what did not migrate ---------------------------------------------------------------
    def dropped_rows(self) -> DataFrame:
        lg = self.legacy

        def missing(table: str, key: str, migrated: DataFrame, reason: Column) -> DataFrame:
            ids = migrated.select(F.col("id").alias("legacy_id")).distinct()
            return (lg[table].select(F.col(key).alias("legacy_id")).join(ids, "legacy_id", "left_anti")
                    .select(F.lit(table).alias("table_name"), "legacy_id", reason.alias("reason")))

        clients_missing = missing("ledger_clients", "idclients", self.table("client"), F.lit(None))
        with_project = self.latest_projects().select(F.col("client_id").alias("legacy_id"),
                                                     F.lit(True).alias("_has_project"))
        clients_missing = (clients_missing.drop("reason").join(with_project, "legacy_id", "left")
                           .select("table_name", "legacy_id",
                                   F.when(F.col("_has_project"), F.lit("no_address"))
                                   .otherwise(F.lit("no_project")).alias("reason")))
        return integrity.union_all([
            missing("ledger_contacts", "idcontacts", self.table("contact"), F.lit("no_match")),
            missing("ledger_billables", "idtable1", self.table("billable"), F.lit("no_match")),
            missing("ledger_projects", "idprojects", self.table("project"), F.lit("no_match")),
            clients_missing,
        ])


# Required columns of the migrated ledger, per table.
REQUIRED = {
    "user": ["id"],
    "address": ["id"],
    "contact": ["id", "user_id", "added_date", "modified_date"],
    "billable": ["id", "contact_id", "address_id", "tax_status", "added_date", "modified_date",
                 "org_name"],
    "project": ["id", "billable_id", "start_date", "added_date", "modified_date"],
    "client": ["id", "address_id", "project_id", "org_name", "added_date", "modified_date"],
    "client_contact": ["id", "client_id", "contact_id", "order"],
    "form_type": ["id", "project_id", "type_name", "cost_rate", "cost_noi"],
    "order": ["id", "project_id", "order_date", "digital"],
    "part": ["id", "order_id", "form_type_id", "rush", "state", "item_count", "batch_count", "van",
             "quad", "match", "destroy_files", "return_files"],
    "batch": ["id", "part_id", "client_filename", "vendor_filename", "submission_date"],
}

# References of the migrated ledger: (table, column, target table).
REFERENCES = [
    ("contact", "user_id", "user"), ("billable", "contact_id", "contact"),
    ("billable", "address_id", "address"), ("client", "address_id", "address"),
    ("project", "billable_id", "billable"), ("client", "project_id", "project"),
    ("form_type", "project_id", "project"), ("order", "project_id", "project"),
    ("client_contact", "client_id", "client"), ("client_contact", "contact_id", "contact"),
    ("part", "order_id", "order"), ("part", "form_type_id", "form_type"),
    ("batch", "part_id", "part"), ("batch", "committee_id", "committee"),
]

# Ids and references of each table, and the name by which projects find their billable.
KEY_COLUMNS = {t: ["id", *[c for table, c, _ in REFERENCES if table == t], *(["org_name"] if t == "billable" else [])]
               for t in TARGET_TABLES}

# Text length limits (characters); columns not listed are unlimited.
TEXT_LIMITS = {
    "user": {"name": 255, "email": 255},
    "address": {"street1": 255, "street2": 255, "city": 255, "state": 255, "zipcode": 32},
    "contact": {"work_phone": 255, "cell_phone": 255, "fax": 255},
    "billable": {"tax_status": 255, "org_name": 255},
    "client": {"org_name": 255},
    "form_type": {"type_name": 255},
    "part": {"state": 2, "extras": 255},
    "batch": {"client_filename": 100, "vendor_filename": 255},
}


def check_not_null_from(tables: dict[str, DataFrame]) -> DataFrame:
    return integrity.union_all([integrity.null_violations(tables[t], t, cols)
                                for t, cols in REQUIRED.items()])


def check_unique_from(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [integrity.repeated_values(tables[t], t, "id") for t in TARGET_TABLES]
    frames.append(integrity.repeated_values(tables["contact"], "contact", "user_id"))
    return integrity.union_all(frames)


def check_foreign_keys_from(tables: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    empty_committee = spark.createDataFrame([], "id long")
    targets = {**tables, "committee": empty_committee}
    return integrity.union_all([integrity.orphan_references(tables[t], t, c, targets[tt], "id")
                                for t, c, tt in REFERENCES])


def check_domains_from(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [integrity.negative_values(tables["batch"], "batch", "id")]
    frames += [integrity.too_long_values(tables[t], t, limits) for t, limits in TEXT_LIMITS.items()]
    return integrity.union_all(frames)


def legacy_integrity_audit_from(legacy: dict[str, DataFrame]) -> DataFrame:
    """Broken references and order lines whose type belongs to another project."""
    refs = [
        ("ledger_billables", "contacts_idcontacts", "ledger_contacts", "idcontacts"),
        ("ledger_client_contacts", "contacts_idcontacts", "ledger_contacts", "idcontacts"),
        ("ledger_projects", "clients_idclients", "ledger_clients", "idclients"),
        ("ledger_client_contacts", "clients_idclients", "ledger_clients", "idclients"),
        ("ledger_projects", "billable_idtable1", "ledger_billables", "idtable1"),
        ("ledger_types", "projects_idprojects", "ledger_projects", "idprojects"),
        ("ledger_orders", "projects_idprojects", "ledger_projects", "idprojects"),
        ("ledger_parts", "orders_idorders", "ledger_orders", "idorders"),
        ("ledger_parts", "types_idtypes", "ledger_types", "idtypes"),
        ("ledger_batches", "parts_idparts", "ledger_parts", "idpieces"),
    ]
    orphans = [integrity.orphan_references(legacy[t], t, c, legacy[tt], tc)
               .withColumn("rule", F.lit("orphan")) for t, c, tt, tc in refs]
    parts = legacy["ledger_parts"].select("types_idtypes", "orders_idorders")
    types = legacy["ledger_types"].select(F.col("idtypes").alias("types_idtypes"),
                                          F.col("projects_idprojects").alias("type_project"))
    orders = legacy["ledger_orders"].select(F.col("idorders").alias("orders_idorders"),
                                            F.col("projects_idprojects").alias("order_project"))
    crossed = (parts.join(types, "types_idtypes").join(orders, "orders_idorders")
               .filter(F.col("type_project") != F.col("order_project"))
               .groupBy(F.col("types_idtypes").alias("value")).agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("ledger_parts").alias("table_name"),
                       F.lit("types_idtypes").alias("column_name"), "value", "n",
                       F.lit("type_other_project").alias("rule")))
    return integrity.union_all([*orphans, crossed]).select(
        "table_name", "rule", "column_name", "value", "n")


# registered queries --------------------------------------------------------------------

def _m(spark: SparkSession, tables: str) -> Migration:
    return Migration.load(spark, tables)


def migrate_users(spark: SparkSession, tables: str) -> DataFrame:
    """One user per distinct name and email pair of the legacy contacts."""
    return _m(spark, tables).users()


def migrate_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct billing addresses, then client shipping addresses not already present."""
    return _m(spark, tables).addresses()


def migrate_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Contacts keeping their ids, linked to their user by name and email."""
    return _m(spark, tables).contacts()


def migrate_billables(spark: SparkSession, tables: str) -> DataFrame:
    """Billables with their new contact and their address found by its four parts."""
    return _m(spark, tables).billables()


def migrate_projects(spark: SparkSession, tables: str) -> DataFrame:
    """Projects with the new billable found through the old billable's name."""
    return _m(spark, tables).projects()


def migrate_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Clients with their shipping address and latest project."""
    return _m(spark, tables).clients()


def migrate_client_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct ranked client-contact links with new ids."""
    return _m(spark, tables).client_contacts()


def migrate_form_types(spark: SparkSession, tables: str) -> DataFrame:
    """Form types with price and cost per item; the cost column is renamed."""
    return _m(spark, tables).form_types()


def migrate_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Orders with the integer digital flag turned into a boolean."""
    return _m(spark, tables).orders()


def migrate_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines with six flags converted and batch counts at zero."""
    return _m(spark, tables).parts()


def migrate_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Batches with the initial count renamed; committee and original name empty."""
    return _m(spark, tables).batches()


def migration_dropped_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Legacy rows that the migration's joins silently drop, with the reason."""
    m = _m(spark, tables)
    m.checkpointed(["contact", "billable", "project", "client"])
    return m.dropped_rows()


def check_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """NULLs in required columns of the migrated ledger."""
    return check_not_null_from(_m(spark, tables).checkpointed())


def check_unique(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated primary keys and repeated contact user ids in the migrated ledger."""
    return check_unique_from(_m(spark, tables).checkpointed(columns=KEY_COLUMNS))


def check_foreign_keys(spark: SparkSession, tables: str) -> DataFrame:
    """References in the migrated ledger that point to no row.

    Most migrated tables are both referenced and referencing, and several are
    built from others, so each is built once (``Migration.checkpointed``)
    before the fourteen checks read it, and only its keys are kept.
    """
    return check_foreign_keys_from(_m(spark, tables).checkpointed(columns=KEY_COLUMNS), spark)


def check_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Negative batch ids and over-long text in the migrated ledger."""
    return check_domains_from(_m(spark, tables).checkpointed())


def legacy_integrity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Broken references and cross-project form types in the legacy ledger."""
    return legacy_integrity_audit_from(_m(spark, tables).legacy)


def run_migration_job(spark: SparkSession, tables: str, snapshot_root: str,
                      as_of: datetime.date | None = None) -> tuple[str, DataFrame]:
    """Migrate, audit and write one dated snapshot; returns (version, row counts)."""
    return write_snapshot(Migration.load(spark, tables), LedgerStore(spark, snapshot_root), new_version(), as_of)


def write_snapshot(m: Migration, store: LedgerStore, version: str, as_of: datetime.date | None = None,
                   also: list[str] = ()) -> tuple[str, DataFrame]:
    """Write the migrated ledger as one dated snapshot; returns (version, row counts).

    Every migrated table is written sorted by id, then the four audits and the
    dropped legacy rows; the snapshot is published last, so a stopped run is
    never visible.  Earlier snapshots are never overwritten.  ``also`` names
    tables that the caller has already written under ``version``.
    """
    spark = store.spark
    stamp = (as_of or datetime.date.today()).isoformat()
    written = {}
    # TARGET_TABLES lists every table after those it is built from.
    for name in TARGET_TABLES:
        store.write(m.table(name), name, version, sort_by=["id"])
        written[name] = spark.read.parquet(store.path(name, version))
        m.use_written(name, written[name])
    audits = {
        "audit_not_null": check_not_null_from(written),
        "audit_unique": check_unique_from(written),
        "audit_foreign_keys": check_foreign_keys_from(written, spark),
        "audit_domains": check_domains_from(written),
        "migration_dropped_rows": m.dropped_rows(),
    }
    for name, df in audits.items():
        store.write(df, name, version)
    store.publish(version, [*TARGET_TABLES, *audits, *also], note=f"migration as of {stamp}")
    counts = integrity.union_all([
        written[t].groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count") for t in TARGET_TABLES])
    return version, counts


def run_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Migrate the nine legacy tables into the eleven ledger tables and audit them.

    The snapshot goes under ``<spark.checkpoint.dir>/formledger-migration``; use
    ``run_migration_job`` to choose the folder.  Returns rows per table.
    """
    root = f"{shared_dir(spark).rstrip('/')}/formledger-migration"
    return run_migration_job(spark, tables, root)[1]


# Reference SQL for the migration, written for DuckDB over the legacy tables.
# Keys are numbered with NULLS FIRST, as the migration does.
_ADDR = "street1 NULLS FIRST, city NULLS FIRST, state NULLS FIRST, zipcode NULLS FIRST"

MIGRATE_USERS_SQL = """
SELECT row_number() OVER (ORDER BY name NULLS FIRST, email NULLS FIRST) AS id, name, email
FROM (SELECT DISTINCT name, email FROM ledger_contacts)"""

MIGRATE_ADDRESSES_SQL = f"""
WITH b AS (SELECT DISTINCT billing_address AS street1, city, state, zip AS zipcode FROM ledger_billables),
s AS (SELECT DISTINCT shipping_address AS street1, city, state, zip AS zipcode FROM ledger_clients),
n AS (SELECT * FROM s WHERE NOT EXISTS (
        SELECT 1 FROM b WHERE b.street1 = s.street1 AND b.city = s.city AND b.state = s.state
                          AND b.zipcode = s.zipcode)),
m AS (SELECT count(*) AS c FROM b)
SELECT row_number() OVER (ORDER BY {_ADDR}) AS id, street1, CAST(NULL AS VARCHAR) AS street2, city,
       state, zipcode FROM b
UNION ALL
SELECT (SELECT c FROM m) + row_number() OVER (ORDER BY {_ADDR}), street1, NULL, city, state, zipcode
FROM n"""

MIGRATE_CONTACTS_SQL = f"""
WITH u AS ({MIGRATE_USERS_SQL})
SELECT DISTINCT c.idcontacts AS id, u.id AS user_id, c.work_phone, c.cell_phone, c.fax,
       c.added_date, c.modified_date
FROM ledger_contacts c JOIN u ON c.name = u.name AND c.email = u.email"""

MIGRATE_BILLABLES_SQL = f"""
WITH u AS ({MIGRATE_USERS_SQL}), n AS ({MIGRATE_CONTACTS_SQL}), a AS ({MIGRATE_ADDRESSES_SQL})
SELECT DISTINCT b.idtable1 AS id, n.id AS contact_id, a.id AS address_id, b.tax_status,
       b.added_date, b.modified_date, b.billable_org AS org_name
FROM ledger_billables b
JOIN ledger_contacts c ON c.idcontacts = b.contacts_idcontacts
JOIN u ON u.email = c.email AND u.name = c.name
JOIN n ON n.user_id = u.id
JOIN a ON a.street1 = b.billing_address AND a.city = b.city AND a.state = b.state
      AND a.zipcode = b.zip"""

MIGRATE_PROJECTS_SQL = f"""
WITH nb AS ({MIGRATE_BILLABLES_SQL})
SELECT DISTINCT p.idprojects AS id, nb.id AS billable_id, p.start_date, p.end_date,
       p.order_frequency, p.estimated_item_count, p.notes, p.added_date, p.modified_date,
       p.invoice_date
FROM ledger_projects p JOIN ledger_billables ob ON ob.idtable1 = p.billable_idtable1
JOIN nb ON nb.org_name = ob.billable_org"""

_LATEST_SQL = """
SELECT c.idclients AS client_id, max(p.idprojects) AS project_id, count(*) AS n_projects
FROM ledger_clients c JOIN ledger_projects p ON c.idclients = p.clients_idclients GROUP BY 1"""

MIGRATE_CLIENTS_SQL = f"""
WITH a AS ({MIGRATE_ADDRESSES_SQL}), lp AS ({_LATEST_SQL})
SELECT DISTINCT c.idclients AS id, a.id AS address_id, lp.project_id, c.org_name, c.added_date,
       c.modified_date
FROM ledger_clients c
JOIN a ON a.street1 = c.shipping_address AND a.city = c.city AND a.state = c.state
      AND a.zipcode = c.zip
JOIN lp ON lp.client_id = c.idclients"""

MIGRATE_CLIENT_CONTACTS_SQL = """
SELECT row_number() OVER (ORDER BY client_id NULLS FIRST, contact_id NULLS FIRST,
                          "order" NULLS FIRST) AS id, client_id, contact_id, "order"
FROM (SELECT DISTINCT clients_idclients AS client_id, contacts_idcontacts AS contact_id, "order"
      FROM ledger_client_contacts)"""

MIGRATE_FORM_TYPES_SQL = """
SELECT idtypes AS id, projects_idprojects AS project_id, type_name, field_notes, cost_rate,
       cost_to_noi AS cost_noi FROM (SELECT DISTINCT * FROM ledger_types)"""

MIGRATE_ORDERS_SQL = """
SELECT idorders AS id, projects_idprojects AS project_id, order_date,
       CASE WHEN digital = 0 THEN false ELSE true END AS digital, bill_date, paid_date
FROM (SELECT DISTINCT * FROM ledger_orders)"""


def _flag_sql(c: str) -> str:
    return f'CASE WHEN "{c}" = 0 THEN false ELSE true END AS "{c}"'


MIGRATE_PARTS_SQL = f"""
SELECT idpieces AS id, orders_idorders AS order_id, types_idtypes AS form_type_id,
       {_flag_sql('rush')}, state, item_count, 0 AS batch_count, {_flag_sql('van')},
       {_flag_sql('quad')}, {_flag_sql('match')}, {_flag_sql('destroy_files')},
       {_flag_sql('return_files')}, extras
FROM (SELECT DISTINCT * FROM ledger_parts)"""

MIGRATE_BATCHES_SQL = """
SELECT idbatches AS id, parts_idparts AS part_id, CAST(NULL AS BIGINT) AS committee_id,
       client_filename, vendor_filename, initial_item_count AS item_count, final_item_count,
       submission_date, processed_date, return_date, CAST(NULL AS VARCHAR) AS original_filename
FROM (SELECT DISTINCT * FROM ledger_batches)"""

MIGRATION_DROPPED_ROWS_SQL = f"""
WITH mc AS ({MIGRATE_CONTACTS_SQL}), mb AS ({MIGRATE_BILLABLES_SQL}),
mp AS ({MIGRATE_PROJECTS_SQL}), mcl AS ({MIGRATE_CLIENTS_SQL}), lp AS ({_LATEST_SQL})
SELECT 'ledger_contacts' AS table_name, idcontacts AS legacy_id, 'no_match' AS reason
FROM ledger_contacts WHERE idcontacts NOT IN (SELECT id FROM mc)
UNION ALL SELECT 'ledger_billables', idtable1, 'no_match' FROM ledger_billables
WHERE idtable1 NOT IN (SELECT id FROM mb)
UNION ALL SELECT 'ledger_projects', idprojects, 'no_match' FROM ledger_projects
WHERE idprojects NOT IN (SELECT id FROM mp)
UNION ALL SELECT 'ledger_clients', idclients,
       CASE WHEN idclients IN (SELECT client_id FROM lp) THEN 'no_address' ELSE 'no_project' END
FROM ledger_clients WHERE idclients NOT IN (SELECT id FROM mcl)"""

_TARGET_SQL = {
    "user": MIGRATE_USERS_SQL, "address": MIGRATE_ADDRESSES_SQL, "contact": MIGRATE_CONTACTS_SQL,
    "billable": MIGRATE_BILLABLES_SQL, "project": MIGRATE_PROJECTS_SQL,
    "client": MIGRATE_CLIENTS_SQL, "client_contact": MIGRATE_CLIENT_CONTACTS_SQL,
    "form_type": MIGRATE_FORM_TYPES_SQL, "order": MIGRATE_ORDERS_SQL, "part": MIGRATE_PARTS_SQL,
    "batch": MIGRATE_BATCHES_SQL,
}


def _with_targets() -> str:
    return "WITH " + ",\n".join(f"t_{name} AS ({sql})" for name, sql in _TARGET_SQL.items())


CHECK_NOT_NULL_SQL = _with_targets() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id, count(*) AS n FROM t_{t} "
    f"WHERE \"{c}\" IS NULL GROUP BY id"
    for t, cols in REQUIRED.items() for c in cols)

CHECK_UNIQUE_SQL = _with_targets() + "\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'id' AS column_name, id AS value, count(*) AS n FROM t_{t} "
     f"WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1" for t in TARGET_TABLES]
    + ["SELECT 'contact', 'user_id', user_id, count(*) FROM t_contact WHERE user_id IS NOT NULL "
       "GROUP BY user_id HAVING count(*) > 1"])

CHECK_FOREIGN_KEYS_SQL = _with_targets() + ", t_committee AS (SELECT CAST(NULL AS BIGINT) AS id WHERE false)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, \"{c}\" AS value, count(*) AS n "
        f"FROM t_{t} WHERE \"{c}\" IS NOT NULL AND \"{c}\" NOT IN (SELECT id FROM t_{tt} "
        f"WHERE id IS NOT NULL) GROUP BY \"{c}\""
        for t, c, tt in REFERENCES)

CHECK_DOMAINS_SQL = _with_targets() + "\n" + "\nUNION ALL\n".join(
    ["SELECT 'batch' AS table_name, 'id' AS column_name, id, 'negative' AS rule, count(*) AS n "
     "FROM t_batch WHERE id < 0 GROUP BY id"]
    + [f"SELECT '{t}', '{c}', id, 'too_long', count(*) FROM t_{t} WHERE length(\"{c}\") > {limit} "
       f"GROUP BY id" for t, limits in TEXT_LIMITS.items() for c, limit in limits.items()])

_LEGACY_REFS = [
    ("ledger_billables", "contacts_idcontacts", "ledger_contacts", "idcontacts"),
    ("ledger_client_contacts", "contacts_idcontacts", "ledger_contacts", "idcontacts"),
    ("ledger_projects", "clients_idclients", "ledger_clients", "idclients"),
    ("ledger_client_contacts", "clients_idclients", "ledger_clients", "idclients"),
    ("ledger_projects", "billable_idtable1", "ledger_billables", "idtable1"),
    ("ledger_types", "projects_idprojects", "ledger_projects", "idprojects"),
    ("ledger_orders", "projects_idprojects", "ledger_projects", "idprojects"),
    ("ledger_parts", "orders_idorders", "ledger_orders", "idorders"),
    ("ledger_parts", "types_idtypes", "ledger_types", "idtypes"),
    ("ledger_batches", "parts_idparts", "ledger_parts", "idpieces"),
]

LEGACY_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'orphan' AS rule, '{c}' AS column_name, {c} AS value, "
     f"count(*) AS n FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {tc} FROM {tt} "
     f"WHERE {tc} IS NOT NULL) GROUP BY {c}" for t, c, tt, tc in _LEGACY_REFS]
    + ["SELECT 'ledger_parts', 'type_other_project', 'types_idtypes', p.types_idtypes, count(*) "
       "FROM ledger_parts p JOIN ledger_types t ON p.types_idtypes = t.idtypes "
       "JOIN ledger_orders o ON p.orders_idorders = o.idorders "
       "WHERE t.projects_idprojects <> o.projects_idprojects GROUP BY p.types_idtypes"])

RUN_MIGRATION_SQL = _with_targets() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM t_{t}" for t in TARGET_TABLES)
