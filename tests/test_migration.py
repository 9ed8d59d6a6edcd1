import pytest

from formledger.plans import lookups, migration
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


CASES = [
    (migration.migrate_users, migration.MIGRATE_USERS_SQL),
    (migration.migrate_addresses, migration.MIGRATE_ADDRESSES_SQL),
    (migration.migrate_contacts, migration.MIGRATE_CONTACTS_SQL),
    (migration.migrate_billables, migration.MIGRATE_BILLABLES_SQL),
    (migration.migrate_projects, migration.MIGRATE_PROJECTS_SQL),
    (migration.migrate_clients, migration.MIGRATE_CLIENTS_SQL),
    (migration.migrate_client_contacts, migration.MIGRATE_CLIENT_CONTACTS_SQL),
    (migration.migrate_form_types, migration.MIGRATE_FORM_TYPES_SQL),
    (migration.migrate_orders, migration.MIGRATE_ORDERS_SQL),
    (migration.migrate_parts, migration.MIGRATE_PARTS_SQL),
    (migration.migrate_batches, migration.MIGRATE_BATCHES_SQL),
    (migration.migration_dropped_rows, migration.MIGRATION_DROPPED_ROWS_SQL),
    (migration.check_not_null, migration.CHECK_NOT_NULL_SQL),
    (migration.check_unique, migration.CHECK_UNIQUE_SQL),
    (migration.check_foreign_keys, migration.CHECK_FOREIGN_KEYS_SQL),
    (migration.check_domains, migration.CHECK_DOMAINS_SQL),
    (migration.legacy_integrity_audit, migration.LEGACY_INTEGRITY_AUDIT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf01, con01, fn, sql):
    assert_same(fn(spark, sf01), con01, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables(spark, odd, fn, sql):
    assert_same(fn(spark, odd), duck(odd), sql)


def test_job_writes_published_snapshot(spark, sf001, tmp_out):
    from formledger.sources.sinks import LedgerStore
    v1, counts = migration.run_migration_job(spark, sf001, tmp_out)
    assert_same(counts, duck(sf001), migration.RUN_MIGRATION_SQL)
    store = LedgerStore(spark, tmp_out)
    assert store.latest_version("batch") == v1
    users = store.read("user")
    ids = [r.id for r in users.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    for audit in ("audit_not_null", "audit_unique", "audit_foreign_keys", "audit_domains",
                  "migration_dropped_rows"):
        assert store.read(audit) is not None
    v2, _ = migration.run_migration_job(spark, sf001, tmp_out)
    assert v2 > v1 and store.latest_version("user") == v2
    assert spark.read.parquet(store.path("user", v1)).count() == len(ids)


def test_legacy_flags(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "f int")
    got = [r.b for r in df.select(migration.legacy_flag(F.col("f")).alias("b")).collect()]
    assert got == [False, True, True, True]


def test_latest_project_matches_lookup(spark, sf001):
    a = lookups.latest_project(spark, sf001).collect()
    b = migration.Migration.load(spark, sf001).latest_projects().collect()
    assert sorted(a) == sorted(b)


def test_checkpointed_tables_equal_built_tables(spark, odd):
    # Each table built once from checkpointed inputs holds the same rows, repeats
    # included, as the same table built lazily from the legacy joins.
    built = migration.Migration.load(spark, odd).tables()
    once = migration.Migration.load(spark, odd).checkpointed()
    assert set(once) == set(migration.TARGET_TABLES)
    for name in migration.TARGET_TABLES:
        assert once[name].exceptAll(built[name]).count() == 0, name
        assert built[name].exceptAll(once[name]).count() == 0, name
