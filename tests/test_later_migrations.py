"""Migration from an SQL dump, and again after the legacy ledger changed."""

import datetime

import pytest
from pyspark.errors import PySparkException

from formledger.plans import migration
from formledger.plans.dump_migration import LEGACY_COLUMNS, run_dump_migration_job, typed_table
from formledger.plans.repeated_migration import carry_ids, run_repeated_migration_job
from formledger.sources.sinks import LedgerStore
from formledger.sources.sql_dump import read_sql_dump

# Made-up rows with everything that dumped text can hold.
DUMP = r"""-- a comment; INSERT INTO "ledger_types" VALUES (1);
/*!40101 SET NAMES utf8 */;
CREATE TABLE "ledger_types" (
  "idtypes" int NOT NULL
);
INSERT INTO "ledger_types" VALUES (1,2,'a),(b;','',1.50,0.100),(2,NULL,'NULL',NULL,-0.05,0.000),(2,NULL,'NULL',NULL,-0.05,0.000);
INSERT INTO `other` (`a`, `b`) VALUES ('it\'s \"so\"\\','\\n is not \n\r\0\Z'), ('','it''s'),('\\\\\'','INSERT INTO "x" VALUES (1);');
"""


def write(tmp_out, text):
    path = f"{tmp_out}/dump.sql"
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_dumped_values_come_back_unchanged(spark, tmp_out):
    rows = [(r.table_name, r.cells) for r in read_sql_dump(spark, write(tmp_out, DUMP)).collect()]
    twice = ("ledger_types", ["2", None, "NULL", None, "-0.05", "0.000"])
    assert sorted(rows, key=repr) == sorted([
        ("ledger_types", ["1", "2", "a),(b;", "", "1.50", "0.100"]), twice, twice,
        ("other", ["it's \"so\"\\", "\\n is not \n\r\0\x1a"]), ("other", ["", "it's"]),
        ("other", ["\\\\'", 'INSERT INTO "x" VALUES (1);'])], key=repr)


def test_where_the_file_is_split_does_not_matter(spark, tmp_out):
    text = "".join(f"INSERT INTO \"t\" VALUES ({i},'{'x),(' * (i % 50)}\\n'),({i},NULL);\n" for i in range(2000))
    path = write(tmp_out, text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1013")
    try:
        rows = read_sql_dump(spark, path)
        got = sorted((int(r.cells[0]), r.cells[1] or "") for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted([(i, "x),(" * (i % 50) + "\n") for i in range(2000)] + [(i, "") for i in range(2000)])


def test_a_very_long_text_is_read(spark, tmp_out):
    path = write(tmp_out, "INSERT INTO \"t\" VALUES ('" + "a\\'b" * 500_000 + "');\n")
    assert len(read_sql_dump(spark, path).first().cells[0]) == 1_500_000


@pytest.mark.parametrize("statement", ["(1,'cut off", "(1,'a'),(2,'b')", "(1,'a'),(2,now());", "(1,'a') (2,'b');"])
def test_statements_that_would_lose_rows_stop_the_job(spark, tmp_out, statement):
    with pytest.raises(PySparkException, match="unreadable INSERT"):
        read_sql_dump(spark, write(tmp_out, f'INSERT INTO "t" VALUES {statement}\n')).collect()


def test_rows_of_another_width_stop_the_job(spark):
    rows = spark.createDataFrame([("ledger_orders", ["1", "2"])], "table_name string, cells array<string>")
    with pytest.raises(PySparkException, match="expected 6 values, found 2"):
        typed_table(rows, "ledger_orders").collect()


def test_listed_columns_are_those_of_the_legacy_tables(spark, sf001):
    for name in LEGACY_COLUMNS:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        listed = spark.createDataFrame([], LEGACY_COLUMNS[name])
        assert listed.dtypes == table.dtypes, name


def test_dump_without_rows_gives_an_empty_ledger(spark, tmp_out):
    rows = run_dump_migration_job(spark, write(tmp_out, "-- nothing\n"), f"{tmp_out}/snapshots")
    assert rows.count() == 0
    assert LedgerStore(spark, f"{tmp_out}/snapshots").read("batch").count() == 0


def test_ids_are_kept_taken_over_and_never_reused(spark):
    given = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "x"), (9, "d", "x")], "id long, k string, l string")
    values = spark.createDataFrame([("a", None), ("b2", "x"), ("b3", "x"), ("c", "x"), ("e", None)], "k string, l string")
    claims = spark.createDataFrame([(2, "b3", "x"), (2, "b2", "x"), (3, "e", None), (77, "e", None)], "id long, k string, l string")
    got = {(r.id, r.k, r.l, r.change) for r in carry_ids(values, given, ["k", "l"], claims).collect()}
    assert got == {(1, "a", None, "kept"), (3, "c", "x", "kept"), (2, "b2", "x", "changed"), (10, "b3", "x", "new"),
                   (11, "e", None, "new"), (9, "d", "x", "gone")}


def test_repeated_migration_keeps_ids(spark, odd, tmp_out):
    store = LedgerStore(spark, tmp_out)
    migration.run_migration_job(spark, odd, tmp_out, datetime.date(2025, 1, 1))
    tables = ["user", "address", "client_contact", "contact", "billable", "client", "batch"]
    first = {t: store.read(t) for t in tables}

    same = run_repeated_migration_job(migration.Migration.load(spark, odd), store)
    assert {r.change for r in same.select("change").distinct().collect()} == {"kept"}
    for t in tables:
        again = store.read(t)
        assert again.columns == first[t].columns
        assert again.exceptAll(first[t]).count() == first[t].exceptAll(again).count() == 0, t

    # One contact gets another email, and the others of its name and email go; a link changes its rank.
    legacy = migration.Migration.load(spark, odd).legacy
    contact = first["contact"].orderBy("id").first()
    pair = first["user"].filter(f"id = {contact.user_id}").first()
    contacts = legacy["ledger_contacts"].filter(f"idcontacts = {contact.id} or not (name <=> '{pair.name}' and email <=> '{pair.email}')")
    link = first["client_contact"].filter("client_id is not null and contact_id is not null").orderBy("id").first()
    changed = {
        **legacy,
        "ledger_contacts": contacts.selectExpr(*[
            f"if(idcontacts = {contact.id}, 'new@example.org', email) AS email" if c == "email" else c for c in contacts.columns]),
        "ledger_client_contacts": legacy["ledger_client_contacts"].selectExpr(
            "clients_idclients", "contacts_idcontacts",
            f"if(clients_idclients = {link.client_id} and contacts_idcontacts = {link.contact_id}, 99, `order`) AS `order`"),
    }
    run_repeated_migration_job(migration.Migration(changed), store)
    assert store.read("user").filter("email = 'new@example.org'").first().id == contact.user_id
    assert store.read("client_contact").filter("`order` = 99").first().id == link.id

    # What had changed is back as it was: the old email is the same user again.
    run_repeated_migration_job(migration.Migration.load(spark, odd), store)
    assert store.read("contact").filter(f"id = {contact.id}").first().user_id == contact.user_id
