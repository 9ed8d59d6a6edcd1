"""Invoicing, geography corrections, file delivery and the registrant audit."""

import csv
import hashlib
import io
import os

import pytest

from formledger.operators.integrity import missing_keys, repeated_keys
from formledger.plans import corrections, invoicing, registrants, returns
from formledger.schemas import SHEET_COLUMNS
from formledger.sources.sinks import LedgerStore, write_csv_files
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("query,sql", [
    (invoicing.run_billing, invoicing.RUN_BILLING_SQL),
    (corrections.geography_corrections, corrections.GEOGRAPHY_CORRECTIONS_SQL),
])
def test_queries_match_reference_sql(spark, sf01, odd, query, sql):
    for tables in (sf01, odd):
        assert_same(query(spark, tables), duck(tables), sql)


def test_an_order_is_billed_once(spark, sf01, tmp_out):
    first = invoicing.run_billing_job(spark, sf01, tmp_out, "2025-01-01")
    billed = {r.order_id for r in first.filter("status = 'billed'").collect()}
    again = invoicing.run_billing_job(spark, sf01, tmp_out, "2025-02-01")
    assert billed and again.filter("status = 'billed'").count() == 0
    store = LedgerStore(spark, tmp_out)
    stamped = store.read("ledger_orders").filter("bill_date = date'2025-01-01'").select("idorders").collect()
    assert {r.idorders for r in stamped} == billed
    invoices, lines = (store.read(t) for t in ("invoices", "invoice_lines"))
    sums = "sum(amount) AS amount", "sum(item_count) AS n"
    assert invoices.selectExpr(*sums).first() == lines.selectExpr(*sums).first() == first.filter(
        "status = 'billed'").selectExpr(*sums).first()


def test_missing_and_repeated_keys(spark):
    refs = spark.createDataFrame([(i,) for i in [*range(0, 200_000, 7), -5, 199_999, 199_999, 10**12, None]], "ref long")
    target = spark.createDataFrame([(i,) for i in [*range(0, 200_000), 50, 70_000, 70_000] if i not in (7, 199_999)], "id int")
    assert {r.key for r in missing_keys(refs, "ref", target, "id").collect()} == {-5, 7, 199_999, 10**12}
    assert {r.key for r in repeated_keys(target, "id").collect()} == {50, 70_000}
    assert missing_keys(refs.filter("ref % 7 = 0 and ref > 7 and ref < 200000"), "ref", target, "id").count() == 0


def test_written_registrant_tables_are_sound_and_damage_is_found(spark, sf001, tmp_out):
    root = registrants.run_registrants_job(spark, sf001, tmp_out)
    assert spark.read.parquet(f"{root}/broken").count() == 0
    people, address, links = (spark.read.parquet(f"{root}/{t}") for t in ("registrant", "address", "registrant_address"))
    batches = spark.read.parquet(f"{sf001}/ledger_batches.parquet")
    one = links.orderBy("id").first()
    form = (one.source_file, one.row_no)
    of_person = {(*form, r.address_type) for r in links.filter(links.registrant_id == one.registrant_id).collect()}
    of_address = {(r.source_file, r.row_no, r.address_type) for r in links.filter(links.address_id == one.address_id).collect()}

    def found(*tables):
        return {(r.rule, r.source_file, r.row_no, r.address_type, r.n) for r in registrants.broken_registrants(*tables).collect()}

    person, place = people.id == one.registrant_id, address.id == one.address_id
    assert found(people.union(people.filter(person)), address, links, batches) == {("repeated_id", *form, None, 2)}
    assert found(people.filter(~person), address.filter(~place), links, batches) == {
        *(("no_registrant", *x, 1) for x in of_person), *(("no_address", *x, 1) for x in of_address)}
    batch = people.filter(person).first().batch_id
    in_batch = {(r.source_file, r.row_no) for r in people.filter(people.batch_id == batch).collect()}
    assert found(people, address, links, batches.filter(batches.idbatches != batch)) == {
        ("no_batch", *x, None, 1) for x in in_batch}


def test_each_workbook_is_one_file(spark, sf001, tmp_out):
    export = returns.returns_export_from(returns._load(spark, sf001, SHEET_COLUMNS))
    folder = f"{tmp_out}/delivery"
    listed = {r.source_file: r for r in write_csv_files(
        export, folder, "source_file", "row_no", ["Batch_Name", *SHEET_COLUMNS]).collect()}
    assert sorted(r.sha256 for r in returns.returns_delivery(spark, sf001).collect()) == sorted(r.sha256 for r in listed.values())
    rows = {}
    for r in export.collect():
        rows.setdefault(r.source_file, []).append((r.row_no, [r.Batch_Name or "", *[r[c] or "" for c in SHEET_COLUMNS]]))
    assert set(listed) == set(rows)
    for name, mine in rows.items():
        content = open(f"{folder}/{listed[name].path}", "rb").read()
        assert (listed[name].length, listed[name].sha256) == (len(content), hashlib.sha256(content).hexdigest())
        assert list(csv.reader(io.StringIO(content.decode(), newline=""))) == [
            ["Batch_Name", *SHEET_COLUMNS], *[cells for _, cells in sorted(mine)]]
        assert listed[name].n_rows == len(mine)
    assert not [f for _, _, files in os.walk(folder) for f in files if f.endswith(".part")]


def test_cells_are_quoted_only_where_they_must_be(spark, tmp_out):
    rows = [("a/x", 2, "é", None), ("a/x", 1, 'say "hi"', "1,2"), ("a/x", 3, " a\nb ", ""), ("y", 1, "\r", "'")]
    df = spark.createDataFrame(rows, "name string, n long, a string, b string")
    listed = {r.name: r for r in write_csv_files(df, f"{tmp_out}/out", "name", "n", ["a", "b"]).collect()}
    read = lambda name: open(f"{tmp_out}/out/{listed[name].path}", "rb").read()
    assert read("a/x") == 'a,b\r\n"say ""hi""","1,2"\r\né,\r\n" a\nb ",\r\n'.encode()
    assert read("y") == b'a,b\r\n"\r",\'\r\n'
    assert write_csv_files(df.limit(0), f"{tmp_out}/none", "name", "n", ["a"]).count() == 0
