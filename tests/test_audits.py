"""Integrity audits on a small legacy ledger built here: clean, then with planted faults."""

import datetime

import pytest

from formledger.plans import migration

D = datetime.date(2024, 1, 2)
T = datetime.datetime(2024, 1, 2, 3, 4, 5)

SCHEMAS = {
    "ledger_contacts": "idcontacts long, name string, email string, work_phone string, "
                       "cell_phone string, fax string, added_date date, modified_date date",
    "ledger_billables": "idtable1 long, contacts_idcontacts long, billable_org string, "
                        "billing_address string, city string, state string, zip string, "
                        "tax_status string, added_date date, modified_date date",
    "ledger_clients": "idclients long, org_name string, shipping_address string, city string, "
                      "state string, zip string, added_date timestamp, modified_date timestamp",
    "ledger_client_contacts": "clients_idclients long, contacts_idcontacts long, `order` int",
    "ledger_projects": "idprojects long, clients_idclients long, billable_idtable1 long, "
                       "start_date date, end_date date, order_frequency int, "
                       "estimated_item_count int, notes string, added_date date, "
                       "modified_date date, invoice_date date",
    "ledger_types": "idtypes long, projects_idprojects long, type_name string, field_notes string, "
                    "cost_rate decimal(4,2), cost_to_noi decimal(5,3)",
    "ledger_orders": "idorders long, projects_idprojects long, order_date date, digital int, "
                     "bill_date date, paid_date date",
    "ledger_parts": "idpieces long, orders_idorders long, types_idtypes long, state string, "
                    "item_count int, extras string, rush int, van int, quad int, match int, "
                    "destroy_files int, return_files int",
    "ledger_batches": "idbatches long, parts_idparts long, client_filename string, "
                      "vendor_filename string, initial_item_count int, final_item_count int, "
                      "submission_date date, processed_date date, return_date date",
}


def _clean_rows():
    # made-up ledger rows for the test
    from decimal import Decimal
    return {
        "ledger_contacts": [(1, "Ann Lee", "ann@example.org", None, None, None, D, D)],
        "ledger_billables": [(10, 1, "Org", "1 Elm St", "Alder", "OH", "43004", "exempt", D, D)],
        "ledger_clients": [(100, "Client ", "1 Elm St", "Alder", "OH", "43004", T, T)],
        "ledger_client_contacts": [(100, 1, 1)],
        "ledger_projects": [(1000, 100, 10, D, None, 2, 500, "notes", D, D, None)],
        "ledger_types": [(5, 1000, "VR", None, Decimal("0.25"), Decimal("0.125"))],
        "ledger_orders": [(50, 1000, D, 1, None, None)],
        "ledger_parts": [(60, 50, 5, "OH", 10, None, 0, 1, 0, 0, 0, 0)],
        "ledger_batches": [(70000001, 60, "scan.pdf", "0070000001.pdf", 3, None, D, D, None)],
    }


def _migrate(spark, rows):
    legacy = {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS}
    return migration.Migration(legacy)


def _audits(spark, m):
    tables = m.tables()
    return {
        "not_null": migration.check_not_null_from(tables).collect(),
        "unique": migration.check_unique_from(tables).collect(),
        "foreign_keys": migration.check_foreign_keys_from(tables, spark).collect(),
        "domains": migration.check_domains_from(tables).collect(),
        "legacy": migration.legacy_integrity_audit_from(m.legacy).collect(),
        "dropped": m.dropped_rows().collect(),
    }


def test_clean_ledger_migrates_without_violations(spark):
    m = _migrate(spark, _clean_rows())
    assert all(v == [] for v in _audits(spark, m).values()), _audits(spark, m)
    counts = {name: df.count() for name, df in m.tables().items()}
    assert counts == {"user": 1, "address": 1, "contact": 1, "billable": 1, "project": 1, "client": 1,
                      "client_contact": 1, "form_type": 1, "order": 1, "part": 1, "batch": 1}
    client = m.clients().collect()[0]
    assert client.org_name == "Client " and client.address_id == m.addresses().collect()[0].id


@pytest.fixture(scope="module")
def faulty(spark):
    from decimal import Decimal
    rows = _clean_rows()
    # the same person entered twice: two contacts share one user
    rows["ledger_contacts"].append((2, "Ann Lee", "ann@example.org", None, None, None, D, D))
    # a part with no order and a three-letter state
    rows["ledger_parts"].append((61, None, 5, "OHX", 1, None, 0, 0, 0, 0, 0, 0))
    # a batch with a negative id and a long name, and one pointing to no part
    rows["ledger_batches"].append((-7, 60, "x" * 101, "v", None, None, D, D, None))
    rows["ledger_batches"].append((70000002, 999, "b", "v", None, None, D, D, None))
    # a type of another project used by the project's order line
    rows["ledger_projects"].append((1001, 100, 10, D, None, None, None, None, D, D, None))
    rows["ledger_types"].append((6, 1001, "PLEDGE", None, Decimal("0.30"), Decimal("0.150")))
    rows["ledger_parts"].append((62, 50, 6, "OH", 1, None, 0, 0, 0, 0, 0, 0))
    # a client with no project and a client whose address has a NULL part
    rows["ledger_clients"].append((101, "No project", "2 Oak", "Alder", "OH", "43004", T, T))
    rows["ledger_clients"].append((102, "No zip", "3 Ash", "Alder", "OH", None, T, T))
    rows["ledger_projects"].append((1002, 102, 10, D, None, None, None, None, D, D, None))
    return _audits(spark, _migrate(spark, rows))


def test_planted_faults_are_reported(faulty):
    assert ("contact", "user_id", 1, 2) in [tuple(r) for r in faulty["unique"]]
    assert ("part", "order_id", 61, 1) in [tuple(r) for r in faulty["not_null"]]
    domains = {(r.table_name, r.column_name, r.id, r.rule) for r in faulty["domains"]}
    assert {("batch", "id", -7, "negative"), ("batch", "client_filename", -7, "too_long"),
            ("part", "state", 61, "too_long")} <= domains
    assert ("batch", "part_id", 999, 1) in [tuple(r) for r in faulty["foreign_keys"]]
    legacy = {(r.table_name, r.rule, r.column_name, r.value) for r in faulty["legacy"]}
    assert ("ledger_batches", "orphan", "parts_idparts", 999) in legacy
    assert ("ledger_parts", "type_other_project", "types_idtypes", 6) in legacy
    dropped = {(r.table_name, r.legacy_id, r.reason) for r in faulty["dropped"]}
    assert ("ledger_clients", 101, "no_project") in dropped
    assert ("ledger_clients", 102, "no_address") in dropped
