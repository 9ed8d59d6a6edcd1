import datetime
from decimal import Decimal

import pytest
from pyspark.sql import Row

from formledger.plans import billing, lookups
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name,fn,sql", [
    ("billing_lines", billing.billing_lines, billing.BILLING_LINES_SQL),
    ("billing_report", billing.billing_report, billing.BILLING_REPORT_SQL),
    ("billing_report_migrated", billing.billing_report_migrated,
     billing.BILLING_REPORT_MIGRATED_SQL),
    ("list_clients", lookups.list_clients, lookups.LIST_CLIENTS_SQL),
    ("project_orders", lookups.project_orders, lookups.PROJECT_ORDERS_SQL),
    ("project_form_types", lookups.project_form_types, lookups.PROJECT_FORM_TYPES_SQL),
    ("latest_part", lookups.latest_part, lookups.LATEST_PART_SQL),
    ("latest_project", lookups.latest_project, lookups.LATEST_PROJECT_SQL),
    ("client_batches", lookups.client_batches, lookups.CLIENT_BATCHES_SQL),
    ("billing_by_client_month", billing.billing_by_client_month, billing.BILLING_BY_CLIENT_MONTH_SQL),
])
def test_matches_sql(spark, sf01, con01, name, fn, sql):
    assert_same(fn(spark, sf01), con01, sql)


@pytest.mark.parametrize("name,fn,sql", [
    ("billing_report", billing.billing_report, billing.BILLING_REPORT_SQL),
    ("client_batches", lookups.client_batches, lookups.CLIENT_BATCHES_SQL),
    ("billing_by_client_month", billing.billing_by_client_month, billing.BILLING_BY_CLIENT_MONTH_SQL),
])
def test_odd_tables(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), duck(odd), sql)


def test_report_hand_worked(spark):
    d = datetime.date(2024, 5, 1)
    lines = spark.createDataFrame([
        Row(idbatches=1, client_id=1, client="Acme", project_id=1, order_id=7, order_date=d,
            part_id=1, type_id=3, type_name="VR", rate=Decimal("0.25"), cost=Decimal("0.125"),
            final_item_count=10),
        Row(idbatches=2, client_id=1, client="Acme", project_id=1, order_id=7, order_date=d,
            part_id=1, type_id=3, type_name="VR", rate=Decimal("0.25"), cost=Decimal("0.125"),
            final_item_count=5),
        Row(idbatches=3, client_id=1, client="Acme", project_id=1, order_id=7, order_date=d,
            part_id=1, type_id=3, type_name="VR", rate=Decimal("0.25"), cost=Decimal("0.125"),
            final_item_count=None),
        # an all-NULL group keeps NULL totals
        Row(idbatches=4, client_id=2, client="Acme ", project_id=2, order_id=8, order_date=d,
            part_id=2, type_id=3, type_name="VR", rate=Decimal("0.25"), cost=Decimal("0.125"),
            final_item_count=None),
    ], "idbatches long, client_id long, client string, project_id long, order_id long, "
       "order_date date, part_id long, type_id long, type_name string, rate decimal(4,2), "
       "cost decimal(5,3), final_item_count int")
    rows = {r.client: r for r in billing.billing_report_from(lines).collect()}
    assert rows["Acme"].item_count == 15
    assert rows["Acme"].total == Decimal("3.75")
    assert rows["Acme"].total_cost == Decimal("1.875")
    assert rows["Acme "].item_count is None and rows["Acme "].total is None
    schema = dict((f.name, f.dataType.simpleString())
                  for f in billing.billing_report_from(lines).schema.fields)
    assert schema["total"] == "decimal(25,2)" and schema["total_cost"] == "decimal(26,3)"


def test_report_is_sorted_by_date(spark, sf001):
    dates = [r.order_date for r in billing.billing_report(spark, sf001).collect()]
    assert dates == sorted(dates)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_by_part_equals_report_over_lines(spark, scale):
    from tests.conftest import sf_dir
    from formledger.sources.tables import Tables
    frames = billing._ledger_frames(Tables(spark, sf_dir(scale)))
    by_part = billing.billing_report_by_part(**frames).collect()
    by_line = billing.billing_report_from(billing.billing_lines_from(**frames)).collect()
    assert sorted(by_part, key=repr) == sorted(by_line, key=repr)
