from datetime import date, datetime
from decimal import Decimal

import pytest

from formledger.plans import backlog, receivables
from tests.oracle import assert_same, duck

QUERIES = [(backlog.intake_backlog, backlog.INTAKE_BACKLOG_SQL),
           (receivables.open_receivables, receivables.OPEN_RECEIVABLES_SQL)]


@pytest.mark.parametrize("query, sql", QUERIES)
def test_matches_sql(spark, sf01, query, sql):
    assert_same(query(spark, sf01), duck(sf01), sql)


def test_money_without_a_billable_is_kept(spark):
    make = spark.createDataFrame
    owed = receivables.open_receivables_from(
        make([(1, "Alder")], "idtable1 long, billable_org string"),
        make([(5, 1), (6, 99)], "idprojects long, billable_idtable1 long"),
        make([(10, 5, date(2025, 1, 2), None), (11, 6, date(2025, 1, 3), None), (12, 77, date(2025, 1, 1), None),
              (13, 5, date(2025, 1, 1), date(2025, 2, 1)), (14, 5, None, None)],
             "idorders long, projects_idprojects long, bill_date date, paid_date date"),
        make([(20, 10, 30), (21, 11, 30), (22, 12, 31)], "idpieces long, orders_idorders long, types_idtypes long"),
        make([(30, Decimal("0.25"))], "idtypes long, cost_rate decimal(4,2)"),
        make([(20, 4), (20, None), (21, 2), (22, 8)], "parts_idparts long, final_item_count int"))
    assert {tuple(r) for r in owed.collect()} == {
        (1, "Alder", 1, date(2025, 1, 2), 4, Decimal("1.00")), (None, None, 2, date(2025, 1, 1), 10, Decimal("0.50"))}


def test_backlog_counts_stopped_runs_and_whole_days(spark):
    files = spark.createDataFrame(
        [("intake/a/x.pdf", datetime(2025, 1, 1, 12)), ("intake/a/s/y.pdf", datetime(2025, 1, 2)),
         ("intake/b/x.pdf", datetime(2025, 1, 1)), ("geo/c.txt", datetime(2025, 1, 4, 11))],
        "path string, modificationTime timestamp")
    log = spark.createDataFrame([("a", None), ("b", None), ("b", datetime(2025, 1, 2)), ("gone", None)],
                                "drop string, published_at timestamp")
    assert [(r["drop"], r.n_files, r.age_days, r.stopped_runs) for r in backlog.intake_backlog_from(files, log).collect()] == [
        ("a", 2, 2, 1)]
