import datetime

import pytest

from formledger.plans import returns
from formledger.schemas import SHEET_COLUMNS
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


CASES = [
    (returns.attach_batch_name, returns.ATTACH_BATCH_NAME_SQL),
    (returns.batch_record_counts, returns.BATCH_RECORD_COUNTS_SQL),
    (returns.apply_return_counts, returns.APPLY_RETURN_COUNTS_SQL),
    (returns.returns_rejects, returns.RETURNS_REJECTS_SQL),
    (returns.returns_export, returns.RETURNS_EXPORT_SQL),
    (returns.return_reconciliation, returns.RETURN_RECONCILIATION_SQL),
    (returns.run_returns, returns.RUN_RETURNS_SQL),
    (returns.billing_after_returns, returns.BILLING_AFTER_RETURNS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf01, con01, fn, sql):
    assert_same(fn(spark, sf01), con01, sql)


@pytest.mark.parametrize("fn,sql", CASES[:4] + CASES[6:7], ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables(spark, odd, fn, sql):
    assert_same(fn(spark, odd), duck(odd), sql)


def _records(spark, rows):
    schema = "source_file string, received_at timestamp, row_no long, Batch_ID string"
    return spark.createDataFrame(rows, schema)


def _batches(spark, rows):
    schema = ("idbatches long, parts_idparts long, client_filename string, vendor_filename string, "
              "initial_item_count int, final_item_count int, submission_date date, "
              "processed_date date, return_date date")
    return spark.createDataFrame(rows, schema)


def test_parse_and_overwrite_order(spark):
    t1 = datetime.datetime(2025, 1, 1)
    t2 = datetime.datetime(2025, 2, 1)
    d = datetime.date(2024, 12, 1)
    recs = _records(spark, [
        ("a.xlsx", t1, 1, "0070000001"), ("a.xlsx", t1, 2, "70000001.0"),
        ("a.xlsx", t1, 3, " 70000002 "), ("a.xlsx", t1, 4, "70000002"),
        # a later workbook overwrites batch 1 with its own count
        ("b.xlsx", t2, 1, "70000001"),
        # a workbook with one unknown id is rejected whole
        ("c.xlsx", t2, 1, "70000001"), ("c.xlsx", t2, 2, "n/a"), ("c.xlsx", t2, 3, "99"),
        # arrival order decides, not file name
        ("0-late.xlsx", datetime.datetime(2024, 6, 1), 1, "70000002"),
    ])
    batches = _batches(spark, [
        (70000001, 1, "Box 7", "70000001", None, 10, d, d, None),
        (70000002, 1, None, "70000002", 3, None, d, d, None),
        (70000003, 1, "Box 9", "70000003", None, None, d, d, None),
    ])
    r = returns.Returns(recs, batches)
    got = {x.idbatches: x for x in returns.apply_return_counts_from(r, "2025-03-01").collect()}
    assert got[70000001].final_item_count == 1 and got[70000001].set_by == "b.xlsx"
    assert got[70000001].previous_final_item_count == 10
    assert got[70000002].final_item_count == 2 and got[70000002].set_by == "a.xlsx"
    assert 70000003 not in got
    rej = r.rejects().collect()
    assert [(x.source_file, x.n_rows, x.bad_rows, x.first_bad_row) for x in rej] == [("c.xlsx", 3, 2, 2)]
    names = {(x.source_file, x.row_no): x.Batch_Name for x in r.named_records([]).collect()}
    assert names[("a.xlsx", 1)] == "Box 7" and names[("a.xlsx", 3)] is None
    assert ("c.xlsx", 1) not in names
    nxt = {x.idbatches: x for x in r.next_ledger("2025-03-01").collect()}
    assert nxt[70000003].final_item_count is None and nxt[70000003].return_date is None
    assert nxt[70000001].return_date == datetime.date(2025, 3, 1)


def test_rerun_is_idempotent(spark, sf001):
    t = spark.read.parquet
    recs = t(f"{sf001}/keyed_records.parquet")
    once = returns.Returns(recs, t(f"{sf001}/ledger_batches.parquet")).next_ledger("2025-01-01")
    twice = returns.Returns(recs, once).next_ledger("2025-01-01")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_export_columns(spark, sf001):
    cols = returns.returns_export(spark, sf001).columns
    assert cols == ["source_file", "row_no", "Batch_Name", *SHEET_COLUMNS]


def test_salted_lookup_matches_broadcast(spark, sf001):
    from formledger.operators.joins import skew_safe_join
    r = returns.Returns(spark.read.parquet(f"{sf001}/keyed_records.parquet"),
                        spark.read.parquet(f"{sf001}/ledger_batches.parquet"))
    recs = r.records.select("source_file", "row_no", "Batch_ID")
    from formledger.functions.ids import parse_batch_id
    from pyspark.sql import functions as F
    recs = recs.withColumn("_bid", parse_batch_id(F.col("Batch_ID")))
    small = r.named_pairs()
    a = skew_safe_join(recs, small, ["source_file", "_bid"], row_id=["source_file", "row_no"])
    b = skew_safe_join(recs, small, ["source_file", "_bid"], row_id=["source_file", "row_no"],
                       max_broadcast_rows=0, salt_buckets=7)
    assert sorted(a.collect()) == sorted(b.select(*a.columns).collect())
    # hot keys only: keys above 20 rows are salted, the rest join unsalted
    c = skew_safe_join(recs, small, ["source_file", "_bid"], row_id=["source_file", "row_no"],
                       weight="records", max_broadcast_rows=0, salt_buckets=5, hot_rows=20)
    assert sorted(a.collect()) == sorted(c.select(*a.columns).collect())


def test_returns_job(spark, sf001, tmp_out):
    from formledger.sources.sinks import LedgerStore
    v1, ledger = returns.run_returns_job(spark, sf001, tmp_out, "2025-01-01")
    want = returns.Returns(spark.read.parquet(f"{sf001}/keyed_records.parquet"),
                           spark.read.parquet(f"{sf001}/ledger_batches.parquet")).next_ledger("2025-01-01")
    assert sorted(ledger.collect()) == sorted(want.collect())
    store = LedgerStore(spark, tmp_out)
    export = spark.read.option("header", True).csv(store.path("returns_export", v1))
    assert export.columns[0] == "Batch_Name" and export.columns[-2:] == ["row_no", "source_file"]
    # every file holds its rows in workbook order
    from pyspark.sql import functions as F
    files = export.withColumn("_f", F.input_file_name()).withColumn("_i", F.monotonically_increasing_id())
    for f in files.select("_f").distinct().collect():
        rows = [int(r.row_no) for r in files.filter(F.col("_f") == f._f).orderBy("_i").collect()]
        assert rows == sorted(rows)
    accepted = returns._load(spark, sf001).named_records([]).count()
    assert export.count() == accepted
    bad = spark.read.parquet(store.path("returns_rejected_rows", v1))
    rej = {r.source_file: r.bad_rows for r in store.read("returns_rejects").collect()}
    assert bad.count() == sum(rej.values())
    # a second run over the published version changes nothing
    v2, again = returns.run_returns_job(spark, sf001, tmp_out, "2025-01-01")
    assert v2 > v1 and sorted(again.collect()) == sorted(ledger.collect())


def test_returns_job_with_qc_export(spark, sf001, tmp_out):
    from formledger.schemas import RETURNS_QC_EXPORT_COLUMNS
    from formledger.sources.sinks import LedgerStore
    v, _ = returns.run_returns_job(spark, sf001, tmp_out, "2025-01-01", with_qc=True)
    export = spark.read.option("header", True).csv(LedgerStore(spark, tmp_out).path("returns_export", v))
    assert export.columns == [*RETURNS_QC_EXPORT_COLUMNS, "source_file"]
    assert set(r.ICS for r in export.select("ICS").distinct().collect()) <= {"True", "False", None}


def test_select_batch_column():
    assert returns.select_batch_column(["a", "Batch_ID", "batch"]) == "Batch_ID"
    assert returns.select_batch_column(["a", "Vendor BATCH no", "batch"]) == "Vendor BATCH no"
    assert returns.select_batch_column(["a", "b"], explicit="b") == "b"
    with pytest.raises(returns.NoBatchColumn):
        returns.select_batch_column(["a", "b"])


def test_returns_from_decoded_sheet_with_other_batch_header(spark):
    d = datetime.date(2024, 12, 1)
    recs = spark.createDataFrame(
        [("w.xlsx", datetime.datetime(2025, 1, 1), 1, "70000001"),
         ("w.xlsx", datetime.datetime(2025, 1, 1), 2, "70000001")],
        "source_file string, received_at timestamp, row_no long, `Vendor Batch` string")
    batches = _batches(spark, [(70000001, 1, "Box 7", "70000001", None, None, d, d, None)])
    r = returns.Returns(returns.with_batch_cell(recs), batches)
    assert [(x.idbatches, x.final_item_count) for x in returns.apply_return_counts_from(r).collect()] \
        == [(70000001, 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (returns.returns_rejected_rows, returns.RETURNS_REJECTED_ROWS_SQL),
    (returns.duplicate_keyings, returns.DUPLICATE_KEYINGS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_added_queries_match_sql(spark, scale, fn, sql):
    from tests.conftest import sf_dir
    assert_same(fn(spark, sf_dir(scale)), duck(sf_dir(scale)), sql)


def test_duplicate_keyings_hand_worked(spark):
    # made-up sheet rows for the test: row 3 repeats row 1, row 4 differs only by NULL vs ''
    cols = ["Batch_ID", "FirstName", "LastName"]
    recs = spark.createDataFrame(
        [("w", 1, "7", "Ann", "Lee"), ("w", 2, "7", "Bo", "Lee"), ("w", 3, "7", "Ann", "Lee"),
         ("w", 4, "7", "Ann", None), ("w", 5, "7", "Ann", ""), ("v", 1, "7", "Ann", "Lee")],
        "source_file string, row_no long, " + ", ".join(f"{c} string" for c in cols))
    got = [tuple(r) for r in returns.duplicate_keyings_from(recs).collect()]
    assert got == [("w", 3, 1, 2, 7)]
