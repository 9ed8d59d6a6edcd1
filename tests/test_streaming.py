import os

import pytest

from formledger.plans import qc, returns
from formledger.streaming import qc_stream, returns_stream
from formledger.streaming.tables import ChangeTable


@pytest.fixture(scope="module")
def split_tables(spark, sf001):
    """The sf0.001 tables, with keyed_records split into shuffled parts that arrive one by one."""
    import tempfile
    root = tempfile.mkdtemp(prefix="formledger-split-")
    for name in os.listdir(sf001):
        if name != "keyed_records.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(root, name))
    recs = spark.read.parquet(os.path.join(sf001, "keyed_records.parquet"))
    recs.repartition(6).write.parquet(os.path.join(root, "keyed_records.parquet"))
    return root


def test_qc_stream_equals_batch_counts(spark, split_tables, tmp_out):
    got = qc_stream.run_qc_stream(spark, split_tables, tmp_out, max_files=2)
    want = qc.qc_counts(spark, split_tables)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_qc_stream_resumes_without_double_counting(spark, split_tables, tmp_out):
    qc_stream.run_qc_stream(spark, split_tables, tmp_out, max_files=3)
    again = qc_stream.run_qc_stream(spark, split_tables, tmp_out, max_files=3)
    want = qc.qc_counts(spark, split_tables)
    assert sorted(again.collect()) == sorted(want.select(*again.columns).collect())


def test_returns_stream_equals_batch(spark, split_tables, tmp_out):
    settler = returns_stream.run_returns_stream(spark, split_tables, tmp_out, "2025-01-01", max_files=1)
    got = settler.settled()
    want = returns.apply_return_counts(spark, split_tables, "2025-01-01")
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    ledger = returns_stream.current_ledger(settler.batches, settler.changes.current())
    want_ledger = returns._load(spark, split_tables).next_ledger("2025-01-01")
    assert sorted(ledger.collect()) == sorted(want_ledger.collect())


def test_intake_stream_registers_every_drop_once(spark, sf001, tmp_out):
    from formledger.plans import intake
    from formledger.streaming import intake_stream
    got = intake_stream.run_intake_stream(spark, sf001, tmp_out, "2025-01-01").collect()
    want = intake.Intake.load(spark, sf001, "2025-01-01").new_batches().collect()

    def content(rows):
        return sorted((r.drop, r.client_filename, r.initial_item_count) for r in rows)

    # drops settle at different times, so ids depend on registration order; the
    # registered content does not
    assert content(got) == content(want)
    ids = [r.idbatches for r in got]
    assert len(ids) == len(set(ids))
    by_drop = {}
    for r in got:
        by_drop.setdefault(r.drop, []).append(r.idbatches)
    for drop_ids in by_drop.values():
        assert sorted(drop_ids) == list(range(min(drop_ids), min(drop_ids) + len(drop_ids)))
    again = intake_stream.run_intake_stream(spark, sf001, tmp_out, "2025-01-01")
    assert again.count() == len(want)


def test_change_table_keeps_newest_rows(spark, tmp_out):
    table = ChangeTable(spark, tmp_out + "/t", ["k"], "v long, k string")
    assert table.current().count() == 0
    want = {}
    for epoch in range(4):
        rows = [(epoch, f"k{epoch % 3}"), (epoch, "all")]
        for _ in range(1 + epoch % 2):  # an epoch that runs again writes the same rows
            table.add(spark.createDataFrame(rows, "v long, k string"), epoch)
        want.update({k: v for v, k in rows})
        assert {r.k: r.v for r in table.current().collect()} == want
    only = spark.createDataFrame([("k1",)], "k string")
    assert [tuple(r) for r in table.current(only).collect()] == [(1, "k1")]


def test_a_late_bad_row_hands_a_batch_back(spark, tmp_out):
    import datetime
    stamp = datetime.datetime(2025, 1, 1)
    ledger = spark.createDataFrame([(1, 9), (2, None), (3, 5)], "idbatches long, final_item_count int").selectExpr(
        "*", "date'2024-05-05' AS return_date")
    schema = "source_file string, batch_id long, records long, received_at timestamp, first_row long"

    def settle(epoch, *rows):
        pairs = spark.createDataFrame([(f, b, n, stamp + datetime.timedelta(days=d), 1) for f, b, n, d in rows], schema)
        settler = returns_stream.ReturnsSettler(spark, ledger, tmp_out, pairs.schema, f"2025-02-0{epoch + 1}")
        settler(pairs, epoch)
        changed = settler.changes.rows().filter(f"epoch = {epoch}").count()
        settled = {r.idbatches: (r.final_item_count, str(r.return_date), r.set_by) for r in settler.settled().collect()}
        rows = returns_stream.current_ledger(ledger.selectExpr("*", *[
            f"null AS {c}" for c in returns.LEDGER_BATCH_COLUMNS if c not in ledger.columns]), settler.changes.current())
        return changed, settled, {r.idbatches: r.final_item_count for r in rows.collect()}

    assert settle(0, ("a", 1, 3, 0), ("a", 2, 4, 0)) == (
        2, {1: (3, "2025-02-01", "a"), 2: (4, "2025-02-01", "a")}, {1: 3, 2: 4, 3: 5})
    assert settle(1, ("b", 1, 7, 5), ("b", 3, 1, 5)) == (
        2, {1: (7, "2025-02-02", "b"), 2: (4, "2025-02-01", "a"), 3: (1, "2025-02-02", "b")}, {1: 7, 2: 4, 3: 1})
    # a row of an unknown batch turns up in the later workbook
    assert settle(2, ("b", 99, 1, 5)) == (
        2, {1: (3, "2025-02-03", "a"), 2: (4, "2025-02-01", "a")}, {1: 3, 2: 4, 3: 5})
    assert settle(3)[0] == 0


def test_returns_stream_resumes_without_double_counting(spark, split_tables, tmp_out):
    first = returns_stream.run_returns_stream(spark, split_tables, tmp_out, "2025-01-01", max_files=2)
    before = sorted(first.settled().collect())
    again = returns_stream.run_returns_stream(spark, split_tables, tmp_out, "2025-01-01", max_files=2)
    assert sorted(again.settled().collect()) == before
    pairs = again.pairs.current()
    want = returns.workbook_batch_counts(spark.read.parquet(f"{split_tables}/keyed_records.parquet"))
    assert sorted(pairs.collect(), key=repr) == sorted(want.select(*pairs.columns).collect(), key=repr)


def test_later_returns_leave_earlier_return_dates(spark, tmp_out):
    import datetime
    stamp = datetime.datetime(2025, 1, 1)
    batches = [(1, None), (2, None)]
    ledger = spark.createDataFrame(batches, "idbatches long, final_item_count int").selectExpr(
        "*", "cast(null AS date) AS return_date")
    records = "source_file string, received_at timestamp, row_no long, Batch_ID string"
    first, second = (returns.workbook_batch_counts(spark.createDataFrame([(name, stamp, 1, batch)], records))
                     for name, batch in (("a.xlsx", "1"), ("b.xlsx", "2")))
    for day, epoch, pairs in (("2025-01-02", 0, first), ("2025-01-03", 1, second)):
        settler = returns_stream.ReturnsSettler(spark, ledger, tmp_out, pairs.schema, day)
        settler(pairs, epoch)
    dates = {r.idbatches: str(r.return_date) for r in settler.settled().collect()}
    assert dates == {1: "2025-01-02", 2: "2025-01-03"}
    assert {r.idbatches: str(r.return_date) for r in settler.changes.current().collect()} == dates
