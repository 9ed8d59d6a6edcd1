"""Tables are read as they are now, ledgers keep their columns, and odd text does not lose files."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from formledger.functions.ids import parse_batch_id
from formledger.plans import billing, intake, returns


def test_newly_landed_batches_are_billed(spark, sf001, tmp_path):
    tables = str(tmp_path / "tables")
    os.makedirs(tables)
    for name in os.listdir(sf001):
        if name.startswith("ledger_"):
            if name == "ledger_batches.parquet":
                os.makedirs(f"{tables}/{name}")
                shutil.copy(f"{sf001}/{name}", f"{tables}/{name}/part-0.parquet")
            else:
                shutil.copy(f"{sf001}/{name}", f"{tables}/{name}")
    lines = billing.billing_lines(spark, tables)
    before, billed = lines.count(), lines.columns
    row = pq.read_table(f"{tables}/ledger_batches.parquet/part-0.parquet")
    pq.write_table(row, f"{tables}/ledger_batches.parquet/part-1.parquet")
    assert billed and billing.billing_lines(spark, tables).count() == 2 * before


def test_returns_keep_every_ledger_column(spark, sf001):
    loaded = returns._load(spark, sf001)
    loaded.batches = loaded.batches.withColumn("original_filename", F.concat(F.lit("scan "), "idbatches"))
    ledger = loaded.next_ledger("2025-01-31")
    assert ledger.columns == loaded.batches.columns
    assert ledger.filter("original_filename is null").count() == 0


def test_batch_id_with_line_break_does_not_parse(spark):
    cells = spark.createDataFrame([("70000001\n",), (" 0070000001 ",), ("70000001.0",)], "c string")
    assert [r[0] for r in cells.select(parse_batch_id(F.col("c"))).collect()] == [None, 70000001, 70000001]


def test_line_breaks_in_names_and_invalid_text(spark):
    # Made-up files: one scan with a line break in its name, one request with a byte that is not UTF-8.
    files = spark.createDataFrame([("intake/d1/scans/a\nb.tif", bytearray(b"x")),
                                   ("intake/d2/request.csv", bytearray(b"client_id\n\xff1"))], "path string, content binary")
    rows = {r["drop"]: r for r in intake.file_index(files).collect()}
    assert (rows["d1"]["kind"], rows["d1"]["relpath"]) == ("scan", "a\nb.tif")
    assert rows["d2"]["text"] == "client_id\n�1"


def test_many_appends_are_one_scan(spark, tmp_out):
    from formledger.sources.sinks import LedgerStore
    store = LedgerStore(spark, tmp_out)
    for k in range(4):
        store.write(spark.range(k, k + 1), "t", f"run{k}")
        store.publish(f"run{k}", [], appended=["t"])
    table = store.read("t", base=spark.range(100, 101))
    assert sorted(r.id for r in table.collect()) == [0, 1, 2, 3, 100] and table.columns == ["id"]
    assert table._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_wide_lookups_are_not_broadcast(spark, monkeypatch):
    from formledger.operators import joins
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    wide = spark.range(3).selectExpr("id", "repeat('x', 400) AS name")
    assert not joins._kept(wide, 10)[1] and joins._kept(wide.select("id"), 10)[1]
