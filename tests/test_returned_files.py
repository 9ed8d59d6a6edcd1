from datetime import datetime

from formledger.plans import file_qc, workbook_returns
from formledger.plans.qc import Geography
from formledger.sources.sinks import LedgerStore
from tests.test_readers import _workbook


def _sheet(*rows: list) -> bytes:
    body = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in row) + "</row>" for row in rows)
    return _workbook({"Forms": body, "Notes": "<row/>"}, [])


def _files(spark, contents: dict[str, bytes]):
    return spark.createDataFrame([(p, datetime(2025, 1, n + 1), bytearray(c)) for n, (p, c) in enumerate(contents.items())],
                                 "path string, modificationTime timestamp, content binary")


def test_workbooks_update_counts_and_rejects_say_why(spark, tmp_out):
    batches = spark.createDataFrame([(7, "box, 7", 5, None), (8, "b8", 1, None)],
                                    "idbatches long, client_filename string, final_item_count int, return_date date")
    good = _sheet(["Name", "My BATCH"], ["Ann", "0000000007"], ["Bo", "7.0"], ["Cy", "8"])
    files = _files(spark, {  # made-up deliveries, some damaged on purpose
        "returns/a.xlsx": good, "returns/b.XLSX": _sheet(["Batch_ID", "Note"], ["7", 'say "x"']),
        "returns/cut.xlsx": good[:200], "returns/none.xlsx": _sheet(["Name"], ["Ann"]), "other/a.xlsx": good,
        "returns/unread.xlsx": _sheet(["Batch_ID"], ["8"], ["n/a"]), "returns/unknown.xlsx": _sheet(["Batch_ID"], ["9"]),
        "returns/empty.xlsx": _sheet(["Batch_ID"]), "returns/bare.xlsx": _sheet(["Name"])})
    version, changed = workbook_returns.run_workbook_returns_job(spark, files, batches, tmp_out, "2031-01-01")
    assert {tuple(r) for r in changed.collect()} == {(7, 5, 1, "returns/b.XLSX"), (8, 1, 1, "returns/a.xlsx")}
    store = LedgerStore(spark, tmp_out)
    assert {tuple(r) for r in store.read("returns_rejects").collect()} == {
        ("returns/cut.xlsx", "unreadable_file"), ("returns/none.xlsx", "no_batch_column"),
        ("returns/bare.xlsx", "no_batch_column"), ("returns/unread.xlsx", "unreadable_batch"),
        ("returns/unknown.xlsx", "unknown_batch")}
    lines = {}
    for r in spark.read.text(store.path("returns_export", version), wholetext=True).collect():
        lines[r.source_file] = r.value
    assert lines == {"returns/a.xlsx": 'Batch_Name,Name,My BATCH\n"box, 7",Ann,0000000007\n"box, 7",Bo,7.0\nb8,Cy,8\n',
                     "returns/b.XLSX": 'Batch_Name,Batch_ID,Note\n"box, 7",7,"say ""x"""\n',
                     "returns/empty.xlsx": "Batch_Name,Batch_ID\n"}
    assert {r.final_item_count for r in store.read("ledger_batches").collect()} == {1}


def test_record_files_keep_their_own_columns(spark):
    files = _files(spark, {  # made-up record files
        "records/a.csv": b'CurrentZip,CurrentState,HomePhone\r\n02134,ma,"1\n2"\r\n\r\n02134\r\n',
        "records/b.CSV": b"CurrentState,County,HomeAreaCode,HomePhone\nMA,Alder,5,6\n",
        "records/c.csv": b"County\nAlder\n", "records/d.csv": b"",
        "geo/zip_county.xlsx": _sheet(["ZIP", "COUNTY"], ["2134", "25001"], ["", "25001"])})
    county = _files(spark, {"geo/national_county.txt": b"h\nMA,25,001,Alder County,H1\n"})
    geo = Geography.from_files(county, file_qc.crosswalk_from_workbook(files))
    rows, aside = file_qc.qc_record_files(files, geo)
    got = rows.select("source_file", "row_no", "ICS", "IC", "CZIS", "FullHomePhone").collect()
    assert {tuple(r) for r in got} == {("records/a.csv", 1, True, None, True, None), ("records/a.csv", 2, False, None, None, None),
                                       ("records/b.CSV", 1, True, True, False, "56")}
    assert {r.source_file for r in aside.collect()} == {"records/c.csv", "records/d.csv"}
