import io
import os
import zipfile

import pytest
from pyspark.sql import Row

from formledger.sources import workbooks
from formledger.sources.records_csv import read_records_csv
from formledger.sources.workbooks import decode_workbooks, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook(sheets: dict[str, str], strings: list[str]) -> bytes:
    """A workbook whose sheets are given as sheetData XML; the first listed is first."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}'
                   '</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" '
                       f'Target="worksheets/s{len(sheets) - i}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for i, data in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{len(sheets) - i}.xml",
                       f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
    return buf.getvalue()


FIRST = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
         '<c r="C1" t="s"><v>2</v></c></row>'
         '<row r="2"><c r="A2"><v>70000001</v></c><c r="C2" t="s"><v>3</v></c></row>'
         '<row r="3"><c r="A3"><v>1.5</v></c><c r="B3" t="inlineStr"><is><t>Box 7</t></is></c></row>')
SECOND = '<row r="1"><c r="A1" t="s"><v>3</v></c></row>'


def test_first_sheet_strings_numbers_and_gaps():
    data = _workbook({"Returned": FIRST, "Notes": SECOND}, ["Batch_ID", "Name", "County", "Ohio"])
    rows = list(sheet_rows(data))
    assert rows == [(1, ["Batch_ID", "Name", "County"]), (2, ["70000001", "", "Ohio"]),
                    (3, ["1.5", "Box 7"])]


def _text_row(n: int, *texts: str) -> str:
    cells = "".join(f'<c r="{c}{n}" t="inlineStr"><is><t xml:space="preserve">{t}</t></is></c>' for c, t in zip("ACB", texts))
    return f'<row r="{n}" spans="1:3">{cells}</row>'


def test_plain_rows_need_no_xml_parser(monkeypatch):
    monkeypatch.setattr(workbooks, "_cell", lambda c, strings: pytest.fail("a plain cell was built by the XML parser"))
    data = _workbook({"S": FIRST + _text_row(4, "a &amp;lt; b", " é\n")}, ["Batch_ID", "Name", "County", "Ohio"])
    assert list(sheet_rows(data))[1:] == [(2, ["70000001", "", "Ohio"]), (3, ["1.5", "Box 7"]), (4, ["a &lt; b", "", " é\n"])]


# made-up rows for the test, each with something that only an XML parser reads right
@pytest.mark.parametrize("odd", [
    '<row r="5"><c r="A5" t="inlineStr"><is><t><![CDATA[</row><row>]]></t></is></c></row>',
    '<!-- </row> --><row r="5"><c><v>7</v></c><c r="D5"><f>A1+1</f><v>8</v></c></row>',
    '<row r="5"><c r="B5" t="inlineStr"><is><r><t>Box</t></r><r><t> 7</t></r></is></c><c r="C5" s="1"/></row>',
    '<row r="5"><c r="A5" t="inlineStr"><is><t>&#233; > \r\n</t></is></c></row>',
    '<row r="5"/>', "", '<row r="5"><c r="A5"><v>1</v></row>', '<row r="5"><c r="A5" t="inlineStr"><is><t>\x01</t></is></c></row>',
])
@pytest.mark.parametrize("chunk", [300, 1 << 16])
def test_sheets_read_the_same_with_and_without_plain_rows(monkeypatch, odd, chunk):
    data = _workbook({"S": FIRST + _text_row(4, "x", "é&gt;", "y") + odd + _text_row(6, "z")}, ["Batch_ID", "Name", "County", "Ohio"])

    def read():
        rows = []
        try:
            for row in sheet_rows(data):
                rows.append(row)
        except workbooks.UNREADABLE as problem:
            rows.append(type(problem))
        return rows
    monkeypatch.setattr(workbooks, "_CHUNK", chunk)
    got = read()
    monkeypatch.setattr(workbooks, "_plain_rows", lambda sheet, strings: _unread(sheet))
    assert got == read() and len(got) >= 5


def _unread(sheet):
    return sheet.read(1)
    yield


def test_decode_workbooks_union_of_headers(spark):
    a = _workbook({"S": FIRST}, ["Batch_ID", "Name", "County", "Ohio"])
    b = _workbook({"S": '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                         '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>12</v></c></row>'},
                  ["Batch_ID", "Extra", "x"])
    files = spark.createDataFrame([Row(path="a.xlsx", content=bytearray(a)),
                                   Row(path="b.xlsx", content=bytearray(b))])
    out = decode_workbooks(files)
    assert out.columns == ["source_file", "row_no", "Batch_ID", "Name", "County", "Extra"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("a.xlsx", 1, "70000001", "", "Ohio", None), ("a.xlsx", 2, "1.5", "Box 7", "", None),
                   ("b.xlsx", 1, "x", None, None, "12")]


def test_read_records_csv_round_trip(spark, tmp_out):
    folder = os.path.join(tmp_out, "in")
    os.makedirs(os.path.join(folder, "week1"))
    # made-up records for the test, with quotes, commas, a line break and CRLF
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write('Batch_ID,FirstName,CurrentStreetAddress1\r\n7,"O\'Neil, Ann","1 Elm\nSt"\r\n8,,\r\n')
    with open(os.path.join(folder, "week1", "b.csv"), "w") as f:
        f.write("Batch_ID,FirstName,CurrentStreetAddress1\n9, Zoë ,x\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a record file\n")
    out = read_records_csv(spark, folder)
    assert out.columns == ["source_file", "row_no", "Batch_ID", "FirstName", "CurrentStreetAddress1"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("a.csv", 1, "7", "O'Neil, Ann", "1 Elm\nSt"), ("a.csv", 2, "8", "", ""),
                   ("week1/b.csv", 1, "9", " Zoë ", "x")]


@pytest.mark.parametrize("n", [1, 3])
def test_row_numbers_follow_file_order(spark, tmp_out, n):
    folder = os.path.join(tmp_out, f"many{n}")
    os.makedirs(folder)
    for k in range(n):
        with open(os.path.join(folder, f"f{k}.csv"), "w") as f:
            f.write("Batch_ID,v\n" + "".join(f"{k},{i}\n" for i in range(500)))
    for r in read_records_csv(spark, folder).collect():
        assert int(r.v) == r.row_no - 1


def test_records_are_numbered_without_a_shuffle(spark, tmp_out):
    with open(os.path.join(tmp_out, "a.csv"), "w") as f:
        f.write("Batch_ID,v\n7,x\n")
    plan = read_records_csv(spark, tmp_out)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_landing_folder_lists_relative_paths(spark, tmp_out):
    from formledger.sources.inbound import landing_folder
    root = os.path.join(tmp_out, "landing")
    os.makedirs(os.path.join(root, "intake", "d1", "scans", "week 1"))
    with open(os.path.join(root, "intake", "d1", "request.csv"), "w") as f:
        f.write("client_id\n7\n")
    with open(os.path.join(root, "intake", "d1", "scans", "week 1", "a (copy 1).PDF"), "wb") as f:
        f.write(b"%PDF-1.4\n")
    with open(os.path.join(root, "intake", "d1", "scans", ".DS_Store"), "wb") as f:
        f.write(b"x")
    got = sorted(r.path for r in landing_folder(spark, root).collect())
    assert got == ["intake/d1/request.csv", "intake/d1/scans/.DS_Store", "intake/d1/scans/week 1/a (copy 1).PDF"]


def test_landing_folder_keeps_odd_names_and_empty_files(spark, tmp_out):
    from formledger.sources.inbound import landing_folder
    want = {"_notes.txt": b"", "a%20b\nc.pdf": b"x", "é/.keep": b"yz"}
    for path, content in want.items():
        os.makedirs(os.path.dirname(f"{tmp_out}/odd/{path}"), exist_ok=True)
        with open(f"{tmp_out}/odd/{path}", "wb") as f:
            f.write(content)
    rows = landing_folder(spark, f"{tmp_out}/odd").collect()
    assert {r.path: bytes(r.content) for r in rows} == want
    assert all(r.length == len(r.content) for r in rows)


def test_build_session_settings(spark):
    from formledger.session import build_session
    session = build_session()
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"


class _Conf(dict):
    def get(self, key, default=None):
        return dict.get(self, key, default)


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def getConf(self):
        return _Conf()

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master):
        self.sparkContext = _Context(master)
        self.conf = _Conf()


def test_shared_dir_needs_the_setting_on_a_cluster():
    from formledger.session import shared_dir
    local = _Session("local[8]")
    assert os.path.isdir(shared_dir(local)) and local.sparkContext.dir
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("spark://cluster:7077"))


def test_returns_from_a_folder_of_workbooks(spark, sf001, tmp_out):
    import os
    from formledger.plans import returns
    from formledger.sources.sinks import LedgerStore
    from formledger.sources.workbooks import read_workbooks
    batch = spark.read.parquet(f"{sf001}/ledger_batches.parquet").agg({"idbatches": "min"}).first()[0]
    os.makedirs(f"{tmp_out}/in")
    with open(f"{tmp_out}/in/w.xlsx", "wb") as f:
        f.write(_workbook({"S": '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                                f'<row r="2"><c r="A2"><v>{batch}</v></c><c r="B2" t="s"><v>2</v></c></row>'
                                f'<row r="3"><c r="A3"><v>{batch}</v></c></row>'}, ["Vendor Batch", "County", "Alder"]))
    version, ledger = returns.run_returns_job(spark, sf001, f"{tmp_out}/out", "2031-01-01",
                                              records=read_workbooks(spark, f"{tmp_out}/in"))
    returned = ledger.filter("return_date = '2031-01-01'").collect()
    assert [(r.idbatches, r.final_item_count) for r in returned] == [(batch, 2)]
    export = spark.read.option("header", True).csv(LedgerStore(spark, f"{tmp_out}/out").path("returns_export", version))
    assert export.columns[:3] == ["Batch_Name", "Batch_ID", "County"] and export.count() == 2
