import datetime

import pytest
from pyspark.sql import Row

from formledger.operators.pdf import page_count
from formledger.plans import intake
from tests.intake_reference import expected_intake

AS_OF = "2025-01-01"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    from tests.conftest import sf_dir
    tables = sf_dir(request.param)
    return intake.Intake.load(spark, tables, AS_OF), expected_intake(tables)


def test_validate_requests(case):
    got, want = case
    rows = {r.drop: r.asDict() for r in got.requests.collect()}
    assert set(rows) == set(want["requests"])
    for drop, w in want["requests"].items():
        g = rows[drop]
        for k, v in w.items():
            assert g[k] == v, (drop, k, g[k], v)


def test_orders_and_parts(case):
    got, want = case
    orders = {r.drop: r for r in got.new_orders().collect()}
    assert {d: r.idorders for d, r in orders.items()} == want["new_orders"]
    assert all(r.digital == 1 and r.order_date == datetime.date(2025, 1, 1) for r in orders.values())
    parts = {r.drop: r for r in got.new_parts().collect()}
    assert {d: r.idpieces for d, r in parts.items()} == want["new_parts"]
    for d, r in parts.items():
        req = want["requests"][d]
        assert r.orders_idorders == (want["new_orders"][d] if req["order_id"] == 0 else req["order_id"])
        assert (r.rush, r.van, r.quad, r.match) == tuple(int(req[k]) for k in ("rush", "van", "quad", "match"))


def test_id_ranges(case):
    got, want = case
    rows = {r.drop: r.asDict() for r in got.id_ranges().collect()}
    assert rows == want["ranges"]


def test_batches(case):
    got, want = case
    rows = {r.idbatches: r.asDict() for r in got.new_batches().collect()}
    assert len(rows) == len(want["batches"])
    for w in want["batches"]:
        g = rows[w["idbatches"]]
        for k in ("drop", "parts_idparts", "client_filename", "original_filename",
                  "vendor_filename", "initial_item_count"):
            assert g[k] == w[k], (w["idbatches"], k, g[k], w[k])
        assert g["submission_date"] == g["processed_date"] == datetime.date(2025, 1, 1)
        assert g["final_item_count"] is None and g["return_date"] is None


def test_rename_manifest_and_summary(case):
    got, want = case
    manifest = {r.source_path: r for r in got.rename_manifest("out/vendor").collect()}
    digital = [b for b in want["batches"] if b["source_path"]]
    assert len(manifest) == len(digital)
    for b in digital:
        assert manifest[b["source_path"]].target_path == "out/vendor/" + b["vendor_filename"]
    summary = {r.drop: r for r in got.summary().collect()}
    for d, rng in want["ranges"].items():
        s = summary[d]
        assert s.n_batches == rng["n_batches"]
        if rng["n_batches"]:
            assert (s.first_id, s.last_id) == (rng["start_id"], rng["end_id"])
    assert sorted((r.drop, r.idbatches) for r in got.collisions().collect()) == want["collisions"]


def test_ids_unique_and_consecutive(case):
    got, _ = case
    by_drop = {}
    for r in got.new_batches().collect():
        by_drop.setdefault(r.drop, []).append(r.idbatches)
    all_ids = [i for ids in by_drop.values() for i in ids]
    assert len(all_ids) == len(set(all_ids))
    for ids in by_drop.values():
        assert sorted(ids) == list(range(min(ids), min(ids) + len(ids)))


def test_page_count_cases():
    body = (b"%PDF-1.4\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n"
            b"2 0 obj\n<< /Type /Pages /Kids [3 0 R] /Count 3 >>\nendobj\n"
            b"trailer\n<< /Root 1 0 R >>\n%%EOF\n")
    assert page_count(body) == 3
    assert page_count(b"") is None
    assert page_count(b"%PDF-1.4\n\x00\x93garbage") is None
    assert page_count(body[:-8]) is None
    assert page_count(b"GIF89a") is None


def test_compressed_object_stream():
    import zlib
    objs = b"<< /Type /Catalog /Pages 2 0 R >> << /Type /Pages /Kids [] /Count 7 >>"
    offsets = b"1 0 2 34 "
    stream = zlib.compress(offsets + objs)
    data = (b"%PDF-1.5\n5 0 obj\n<< /Type /ObjStm /N 2 /First " + str(len(offsets)).encode()
            + b" /Filter /FlateDecode /Length " + str(len(stream)).encode() + b" >>\nstream\n"
            + stream + b"\nendstream\nendobj\n6 0 obj\n<< /Type /XRef /Root 1 0 R >>\nendobj\n%%EOF\n")
    assert page_count(data) == 7


def test_page_count_of_updated_padded_and_indirect_files():
    head = b"%PDF-1.4\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n"
    end = b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"
    indirect = head + b"2 0 obj\n<< /Type /Pages /Count 9 0 R >>\nendobj\n9 0 obj\n4\nendobj\n" + end
    assert page_count(indirect) == 4
    assert page_count(b"\x00\x01mail header\n" + indirect + b"\x00" * 5000) == 4
    updated = indirect + b"9 0 obj\n6\nendobj\n" + end
    assert page_count(updated) == 6
    assert page_count(updated + b"12 0 obj\n<< /Count 1 >>\nendobj\n" + end) == 6


def test_page_count_time_follows_file_size():
    import random
    import time
    import zlib
    image = random.Random(5).randbytes(25_000_000)
    objs = b"<< /Type /Catalog /Pages 2 0 R >> << /Type /Pages /Kids [] /Count 7 >>"
    stream = zlib.compress(b"1 0 2 34 " + objs)
    data = b"%PDF-1.5\n" + b"".join(
        b"%d 0 obj\n<< /Subtype /Image >>\nstream\n%b\nendstream\nendobj\n" % (n, image) for n in (7, 8))
    data += (b"5 0 obj\n<< /Type /ObjStm /N 2 /First 9 /Filter /FlateDecode >>\nstream\n" + stream
             + b"\nendstream\nendobj\n6 0 obj\n<< /Type /XRef /Root 1 0 R >>\nendobj\n%%EOF\n")
    start = time.process_time()
    assert page_count(data) == 7
    assert time.process_time() - start < 10


def test_manifest_parsing(spark):
    from formledger.sources.inbound import manifest_rows
    # made-up manifest text for the test
    text = 'Batch Name,Box Count\r\n"Envelope 3, Ull"\r\nBündel 7,2\r\n\r\nBox 1\r\nBox 1\r\n'
    df = spark.createDataFrame([Row(drop="d1", text=text), Row(drop="d2", text="Batch Name\n")])
    got = [(r.drop, r.row_no, r.batch_name) for r in manifest_rows(df).orderBy("drop", "row_no").collect()]
    assert got == [("d1", 1, "Envelope 3, Ull"), ("d1", 2, "Bündel 7"), ("d1", 3, "Box 1"),
                   ("d1", 4, "Box 1")]


def test_job_reruns_register_each_drop_once(spark, sf001, tmp_out):
    from formledger.sources.sinks import LedgerStore
    v1, first = intake.run_intake_job(spark, sf001, tmp_out, AS_OF)
    first_rows = first.collect()
    assert first_rows, "the first run registers batches"
    store = LedgerStore(spark, tmp_out)
    # an unpublished, stopped run leaves folders that readers ignore
    spark.createDataFrame([("x", "v")], "drop string, version string").write.parquet(
        store.path("intake_log", "zz-stopped"))
    v2, second = intake.run_intake_job(spark, sf001, tmp_out, AS_OF)
    assert second.count() == 0
    ledger = store.read("ledger_batches", base=spark.read.parquet(f"{sf001}/ledger_batches.parquet"))
    ids = [r.idbatches for r in ledger.collect()]
    assert len(ids) == len(set(ids)) or intake.Intake.load(spark, sf001).collisions().count() > 0
    summary = store.read("intake_summary").collect()
    assert summary == [] or all(r.drop for r in summary)
    manifests = spark.read.option("header", True).csv(store.path("batch_manifests", v1))
    assert set(manifests.columns) >= {"Batch ID", "Batch Name"}
    for r in manifests.collect():
        assert len(r["Batch ID"]) >= 10


def test_late_scan_becomes_a_further_batch(spark, tmp_out):
    from formledger.sources.sinks import LedgerStore
    tables = f"{tmp_out}/tables"
    for name, df in _ledger(spark, []).items():
        df.write.parquet(f"{tables}/{name}.parquet")
    landing, late = _landing(spark), "intake/d1/scans/late.pdf"

    def run(files):
        return intake.run_intake_job(spark, tables, f"{tmp_out}/ledger", AS_OF, files=files)

    first = {r.client_filename: r for r in run(landing)[1].collect()}
    assert len(first) == 5
    version, none = run(landing)
    assert version is None and none.count() == 0
    more = landing.union(spark.createDataFrame([(late, bytearray(_pdf(2)))], landing.schema))
    got = run(more)[1].collect()
    assert [(r["drop"], r.client_filename, r.initial_item_count) for r in got] == [("d1", "late.pdf", 2)]
    assert got[0].parts_idparts == first["c"].parts_idparts
    assert got[0].idbatches == max(r.idbatches for r in first.values()) + 1
    store = LedgerStore(spark, f"{tmp_out}/ledger")
    assert len(store.markers()) == 2
    assert store.read("ledger_parts").count() == 2
    assert run(more)[0] is None


def test_export_chunks_hold_whole_runs_of_rows(spark, tmp_out):
    from formledger.sources.sinks import write_csv
    rows = spark.range(1, 11).selectExpr("'d' AS drop", "id AS row_no", "cast(id AS string) AS name")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_csv(rows, f"{tmp_out}/csv", partition_by=["drop"], order_by="row_no", chunk_rows=5)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.option("header", True).csv(f"{tmp_out}/csv").selectExpr("int(name) n", "_metadata.file_name f")
    file_of = {r.n: r.f for r in files.collect()}
    assert len({file_of[n] for n in range(1, 6)}) == len({file_of[n] for n in range(6, 11)}) == 1


def test_ids_do_not_depend_on_partitioning(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in intake.LEDGER_TABLES}
    files = spark.read.parquet(f"{sf001}/inbound_files.parquet")
    a = intake.Intake(files.repartition(1), t, AS_OF).new_batches().collect()
    b = intake.Intake(files.repartition(7, "length"), t, AS_OF).new_batches().collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (intake.validate_requests, intake.VALIDATE_REQUESTS_SQL),
    (intake.create_orders, intake.CREATE_ORDERS_SQL),
    (intake.create_parts, intake.CREATE_PARTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, scale, fn, sql):
    from tests.conftest import sf_dir
    from tests.oracle import assert_same, duck
    assert_same(fn(spark, sf_dir(scale)), duck(sf_dir(scale)), sql)


def _pdf(pages: int) -> bytes:
    kids = " ".join(f"{3 + i} 0 R" for i in range(pages))
    body = [b"%PDF-1.4\n", b"1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n",
            f"2 0 obj\n<< /Type /Pages /Kids [{kids}] /Count {pages} >>\nendobj\n".encode()]
    body += [f"{3 + i} 0 obj\n<< /Type /Page /Parent 2 0 R >>\nendobj\n".encode() for i in range(pages)]
    body.append(b"trailer\n<< /Root 1 0 R >>\n%%EOF\n")
    return b"".join(body)


def _ledger(spark, batches):
    d = datetime.date(2024, 1, 1)
    return {
        "ledger_clients": spark.createDataFrame([(7, "Acme")], "idclients long, org_name string"),
        "ledger_projects": spark.createDataFrame([(1, 7)], "idprojects long, clients_idclients long"),
        "ledger_orders": spark.createDataFrame([(1, 1, d)], "idorders long, projects_idprojects long, order_date date"),
        "ledger_types": spark.createDataFrame([(3, 1)], "idtypes long, projects_idprojects long"),
        "ledger_parts": spark.createDataFrame([(40, 1, 3)], "idpieces long, orders_idorders long, types_idtypes long"),
        "ledger_batches": spark.createDataFrame(batches, "idbatches long, parts_idparts long"),
    }


def _landing(spark):
    # made-up drops for the test: one digital, one paper, one with a bad answer
    header = "client_id,order_id,form_type_id,state,rush,van,match,quad,method\r\n"
    files = [
        ("intake/d1/request.csv", (header + "7,1,3,oh,y,N,n,Y,d\r\n").encode()),
        ("intake/d1/scans/a/b.PDF", _pdf(3)),
        ("intake/d1/scans/c", b"no extension"),
        ("intake/d1/scans/.DS_Store", b""),
        ("intake/d2/request.csv", (header + "7,0,3,OH,N,N,N,N,P\n").encode()),
        ("intake/d2/manifest.csv", b'Batch Name,Box Count\n"Box 7, top",2\nBox 7\n'),
        ("intake/d3/request.csv", (header + "7,1,3,OH,yes,N,N,N,D\n").encode()),
        ("intake/d4/scans/x.pdf", b""),
    ]
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")


def test_hand_worked_new_client_space(spark):
    run = intake.Intake(_landing(spark), _ledger(spark, []), AS_OF)
    reasons = {r.drop: r.reject_reason for r in run.requests.collect()}
    assert reasons == {"d1": None, "d2": None, "d3": "bad_answer", "d4": "no_request"}
    got = {r.idbatches: r for r in run.new_batches().collect()}
    assert sorted(got) == [70000001, 70000002, 70000003, 70000004, 70000005]
    assert (got[70000001].client_filename, got[70000001].vendor_filename,
            got[70000001].initial_item_count) == (".DS_Store", "0070000001.ds_store", 1)
    assert (got[70000002].client_filename, got[70000002].vendor_filename,
            got[70000002].initial_item_count) == ("a/b.PDF", "0070000002.pdf", 3)
    assert got[70000003].vendor_filename == "0070000003"
    assert (got[70000004].client_filename, got[70000004].vendor_filename) == ("Box 7, top", "70000004")
    assert got[70000005].initial_item_count is None
    manifest = {r["Batch Name"]: r["Batch ID"] for r in run.paper_manifests().collect()}
    assert manifest == {"Box 7, top": "0070000004", "Box 7": "0070000005"}
    parts = {r.drop: r for r in run.new_parts().collect()}
    assert parts["d1"].idpieces == 41 and parts["d2"].idpieces == 42
    assert parts["d2"].orders_idorders == 2 and parts["d1"].orders_idorders == 1
    assert (parts["d1"].rush, parts["d1"].van, parts["d1"].match, parts["d1"].quad) == (1, 0, 0, 1)
    pages = {r.path: (r.pages, r.readable) for r in intake.count_pages_from(run.index).collect()}
    assert pages["intake/d4/scans/x.pdf"] == (1, False)
    assert pages["intake/d1/scans/c"] == (1, None)


def test_hand_worked_project_space_continues(spark):
    run = intake.Intake(_landing(spark), _ledger(spark, [(70000005, 40)]), AS_OF)
    ranges = {r.drop: (r.start_id, r.end_id) for r in run.id_ranges().collect()}
    assert ranges == {"d1": (70000006, 70000008), "d2": (70000009, 70000010)}
    assert run.collisions().count() == 0


def test_hand_worked_collision_in_client_space(spark):
    # project 1 has no batches, but another client's project holds 70000001
    ledger = _ledger(spark, [(70000001, 99)])
    run = intake.Intake(_landing(spark), ledger, AS_OF)
    assert [(r.drop, r.idbatches) for r in run.collisions().collect()] == [("d1", 70000001)]
