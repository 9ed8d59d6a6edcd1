import pytest
from pyspark.sql import Row

from formledger.plans import geography, qc
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


@pytest.mark.parametrize("fn,sql", [
    (geography.county_codes, geography.COUNTY_CODES_SQL),
    (geography.state_counties, geography.STATE_COUNTIES_SQL),
    (geography.zip_lookup, geography.ZIP_LOOKUP_SQL),
    (qc.combined_fields, qc.COMBINED_FIELDS_SQL),
    (qc.run_qc, qc.RUN_QC_SQL),
    (qc.qc_counts, qc.QC_COUNTS_SQL),
    (qc.qc_report, qc.QC_REPORT_SQL),
    (qc.qc_by_batch, qc.QC_BY_BATCH_SQL),
    (qc.qc_by_client, qc.QC_BY_CLIENT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf01, con01, fn, sql):
    assert_same(fn(spark, sf01), con01, sql)


@pytest.mark.parametrize("fn,sql", [
    (qc.run_qc, qc.RUN_QC_SQL),
    (qc.qc_by_client, qc.QC_BY_CLIENT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables(spark, odd, fn, sql):
    assert_same(fn(spark, odd), duck(odd), sql)


def _geo(spark):
    county_file = ("STATE,STATEFP,COUNTYFP,COUNTYNAME,CLASSFP\n"
                   "OH,39,049,Franklin County,H1\n"
                   "LA,22,017,Caddo Parish,H1\n"
                   "TX,48,067,Cass County,H1\n"
                   "XX,99\n\n").encode()
    files = spark.createDataFrame([Row(path="geo/national_county.txt", content=bytearray(county_file))])
    crosswalk = spark.createDataFrame(
        [Row(zip="11111", county="39049"), Row(zip="22222", county="22017"),
         Row(zip="22222", county="48067"), Row(zip="", county="48067")])
    return qc.Geography.from_files(files, crosswalk)


TRUTH = [
    # CurrentState, CurrentZip, County -> ICS, ICZ, ECS, CZIS, IC, CZIC
    ("oh", "11111", "franklin", (True, True, True, True, True, True)),
    ("OH", "11111", "Franklin County", (True, True, True, True, True, False)),
    ("LA", "22222", "Caddo", (True, True, True, True, True, True)),
    ("TX", "22222", "Caddo", (True, True, True, True, True, False)),
    ("TX", "11111", "", (True, True, True, False, False, False)),
    ("OH", "11111-0001", "Franklin", (True, True, True, False, True, False)),
    ("ZZ", "", "Franklin", (True, False, False, False, True, False)),
    (" ", "11111", "Franklin", (True, True, False, False, True, False)),
    ("", "11111", "Franklin", (False, None, None, None, None, None)),
    (None, "11111", "Franklin", (False, None, None, None, None, None)),
]


def test_truth_table(spark):
    rows = [Row(source_file="f", row_no=i, CurrentState=s, CurrentZip=z, County=c,
                MailingState=None, MailingZip=None, PreviousState=None, PreviousZip=None)
            for i, (s, z, c, _) in enumerate(TRUTH)]
    schema = ("source_file string, row_no long, CurrentState string, CurrentZip string, "
              "County string, MailingState string, MailingZip string, PreviousState string, "
              "PreviousZip string")
    out = {r.row_no: r for r in qc.flag_records(spark.createDataFrame(rows, schema), _geo(spark)).collect()}
    for i, (_, _, _, want) in enumerate(TRUTH):
        r = out[i]
        assert (r.ICS, r.ICZ, r.ECS, r.CZIS, r.IC, r.CZIC) == want, (i, TRUTH[i])
        assert r.CIS is None


def test_missing_current_state_fails(spark):
    df = spark.createDataFrame([Row(source_file="f", row_no=1, CurrentZip="1")])
    with pytest.raises(qc.MissingColumn):
        qc.flag_records(df, _geo(spark))


def test_combined_fields_hand_worked(spark):
    # made-up record values for the test
    df = spark.createDataFrame([Row(
        source_file="f", row_no=1, CurrentStreetAddress1=" 1 Elm St ", CurrentStreetAddress2="",
        MailingAddress1="\t2 Oak ", MailingAddress2=None, PreviousStreetAddress1=None,
        PreviousStreetAddress2=None, HomeAreaCode=" 614", HomePhone="555-0100 ",
        MobilePhoneAreaCode=None, MobilePhone=None, DOBmm="1", DOBdd="2", DOByy="85",
        DateSignedmm="1", Datesigneddd="", Datesignedyy="20")],
        "source_file string, row_no long, " + ", ".join(f"{c} string" for c in [
            "CurrentStreetAddress1", "CurrentStreetAddress2", "MailingAddress1", "MailingAddress2",
            "PreviousStreetAddress1", "PreviousStreetAddress2", "HomeAreaCode", "HomePhone",
            "MobilePhoneAreaCode", "MobilePhone", "DOBmm", "DOBdd", "DOByy", "DateSignedmm",
            "Datesigneddd", "Datesignedyy"]))
    r = qc.combined_fields_from(df).collect()[0]
    assert r.FullCurrentStreetAddress == "1 Elm St"
    assert r.FullMailingStreetAddress == "2 Oak"
    assert r.FullPreviousStreetAddress == ""
    assert r.FullHomePhone == "614555-0100"
    assert r.FullMobilePhone == ""
    assert r.FullDOB == "1/2/85"
    assert r.FullDateSigned is None


def test_unknown_county_code_fails(spark):
    files = spark.createDataFrame([Row(path="geo/national_county.txt",
                                       content=bytearray(b"H\nOH,39,049,Franklin County,H1\n"))])
    crosswalk = spark.createDataFrame([Row(zip="11111", county="39050")])
    with pytest.raises(geography.UnknownCountyCodes, match="39050"):
        qc.Geography.from_files(files, crosswalk)


def test_counts_laws(spark, sf001):
    rows = qc.qc_counts(spark, sf001).collect()
    for r in rows:
        for f in ("IC", "ICZ", "ECS", "CZIS", "CZIC"):
            assert getattr(r, f) <= r.ICS <= r.n_rows
        assert r.CIS == 0
    for r in qc.qc_report(spark, sf001).collect():
        assert r.valid <= r.included


def test_qc_job_writes_export_and_report(spark, sf001, tmp_out):
    import glob
    from formledger.schemas import QC_EXPORT_COLUMNS
    report = qc.run_qc_job(spark, sf001, tmp_out)
    assert sorted(report.collect()) == sorted(qc.qc_report(spark, sf001).collect())
    folder = glob.glob(f"{tmp_out}/qc_export/v=*")[0]
    export = spark.read.option("header", True).csv(folder)
    assert export.columns == [*QC_EXPORT_COLUMNS, "source_file"]
    assert export.count() == spark.read.parquet(f"{sf001}/keyed_records.parquet").count()
    assert {r.CIS for r in export.select("CIS").distinct().collect()} == {None}


def test_qc_export_prints_flags_as_text(spark, sf001):
    from formledger.schemas import QC_EXPORT_COLUMNS
    export = qc.qc_export(spark, sf001)
    assert export.columns == [*QC_EXPORT_COLUMNS, "source_file", "row_no"]
    flags = {(r.source_file, r.row_no): r for r in qc.run_qc(spark, sf001).collect()}
    text = {None: None, True: "True", False: "False"}
    for r in export.collect():
        f = flags[(r.source_file, r.row_no)]
        assert r.Batch_Name is None
        assert all(getattr(r, c) == text[getattr(f, c)] for c in ("ICS", "CZIS", "CZIC", "CIS"))
        assert r.FullDOB == f.FullDOB
