"""Properties of the operators, checked on generated inputs."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formledger.functions.ids import file_extension, parse_batch_id, vendor_filename
from formledger.functions.text import strip_ws

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def _py_parse(cell):
    if cell is None:
        return None
    t = cell.strip(" ")
    m = re.fullmatch(r"([0-9]+)(\.[0-9]*)?", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if v < 2 ** 63 else None


cells = st.one_of(
    st.none(),
    st.from_regex(r"\A *0{0,3}[0-9]{1,12}(\.[0-9]{0,2})? *\Z"),
    st.text(alphabet=" 0123456789.-+eN/a\t", max_size=12),
    st.just("99999999999999999999"),
)


@SETTINGS
@given(st.lists(cells, min_size=1, max_size=30))
def test_parse_batch_id_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.p for r in df.select(parse_batch_id(F.col("c")).alias("p")).collect()]
    assert got == [_py_parse(v) for v in values]


names = st.text(alphabet="abcXYZ. _-/é", min_size=0, max_size=15)


@SETTINGS
@given(st.lists(names, min_size=1, max_size=20))
def test_file_extension_matches_python(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r.e for r in df.select(file_extension(F.col("p")).alias("e")).collect()]

    def py(p):
        name = p.rsplit("/", 1)[-1]
        return name.rsplit(".", 1)[1].lower() if "." in name else ""
    assert got == [py(p) for p in paths]


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10 ** 12), min_size=1, max_size=20))
def test_vendor_filename_pads_without_cutting(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "i long")
    got = [r.v for r in df.select(vendor_filename(F.col("i"), F.lit("pdf")).alias("v")).collect()]
    assert got == ["%010d.pdf" % i for i in ids]


@SETTINGS
@given(st.lists(st.text(alphabet=" \t\n\r\x0b\x0c\xa0 　ab", max_size=8), min_size=1, max_size=20))
def test_strip_matches_python_strip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(strip_ws(F.col("t")).alias("s")).collect()]
    assert got == [t.strip() for t in texts]
