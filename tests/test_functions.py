import datetime
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from portolan.functions import casts, text
from portolan.model import DEMOGRAPHIC_COLUMNS
from portolan.operators import staging
from portolan.operators import labels as label_ops
from portolan.operators.warehouse import stable_key
from portolan.sources.files import read_text_lines


def _one_column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_sas_date_edges(spark):
    df = _one_column(spark, [0.0, 20545.0, -0.5, None, float("nan"), 1e12], "double")
    got = [r[0] for r in df.select(casts.sas_date("v")).collect()]
    assert got == [datetime.date(1960, 1, 1), datetime.date(2016, 4, 1), datetime.date(1959, 12, 31), None, None,
                   None]


def test_lenient_integer_casts(spark):
    text_values = _one_column(spark, ["12.7", "-12.7", "x", "NaN", "3e10", "12345.0", " 7 ", "1,234", "1.5d", ""],
                              "string")
    assert [r[0] for r in text_values.select(casts.text_to_int("v")).collect()] == \
        [12, -12, None, None, None, 12345, 7, None, None, None]
    doubles = _one_column(spark, [12.7, -12.7, float("nan"), 3e10, None], "double")
    assert [r[0] for r in doubles.select(casts.double_to_int("v")).collect()] == [12, -12, None, None, None]


def test_numbers_too_large_are_null(spark):
    df = _one_column(spark, ["1e999", "-1e999", "1e308"], "string")
    assert [r[0] for r in df.select(casts.text_to_double("v")).collect()] == [None, None, 1e308]
    raw = df.select(*[(F.lit("7") if c != "median_age" else F.col("v")).alias(c) for c in DEMOGRAPHIC_COLUMNS])
    assert [r.median_age for r in staging.stage_demographics(raw).collect()] == [None, None, 1e308]
    with pytest.raises(Exception, match="median_age: not a number"):
        df.select(casts.strict_text_to_number("v", "median_age", "double", False)).collect()


def test_decimal_rounds_half_away_from_zero(spark):
    df = _one_column(spark, [55425565433.5, -2.5, float("nan")], "double")
    assert [r[0] for r in df.select(casts.double_to_decimal("v")).collect()] == \
        [Decimal("55425565434"), Decimal("-3"), None]


def test_text_dates(spark):
    df = _one_column(spark, ["2012-01-01", "2012-13-01", "", "01/02/2012", "1743-11-01", None], "string")
    assert [r[0] for r in df.select(casts.text_to_date("v")).collect()] == \
        [datetime.date(2012, 1, 1), None, None, None, datetime.date(1743, 11, 1), None]
    mdy = _one_column(spark, ["12312016", "D/S", "13012016", None], "string")
    assert [r[0] for r in mdy.select(casts.text_to_date_mdy("v")).collect()] == \
        [datetime.date(2016, 12, 31), None, None, None]


def test_fixed_width_never_cuts(spark):
    df = spark.createDataFrame([(Decimal("123"),), (Decimal("1234567890123456789"),), (None,)], "v decimal(19,0)")
    got = [r[0] for r in df.select(text.fixed_width("v", 18)).collect()]
    assert got == [" " * 15 + "123", "1234567890123456789", None]


def test_stable_key_tells_null_positions_apart(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(stable_key(["x", "y"])).collect()]
    assert keys[0] != keys[1] and keys[1] == keys[2]


# Made-up code-list text for the test, with the quirks of the real files:
# tabs, padding, doubled apostrophes, '=' and ';' inside labels, a lone ';'.
LABEL_TEXT = (
    "/* I94CIT - made-up test codes */\r\n"
    "  value i94cntyl\r\n"
    "   103 =  'NATION_3 '\r\n"
    "   999 =  'INVALID: NOWHERE' ;\r\n"
    "\r\n"
    "  value $i94prtl\r\n"
    "\t'P00'\t=\t'ALPHA, S0        '\r\n"
    "\t'P01'\t=\t'O''BAY, S1'\r\n"
    "\t'P02'\t=\t'GAMMA S2     '\r\n"
    "\t'P03'\t=\t'DELTA, NORTH PIER, S3'\r\n"
    "\t'P06'\t=\t'A=B; C, S4'\r\n"
    "\t'060'\t=\t'ZERO, S5'\r\n"
    ";\r\n"
    "/* I94VISA - visa codes:\r\n   1 = Business\r\n   2 = Pleasure\r\n*/\r\n"
)


def test_label_quirks(spark):
    files = spark.createDataFrame([("made/up.sas", datetime.datetime(2020, 1, 1), LABEL_TEXT)],
                                  "path string, modified_at timestamp, content string")
    entries = label_ops.extract_labels(files)
    ports = {r.port_code: r.port_city for r in label_ops.ports(entries).collect()}
    assert ports == {"P00": "ALPHA", "P01": "O'BAY", "P02": "GAMMA S2", "P03": "DELTA", "P06": "A=B; C",
                     "060": "ZERO"}
    countries = {r.code: r.country for r in label_ops.countries(entries).collect()}
    assert countries == {103: "NATION_3", 999: "INVALID: NOWHERE"}
    visas = {r.visa_code: r.visa for r in label_ops.visas(entries).collect()}
    assert visas == {1: "Business", 2: "Pleasure"}


def test_long_block_parses(spark):
    body = "".join(f"\t'{i:05d}'\t=\t'PLACE {i}, XX   '\r\n" for i in range(5000))
    content = f"  value $i94prtl\r\n{body};\r\n"
    files = spark.createDataFrame([("made/up.sas", datetime.datetime(2020, 1, 1), content)],
                                  "path string, modified_at timestamp, content string")
    assert label_ops.ports(label_ops.extract_labels(files)).count() == 5000


def test_text_lines_are_numbered(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "a.txt"), "w", newline="") as fh:
        fh.write("one\r\ntwo\nthree")
    got = [(r.line_no, r.line) for r in read_text_lines(spark, folder).orderBy("line_no").collect()]
    assert got == [(1, "one"), (2, "two"), (3, "three")]

