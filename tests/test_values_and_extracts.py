"""Parsing rules, text formats, extract files and score bands."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tests.fixtures import worked_example, write_tables
from vitalspan.functions.values import (
    fio2_fraction,
    numeric_id_key,
    parse_number,
    plain_decimal_text,
    rounded_double_text,
    to_second,
)
from vitalspan.operators import scoring as sc
from vitalspan.operators.readings import clean_flowsheet, clean_labs
from vitalspan.operators.vocabulary import Vocabulary
from vitalspan.plans import extracts, first_day
from vitalspan.plans.pipeline import EXTREME_FIELDS
from vitalspan.sources.extracts import read_gas_extracts, read_wide_extracts
from vitalspan.sources.tables import ClinicalTables


def _one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_number_is_strict(spark):
    cases = {
        "36.5": Decimal("36.5"), "-1": Decimal("-1"), "+2": Decimal("2"), "1e2": Decimal("100"),
        "5.": Decimal("5"), ".5": Decimal("0.5"), "0": Decimal("0"),
        "40%": None, "<5": None, "120/80": None, "": None, " 12": None, "１２": None, "RA": None,
        "see note": None, None: None, "36\n": None, "0.4\r": None,
    }
    df = _one_column(spark, list(cases)).select("v", parse_number(F.col("v")).alias("n"))
    got = {r.v: r.n for r in df.collect()}
    assert {k: (None if v is None else Decimal(v)) for k, v in got.items()} == cases


def test_fio2_fraction_edges(spark):
    cases = {"0.21": "0.21", "1": "1", "21": "0.21", "100": "1", "40": "0.4",
             "0.2": None, "1.01": None, "20.9": None, "100.1": None, "15": None}
    df = _one_column(spark, list(cases)).select("v", fio2_fraction(parse_number(F.col("v"))).alias("f"))
    got = {r.v: r.f for r in df.collect()}
    assert got == {k: (None if v is None else Decimal(v)) for k, v in cases.items()}


def test_text_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("36.500000000"), 125.2, ), (Decimal("0E-9"), -99.0), (Decimal("-0.000000100"), 0.0000005),
         (Decimal("100"), 297.80000000000007)],
        "d decimal(38,9), g double")
    got = [(r.d, r.g) for r in df.select(plain_decimal_text("d").alias("d"), rounded_double_text("g").alias("g")).collect()]
    assert got == [("36.5", "125.2"), ("0", "-99"), ("-0.0000001", "0.000001"), ("100", "297.8")]


def test_to_second_drops_fraction(spark):
    df = spark.sql("select timestamp_ntz'2024-03-10 02:30:59.999999' as ts").select(to_second("ts").alias("s"))
    assert str(df.collect()[0].s) == "2024-03-10 02:30:59"


def test_numeric_id_order(spark):
    ids = ["10", "2", "A7", "3-17", "07", "7"]
    df = _one_column(spark, ids, "record_id string").orderBy(*numeric_id_key(F.col("record_id")))
    assert [r.record_id for r in df.collect()] == ["3-17", "A7", "2", "07", "7", "10"]


# Made-up extract files: preambles, CRLF line ends, a header-only file, a
# file without a header, and bad cells.
WIDE_HEADER = "record_id,age,icu_admit_at," + ",".join(EXTREME_FIELDS)
FILES = [
    ("a_wide.csv", "# run 1\n\nquery=wide\r\n" + WIDE_HEADER + "\r\n7,45,2024-01-01 10:00:00,36.5" + "," * 24
     + "\r\n\r\n8,abc,not a time,x\n"),
    ("b_wide.csv", WIDE_HEADER + "\n"),
    ("c_wide.csv", "no header here\n9,1,2024-01-01 00:00:00\n"),
    ("d_gas.csv", "preamble\nrecord_id,type,ts,value\n1,FiO2,2024-01-01 10:00:00,0.4\n1,SpO2,2024-01-01 10:00:00,97\n"
     "1,PaO2,bad,80\n1,PaCO2,2024-01-01 10:00:00,abc\n1,PaO2,2024-01-01 11:00:00,90\n2\n"),
]


def test_wide_extract_reading(spark):
    files = spark.createDataFrame(FILES, "file_name string, body string")
    read = read_wide_extracts(files, EXTREME_FIELDS)
    rows = sorted(read.rows.collect(), key=lambda r: (r.file_name, r.line_no))
    assert [(r.file_name, r.line_no, r.record_id) for r in rows] == [("a_wide.csv", 5, "7"), ("a_wide.csv", 7, "8")]
    assert rows[0].age == 45 and rows[0].temp_min == Decimal("36.5") and rows[0].wbc_max is None
    assert rows[1].age is None and rows[1].icu_admit_at is None and rows[1].temp_min is None
    assert [r.file_name for r in read.errors.collect()] == ["c_wide.csv"]


def test_gas_extract_reading(spark):
    files = spark.createDataFrame(FILES, "file_name string, body string")
    read = read_gas_extracts(files)
    rows = sorted((r.line_no, r.type, r.value) for r in read.rows.collect())
    assert rows == [(3, "FiO2", 0.4), (7, "PaO2", 90.0)]
    rejects = sorted((r.line_no, r.reason) for r in read.rejects.collect())
    assert rejects == [(4, "unknown type"), (5, "bad time"), (6, "bad value"), (8, "unknown type")]


def test_wide_export_reads_back(spark, tmp_path):
    folder = write_tables(str(tmp_path / "t"), worked_example())
    lines = extracts.wide_extract_lines(first_day.FirstDayPipeline.open(spark, folder)).collect()
    body = "\n".join(r.line for r in sorted(lines, key=lambda r: r.line_no)) + "\n"
    back = read_wide_extracts(spark.createDataFrame([("x_wide.csv", body)], "file_name string, body string"),
                              EXTREME_FIELDS).rows.drop("file_name", "line_no")
    want = first_day.first_day_extremes(spark, folder).drop("link_id")
    assert sorted(back.collect()) == sorted(want.collect())


@pytest.mark.parametrize("band,cases", [
    (sc.TEMP_BANDS, {"29.9": 4, "30": 3, "36": 0, "38.4": 0, "38.5": 1, "39": 3, "41": 4}),
    (sc.MAP_BANDS, {"49": 4, "50": 2, "70": 0, "109": 0, "110": 2, "160": 4}),
    (sc.HR_BANDS, {"39": 4, "40": 3, "55": 2, "70": 0, "140": 3, "180": 4}),
    (sc.RR_BANDS, {"5": 4, "6": 2, "10": 1, "12": 0, "25": 1, "35": 3, "50": 4}),
    (sc.PHA_BANDS, {"7.14": 4, "7.15": 3, "7.33": 0, "7.5": 1, "7.7": 4}),
    (sc.NA_BANDS, {"110": 4, "111": 3, "130": 0, "150": 1, "180": 4}),
    (sc.K_BANDS, {"2.4": 4, "2.5": 2, "3.5": 0, "5.5": 1, "7": 4}),
    (sc.CR_BANDS, {"0.5": 2, "0.6": 0, "1.5": 2, "2": 3, "3.5": 4}),
    (sc.HCT_BANDS, {"19": 4, "20": 2, "30": 0, "46": 1, "60": 4}),
    (sc.WBC_BANDS, {"0.9": 4, "1": 2, "3": 0, "15": 1, "40": 4}),
    (sc.AGE_BANDS, {"44": 0, "45": 2, "55": 3, "65": 5, "75": 6, "90": 6}),
    (sc.GRADIENT_BANDS, {"-5": 0, "199.9": 0, "200": 2, "350": 3, "500": 4}),
])
def test_band_edges(spark, band, cases):
    df = _one_column(spark, list(cases) + [None]).select("v", sc.band_points(F.col("v"), band).alias("p"))
    got = {r.v: r.p for r in df.collect()}
    assert got == {**cases, None: None}


def test_pao2_and_gcs_points(spark):
    df = _one_column(spark, ["54.9", "55", "60.9", "61", "70", "70.5", None]).select(
        "v", sc.pao2_points(F.col("v")).alias("p"))
    assert {r.v: r.p for r in df.collect()} == {"54.9": 4, "55": 3, "60.9": 3, "61": 1, "70": 1, "70.5": 0, None: None}
    g = spark.createDataFrame([(Decimal("3"),), (Decimal("16"),), (Decimal("14.5"),), (None,)], "g decimal(38,9)")
    assert [r.s for r in g.select(sc.gcs_points(F.col("g")).alias("s")).collect()] == [12, -1, 0, None]


def test_numerals_only_cleaning_keeps_the_same_valid_rows(spark):
    folder = data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")
    t = ClinicalTables(spark, folder)
    vocab = Vocabulary.from_frame(t.vocabulary)
    at = dt.datetime(2024, 1, 1, 8, 0, 0, 250000)
    # Made-up values: blanks, spaces, units, full-width digits, signs, exponents.
    odd_text = ["", " 80", "80 ", "\uff18\uff10", "1e2", "+.5", "-3", "80%", None]
    extra = spark.createDataFrame([(1, at, at, "Heart Rate", x) for x in odd_text], t.flowsheet.schema)
    cols = ["patient_id", "label", "raw_value", "concept", "value"]
    for clean, table in ((clean_flowsheet, t.flowsheet.unionByName(extra)), (clean_labs, t.lab_results)):
        general = clean(table, vocab).filter(F.col("value").isNotNull()).select(*cols)
        single = clean(table, vocab, numerals_only=True).filter(F.col("value").isNotNull()).select(*cols)
        assert spark_rows(single) == spark_rows(general)


def test_preamble_of_wide_characters_drops_no_data_line(spark):
    # A made-up file whose preamble takes two UTF-16 units per character.
    body = "\U0001F600" * 30 + "\nrecord_id,type,ts,value\n1,PaO2,2023-01-01 00:00:00,80\n2,PaO2,2023-01-01 00:00:00,81"
    files = spark.createDataFrame([("a_gas.csv", body)], "file_name string, body string")
    assert sorted(r.record_id for r in read_gas_extracts(files).rows.collect()) == ["1", "2"]
