"""Cast grammar and cell/name cleaning, one hand-written case per decision."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedgate.functions.casts import canonical_key, date_shape, fold, to_double, to_long, to_timestamp_ntz
from feedgate.functions.text import (
    clean_cell,
    clean_header,
    header_names,
    null_marker,
    strip_text,
    table_name_from_file,
)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("", 0), ("7", 7), ("007", 7), ("+12", 12), ("-3", -3), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("7.0", None), ("1e3", None), ("INV-5", None), (" 12", None),
    ("12 ", None), ("ERROR", None), ("0x10", None), ("1_000", None), ("١٢", None), (None, None),
])
def test_to_long(spark, text, expected):
    assert one(spark, text, to_long) == expected


@pytest.mark.parametrize("text,expected", [
    ("", 0.0), ("1.5e3", 1500.0), ("500", 500.0), ("-15.00", -15.0), (".5", 0.5), ("+2.5E-1", 0.25),
    ("NaN", None), ("inf", None), ("1f", None), ("1,234.50", None), ("ERROR", None), ("1e400", None),
    (" 5", None), (None, None),
])
def test_to_double(spark, text, expected):
    assert one(spark, text, to_double) == expected


@pytest.mark.parametrize("text,expected", [
    ("", dt.datetime(1900, 1, 1)),
    ("2023-02-28", dt.datetime(2023, 2, 28)),
    ("2023-02-28 13:45:10", dt.datetime(2023, 2, 28, 13, 45, 10)),
    ("2023-02-28T13:45:10.123456", dt.datetime(2023, 2, 28, 13, 45, 10, 123456)),
    ("2023-02-28 13:45:10.5", dt.datetime(2023, 2, 28, 13, 45, 10, 500000)),
    ("20230923", dt.datetime(2023, 9, 23)),
    ("11-09-2023", dt.datetime(2023, 11, 9)),
    ("1/2/2024", dt.datetime(2024, 1, 2)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("17-05-2024", None), ("2023-02-30", None), ("2023-02-29", None), ("1752-12-31", None),
    ("2023-01-01 24:00:00", None), ("2023-01-01 23:59:60", None), ("2023-01-01 10:00", None),
    ("2023-1-1", None), ("ERROR", None), ("N/A", None), (" 2023-01-01", None), (None, None),
])
def test_to_timestamp(spark, text, expected):
    assert one(spark, text, to_timestamp_ntz) == expected


@pytest.mark.parametrize("text,expected", [
    ("007", "7"), ("+7", "7"), ("7", "7"), ("", "0"), ("-0", "0"), ("INV-5 ", "inv-5"),
    (" INV-5", " inv-5"), ("Abc\t", "abc\t"), (None, None),
])
def test_canonical_key(spark, text, expected):
    assert one(spark, text, canonical_key) == expected


def test_fold_keeps_leading_space(spark):
    assert one(spark, " Pune  ", fold) == " pune"


@pytest.mark.parametrize("text,expected", [
    (None, "null"), ("", "empty"), ("2023-01-02", "iso_date"), ("2023-01-02T10:11:12.5", "iso_datetime"),
    ("20230102", "compact"), ("2-1-2023", "dash"), ("02/01/2023", "slash"), ("2023/01/02", "other"),
])
def test_date_shape(spark, text, expected):
    assert one(spark, text, date_shape) == expected


@pytest.mark.parametrize("text,expected", [
    ("", None), ("NA", None), ("#N/A", None), ("null", None), ("n/a", None), (" NA", " NA"),
    ("Null", "Null"), ("ERROR", "ERROR"), (None, None),
])
def test_null_marker(spark, text, expected):
    assert one(spark, text, null_marker) == expected


@pytest.mark.parametrize("text,expected", [
    ("  a b \t", "a b"), (" x　", "x"), ("\x1cy\x1f", "y"), ("   ", ""), ("\n", ""),
    ("a\u200bb", "a\u200bb"), (None, None),
])
def test_strip_text(spark, text, expected):
    assert one(spark, text, strip_text) == expected


def test_clean_cell_marks_before_trimming(spark):
    assert one(spark, " NA", clean_cell) == "NA"
    assert one(spark, "NA", clean_cell) is None
    assert one(spark, " ", clean_cell) == ""


@pytest.mark.parametrize("name,expected", [
    ("customer12.csv", "raw_customer12"), ("Customer12.CSV", "raw_Customer12"),
    ("customer12.v2.csv", "raw_customer12"), ("customer 5.txt", "raw_customer_5"),
    ("customer-7_räk.csv", "raw_customer_7_räk"), ("My feed.v2.CSV", "raw_My_feed"), ("noext", "raw_noext"),
])
def test_table_names(spark, name, expected):
    assert one(spark, name, table_name_from_file) == expected


def test_header_names_follow_reader_naming(spark):
    df = spark.createDataFrame([(["a", "", "a", None, "a", " b c "],)], "h array<string>")
    names = df.select(header_names("h").alias("n")).first().n
    assert names == ["a", "Unnamed: 1", "a.1", "Unnamed: 3", "a.2", " b c "]
    cleaned = df.select(F.transform(header_names("h"), lambda x: clean_header(x)).alias("c")).first().c
    assert cleaned[-1] == "b_c"
