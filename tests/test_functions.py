"""Column expressions on dirty values: trimming, sentinels, integer text and dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchlake.functions import date_key, int_text, is_int_text, is_sentinel, lenient_int_text, parse_mdy_date, trim_spaces


def _eval(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_trim_spaces_keeps_tabs(spark):
    assert _eval(spark, trim_spaces, ["  a b  ", "\tx\t ", None, ""]) == ["a b", "\tx\t", None, ""]


@pytest.mark.parametrize(
    "value,expected",
    [
        ("", True),
        (" N/A ", True),
        ("NA", True),
        ("null", True),
        ("NULL", True),
        ("\tNA\n", True),
        ("n/a", False),
        ("Null", False),
        ("NAN", False),
        ("x", False),
        (None, None),
    ],
)
def test_is_sentinel(spark, value, expected):
    assert _eval(spark, is_sentinel, [value]) == [expected]


@pytest.mark.parametrize(
    "value,expected",
    [
        ("7", 7),
        (" -7 ", -7),
        ("+7", 7),
        ("7.0", None),
        ("7.5", None),
        ("NULL", None),
        ("", None),
        ("\t7", None),
        ("2147483648", None),
        (None, None),
    ],
)
def test_int_text(spark, value, expected):
    assert _eval(spark, int_text, [value]) == [expected]


def test_is_int_text_ignores_range(spark):
    assert _eval(spark, is_int_text, ["99999999999", " 12 ", "1e2"]) == [True, True, False]


@pytest.mark.parametrize(
    "value,expected",
    [("7", True), (" 7 ", True), ("7.0", True), ("-3", True), ("7.5", False), ("Ironvale Titans", False)],
)
def test_lenient_int_text(spark, value, expected):
    assert _eval(spark, lenient_int_text, [value]) == [expected]


@pytest.mark.parametrize(
    "value,expected",
    [
        ("3/7/2011", dt.date(2011, 3, 7)),
        ("03/07/2011", dt.date(2011, 3, 7)),
        (" 3/7/2011", dt.date(2011, 3, 7)),
        ("13/45/2011", None),
        ("2/30/2011", None),
        ("N/A", None),
        ("2011-03-07", None),
        ("3/7/11", None),
        ("3/7/20111", None),
        (None, None),
    ],
)
def test_parse_mdy_date(spark, value, expected):
    assert _eval(spark, parse_mdy_date, [value]) == [expected]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2011, 3, 7),), (None,)], "d date")
    assert [r[0] for r in df.select(date_key("d")).collect()] == [20110307, None]
