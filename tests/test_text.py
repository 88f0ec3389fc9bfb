"""Phone cleaning, time rendering and parsing, decimal text."""

from __future__ import annotations

import datetime

import pytest

from callstream.functions.text import (
    STATUS_TIME_PATTERN,
    clean_phones,
    decimal_number,
    format_epoch_ms,
    parse_second_time,
    parse_time_text,
)


@pytest.mark.parametrize(
    "raw,clean",
    [("(020) 555-01.+", "02055501.+"), ("(731) 555-0123", "7315550123"), (" +1 731\t555", "+1731\t555"),
     ("７３１", "７３１"), ("", "")],
)
def test_clean_phones(spark, raw, clean):
    got = spark.createDataFrame([(raw,)], "v string").select(clean_phones("v")).first()[0]
    assert got == clean
    assert not any(ch in got for ch in " ()-")


@pytest.mark.parametrize(
    "ms,text",
    [(0, "1970-01-01 00:00:00.0"), (100, "1970-01-01 00:00:00.1"), (120, "1970-01-01 00:00:00.12"),
     (123, "1970-01-01 00:00:00.123"), (1773662400005, "2026-03-16 12:00:00.005"),
     (253402300800000, None), (-62135596800001, None), (None, None)],
)
def test_format_epoch_ms(spark, ms, text):
    assert spark.createDataFrame([(ms,)], "m long").select(format_epoch_ms("m")).first()[0] == text


@pytest.mark.parametrize(
    "text,expected",
    [("2026-03-02 12:34:47.26", datetime.datetime(2026, 3, 2, 12, 34, 47, 260000)),
     ("2026-03-02T12:34:47.2", datetime.datetime(2026, 3, 2, 12, 34, 47, 200000)),
     ("2026-03-02 12:34:47", datetime.datetime(2026, 3, 2, 12, 34, 47)),
     ("2026-03-02 12:34:47.2345", None), ("2026-02-30 12:34:47.1", None), ("", None), (None, None),
     ("02-03-2026 12:34:47", None)],
)
def test_parse_time_text(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_time_text("t")).first()[0] == expected


def test_status_time_needs_space_and_fraction(spark):
    df = spark.createDataFrame([("2026-03-02T12:34:47.2",), ("2026-03-02 12:34:47",), ("2026-03-02 12:34:47.2",)], "t string")
    got = [r[0] for r in df.select(parse_time_text("t", STATUS_TIME_PATTERN)).collect()]
    assert got == [None, None, datetime.datetime(2026, 3, 2, 12, 34, 47, 200000)]


def test_parse_second_time(spark):
    df = spark.createDataFrame([("2026-03-16 12:35:30",), ("2026-03-16T12:35:30",), ("16/03/2026 12:35",)], "t string")
    assert [r[0] for r in df.select(parse_second_time("t")).collect()] == [datetime.datetime(2026, 3, 16, 12, 35, 30), None, None]


@pytest.mark.parametrize(
    "text,expected",
    [("7.65", 7.65), ("-1e3", -1000.0), (".5", 0.5), ("5.", 5.0), ("NaN", None), ("null", None), ("1e400", None),
     ("Infinity", None), (" 1", None), ("", None), (None, None)],
)
def test_decimal_number(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(decimal_number("t")).first()[0] == expected
