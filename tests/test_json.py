"""JSON framing, decoding, encoding and normalisation."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callstream.functions.json import (
    decode_json,
    double_text,
    encode_json,
    is_integer,
    normalize_json,
    one_json_value,
    schema_from_sample,
    strict_long,
)
from callstream.operators.calls import SHIPPED_SAMPLE, call_json, decode_calls

# Made-up feed lines for the test, including deliberately broken ones.
FRAMING = [
    ('{"A":1}', True),
    ('  {"A":1}  ', True),
    ('{"A":1}{"A":2}', False),
    ('{"A":1} {"A":2}', False),
    ('{"A":1} x', False),
    ('{"A":1}],[{"B":2}', False),
    ('{"A":1},0]x', False),
    ('{"A":"x]"}', True),
    ('{"A":[1,2]}', True),
    ('{"A":1', False),
    ("", False),
    ("PING", False),
    ("[1,2]", True),
    ('"text"', True),
    ("12", True),
]

# Made-up lines the strict parser must reject although they are framed as one value.
NOT_STRICT = ["{'A':1}", '{"A":NaN}', '{"A":01}', '{A:1}']


@pytest.mark.parametrize("text,expected", FRAMING)
def test_one_json_value(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(one_json_value("v")).first()[0]
    assert got is expected


@pytest.mark.parametrize("text", NOT_STRICT)
def test_lenient_json_is_not_an_object(spark, text):
    schema = T.StructType([T.StructField("A", T.StringType())])
    df = spark.createDataFrame([(text,)], "value string")
    assert decode_json(df, schema).first().json_ok is False
    ok, _ = normalize_json("value")
    assert df.select(ok).first()[0] is False


def test_decode_keeps_fields_of_single_objects_only(spark):
    schema = T.StructType([T.StructField("A", T.StringType()), T.StructField("B", T.StringType())])
    # Made-up lines: nested value, glued objects, wrong case, repeated key, broken text.
    lines = [
        '{"A":1,"B":{"x":[1]},"C":2}',
        '{"A":1}{"A":2}',
        '{"a":1}',
        '{"A":1,"A":2}',
        "bad",
        '{"A":"7","B":null}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, value string")
    got = {r.i: (r.A, r.B, r.json_ok) for r in decode_json(df, schema, keep=("i",)).collect()}
    assert got[0] == ("1", '{"x":[1]}', True)
    assert got[1] == (None, None, False)
    assert got[2] == (None, None, True)
    assert got[3] == ("2", None, True)
    assert got[4] == (None, None, False)
    assert got[5] == ("7", None, True)


@pytest.mark.parametrize(
    "text,expected",
    [("+7", 7), ("-12", -12), (" 7", None), ("7 ", None), ("1.5", None), ("9223372036854775808", None),
     ("9223372036854775807", 9223372036854775807), ("１２", None), ("", None), (None, None), ("1e3", None)],
)
def test_strict_long(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strict_long("t")).first()[0] == expected


def test_is_integer_text_matches_fixture_cases(spark):
    df = spark.createDataFrame([("+7",), (" 7",), ("1.5",), ("9223372036854775808",), (None,)], "t string")
    assert [r[0] for r in df.select(is_integer("t")).collect()] == [True, False, False, False, False]


def test_schema_from_sample_sorts_keys():
    schema = schema_from_sample(SHIPPED_SAMPLE)
    assert schema.fieldNames() == ["CompanyID", "Ended", "Enter", "Handling", "Operators", "PhoneNbr"]
    assert all(isinstance(f.dataType, T.StringType) for f in schema.fields)
    with pytest.raises(ValueError):
        schema_from_sample("[1]")


def test_decode_calls_types_dirty_lines(spark):
    # Made-up call records with the dirt a live feed carries.
    lines = [
        '{"PhoneNbr":"7315550123","CompanyID":3,"Operators":166,"Enter":0,"Handling":60000,"Ended":120000}',
        '{"PhoneNbr":"7315550123","CompanyID":"3","Operators":"166","Enter":"0","Handling":"60000","Ended":"120000"}',
        '{"PhoneNbr":7315550123,"CompanyID":3,"Operators":166,"Enter":0,"Handling":1.5,"Ended":120000}',
        '{"PhoneNbr":"(731) 555-0123","CompanyId":3,"Operators":166,"Enter":0,"Handling":"n/a","Ended":120000}',
        '{"PhoneNbr":"7315550123","CompanyID":3,"CompanyID":4,"Enter":0}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "record_id int, value string")
    got = {r.record_id: r for r in decode_calls(df, keep=("record_id",)).collect()}
    assert (got[0].phone, got[0].company_id, got[0].handling_ms, got[0].valid) == ("7315550123", 3, 60000, True)
    assert (got[1].company_id, got[1].operators, got[1].ended_ms, got[1].valid) == (3, 166, 120000, True)
    assert got[2].phone is None and got[2].handling_ms is None and got[2].valid is False
    assert got[3].phone == "(731) 555-0123" and got[3].company_id is None and got[3].handling_ms is None
    assert got[4].company_id == 4 and got[4].operators is None


def test_call_json_round_trip(spark):
    rows = [("7315550123", 3, 166, 0, 60000, 120000), (None, None, 500, -5, None, 9223372036854775807)]
    df = spark.createDataFrame(
        rows, "phone string, company_id long, operators long, enter_ms long, handling_ms long, ended_ms long"
    )
    encoded = df.select(call_json().alias("value"))
    texts = [r.value for r in encoded.collect()]
    assert json.loads(texts[1]) == {"Operators": 500, "Enter": -5, "Ended": 9223372036854775807}
    back = decode_calls(encoded.withColumn("record_id", F.lit(1)), keep=())
    assert [tuple(r)[:6] for r in back.collect()] == rows


def test_encode_json_omits_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    assert df.select(encode_json({"a": "a", "b": "b"})).first()[0] == '{"a":1}'


def test_normalize_json(spark):
    # Made-up lines: spacing, key order, nesting, a repeated key and broken text.
    lines = ['{"b": 1, "a":2, "c":{"z":1,"y":[3,{"q":1,"p":2}]}}', '{"a":1,"a":2}', "bad", "", '{"a":"１２"}', "[1, 2]"]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, value string")
    ok, normalized = normalize_json("value")
    got = {r.i: (r.ok, r.n) for r in df.select("i", ok.alias("ok"), normalized.alias("n")).collect()}
    assert got[0] == (True, '{"a":2,"b":1,"c":{"y":[3,{"p":2,"q":1}],"z":1}}')
    assert got[1] == (False, None)
    assert got[2] == (False, None)
    assert got[3] == (False, None)
    assert got[4] == (True, '{"a":"１２"}')
    assert got[5] == (True, "[1,2]")
    assert json.loads(got[0][1]) == json.loads(lines[0])


def test_normalize_json_keeps_large_numbers_and_sorts_by_code_point(spark):
    # Made-up lines: numbers beyond 38 digits and beyond doubles, keys on both sides of U+FFFF, half a surrogate pair.
    digits = "123456789012345678901234567890123456789012345"
    nested = "[" * 900 + digits + "]" * 900
    lines = [f'{{"b": {digits}, "a": [ -0.{digits} ]}}', '{"x": 1E400}', '{"\U0001f600": 1, "\uff21": 2}',
             '{"\\ud83d\\ude00": 1, "\uff21": {"z": true, "y": null}}', '["\\ud83d"]', nested, f"{digits} x", '{"a":1e2,"a":1}']
    df = spark.createDataFrame(list(enumerate(lines)), "i int, value string")
    ok, normalized = normalize_json("value")
    got = {r.i: (r.ok, r.n) for r in df.select("i", ok.alias("ok"), normalized.alias("n")).collect()}
    assert got[0] == (True, f'{{"a":[-0.{digits}],"b":{digits}}}')
    assert got[1] == (True, '{"x":1E400}')
    assert got[2] == (True, '{"\uff21":2,"\U0001f600":1}')
    assert got[3] == (True, '{"\uff21":{"y":null,"z":true},"\U0001f600":1}')
    assert got[4] == (True, '["\\ud83d"]')
    assert got[5] == (True, nested)
    assert got[6] == got[7] == (False, None)


@pytest.mark.parametrize("x", [0.0, 7.650337070926387, 1e-5, 1.2345678901234567e-5, 123456789.123, 5e-4, -3.25, 1.0 / 3])
def test_double_text_reads_back(spark, x):
    text = spark.createDataFrame([(x,)], "x double").select(double_text("x")).first()[0]
    assert "E" not in text and "e" not in text
    assert float(text) == x
