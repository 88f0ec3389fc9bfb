"""Windowed KPIs, thresholds, naming and null filling."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from callstream.operators import calls as ops
from callstream.operators.windows import (
    aggregate_columns,
    company_kpis,
    fill_nulls,
    name_aggregates,
    threshold_filter,
    window_averages,
    window_start,
)
from tests.helpers import at, call_line, feed


def test_company_kpis_windows_and_minimum(spark):
    lines = [
        call_line(company=1, operators=100, enter=0, handling=120000, ended=180000),
        call_line(company=1, operators=99, enter=0, handling=60000, ended=600000),
        call_line(company=2, operators=500, enter=0, handling=0, ended=60000),
        "PING",  # made-up broken line: its own null-company group
        call_line(company=1, operators=250, enter=0, handling=0, ended=60000),
    ]
    typed = ops.decode_calls(feed(spark, lines, arrived=[1.0, 4.999, 2.0, 3.0, 5.0]))
    got = {(r.window_start, r.company_id): (r.avg_waiting_time, r.avg_duration, r.min_operators)
           for r in company_kpis(typed).collect()}
    assert got == {
        (at(0), 1): (1.5, 5.0, 99),
        (at(0), 2): (0.0, 1.0, 500),
        (at(0), None): (None, None, None),
        (at(5), 1): (0.0, 1.0, 250),
    }


def test_window_averages_over_all_companies(spark):
    lines = [call_line(company=1, enter=0, handling=60000, ended=120000),
             call_line(company=2, enter=0, handling=180000, ended=180000)]
    got = window_averages(ops.decode_calls(feed(spark, lines))).collect()
    assert [(r.time, r.avg_waitingtime, r.avg_phonecallduration) for r in got] == [(at(0), 2.0, 0.5)]


def test_threshold_filter_is_strict(spark):
    df = spark.createDataFrame(
        [(4.0, 10.0), (4.1, 9.0), (4.1, 9.1), (None, 10.0), (5.0, None)], "avg_waiting_time double, avg_duration double"
    )
    assert [tuple(r) for r in threshold_filter(df).collect()] == [(4.1, 9.1)]
    assert threshold_filter(df, 3.0, 8.0).count() == 3


def test_name_aggregates_and_window_start(spark):
    df = spark.createDataFrame([(at(1), 1, 5), (at(2), 1, 7)], "t timestamp, k int, x int")
    agg = df.groupBy(F.window("t", "5 seconds").alias("window"), "k").agg(*name_aggregates([("x", "max"), ("x", "min")]))
    out = window_start(agg)
    assert out.columns == ["window_start", "k", "max_x", "min_x"]
    assert tuple(out.first()) == (at(0), 1, 7, 5)


def test_aggregate_columns_null_group(spark):
    df = spark.createDataFrame([(1, 5, 6), (None, 7, None), (None, None, None)], "company_id long, a long, b long")
    got = {r.company_id: (r.max_a, r.max_b) for r in aggregate_columns(df, ["company_id"], ["a", "b"]).collect()}
    assert got == {1: (5, 6), None: (7, None)}


def test_fill_nulls_by_type(spark):
    df = spark.createDataFrame([(datetime.datetime(2026, 3, 2), None, None, None, "x"), (datetime.datetime(2026, 3, 2), 3, 1.5, 7, None)],
                               "window_start timestamp, company_id long, avg_waiting_time double, min_operators long, s string")
    got = [tuple(r)[1:] for r in fill_nulls(df, ["company_id", "avg_waiting_time", "min_operators", "s"]).collect()]
    assert got == [(0, 0.0, 0, "x"), (3, 1.5, 7, "0")]


def test_null_time_belongs_to_no_window(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("topic", T.StringType()),
                           T.StructField("arrived_at", T.TimestampType()), T.StructField("value", T.StringType())])
    df = spark.createDataFrame([(1, "t", at(1), call_line()), (2, "t", None, call_line())], schema)
    got = company_kpis(ops.decode_calls(df)).collect()
    assert [(r.window_start, r.company_id) for r in got] == [(at(0), 3)]
