"""Call measures, lifecycle events and their rebuilding."""

from __future__ import annotations

import pytest

from callstream.operators import calls as ops
from tests.helpers import LIFECYCLE_SCHEMA, at, call_line, feed


def test_call_durations_minutes_nulls_and_negatives(spark):
    lines = [
        call_line(enter=0, handling=90000, ended=150000),
        call_line(enter=60000, handling=0, ended=120000),
        '{"Enter":"0","Handling":"x","Ended":5}',
        "PING",  # made-up broken line
    ]
    typed = ops.decode_calls(feed(spark, lines))
    got = [(r.waiting_time, r.duration) for r in ops.call_durations(typed).orderBy("record_id").collect()]
    assert got == [(1.5, 1.0), (-1.0, 2.0), (None, None), (None, None)]


def test_strict_durations_fail_on_non_integer(spark):
    from callstream.functions.json import decode_json, schema_from_sample

    bad = decode_json(feed(spark, [call_line(), '{"Enter":0,"Handling":"1.5","Ended":2}']), schema_from_sample(ops.SHIPPED_SAMPLE), keep=("arrived_at",), flag=None)
    with pytest.raises(Exception, match="integer"):
        ops.call_durations_strict(bad).collect()
    good = decode_json(feed(spark, [call_line(enter=0, handling=60000, ended=120000)]), schema_from_sample(ops.SHIPPED_SAMPLE), keep=("arrived_at",), flag=None)
    assert [(r.waiting_time, r.duration) for r in ops.call_durations_strict(good).collect()] == [(1.0, 1.0)]


def _events(spark, rows):
    return spark.createDataFrame(rows, LIFECYCLE_SCHEMA)


def test_spread_events_matches_labels_exactly(spark):
    rows = [(1, "p", "Enter", 10, at(0)), (2, "p", "Hold", 11, at(0)), (3, "p", " Ended ", 12, at(0)),
            (4, "p", None, 13, at(0)), (5, "p", "Ended", 14, at(0))]
    got = [(r.enter, r.handling, r.ended) for r in ops.spread_events(_events(spark, rows)).orderBy("event_no").collect()]
    assert got == [(10, None, None), (None, None, None), (None, None, None), (None, None, None), (None, None, 14)]
    fallback = ops.spread_events(_events(spark, rows), fallback_label="Enter").orderBy("event_no").collect()
    assert [r.enter for r in fallback] == [10, 11, 12, None, None]


def test_rebuild_calls_by_phone_and_window(spark):
    rows = [
        (1, "p", "Enter", 1000, at(1)), (2, "p", "Handling", 4000, at(4)), (3, "p", "Ended", 9000, at(4.5)),
        # Enter and Handling in different 5-second windows give two rows, both without a wait.
        (4, "q", "Enter", 1000, at(4)), (5, "q", "Handling", 7000, at(6)),
    ]
    rebuilt = ops.rebuild_calls(ops.spread_events(_events(spark, rows)), time_col="arrived_at")
    got = sorted((r.phone_nbr, r.waiting_time, r.duration) for r in rebuilt.collect())
    assert got == [("p", 3000, 5000), ("q", None, None), ("q", None, None)]


def test_calls_to_events_and_back(spark):
    lines = [call_line(enter=0, handling=60000, ended=180000), '{"PhoneNbr":"1","Enter":5}', "bad"]
    typed = ops.decode_calls(feed(spark, lines))
    events = ops.calls_to_events(typed.where("json_ok"))
    assert events.count() == 4
    spread = ops.spread_events(events, time_col="event_ms")
    back = {r.record_id: (r.waiting_time, r.duration) for r in ops.rebuild_calls(spread, ("record_id",), None).collect()}
    assert back == {1: (60000, 120000), 2: (None, None)}


def test_next_call_to_end_ties_and_bounds(spark):
    lines = [
        call_line(handling=100, ended=500),
        call_line(handling=200, ended=400),
        call_line(handling=300, ended=400),
        call_line(handling=250, ended=250),
    ]
    typed = ops.decode_calls(feed(spark, lines))
    assert [r.record_id for r in ops.next_call_to_end(typed, 300).collect()] == [2]
    assert ops.next_call_to_end(typed, 400).collect()[0].record_id == 1
    assert ops.next_call_to_end(typed, 10_000).count() == 0


def test_agent_status_from_meta(spark):
    lines = [
        '{"PhoneNbr":"7315550123","Handling":1000,"Ended":61230,"Meta":{"agent":"413162","tags":["a"]}}',
        '{"PhoneNbr":"7315550123","Handling":1000,"Meta":{"agent":413162}}',
        '{"PhoneNbr":"7315550123","Handling":1000,"Meta":"413162"}',
        '{"Handling":null,"Ended":2000,"Meta":{"agent":"1"}}',
    ]
    calls = ops.decode_agent_calls(feed(spark, lines))
    got = sorted(tuple(r) for r in ops.calls_to_agent_status(calls).collect())
    assert got == [
        (1, "413162", "Available", "1970-01-01 00:01:01.23", "7315550123"),
        (1, "413162", "Busy", "1970-01-01 00:00:01.0", "7315550123"),
        (4, "1", "Available", "1970-01-01 00:00:02.0", None),
    ]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([("",), ("  ",), ("[1]",), ('{"a":1}{',), ("PING",)], "value string")
    assert [r[0] for r in df.select(ops.quarantine_reason()).collect()] == ["empty", "empty", "not_object", "malformed", "malformed"]
