"""Calls given to free agents: nobody has two at once, and nobody could be spared."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest

from callstream.operators import agents
from callstream.operators.agents import assign_free
from callstream.plans import reports
from callstream.sinks.files import write_table

CALLS = "id long, begin long, finish long"


def check(calls, assigned):
    """``calls`` and ``assigned`` map a call to (begin, end) and to its agent."""
    assert set(calls) == set(assigned)
    now, most = 0, 1
    for _, change in sorted((at, change) for begin, end in calls.values() if begin < end for at, change in ((begin, 1), (end, -1))):
        now += change
        most = max(most, now)
    assert set(assigned.values()) == set(range(1, most + 1))
    free_from = defaultdict(lambda: float("-inf"))
    for call, (begin, end) in sorted(calls.items(), key=lambda item: item[1]):
        if begin < end:
            assert free_from[assigned[call]] <= begin
            free_from[assigned[call]] = end


@pytest.mark.parametrize("stretch", [1_000_000, 7])
@pytest.mark.parametrize("span", [30, 20_000_000])
def test_nobody_has_two_calls_at_once(spark, stretch, span):
    pick, calls = random.Random(span), {}
    for number in range(250):
        begin = pick.randint(0, span)
        calls[number] = (begin, begin + pick.choice([0, 1, pick.randint(0, span // 10), pick.randint(0, span // 10)]))
    rows = spark.createDataFrame([(i, *times) for i, times in calls.items()], CALLS)
    found = assign_free(rows, "id", "begin", "finish", stretch=stretch)
    check(calls, {r.id: r.agent_no for r in found.collect()})


def test_only_the_ends_of_stretches_are_traced_back(spark, monkeypatch):
    written = {}

    def write(df, path):
        write_table(df, path)
        written[path.rsplit("/", 1)[1]] = spark.read.parquet(path).count()

    monkeypatch.setattr(agents, "write_table", write)
    calls = {i: (10 * i, 10 * i + 25) for i in range(1000)}  # three agents take turns
    rows = spark.createDataFrame([(i, *times) for i, times in calls.items()], CALLS)
    check(calls, {r.id: r.agent_no for r in assign_free(rows, "id", "begin", "finish", stretch=100).collect()})
    assert [name for name, count in written.items() if count >= 1000] == ["followed"]


def test_repeated_and_missing_keys_keep_their_rows(spark):
    rows = spark.createDataFrame([(1, 0, 10), (1, 0, 10), (None, 10, 20), (2, 5, 5), (3, None, 7), (4, 7, None)], CALLS)
    found = assign_free(rows, "id", "begin", "finish").collect()
    assert sorted((r.id or 0, r.begin) for r in found) == [(0, 10), (1, 0), (1, 0), (2, 5)]
    assert {r.agent_no for r in found if r.id == 1} == {1, 2}


def test_calls_without_length_and_no_calls(spark):
    rows = spark.createDataFrame([(1, 5, 5), (2, 5, 5)], CALLS)
    assert [r.agent_no for r in assign_free(rows, "id", "begin", "finish").collect()] == [1, 1]
    assert assign_free(rows.limit(0), "id", "begin", "finish").collect() == []


def test_agents_of_the_given_feed(spark, sf001, scratch):
    found = {r.record_id: r.agent_no for r in reports.assign_free_agents(spark, sf001, f"{scratch}/events").collect()}
    ledger = reports.call_ledger(spark, sf001).collect()
    check({r.record_id: (r.handling_ms, r.ended_ms) for r in ledger}, found)
    events = [json.loads(r.value) for r in spark.read.text(f"{scratch}/events").collect()]
    assert len(events) == 2 * len(ledger) and set(events[0]) == {"ID", "Status", "TimeStamp", "PhoneNbr"}
    assert {int(e["ID"]) for e in events} == set(found.values())
