"""The best interval at each instant, against a look at every interval."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from callstream.operators import timeline
from callstream.operators.timeline import best_at_instants

CALLS = "record_id long, from_ms long, to_ms long"


@pytest.mark.parametrize("span", [40, 100_000])
def test_best_interval_at_each_instant(spark, span):
    pick = random.Random(span)
    calls = []
    for number in range(300):
        begin = pick.randint(-span, span)
        calls.append((number, begin, begin + pick.choice([0, 1, pick.randint(0, 30), pick.randint(0, span)])))
    calls += [(900, -(2**63), 5), (901, 5, 2**63 - 1), (902, None, 5), (903, 5, None), (904, 9, 3)]
    instants = sorted({10 * pick.randint(-span // 10, span // 10) for _ in range(200)})
    found = best_at_instants(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame([(t,) for t in instants], "at_ms long"), "from_ms", "to_ms", ["to_ms", "record_id"], 10
    ).select("at_ms", "record_id", "from_ms", "to_ms")
    live = {t: [(to, i, at) for i, at, to in calls if None not in (at, to) and at <= t < to] for t in instants}
    assert sorted(map(tuple, found.collect())) == [(t, i, at, to) for t in instants if live[t] for to, i, at in [min(live[t])]]


def test_odd_instants_and_intervals(spark):
    calls = [(1, 0, 5000), (1, 0, 5000), (2, 0, 5000), (3, None, 9), (None, 3_000_000, 9_000_000), (4, 3_000_000, 9_000_000)]
    instants = [(t,) for t in (None, 0, 0, 4999, 5000, 8_999_999)]
    found = best_at_instants(spark.createDataFrame(calls, CALLS), spark.createDataFrame(instants, "at_ms long"), "from_ms", "to_ms", ["to_ms", "record_id"], 1)
    assert sorted((r.at_ms, r.record_id) for r in found.collect()) == [(0, 1), (4999, 1), (8_999_999, None)]


def test_neighbours_in_time_share_a_task(spark, monkeypatch):
    monkeypatch.setattr(timeline, "TASK_INTERVALS", 100)
    mixed = spark.range(1000).select((F.col("id") * 7 % 1000).alias("from_ms")).coalesce(1)
    parts = [sorted(r.from_ms for r in part) for part in timeline.in_small_tasks(mixed, "from_ms").rdd.glom().collect()]
    assert len(parts) == 10 and sorted(sum(parts, [])) == list(range(1000))
    assert all(part == list(range(part[0], part[-1] + 1)) for part in parts if part)


def test_blocks_and_instants_are_not_copied_to_meet(spark):
    calls = spark.range(50).select(F.col("id").alias("record_id"), (F.col("id") * 900).alias("from_ms"), (F.col("id") * 1000 + 5000).alias("to_ms"))
    found = best_at_instants(calls, spark.range(0, 50_000, 10).toDF("at_ms"), "from_ms", "to_ms", ["to_ms", "record_id"], 10)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    looked_up = plan[plan.index("Window"):]
    assert looked_up.count("Generate inline") == 1  # only stretches look up the wide blocks, each instant stays one row
    assert "Join" not in plan[:plan.index("Union")]


def test_nothing_to_look_up(spark):
    calls, instants = spark.createDataFrame([(1, 0, 5)], CALLS), spark.createDataFrame([(7,)], "at_ms long")
    for intervals, at in ((calls, instants), (calls.limit(0), instants), (calls, instants.limit(0))):
        assert best_at_instants(intervals, at, "from_ms", "to_ms", ["to_ms"], 1).collect() == []


def test_many_intervals_go_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(timeline, "TASK_INTERVALS", 10)
    spread = timeline.in_small_tasks(spark.range(995).coalesce(1))
    assert spread.count() == 995 and max(spread.rdd.glom().map(len).collect()) <= 11
