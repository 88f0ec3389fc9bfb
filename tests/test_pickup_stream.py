"""The pickup join as a stream: pairs that meet in different micro-batches, and restarts."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from callstream.streaming import jobs

EVENTS = "record_id long, phone string, handling_ms long, agent_id string, busy_at timestamp, fresh boolean"


def busy(agent: str, phone: str, ms: int, fresh: bool) -> tuple:
    return None, phone, None, agent, datetime.datetime.fromtimestamp(ms / 1000, datetime.timezone.utc), fresh


def test_pairs_come_once_and_calls_wait_for_their_events(spark):
    # Made-up calls and events.
    events = [
        (1, "a", 10_000, None, None, False), busy("x", "a", 11_000, False), busy("y", "a", 12_000, True),
        (2, "b", 10_000, None, None, True), (3, "c", 1_000, None, None, False), (4, "d", 1_000, None, None, False), busy("z", "d", 1_500, False),
    ]
    rows = jobs.join_waiting(spark.createDataFrame(events, EVENTS), 2000, 12_000)
    joined = rows.where(F.col("output") == jobs.JOINED).select("record_id", "agent_id").collect()
    assert sorted(map(tuple, joined)) == [(1, "y"), (3, None)]
    waiting = rows.where(F.col("output") == jobs.WAITING)
    assert sorted(r[0] for r in waiting.where("record_id IS NOT NULL").collect()) == [1, 2]
    assert sorted(r.agent_id for r in waiting.where("agent_id IS NOT NULL").collect()) == ["x", "y"]
    last = jobs.join_waiting(waiting.drop("output").withColumn("fresh", F.lit(False)), 2000, None)
    assert [tuple(r)[:4] for r in last.collect()] == [(2, "b", 10_000, None)]
