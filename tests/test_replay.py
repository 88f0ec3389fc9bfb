"""A recording replayed line by line: in order, never early, and on after a stop."""

from __future__ import annotations

import os
import time

import pytest

from callstream.streaming.replay import replay_feed_by_line
from tests.helpers import feed, rows

VALUES = ["PING", "", "{", '{"a":1}', '{"a":1}'] * 5


@pytest.fixture()
def tables(spark, scratch):
    """A made-up recording in three files, not in the order of its numbers."""
    feed(spark, VALUES).repartition(3, "value").write.parquet(f"{scratch}/call_feed.parquet")
    return scratch


def expected(rate):
    return [(i + 1, i + 1, value, i // rate) for i, value in enumerate(VALUES)]


def test_lines_are_released_when_due(spark, tables):
    began = time.time()
    out = f"{tables}/out"
    found = replay_feed_by_line(spark, tables, rate=7, out_dir=out, checkpoint=f"{tables}/ck", timeout=60)
    assert rows(found, "seq") == expected(7)
    for second in range(4):
        part = f"{out}/batch={second}"
        assert {r.due_second for r in spark.read.parquet(part).collect()} == {second}
        assert os.stat(f"{part}/_SUCCESS").st_mtime >= began + second


def test_a_stopped_replay_goes_on_with_the_next_line(spark, tables):
    out, ck = f"{tables}/out", f"{tables}/ck"
    with pytest.raises(TimeoutError):
        replay_feed_by_line(spark, tables, rate=4, out_dir=out, checkpoint=ck, timeout=4)
    before = rows(spark.read.parquet(out).select("seq", "record_id", "value", "due_second"), "seq")
    assert 0 < len(before) < len(VALUES) and before == expected(4)[: len(before)]
    assert rows(replay_feed_by_line(spark, tables, rate=4, out_dir=out, checkpoint=ck, timeout=60), "seq") == expected(4)
    with pytest.raises(ValueError):
        replay_feed_by_line(spark, tables, rate=5, out_dir=out, checkpoint=ck)


def test_many_seconds_at_once_and_an_empty_recording(spark, tables, scratch):
    assert rows(replay_feed_by_line(spark, tables, rate=1, speed=20, timeout=60), "seq") == expected(1)
    feed(spark, VALUES).limit(0).write.parquet(f"{scratch}/none/call_feed.parquet")
    assert rows(replay_feed_by_line(spark, f"{scratch}/none", timeout=60)) == []


@pytest.mark.parametrize("rate", [0, -1, 1.5, "7", None, True])
def test_other_rates_are_rejected(spark, tables, rate):
    with pytest.raises(ValueError):
        replay_feed_by_line(spark, tables, rate=rate)
