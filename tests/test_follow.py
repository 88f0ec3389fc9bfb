"""Calls followed from their lifecycle events, against a plain walk through the events."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from callstream.operators import queues
from callstream.streaming import follow
from tests.helpers import LIFECYCLE_SCHEMA, at, ms

MINUTE = 60_000
ORDER = ("Enter", "Handling", "Ended")


def plain_calls(events, wait=25 * MINUTE, talk=60 * MINUTE, late=240 * MINUTE):
    """Calls and events without a call, from (phone, label, time, arrival) rows."""
    phones = defaultdict(set)
    for phone, label, time, arrived in events:
        if label in ORDER and phone and len(phone) == 10 and phone.isdigit() and time is not None and arrived - time <= late:
            phones[phone].add((time, ORDER.index(label)))
    calls, leftover = [], []
    for phone, changes in phones.items():
        waiting, talking = [], []
        for time, stage in sorted(changes):
            if stage == 0:
                waiting.append([phone, time, None, None])
                calls.append(waiting[-1])
                continue
            queue, column, limit = ((waiting, 1, wait), (talking, 2, talk))[stage - 1]
            while queue and queue[0][column] < time - limit:
                queue.pop(0)
            if not queue:
                leftover.append((phone, ORDER[stage], time))
                continue
            call = queue.pop(0)
            call[stage + 1] = time
            if stage == 1:
                talking.append(call)
    return sorted(map(tuple, calls), key=str), sorted(leftover)


def followed(df):
    return sorted((tuple(r)[:4] for r in df.collect()), key=str)


def test_queue_matches_a_plain_walk():
    """Every stretch of time by itself gives what one walk over a key's rows gives."""
    pick, limit = random.Random(1), 10
    for _ in range(3000):
        span = pick.choice([15, 60, 200])
        opened = pick.sample(range(span), min(span, pick.randint(0, 25)))
        closed = pick.sample(range(span), min(span, pick.randint(0, 25)))
        rows = sorted(
            [("k", t // limit, t, 1, t) for t in opened] + [("k", t // limit + 1, t, 0, t) for t in opened]
            + [("k", t // limit, t, 2, None) for t in closed], key=lambda r: r[:4],
        )
        starts = list(queues._starts(queues._summaries(iter(rows), limit)))
        ordered = sorted(rows + starts, key=lambda r: (r[1], r[3] != -1, r[2], r[3]))
        found = [(o, c) for _, o, _, c in queues._matches(iter(ordered), limit)]
        events = [("1234567890", "Enter", t, t) for t in opened] + [("1234567890", "Handling", t, t) for t in closed]
        calls, leftover = plain_calls(events, wait=limit)
        expected = [(enter, picked) for _, enter, picked, _ in calls] + [(None, t) for _, _, t in leftover]
        assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def busy_feed(spark):
    """Two days of made-up events of three phones, one of which has calls all the time; some late, lost, repeated or broken."""
    pick, events = random.Random(7), []
    for _ in range(900):
        phone = pick.choice(["7315550100"] * 8 + ["7315550101", "7315550102"])
        enter = pick.randint(0, 48 * 3600)
        handling = enter + pick.choice([0, 20, 300, 1400, 1700])
        ended = handling + pick.choice([0, 60, 900, 3500, 3900])
        for label, time in zip(ORDER, (enter, handling, ended)):
            if pick.random() < 0.95:
                delay = pick.choice([0.5] * 30 + [4 * 3600, 4 * 3600 + 1, 9000])
                events += [(phone, label, time, time + delay)] * pick.choice([1] * 20 + [2])
    events += [(None, "Enter", 5, 6), ("7315550101", "Hold", 5, 6), ("7315550101", "Enter", None, 6), ("731", "Enter", 5, 6)]
    events.sort(key=lambda e: e[3])
    return [(i, p, e, None if t is None else ms(t), at(a)) for i, (p, e, t, a) in enumerate(events)]


def write_files(spark, folder, rows, count, first=0):
    """The rows in order, one file after the other, each newer than the last."""
    size = -(-len(rows) // count)
    for number in range(count):
        part = spark.createDataFrame(rows[number * size : (number + 1) * size], LIFECYCLE_SCHEMA)
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        part.coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - before:
            os.utime(f"{folder}/{name}", (1_700_000_000 + 10 * (first + number),) * 2)


def _plain(rows):
    return plain_calls([(p, e, t, ms(0) + int((a - at(0)).total_seconds() * 1000)) for _, p, e, t, a in rows])


@pytest.mark.parametrize("files", [1, 5])
def test_calls_span_windows_and_batches(spark, scratch, busy_feed, files):
    write_files(spark, f"{scratch}/lifecycle_feed.parquet", busy_feed, files)
    calls, _ = _plain(busy_feed)
    found = follow.track_calls(spark, scratch, max_files_per_trigger=1)
    assert followed(found) == calls and len(calls) > 700
    for row in found.collect():
        assert row.waiting_time == (None if row.handling_ms is None else row.handling_ms - row.enter_ms)
        assert row.duration == (None if row.ended_ms is None else row.ended_ms - row.handling_ms)


def test_restart_goes_on_and_every_event_is_somewhere(spark, scratch, busy_feed):
    feed, out, ck = f"{scratch}/lifecycle_feed.parquet", f"{scratch}/out", f"{scratch}/ck"
    half = len(busy_feed) // 2
    write_files(spark, feed, busy_feed[:half], 2)
    first = followed(follow.track_calls(spark, scratch, out, ck, max_files_per_trigger=1))
    closing = [(-1, "7315550109", "Enter", ms(400_000), at(400_000))]  # a late hour that settles everything before it
    write_files(spark, feed, busy_feed[half:] + closing, 2, first=2)
    rows = followed(follow.track_calls(spark, scratch, out, ck, max_files_per_trigger=1))
    calls, leftover = _plain(busy_feed)
    assert rows == calls and set(first) <= set(rows) and 0 < len(first) < len(rows)
    written = spark.read.parquet(f"{out}/rows")
    assert sorted(tuple(r) for r in written.where("output = 'leftover'").select("phone_nbr", "event", "at_ms").collect()) == leftover
    late = [r for r in busy_feed if r[3] is not None and r[1] and len(r[1]) == 10 and r[2] in ORDER and (r[4] - at(0)).total_seconds() * 1000 + ms(0) - r[3] > 240 * MINUTE]
    assert written.where("output = 'late'").count() == len(late) > 0


def test_calls_of_the_given_feed(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/lifecycle_feed.parquet").selectExpr("phone_nbr", "event", "time_stamp_long", "unix_millis(arrived_at)")
    assert followed(follow.track_calls(spark, sf001)) == plain_calls(map(tuple, feed.collect()))[0]


def test_no_events(spark, scratch):
    spark.createDataFrame([], LIFECYCLE_SCHEMA).write.parquet(f"{scratch}/lifecycle_feed.parquet")
    assert follow.track_calls(spark, scratch).collect() == []
