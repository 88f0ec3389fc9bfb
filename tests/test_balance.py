"""The KPI stream that loses no line: every line is counted, late or waiting, in whatever order the files come."""

from __future__ import annotations

import os
import random

import pytest
from callstream.streaming import balance
from tests.helpers import FEED_SCHEMA, at, call_line, feed, ms

SHUFFLED = 6


@pytest.fixture(scope="module")
def lines():
    """Made-up calls over ten hours, some without a company, an Enter instant or valid JSON."""
    pick, rows = random.Random(3), []
    for number in range(600):
        enter = pick.randint(0, 36_000)
        company = pick.choice(["1", "2", "null"])
        value = call_line(company=company, operators=pick.randint(90, 500), enter=ms(enter), handling=ms(enter + pick.randint(0, 600)), ended=ms(enter + 900))
        value = pick.choice([value] * 20 + ["PING", value.replace("Enter", "enter"), value.replace(str(ms(enter)), str(2**62))])
        rows.append((number, "calls-east", at(enter + 900), value))
    return sorted(rows, key=lambda row: row[2])


def _write(spark, folder, parts, first=0):
    """One file per part, each newer than the last."""
    for number, part in enumerate(parts):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - before:
            os.utime(f"{folder}/{name}", (1_700_000_000 + 10 * (first + number),) * 2)


def _cut(lines, seed):
    size = len(lines) // SHUFFLED
    parts = [lines[at : at + size] for at in range(0, len(lines), size)]
    random.Random(seed).shuffle(parts)
    return parts


def test_empty_feed(spark, scratch):
    feed(spark, ["PING"]).limit(0).write.parquet(f"{scratch}/call_feed.parquet")
    assert balance.kpi_stream_balance(spark, scratch).collect() == []
