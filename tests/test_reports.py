"""The call-centre reports on dense made-up calls: shared instants, calls of no length, hour and day edges."""

from __future__ import annotations

import datetime
import json
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callstream.plans import reports
from callstream.session import session_setting
from callstream.sinks.files import write_table
from tests.helpers import LIFECYCLE_SCHEMA, at, call_line, feed, ms, write_tables

START = 1_773_619_200_000  # 2026-03-16 00:00 UTC
STEP = 30 * 60 * 1000
NAMES = ("call_ledger", "company_kpis_by_topic", "repeat_callers", "peak_load", "agent_busy_time", "lost_lifecycle_events", "service_level", "agent_scorecard")


@pytest.fixture(scope="module")
def dense(tmp_path_factory):
    """Made-up tables in which calls and events often fall on the same half hour."""
    draw = random.Random(5)
    calls, events, status = [], [], []
    for number in range(400):
        enter = START + STEP * draw.randrange(200)
        handling = enter + STEP * draw.choice((0, 0, 1, 2))
        ended = handling + STEP * draw.choice((0, 0, 1, 3, -1))
        phone = draw.choice(("2025550101", "+1 (202) 555-0101", "202-555-0102", "２０２5550102", "555"))
        value = {"PhoneNbr": phone, "CompanyID": draw.choice((1, 2, None)), "Operators": draw.randrange(9), "Enter": enter, "Handling": handling, "Ended": ended}
        arrived = datetime.datetime.fromtimestamp((ended + draw.randrange(5000)) / 1000, datetime.timezone.utc)
        calls.append({"record_id": number, "arrived_at": arrived, "topic": draw.choice("ab"), "value": json.dumps(value)})
        for label, at in (("Enter", enter), ("Handling", handling), ("Ended", ended)):
            if draw.random() < 0.3:
                events.append({"event_no": len(events), "arrived_at": arrived, "phone_nbr": "2025550101", "event": label, "time_stamp_long": at})
        at = datetime.datetime.fromtimestamp(enter / 1000, datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.0")
        status.append({"status_no": number, "id": draw.choice("xyz"), "status": draw.choice(("Busy", "Available", " busy")), "time_stamp": at, "phone_nbr": draw.choice("12")})
    folder = tmp_path_factory.mktemp("dense")
    for name, rows in (("call_feed", calls), ("lifecycle_feed", events), ("agent_status", status)):
        table = pa.Table.from_pylist(rows)
        if "arrived_at" in table.column_names:
            at = table.column_names.index("arrived_at")
            table = table.set_column(at, "arrived_at", table["arrived_at"].cast(pa.timestamp("us", "UTC")))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_ledger_accounts_for_every_line(spark, dense, scratch):
    calls = reports.call_ledger(spark, dense, f"{scratch}/ledger")
    quarantined = spark.read.parquet(f"{scratch}/ledger/checked").where("output = 'quarantine'")
    assert calls.agg({"copies": "sum"}).first()[0] + quarantined.count() == 400
    assert {row["reason"] for row in quarantined.select("reason").distinct().collect()} == {"phone", "order"}


def test_lost_events_sent_again_are_no_longer_lost(spark, dense, scratch):
    lost = reports.lost_lifecycle_events(spark, dense, f"{scratch}/again")
    again = spark.read.json(f"{scratch}/again")
    assert set(again.columns) == {"PhoneNbr", "Event", "TimeStampLong"} and again.count() == lost.count()


def odd_lifecycle(spark, scratch):
    """Made-up calls of one phone, two of them under the same record_id, and events that are repeated, wrong or empty."""
    day = 86400
    spans = {1: (0, 60, 3 * day), 2: (10, 10, 10), 3: (100, 200, 300), 4: (400, 500, 600)}
    calls = feed(spark, [call_line(enter=ms(a), handling=ms(b), ended=ms(c)) for a, b, c in spans.values()])
    calls = calls.withColumn("record_id", F.when(F.col("record_id") == 4, 3).otherwise(F.col("record_id")).cast("long"))
    phone = "7315550123"
    sent = [(phone, "Ended", ms(3 * day)), (phone, "Ended", ms(3 * day)), (phone, "Handling", ms(10)), (phone, "enter", ms(10)), (phone, "Enter", None), (None, "Enter", ms(0)), (phone, "Enter", ms(100))]
    events = spark.createDataFrame([(i, *event, at(0)) for i, event in enumerate(sent)], LIFECYCLE_SCHEMA)
    lost = {(1, "Enter", 0), (1, "Handling", 60), (2, "Enter", 10), (2, "Ended", 10), (3, "Handling", 200), (3, "Ended", 300), (3, "Enter", 400), (3, "Handling", 500), (3, "Ended", 600)}
    return write_tables(spark, scratch, call_feed=calls, lifecycle_feed=events), sorted((i, event, ms(s)) for i, event, s in lost)


def test_lost_events_of_long_calls_and_repeated_ids(spark, scratch):
    tables, expected = odd_lifecycle(spark, scratch)
    assert sorted((r.record_id, r.event, r.event_ms) for r in reports.lost_lifecycle_events(spark, tables).collect()) == expected


def test_expected_events_are_looked_up_where_their_call_is(spark, dense, monkeypatch):
    plans = []

    def write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_table(df, path)

    monkeypatch.setattr(reports, "write_table", write)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        reports.lost_lifecycle_events(spark, dense)
    shuffles = [line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line]
    assert "SortMergeJoin" in plans[0] and len(shuffles) == 5
    assert sum("event_ms" in line for line in shuffles) == 1  # only to drop repeated events of the feed


def test_forecast_is_nearer_than_last_week_and_ignores_what_came_later(spark, data_root, scratch):
    tables = f"{data_root}/sf0.1"
    found = reports.forecast_call_volume(spark, tables).collect()
    cutoff = datetime.datetime(2026, 3, 23)
    hours = [cutoff + datetime.timedelta(hours=h) for h in range(168)]
    companies = {r.company_id for r in found}
    assert sorted((r.company_id, r.hour_start) for r in found) == [(c, h) for c in sorted(companies) for h in hours]
    came = Counter((r.company_id, r.h) for r in reports.call_ledger(spark, tables).selectExpr("company_id", "date_trunc('hour', timestamp_millis(enter_ms)) AS h").collect())
    assert all(r.actual == came[r.company_id, r.hour_start] and 0 <= r.forecast < float("inf") for r in found)
    last_week = sum((came[r.company_id, r.hour_start - datetime.timedelta(days=7)] - r.actual) ** 2 for r in found)
    assert sum((r.forecast - r.actual) ** 2 for r in found) < 0.6 * last_week

    known = spark.read.parquet(f"{tables}/call_feed.parquet").where("arrived_at < TIMESTAMP '2026-03-23 00:00:00'")
    again = reports.forecast_call_volume(spark, write_tables(spark, scratch, call_feed=known)).collect()
    assert {(r.company_id, r.hour_start): r.forecast for r in again} == {(r.company_id, r.hour_start): r.forecast for r in found}


def test_forecast_from_a_single_call(spark, scratch):
    """A made-up call one hour before the cutoff: its weekday and hour expect one call, all others none."""
    calls = feed(spark, [call_line(enter=ms(0), handling=ms(1), ended=ms(2))])
    found = reports.forecast_call_volume(spark, write_tables(spark, scratch, call_feed=calls), cutoff="2026-03-02 01:00:00").collect()
    assert {r.hour_start: r.forecast for r in found if r.forecast} == {datetime.datetime(2026, 3, 9): 1.0}
    empty = write_tables(spark, f"{scratch}/none", call_feed=calls.limit(0))
    assert reports.forecast_call_volume(spark, empty).collect() == []
