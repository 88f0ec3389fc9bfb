"""One feed with the smallest and largest 64-bit instants, and text that ends in a line break, through the jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callstream.plans import generation, lifecycle, records
from callstream.streaming import jobs
from tests.helpers import LIFECYCLE_SCHEMA, STATUS_SCHEMA, at, call_line, feed, ms, write_tables

LOW, HIGH = -(2**63), 2**63 - 1


@pytest.fixture()
def extreme_tables(spark, scratch):
    lines = [
        call_line(enter=LOW, handling=HIGH, ended=LOW), call_line(enter=HIGH, handling=LOW, ended=HIGH),
        call_line(enter=ms(0), handling=ms(60), ended=ms(120)), '{"PhoneNbr":"1","CompanyID":"5\\n","Enter":1}',
    ]
    events = [(1, "7315550123", "Enter", LOW, at(1)), (2, "7315550123", "Handling", HIGH, at(1)), (3, "7315550123\n", "Enter", 5, at(1))]
    return write_tables(
        spark, scratch, call_feed=feed(spark, lines, [121.0] * 4), lifecycle_feed=spark.createDataFrame(events, LIFECYCLE_SCHEMA),
        agent_status=spark.createDataFrame([(1, "000001", "Busy", "2026-03-02 00:01:01.0", "7315550123")], STATUS_SCHEMA),
    )


@pytest.mark.parametrize("job", [
    
     records.call_durations, records.calls_events_roundtrip,
    records.format_call_times, records.next_call_to_end, lifecycle.rebuild_calls, lifecycle.rebuild_calls_event_time,
    jobs.call_kpis_stream, jobs.call_kpis_event_time_stream, jobs.rebuild_calls_stream,
])
def test_no_instant_ends_a_job(spark, extreme_tables, job):
    job(spark, extreme_tables).collect()


def test_pickup_join_keeps_calls_without_a_time(spark, extreme_tables):
    found = {r.record_id: r.agent_id for r in lifecycle.pickup_join(spark, extreme_tables).collect()}
    assert found == {1: None, 2: None, 3: "000001"}


def test_trailing_line_break_is_no_digit(spark, extreme_tables):
    typed = records.decode_calls_typed(spark, extreme_tables).where("record_id = 4").first()
    assert typed.company_id is None
    check = {r.field: r.bad for r in records.integer_field_check(spark, extreme_tables).collect()}
    assert check["CompanyID"] == 1
    verdicts = {r.event_no: r.reason for r in lifecycle.validate_lifecycle_events(spark, extreme_tables).collect()}
    assert verdicts == {1: None, 2: None, 3: "phone"}


def test_empty_tables_give_no_rows(spark, extreme_tables, scratch):
    names = ("call_feed", "lifecycle_feed", "agent_status")
    empty = {name: spark.read.parquet(f"{extreme_tables}/{name}.parquet").limit(0) for name in names}
    folder = write_tables(spark, os.path.join(scratch, "empty"), **empty)
    for job in (records.decode_calls_typed, lifecycle.validate_lifecycle_events, lifecycle.decode_agent_status):
        assert job(spark, folder).count() == 0


def test_generation_needs_a_phone(spark, scratch):
    write_tables(spark, scratch, phone_book=spark.createDataFrame([(1, " ()-")], "line_no long, value string"))
    with pytest.raises(ValueError, match="no number"):
        generation.generate_calls(spark, scratch, n=5)


def test_pickup_stream_over_many_batches_accounts_for_every_call(spark, sf0001, scratch):
    """Ten-minute files in arrival order: the result and the late output hold each call, and matches equal the batch join's."""
    calls = spark.read.parquet(f"{sf0001}/call_feed.parquet").orderBy("arrived_at").limit(600)
    status = spark.read.parquet(f"{sf0001}/agent_status.parquet")
    tables = write_tables(spark, scratch, call_feed=calls.limit(0), agent_status=status)
    for part in range(6):
        calls.withColumn("n", F.ntile(6).over(Window.orderBy("arrived_at"))).where(
            F.col("n") == part + 1
        ).drop("n").coalesce(1).write.mode("append").parquet(f"{tables}/call_feed.parquet")
    streamed = jobs.pickup_join_stream(spark, tables, max_files_per_trigger=1).collect()
    late_limit = 90 * 60 * 1000
    arrived = F.unix_millis("arrived_at")
    in_time = spark.read.parquet(f"{tables}/call_feed.parquet").select("record_id", arrived.alias("arrived_ms"))
    expected = lifecycle.pickup_join(spark, tables).join(in_time, "record_id").where(
        (F.col("arrived_ms") - F.col("handling_ms")).between(0, late_limit)
    ).drop("arrived_ms").collect()
    assert expected and sorted(map(str, streamed)) == sorted(map(str, expected))
