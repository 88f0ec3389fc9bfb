"""Files the jobs write: JSON-lines keys, quarantines, text lines, and the laws that tie them together."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from callstream.operators import calls as ops
from callstream.plans import generation, lifecycle, records


def _lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_event_lines_have_wire_keys(spark, sf0001, scratch):
    events = records.calls_to_events(spark, sf0001, out_dir=f"{scratch}/events")
    lines = [json.loads(v) for v in _lines(spark, f"{scratch}/events")]
    assert len(lines) == events.count()
    assert {frozenset(d) - {"PhoneNbr"} for d in lines} == {frozenset({"Event", "TimeStampLong"})}
    status = records.calls_to_agent_status(spark, sf0001, out_dir=f"{scratch}/status")
    docs = [json.loads(v) for v in _lines(spark, f"{scratch}/status")]
    assert len(docs) == status.count() and all({"ID", "Status", "TimeStamp"} <= set(d) for d in docs)


def test_typed_calls_and_quarantine(spark, sf0001, scratch):
    typed = records.decode_calls_typed(spark, sf0001, out_dir=f"{scratch}/typed")
    quarantine = spark.read.parquet(f"{scratch}/typed").where("output = 'quarantine'")
    total = spark.read.parquet(os.path.join(sf0001, "call_feed.parquet")).count()
    assert typed.count() + quarantine.count() == total
    assert quarantine.where(F.col("reason").isNull() | F.col("value").isNull()).count() == 0
    assert {r.reason for r in quarantine.collect()} <= {"empty", "malformed", "not_object"}


def test_lifecycle_clean_and_quarantine(spark, sf0001, scratch):
    verdicts = lifecycle.validate_lifecycle_events(spark, sf0001, out_dir=f"{scratch}/checked")
    table = spark.read.parquet(f"{scratch}/checked")
    clean = table.where("output = 'clean'")
    assert clean.count() == verdicts.where("valid").count()
    assert clean.where(~F.col("event").isin(*ops.EVENT_LABELS) | ~F.col("phone_nbr").rlike("^[0-9]{10}$")).count() == 0
    assert {c for c in table.columns} >= {"event_no", "phone_nbr", "event", "time_stamp_long", "arrived_at", "reason"}


def test_phone_lines_are_clean_and_stable(spark, sf0001, scratch):
    cleaned = records.phone_list_cleanup(spark, sf0001, out_dir=f"{scratch}/phones")
    lines = _lines(spark, f"{scratch}/phones")
    assert len(lines) == cleaned.count()
    assert not any(ch in line for line in lines for ch in " ()-")


def test_generated_feeds_obey_their_laws(spark, sf0001, scratch):
    feed = generation.generate_call_feed(spark, sf0001, n=3000, seed=5, out_dir=f"{scratch}/feed")
    typed = ops.decode_calls(feed.withColumnRenamed("call_no", "record_id"), keep=("record_id",))
    assert typed.where(~F.col("valid")).count() == 0
    assert len(_lines(spark, f"{scratch}/feed")) == 3000
    timed = typed.withColumn("arrived_at", F.timestamp_millis("enter_ms")).withColumn("enter_at", F.col("arrived_at"))
    from callstream.operators.windows import company_kpis

    mins = {r.min_operators for r in company_kpis(timed, time_col="enter_at").collect()}
    assert mins <= {500, 250, 166, 125, 100}
    events = generation.generate_lifecycle_feed(spark, sf0001, n=3000, seed=5, out_dir=f"{scratch}/life")
    rebuilt = ops.rebuild_calls(ops.spread_events(events), ("call_no",), None).collect()
    assert len(rebuilt) == 3000
    for r in rebuilt:
        assert r.waiting_time % 60000 == 0 and 0 <= r.waiting_time // 60000 <= 25
        assert r.duration % 60000 == 0 and 1 <= r.duration // 60000 <= 60
    status = generation.generate_agent_status_feed(spark, sf0001, n=500, seed=5, out_dir=f"{scratch}/status")
    assert status.groupBy("call_no").count().where("count != 2").count() == 0
    roster = {r.value for r in spark.read.parquet(os.path.join(sf0001, "agent_roster.parquet")).collect()}
    assert {r.id for r in status.collect()} <= roster
