"""Calls followed live from their lifecycle events, whatever windows they span."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.operators.queues import serve_in_turn
from callstream.plans.lifecycle import lifecycle_reason
from callstream.session import run_folder, use_utc
from callstream.sinks.files import read_written, write_table
from callstream.sources.tables import stream_table
from callstream.streaming.runner import folders
from callstream.streaming.state import WAITING, BatchOutputs, drain_batches

MINUTE_MS = 60_000
CALLS, LEFTOVER, LATE = "calls", "leftover", "late"
PICKED_UP = "PickedUp"  # a call that was picked up and has not ended, kept among the waiting events

# Calls hold their instants; waiting, leftover and late events their label and time.
ROWS = "phone_nbr string, event string, at_ms long, enter_ms long, handling_ms long, ended_ms long"


def _events(label: str, events: DataFrame) -> DataFrame:
    return events.where(F.col("event") == label).select(F.col("phone_nbr").alias("key"), F.col("at_ms").alias("at"), F.coalesce("enter_ms", "at_ms").alias("tag"))


def _row(output: str, **values: str) -> list:
    """The columns of one output row; what is not named is null."""
    names = [field.split() for field in ROWS.split(", ")]
    given = {"phone_nbr": "key", **values}
    return [(F.expr(given[name]) if name in given else F.lit(None)).cast(kind).alias(name) for name, kind in names] + [F.lit(output).alias("output")]


def follow_events(spark: SparkSession, events: DataFrame, settled_ms: int | None, wait_ms: int, talk_ms: int) -> DataFrame:
    """Apply all events before ``settled_ms``; returns rows of ``ROWS`` with their ``output``.

    ``events`` holds the waiting rows of earlier calls beside new events. A call is
    written once no later event can change it; until then it waits, as do events at or
    after ``settled_ms``. None settles everything.
    """
    ready = F.lit(True) if settled_ms is None else F.col("at_ms") < settled_ms

    def closed(opened_at: str, limit_ms: int):
        return F.lit(True) if settled_ms is None else F.col(opened_at) < settled_ms - limit_ms

    picked = run_folder(spark, "picked-up")
    write_table(serve_in_turn(_events("Enter", events.where(ready)), _events("Handling", events.where(ready)).drop("tag"), wait_ms), picked)
    waits = read_written(spark, picked)
    taken = waits.where("opened_at IS NOT NULL AND closed_at IS NOT NULL").select("key", F.col("closed_at").alias("at"), "tag")
    talks = serve_in_turn(taken.union(_events(PICKED_UP, events.where(ready))), _events("Ended", events.where(ready)).drop("tag"), talk_ms)

    unanswered = waits.where("closed_at IS NULL")
    outputs = [
        unanswered.where(closed("opened_at", wait_ms)).select(_row(CALLS, enter_ms="tag")),
        unanswered.where(~closed("opened_at", wait_ms)).select(_row(WAITING, event="'Enter'", at_ms="opened_at")),
        waits.where("opened_at IS NULL").select(_row(LEFTOVER, event="'Handling'", at_ms="closed_at")),
        events.where(~ready).select("*", F.lit(WAITING).alias("output")),
    ]
    kept = (F.col("closed_at").isNull() & ~closed("opened_at", talk_ms)).alias("kept")
    ends = talks.withColumn("kept", F.coalesce(kept, F.lit(False)))
    leftover = F.col("opened_at").isNull()
    outputs.append(ends.select(
        F.col("key").alias("phone_nbr"),
        F.when(leftover, "Ended").when(F.col("kept"), PICKED_UP).alias("event"),
        F.when(leftover, F.col("closed_at")).when(F.col("kept"), F.col("opened_at")).alias("at_ms"),
        F.col("tag").alias("enter_ms"),
        F.when(~leftover & ~F.col("kept"), F.col("opened_at")).alias("handling_ms"),
        F.when(~leftover, F.col("closed_at")).alias("ended_ms"),
        F.when(leftover, LEFTOVER).when(F.col("kept"), WAITING).otherwise(CALLS).alias("output"),
    ))
    result = outputs[0]
    for output in outputs[1:]:
        result = result.union(output)
    return result


def track_calls(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    wait_minutes: float = 25,
    talk_minutes: float = 60,
    late_minutes: float = 240,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One row per call with its wait and length in ms, from lifecycle events read as a stream.

    Events apply in order of their own time, which is settled once the stream has read
    ``late_minutes`` past it. Enter opens a call; Handling picks up the phone's
    longest-waiting caller of the last ``wait_minutes``; Ended ends its earliest
    picked-up call of the last ``talk_minutes``. Instants that never came are null.

    ``<out_dir>`` holds one folder per micro-batch, split by ``output``: ``calls``,
    ``leftover`` (events that found no call), ``late`` (events that arrived more than
    ``late_minutes`` after their time, or after it was settled) and ``waiting``. With
    folders of its own to resume from, the job leaves the latest calls waiting for
    events still to come; a run without them is final and settles every call.
    """
    use_utc(spark)
    wait_ms, talk_ms, late_ms = (int(minutes * MINUTE_MS) for minutes in (wait_minutes, talk_minutes, late_minutes))
    out, ck = folders(spark, "track_calls", out_dir, checkpoint)
    outputs = BatchOutputs(spark, out, ROWS)
    none = F.lit(None).cast("long")

    def follow(batch: DataFrame, batch_id: int) -> None:
        waiting, settled = outputs.before(batch_id)
        latest = batch.agg(F.max(F.unix_millis("arrived_at"))).first()[0]
        reached = max((ms for ms in (settled, None if latest is None else latest - late_ms) if ms is not None), default=None)
        events = batch.where(lifecycle_reason().isNull()).select("phone_nbr", "event", F.col("time_stamp_long").alias("at_ms"), "arrived_at")
        delay = F.try_subtract(F.unix_millis("arrived_at"), F.col("at_ms"))
        late = F.coalesce(delay > late_ms, F.col("at_ms") < 0)
        if settled is not None:
            late = late | (F.col("at_ms") < settled)
        columns = ["phone_nbr", "event", "at_ms", none.alias("enter_ms"), none.alias("handling_ms"), none.alias("ended_ms")]
        # Written first, as they are read several times, and by a session that sizes its shuffles by the data.
        staged = run_folder(spark, "lifecycle-batch")
        write_table(events.select(*columns, late.alias("late")), staged)
        new = read_written(spark, staged)
        write_table(new.where("NOT late").drop("late").union(waiting).distinct(), f"{staged}-timely")
        timely = read_written(spark, f"{staged}-timely")
        rows = follow_events(spark, timely, reached, wait_ms, talk_ms) if reached is not None else timely.withColumn("output", F.lit(WAITING))
        outputs.write(batch_id, rows.union(new.where("late").drop("late").withColumn("output", F.lit(LATE))), reached)

    drain_batches(stream_table(spark, tables_dir, "lifecycle_feed", max_files_per_trigger), ck, follow)
    if out_dir is None and checkpoint is None:
        last = outputs.last_batch()
        waiting, settled = outputs.before(last + 1)
        outputs.write(last + 1, follow_events(spark, waiting, None, wait_ms, talk_ms), settled)
    return outputs.results(CALLS).select(
        "phone_nbr", "enter_ms", "handling_ms", "ended_ms",
        F.try_subtract("handling_ms", "enter_ms").alias("waiting_time"), F.try_subtract("ended_ms", "handling_ms").alias("duration"),
    )
