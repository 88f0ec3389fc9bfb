"""Jobs over lifecycle events and agent status events: validation, rebuilding, pickup matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.functions.text import STATUS_TIME_PATTERN, TIME_TEXT_PATTERN, epoch_timestamp, parse_time_text
from callstream.operators import calls as ops
from callstream.operators.joins import interval_join
from callstream.plans.records import TYPED_CALLS_CTE, typed_call_rows
from callstream.session import run_folder, use_utc
from callstream.sinks.files import read_written
from callstream.sources.tables import read_table

# A phone number as the feeds carry it: exactly ten ASCII digits.
PHONE_PATTERN = r"^[0-9]{10}\z"


def _lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "lifecycle_feed")


def spread_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lifecycle event's time in its Enter, Handling or Ended column; others null."""
    spread = ops.spread_events(_lifecycle(spark, tables_dir))
    return spread.select("event_no", "phone_nbr", "arrived_at", "enter", "handling", "ended")


def rebuild_calls(spark: SparkSession, tables_dir: str, window: str = "5 seconds") -> DataFrame:
    """Wait and length (ms) per phone and 5-second arrival window, from lifecycle events.

    Only exact labels count; rows without a phone are left out. The window is
    not part of the output, so one phone can have several rows.
    """
    events = _lifecycle(spark, tables_dir).where(F.col("phone_nbr").isNotNull())
    return ops.rebuild_calls(ops.spread_events(events), time_col="arrived_at", window=window)


def rebuild_calls_event_time(spark: SparkSession, tables_dir: str, window: str = "5 seconds") -> DataFrame:
    """As ``rebuild_calls`` with windows on each event's own time instead of its arrival."""
    events = _lifecycle(spark, tables_dir).where(F.col("phone_nbr").isNotNull())
    timed = events.withColumn("event_at", epoch_timestamp("time_stamp_long")).where("event_at IS NOT NULL")
    return ops.rebuild_calls(ops.spread_events(timed), time_col="event_at", window=window)


def _output_name() -> Column:
    return F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine"))


def lifecycle_reason() -> Column:
    """First failed check of a lifecycle event: label, phone or time; null when valid."""
    return (
        F.when(~F.coalesce(F.col("event").isin(*ops.EVENT_LABELS), F.lit(False)), F.lit("label"))
        .when(~F.coalesce(F.col("phone_nbr").rlike(PHONE_PATTERN), F.lit(False)), F.lit("phone"))
        .when(F.col("time_stamp_long").isNull(), F.lit("time"))
    )


def validate_lifecycle_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check label, phone and time of each event; write clean rows and a quarantine.

    One pass writes a Parquet table split by ``output``: ``output=clean`` is
    the clean table and ``output=quarantine`` the quarantine, both with all
    input columns (and ``reason``). The returned rows give each event's verdict and
    the name of its first failed check.
    """
    checked = _lifecycle(spark, tables_dir).withColumn("reason", lifecycle_reason())
    out = out_dir or run_folder(spark, "lifecycle_checked")
    verdict = checked.withColumn("valid", F.col("reason").isNull()).withColumn("output", _output_name())
    verdict.write.partitionBy("output").parquet(out)
    return read_written(spark, out, schema=verdict.schema).select("event_no", "valid", "reason")


def clean_status() -> Column:
    """Busy or Available when the status, trimmed and in any case, is one of them."""
    s = F.lower(F.regexp_replace(F.col("status"), r"^\s+|\s+$", ""))
    return F.when(s == "busy", F.lit(ops.BUSY)).when(s == "available", F.lit(ops.AVAILABLE))


def checked_agent_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent status events with a clean label, a parsed time and whether all four fields are present."""
    use_utc(spark)
    decoded = read_table(spark, tables_dir, "agent_status").select(
        "status_no",
        "id",
        clean_status().alias("status_clean"),
        parse_time_text("time_stamp", TIME_TEXT_PATTERN).alias("event_at"),
        "phone_nbr",
    )
    valid = (
        F.col("status_clean").isNotNull()
        & F.col("event_at").isNotNull()
        & F.col("id").isNotNull()
        & F.col("phone_nbr").isNotNull()
    )
    return decoded.withColumn("valid", valid)


def decode_agent_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate agent status events: clean the label, parse the time, quarantine failures.

    One pass writes a Parquet table split by ``output`` (``clean`` or
    ``quarantine``).
    """
    verdict = checked_agent_status(spark, tables_dir).withColumn("output", _output_name())
    out = out_dir or run_folder(spark, "agent_status_checked")
    verdict.write.partitionBy("output").parquet(out)
    return read_written(spark, out, schema=verdict.schema).select("status_no", "id", "status_clean", "event_at", "phone_nbr", "valid")


def pickup_calls(typed: DataFrame) -> DataFrame:
    """Left side of the pickup join: calls with a phone and a pickup instant."""
    return typed.where(F.col("phone").isNotNull() & F.col("handling_ms").isNotNull()).select(
        "record_id", "phone", "handling_ms", epoch_timestamp("handling_ms").alias("handling_at")
    )


def busy_events(status: DataFrame) -> DataFrame:
    """Right side of the pickup join: exact ``Busy`` events with a phone and exact time text."""
    return status.where(
        (F.col("status") == ops.BUSY)
        & F.col("phone_nbr").isNotNull()
        & F.col("time_stamp").rlike(STATUS_TIME_PATTERN)
    ).select(
        F.col("id").alias("agent_id"),
        "phone_nbr",
        parse_time_text("time_stamp", STATUS_TIME_PATTERN).alias("busy_at"),
    ).where(F.col("busy_at").isNotNull())


def match_pickups(calls: DataFrame, busy: DataFrame, bound_ms: int = 2000) -> DataFrame:
    """Each call's pickup matched to Busy events of its phone within ``bound_ms`` after it."""
    joined = interval_join(
        calls, busy, "phone", "phone_nbr", "handling_at", "busy_at", lower_ms=0, upper_ms=bound_ms
    )
    return joined.select("record_id", "phone", "handling_ms", "agent_id", "busy_at")


def pickup_join(spark: SparkSession, tables_dir: str, bound_ms: int = 2000) -> DataFrame:
    """Calls left-joined to agent Busy events of the same phone within two seconds after pickup.

    Every matching pair is a row; a call without a match appears once with
    null agent_id and busy_at.
    """
    calls = pickup_calls(typed_call_rows(spark, tables_dir))
    busy = busy_events(read_table(spark, tables_dir, "agent_status"))
    return match_pickups(calls, busy, bound_ms)


# Expected results as DuckDB SQL over the raw tables (as views).

# Each event's time in the column of its exact label.
SPREAD_EVENTS_SQL = """
SELECT event_no, phone_nbr, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       CASE WHEN event = 'Enter' THEN time_stamp_long END AS enter,
       CASE WHEN event = 'Handling' THEN time_stamp_long END AS handling,
       CASE WHEN event = 'Ended' THEN time_stamp_long END AS ended
FROM lifecycle_feed"""


def _rebuild_sql(window_ms: str, where: str) -> str:
    return f"""
SELECT phone_nbr,
       max(CASE WHEN event = 'Handling' THEN time_stamp_long END)
         - max(CASE WHEN event = 'Enter' THEN time_stamp_long END) AS waiting_time,
       max(CASE WHEN event = 'Ended' THEN time_stamp_long END)
         - max(CASE WHEN event = 'Handling' THEN time_stamp_long END) AS duration
FROM lifecycle_feed
WHERE {where}
GROUP BY phone_nbr, floor({window_ms} / 5000)"""


# Calls rebuilt per phone and 5-second arrival window.
REBUILD_CALLS_SQL = _rebuild_sql("epoch_ms(arrived_at)", "phone_nbr IS NOT NULL")
# Calls rebuilt per phone and 5-second window of the event time.
REBUILD_CALLS_EVENT_TIME_SQL = _rebuild_sql("time_stamp_long", "phone_nbr IS NOT NULL AND time_stamp_long IS NOT NULL")
# Rows a stream with a 5-second watermark emits after reading the whole feed.
REBUILD_CALLS_STREAM_SQL = _rebuild_sql(
    "epoch_ms(arrived_at)",
    "phone_nbr IS NOT NULL",
) + """
HAVING (floor(epoch_ms(any_value(arrived_at)) / 5000) + 1) * 5000
       <= (SELECT epoch_ms(max(arrived_at)) FROM lifecycle_feed) - 5000"""

# Verdict of each lifecycle event and its first failed check.
VALIDATE_LIFECYCLE_EVENTS_SQL = """
SELECT event_no, reason IS NULL AS valid, reason FROM (
    SELECT event_no,
           CASE WHEN event IS NULL OR event NOT IN ('Enter', 'Handling', 'Ended') THEN 'label'
                WHEN phone_nbr IS NULL OR NOT regexp_full_match(phone_nbr, '[0-9]{10}') THEN 'phone'
                WHEN time_stamp_long IS NULL THEN 'time' END AS reason
    FROM lifecycle_feed)"""


def _duck_parse_time(text: str, pattern: str) -> str:
    """DuckDB: time text matching ``pattern`` (a T allowed for the space), fraction padded to ms."""
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN "
        f"try_strptime(substr({text}, 1, 10) || ' ' || substr({text}, 12, 8), '%Y-%m-%d %H:%M:%S') "
        f"+ to_milliseconds(CASE WHEN length({text}) > 19 THEN CAST(rpad(substr({text}, 21), 3, '0') AS BIGINT) "
        f"ELSE 0 END) END"
    )


# Agent status events with a clean label and parsed time, and their validity.
DECODE_AGENT_STATUS_SQL = f"""
SELECT status_no, id, status_clean, event_at, phone_nbr,
       status_clean IS NOT NULL AND event_at IS NOT NULL AND id IS NOT NULL AND phone_nbr IS NOT NULL AS valid
FROM (
    SELECT status_no, id, phone_nbr,
           CASE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) WHEN 'busy' THEN 'Busy'
                WHEN 'available' THEN 'Available' END AS status_clean,
           {_duck_parse_time('time_stamp', r'\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,3})?')} AS event_at
    FROM agent_status)"""


def _pickup_join_sql() -> str:
    busy_at = _duck_parse_time("time_stamp", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}")
    return f"""WITH {TYPED_CALLS_CTE},
l AS (SELECT record_id, phone, handling_ms FROM typed WHERE phone IS NOT NULL AND handling_ms IS NOT NULL),
r AS (SELECT * FROM (SELECT id AS agent_id, phone_nbr, {busy_at} AS busy_at FROM agent_status
                     WHERE status = 'Busy' AND phone_nbr IS NOT NULL) WHERE busy_at IS NOT NULL)
SELECT l.record_id, l.phone, l.handling_ms, r.agent_id, r.busy_at
FROM l LEFT JOIN r ON l.phone = r.phone_nbr AND epoch_ms(r.busy_at) - l.handling_ms BETWEEN 0 AND 2000"""


# Calls left-joined to Busy events of their phone within two seconds after pickup.
PICKUP_JOIN_SQL = _pickup_join_sql()
