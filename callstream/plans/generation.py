"""Load-generation jobs: key pools from the raw lists and synthetic feeds at scale.

The generated feeds have the wire shapes of the real ones, so they can drive
the decoding and KPI jobs end to end. Output sizes follow ``n`` (10,000,000
calls per run by default); every draw is seeded and keyed by
call number, so a run can be split, repeated or resumed without changing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.functions.text import clean_phones
from callstream.operators import calls as ops
from callstream.operators import generate as gen
from callstream.session import run_folder, use_utc
from callstream.sinks.files import read_written, sink_text, write_table
from callstream.sinks.topics import write_topic
from callstream.sources.tables import read_table
from callstream.sources.topics import Topic, keyless_records

DEFAULT_CALLS = 10_000_000


def phone_pool(spark: SparkSession, tables_dir: str, percent: int = 100) -> DataFrame:
    raw = read_table(spark, tables_dir, "phone_book")
    return gen.key_pool(raw.select(clean_phones("value").alias("phone")), "phone", "phone", percent)


def agent_pool(spark: SparkSession, tables_dir: str, percent: int = 100) -> DataFrame:
    return gen.key_pool(read_table(spark, tables_dir, "agent_roster"), "value", "agent_id", percent)


def phone_key_pool(spark: SparkSession, tables_dir: str, percent: int = 100) -> DataFrame:
    """Cleaned, distinct phone numbers from phone_book with an availability flag."""
    return phone_pool(spark, tables_dir, percent)


def agent_key_pool(spark: SparkSession, tables_dir: str, percent: int = 100) -> DataFrame:
    """Distinct agent ids from agent_roster (unchanged text) with an availability flag."""
    return agent_pool(spark, tables_dir, percent)


def generate_calls(
    spark: SparkSession,
    tables_dir: str,
    n: int = DEFAULT_CALLS,
    seed: int = 0,
    start_ms: int = gen.DEFAULT_START_MS,
) -> DataFrame:
    """``n`` synthetic completed calls with the load generator's draws.

    The phone pool is loaded first, as the generator does, so a run without any
    phone fails before drawing; phones themselves are attached by
    ``assign_keys`` and no column here depends on them.
    """
    use_utc(spark)
    if phone_pool(spark, tables_dir).where("available").count() == 0:
        raise ValueError("the phone list holds no number to call from")
    return gen.generate_calls(spark, n, seed, start_ms)


def calls_with_phones(
    spark: SparkSession,
    tables_dir: str,
    n: int = DEFAULT_CALLS,
    seed: int = 0,
    start_ms: int = gen.DEFAULT_START_MS,
    percent: int = 100,
) -> DataFrame:
    calls = gen.generate_calls(spark, n, seed, start_ms)
    return gen.assign_keys(calls, phone_pool(spark, tables_dir, percent), "phone", seed, "phone", "phone")


def assign_keys(
    spark: SparkSession,
    tables_dir: str,
    n: int = DEFAULT_CALLS,
    seed: int = 0,
    start_ms: int = gen.DEFAULT_START_MS,
    percent: int = 100,
) -> DataFrame:
    """A phone for every generated call, drawn uniformly with replacement from the available pool."""
    use_utc(spark)
    return calls_with_phones(spark, tables_dir, n, seed, start_ms, percent).select("call_no", "phone")


def generate_call_feed(
    spark: SparkSession,
    tables_dir: str,
    n: int = DEFAULT_CALLS,
    seed: int = 0,
    start_ms: int = gen.DEFAULT_START_MS,
    percent: int = 100,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Generated calls with pooled phones as wire JSON lines, written to ``out_dir`` or a topic."""
    use_utc(spark)
    calls = calls_with_phones(spark, tables_dir, n, seed, start_ms, percent)
    feed = calls.select("call_no", ops.call_json().alias("value"))
    staged = run_folder(spark, "generated_call_feed")
    write_table(feed, staged)
    result = read_written(spark, staged)
    if topic is not None:
        write_topic(keyless_records(result, topic.name), topic)
    else:
        sink_text(result, "value", out_dir or run_folder(spark, "generated_call_feed_jsonl"))
    return result


def generate_lifecycle_feed(
    spark: SparkSession,
    tables_dir: str,
    n: int = DEFAULT_CALLS,
    seed: int = 0,
    start_ms: int = gen.DEFAULT_START_MS,
    percent: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Enter, Handling and Ended events of each generated call, written as JSON lines."""
    use_utc(spark)
    calls = calls_with_phones(spark, tables_dir, n, seed, start_ms, percent)
    events = ops.calls_to_events(calls, id_col="call_no").select(
        "call_no", "phone", "event", F.col("event_ms").alias("time_stamp_long")
    )
    staged = run_folder(spark, "generated_lifecycle")
    write_table(events, staged)
    result = read_written(spark, staged)
    sink_text(
        result,
        ops.lifecycle_json(result, time_col="time_stamp_long"),
        out_dir or run_folder(spark, "generated_lifecycle_jsonl"),
    )
    return result


def generate_agent_status_feed(
    spark: SparkSession,
    tables_dir: str,
    n: int = DEFAULT_CALLS,
    seed: int = 0,
    start_ms: int = gen.DEFAULT_START_MS,
    percent: int = 100,
    agent_percent: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Busy at pickup and Available at hang-up for an agent drawn for each generated call."""
    use_utc(spark)
    calls = calls_with_phones(spark, tables_dir, n, seed, start_ms, percent)
    staffed = gen.assign_keys(calls, agent_pool(spark, tables_dir, agent_percent), "agent_id", seed, "agent_id", "agent")
    status = ops.calls_to_agent_status(staffed, id_col="call_no")
    staged = run_folder(spark, "generated_agent_status")
    write_table(status, staged)
    result = read_written(spark, staged)
    sink_text(result, ops.agent_status_json(), out_dir or run_folder(spark, "generated_agent_status_jsonl"))
    return result


# Expected pools as DuckDB SQL, at the default percent of 100 where every key is available.
PHONE_KEY_POOL_SQL = """
SELECT DISTINCT translate(value, ' ()-', '') AS phone, true AS available
FROM phone_book WHERE translate(value, ' ()-', '') <> ''"""
AGENT_KEY_POOL_SQL = "SELECT DISTINCT value AS agent_id, true AS available FROM agent_roster WHERE value <> ''"
