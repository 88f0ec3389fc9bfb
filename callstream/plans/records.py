"""Per-record jobs over the raw call feed: decoding, validation, measures and codecs.

Most of these are narrow: one scan, per-line work, no shuffle (a small
single-file input is first spread over the cores). The exceptions:
``aggregate_columns``, ``integer_field_check`` and ``count_records``
aggregate partially before their single exchange; ``calls_events_roundtrip``
regroups events by call after a partial aggregate; ``number_lines`` range-
partitions the feed on record_id; ``rebalance_feed`` redistributes rows on
purpose.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callstream.functions.json import (
    STRICT_JSON_OPTIONS,
    decode_json,
    is_integer,
    normalize_json,
    parse_once,
    schema_from_sample,
    with_parsed_ok,
)
from callstream.functions.text import clean_phones, format_epoch_ms
from callstream.operators import calls as ops
from callstream.operators.sequence import number_records
from callstream.operators.timeline import best_at_instants
from callstream.operators.windows import aggregate_columns as aggregate_by
from callstream.session import run_folder, session_setting, use_utc
from callstream.sinks.files import read_written, sink_text, write_table
from callstream.sources.tables import read_table, spread_input

TYPED_COLUMNS = (
    "record_id",
    "arrived_at",
    "phone",
    "company_id",
    "operators",
    "enter_ms",
    "handling_ms",
    "ended_ms",
    "valid",
)


def _feed(spark: SparkSession, tables_dir: str, spread: bool = False) -> DataFrame:
    use_utc(spark)
    feed = read_table(spark, tables_dir, "call_feed")
    return spread_input(feed) if spread else feed


def decode_by_sample(spark: SparkSession, tables_dir: str, sample: str = ops.SHIPPED_SAMPLE) -> DataFrame:
    """Decode the call feed with one text column per top-level key of a sample record.

    A JSON string keeps its text, an integer its digits and a nested value its
    JSON text; absent keys and JSON null give null, as do all fields of a line
    that is not exactly one JSON object. record_id and arrived_at are carried.
    """
    schema = schema_from_sample(sample)
    return decode_json(_feed(spark, tables_dir, spread=True), schema, keep=("record_id", "arrived_at"), flag=None)


def split_typed_calls(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of lines that are one JSON object, and a quarantine of the rest with a reason."""
    decoded = ops.decode_calls(feed, keep=("record_id", "arrived_at", "value"))
    typed = decoded.where("json_ok").select(*TYPED_COLUMNS)
    quarantine = decoded.where(~F.col("json_ok")).select(
        "record_id", "value", ops.quarantine_reason("value").alias("reason")
    )
    return typed, quarantine


def decode_calls_typed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and type the call feed; set aside lines that are not one JSON object.

    One pass over the feed writes both outputs as one Parquet table split by
    ``output``: ``output=typed`` holds the typed rows, ``output=quarantine``
    the other lines with their text (``value``) and a ``reason``. Returns the
    typed rows, read back from the table.
    """
    decoded = ops.decode_calls(_feed(spark, tables_dir, spread=True), keep=("record_id", "arrived_at", "value"))
    bad = ~F.col("json_ok")
    table = decoded.select(
        *TYPED_COLUMNS,
        F.when(bad, F.col("value")).alias("value"),
        F.when(bad, ops.quarantine_reason("value")).alias("reason"),
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("typed")).alias("output"),
    )
    out = out_dir or run_folder(spark, "decode_calls_typed")
    table.write.partitionBy("output").parquet(out)
    return read_written(spark, out, schema=table.schema).where(F.col("output") == "typed").select(*TYPED_COLUMNS)


def typed_call_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the lines that are one JSON object (no quarantine written)."""
    return split_typed_calls(_feed(spark, tables_dir, spread=True))[0]


def call_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait and call length in minutes for every line; bad input gives null."""
    return ops.call_durations(ops.decode_calls(_feed(spark, tables_dir, spread=True)))


def call_durations_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait and length in minutes with the arrival stamp; fails on any non-integer instant."""
    return ops.call_durations_strict(decode_by_sample(spark, tables_dir))


def integer_field_check(spark: SparkSession, tables_dir: str, sample: str = ops.SHIPPED_SAMPLE) -> DataFrame:
    """For each decoded text field, whether all its non-null values are 64-bit integer text.

    One pass: every field's counts are aggregated together, then the single
    result row is unpivoted to one row per field.
    """
    decoded = decode_by_sample(spark, tables_dir, sample)
    fields = [f for f in schema_from_sample(sample).fieldNames()]
    counts = decoded.agg(
        *[F.count(F.col(f)).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[F.count_if(F.col(f).isNotNull() & ~is_integer(f)).alias(f"b_{i}") for i, f in enumerate(fields)],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(f).alias("field"), F.col(f"n_{i}").alias("non_null"), F.col(f"b_{i}").alias("bad"))
                for i, f in enumerate(fields)
            ]
        )
    )
    return counts.select(rows).withColumn("all_integer", F.col("bad") == 0)


def normalize_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each line as JSON and write it compactly with sorted keys when it is valid."""
    ok, normalized = normalize_json("value")
    return _feed(spark, tables_dir, spread=True).select("record_id", ok.alias("ok"), normalized.alias("normalized"))


def encode_calls_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed calls back to wire JSON with typed values; null fields are left out."""
    return typed_call_rows(spark, tables_dir).select("record_id", ops.call_json().alias("json"))


def format_call_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enter, Handling and Ended of each call as UTC text with a trimmed millisecond fraction."""
    return typed_call_rows(spark, tables_dir).select(
        "record_id",
        format_epoch_ms("enter_ms").alias("enter_text"),
        format_epoch_ms("handling_ms").alias("handling_text"),
        format_epoch_ms("ended_ms").alias("ended_text"),
    )


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines in the call feed, every line counted."""
    return _feed(spark, tables_dir).agg(F.count(F.lit(1)).alias("records"))


def aggregate_columns(
    spark: SparkSession,
    tables_dir: str,
    function: str = "max",
    columns: Sequence[str] = ("enter_ms", "handling_ms", "ended_ms"),
) -> DataFrame:
    """One aggregate function over several columns per company (default: latest instants)."""
    return aggregate_by(typed_call_rows(spark, tables_dir), ["company_id"], list(columns), function)


def calls_to_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each call's Enter, Handling and Ended events; written as JSON lines.

    The lines (keys PhoneNbr, Event, TimeStampLong) go to ``out_dir`` (a new
    folder by default); the returned rows carry the record_id of each event.
    """
    staged = run_folder(spark, "call_events")
    write_table(ops.calls_to_events(typed_call_rows(spark, tables_dir)), staged)
    events = read_written(spark, staged)
    sink_text(events, ops.lifecycle_json(events), out_dir or run_folder(spark, "call_events_jsonl"))
    return events


def calls_events_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split calls into events and rebuild them per record_id with no time window.

    Rebuilding by the call id recovers each call's wait and length in
    milliseconds exactly; a missing event gives null.
    """
    events = ops.calls_to_events(typed_call_rows(spark, tables_dir))
    spread = ops.spread_events(events, label_col="event", time_col="event_ms")
    return ops.rebuild_calls(spread, key_cols=("record_id",), time_col=None)


def calls_to_agent_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Busy and Available events of the agents named in call records; written as JSON lines."""
    calls = ops.decode_agent_calls(_feed(spark, tables_dir, spread=True))
    staged = run_folder(spark, "agent_status_events")
    write_table(ops.calls_to_agent_status(calls), staged)
    status = read_written(spark, staged)
    sink_text(status, ops.agent_status_json(), out_dir or run_folder(spark, "agent_status_jsonl"))
    return status


def _last_of_each_key(entries: Column) -> Column:
    """The entries without those whose key comes again; only objects that repeat a key are searched."""
    keys = F.transform(entries, lambda e: e["key"])
    later = F.filter(entries, lambda e, at: ~F.array_contains(F.slice(keys, at + 2, F.size(keys)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), later).otherwise(entries)


def _json_type(text: Column, variant_type: Column) -> Column:
    """JSON type of a value from its text and the type of its variant."""
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(text.rlike(r"^-?[0-9]+\z"), "integer")
        .otherwise("number")
    )


def feed_key_drift(spark: SparkSession, tables_dir: str, sample: str = ops.SHIPPED_SAMPLE) -> DataFrame:
    """The feed's top-level keys and the types of their values: how many lines have them, and since when.

    ``in_sample`` tells whether the sample record, which fixes the decoded fields, has the
    key. ``meant`` is the sample's key that another one differs from only in the case of
    its letters. Lines that are not one JSON object are left out.
    """
    text_map, variant_map = (T.MapType(T.StringType(), kind) for kind in (T.StringType(), T.VariantType()))
    lines = with_parsed_ok(parse_once(_feed(spark, tables_dir, spread=True), text_map, keep=["arrived_at"])).where("_ok")
    variants = F.get(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), T.ArrayType(variant_map), STRICT_JSON_OPTIONS), 0)
    types = F.transform(F.map_values(variants), F.schema_of_variant)
    entries = F.arrays_zip(F.map_keys("_parsed").alias("key"), F.map_values("_parsed").alias("text"), types.alias("variant_type"))
    found = lines.select("arrived_at", F.inline(_last_of_each_key(entries))).select(
        "arrived_at", "key", _json_type(F.col("text"), F.col("variant_type")).alias("type")
    )
    counted = run_folder(spark, "key_drift")
    with session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):  # also inside nested objects
        write_table(
            found.groupBy("key", "type").agg(
                F.count("*").alias("lines"), F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at")
            ),
            counted,
        )
    expected = schema_from_sample(sample).fieldNames()
    in_sample = F.col("key").isin(expected)
    folded = F.translate("key", ascii_uppercase, ascii_lowercase)
    meant = F.coalesce(*[F.when(~in_sample & (folded == name.translate(str.maketrans(ascii_uppercase, ascii_lowercase))), name) for name in expected], F.lit(None))
    return read_written(spark, counted).select("key", "type", in_sample.alias("in_sample"), meant.alias("meant"), "lines", "first_arrived_at", "last_arrived_at")


def next_call_to_end(spark: SparkSession, tables_dir: str, at_ms: int = 1773662400000) -> DataFrame:
    """The call in progress at ``at_ms`` (default 2026-03-16 12:00 UTC) that ends first."""
    return ops.next_call_to_end(typed_call_rows(spark, tables_dir), at_ms)


def next_call_to_end_timeline(spark: SparkSession, tables_dir: str, step_ms: int = 1000) -> DataFrame:
    """For every second in which the feed received a line, the call in progress at its start that ends first.

    Seconds (``step_ms``) without a call in progress have no row.
    """
    use_utc(spark)
    arrived = F.unix_millis("arrived_at")
    instants = _feed(spark, tables_dir).select((arrived - F.pmod(arrived, F.lit(step_ms))).alias("at_ms")).distinct()
    calls = typed_call_rows(spark, tables_dir).select("record_id", "phone", "company_id", "handling_ms", "ended_ms")
    first = best_at_instants(calls, instants, "handling_ms", "ended_ms", order=["ended_ms", "record_id"], step_ms=step_ms)
    return first.select(F.timestamp_millis("at_ms").alias("instant"), *calls.columns)


def phone_list_cleanup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strip spaces, parentheses and dashes from each phone_book line; write one per line."""
    use_utc(spark)
    cleaned = read_table(spark, tables_dir, "phone_book").select("line_no", clean_phones("value").alias("value"))
    staged = run_folder(spark, "phone_list")
    write_table(cleaned, staged)
    result = read_written(spark, staged)
    sink_text(result, "value", out_dir or run_folder(spark, "phone_list_text"))
    return result


def rebalance_feed(spark: SparkSession, tables_dir: str, partitions: int = 20) -> DataFrame:
    """The call feed spread round-robin over ``partitions`` partitions, rows unchanged."""
    return _feed(spark, tables_dir).repartition(partitions)


def sql_over_feed_view(
    spark: SparkSession,
    tables_dir: str,
    view: str = "PhoneEvent",
    statement: str | None = None,
    sample: str = ops.SHIPPED_SAMPLE,
) -> DataFrame:
    """Register the decoded feed (text fields and arrived_at) as ``view`` and run ``statement`` (by default, select every row)."""
    decoded = decode_by_sample(spark, tables_dir, sample)
    fields = schema_from_sample(sample).fieldNames()
    return sql_over_view(decoded.select(*fields, "arrived_at"), view, statement or f"SELECT * FROM `{view}`")


def sql_over_view(df: DataFrame, view: str, statement: str) -> DataFrame:
    """Register ``df`` (batch or stream) as the temporary view ``view`` and run ``statement`` on it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(statement)


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call-feed line with seq = 1..n in ascending record_id order, no gaps or repeats.

    Numbering is range-partitioned on record_id (see ``number_records``), so
    no single task sees all rows and the result does not depend on how the
    input is partitioned.
    """
    lines = _feed(spark, tables_dir).select("record_id", "value")
    return number_records(lines, "record_id", name="seq").select("seq", "record_id", "value")


# Expected results as DuckDB SQL over the raw tables (as views): the typed call feed.
# A line is one JSON object when it parses and its top value is an object; a
# repeated key keeps its last value; integers are JSON integers or integer text.
TYPED_CALLS_CTE = """
framed AS (
    SELECT record_id, arrived_at, value,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS json_ok
    FROM call_feed
),
fields AS (
    SELECT f.record_id, e.key, arg_max(e.value, e.id) AS v, arg_max(e.type, e.id) AS t
    FROM (SELECT record_id, value FROM framed WHERE json_ok) AS f, json_each(f.value) AS e
    WHERE e.key IN ('PhoneNbr', 'CompanyID', 'Operators', 'Enter', 'Handling', 'Ended')
    GROUP BY f.record_id, e.key
),
typed_fields AS (
    SELECT record_id, key,
           CASE WHEN t = 'VARCHAR' THEN v ->> '$' END AS s,
           CASE WHEN t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(CAST(v AS VARCHAR) AS BIGINT)
                WHEN t = 'VARCHAR' AND regexp_full_match(v ->> '$', '[+-]?[0-9]+')
                THEN TRY_CAST(v ->> '$' AS BIGINT) END AS n
    FROM fields
),
calls AS (
    SELECT fr.record_id, make_timestamp(epoch_us(fr.arrived_at)) AS arrived_at, fr.value, fr.json_ok,
           max(CASE WHEN key = 'PhoneNbr' THEN s END) AS phone,
           max(CASE WHEN key = 'CompanyID' THEN n END) AS company_id,
           max(CASE WHEN key = 'Operators' THEN n END) AS operators,
           max(CASE WHEN key = 'Enter' THEN n END) AS enter_ms,
           max(CASE WHEN key = 'Handling' THEN n END) AS handling_ms,
           max(CASE WHEN key = 'Ended' THEN n END) AS ended_ms
    FROM framed AS fr LEFT JOIN typed_fields USING (record_id)
    GROUP BY fr.record_id, fr.arrived_at, fr.value, fr.json_ok
),
typed AS (
    SELECT record_id, arrived_at, phone, company_id, operators, enter_ms, handling_ms, ended_ms,
           phone IS NOT NULL AND company_id IS NOT NULL AND operators IS NOT NULL
           AND enter_ms IS NOT NULL AND handling_ms IS NOT NULL AND ended_ms IS NOT NULL AS valid
    FROM calls WHERE json_ok
)
"""

# Typed rows of the lines that are one JSON object.
DECODE_CALLS_TYPED_SQL = f"WITH {TYPED_CALLS_CTE} SELECT * FROM typed"

# Keys of the feed and their value types, beside the sample record's keys.
FEED_KEY_DRIFT_SQL = f"""WITH {TYPED_CALLS_CTE},
entries AS (
    SELECT f.record_id, f.arrived_at, e.key, arg_max(e.type, e.id) AS t
    FROM (SELECT * FROM framed WHERE json_ok) AS f, json_each(f.value) AS e GROUP BY ALL
),
sample AS (SELECT unnest(['CompanyID', 'Ended', 'Enter', 'Handling', 'Operators', 'PhoneNbr']) AS name)
SELECT key, CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('UBIGINT', 'BIGINT') THEN 'integer' WHEN t = 'DOUBLE' THEN 'number'
                 ELSE lower(t) END AS type,
       key IN (SELECT name FROM sample) AS in_sample,
       (SELECT max(name) FROM sample WHERE lower(name) = lower(key) AND name <> key) AS meant,
       count(*) AS lines, min(make_timestamp(epoch_us(arrived_at))) AS first_arrived_at, max(make_timestamp(epoch_us(arrived_at))) AS last_arrived_at
FROM entries GROUP BY key, 2"""

# Wait and call length in minutes for every line.
CALL_DURATIONS_SQL = f"""WITH {TYPED_CALLS_CTE}
SELECT record_id, (handling_ms - enter_ms) / 60000 AS waiting_time, (ended_ms - handling_ms) / 60000 AS duration
FROM calls"""

# Number of lines.
COUNT_RECORDS_SQL = "SELECT count(*) AS records FROM call_feed"

# Latest instants per company.
AGGREGATE_COLUMNS_SQL = f"""WITH {TYPED_CALLS_CTE}
SELECT company_id, max(enter_ms) AS max_enter_ms, max(handling_ms) AS max_handling_ms, max(ended_ms) AS max_ended_ms
FROM typed GROUP BY company_id"""

# Lifecycle events of each call.
CALLS_TO_EVENTS_SQL = f"""WITH {TYPED_CALLS_CTE}
SELECT * FROM (
    SELECT record_id, phone, 'Enter' AS event, enter_ms AS event_ms FROM typed
    UNION ALL SELECT record_id, phone, 'Handling', handling_ms FROM typed
    UNION ALL SELECT record_id, phone, 'Ended', ended_ms FROM typed
) WHERE event_ms IS NOT NULL"""

# Calls rebuilt from their events by record_id.
CALLS_EVENTS_ROUNDTRIP_SQL = f"""WITH {TYPED_CALLS_CTE}
SELECT record_id, handling_ms - enter_ms AS waiting_time, ended_ms - handling_ms AS duration
FROM typed WHERE enter_ms IS NOT NULL OR handling_ms IS NOT NULL OR ended_ms IS NOT NULL"""

# Call in progress at 2026-03-16 12:00:00 UTC that ends first.
NEXT_CALL_TO_END_SQL = f"""WITH {TYPED_CALLS_CTE}
SELECT record_id, phone, company_id, handling_ms, ended_ms FROM typed
WHERE handling_ms <= 1773662400000 AND 1773662400000 < ended_ms
ORDER BY ended_ms, record_id LIMIT 1"""

# For each second with an arrival, the call in progress that ends first.
NEXT_CALL_TO_END_TIMELINE_SQL = f"""WITH {TYPED_CALLS_CTE},
instants AS (SELECT DISTINCT CAST(floor(epoch_ms(arrived_at) / 1000) AS BIGINT) * 1000 AS t FROM call_feed)
SELECT make_timestamp(t * 1000) AS instant, record_id, phone, company_id, handling_ms, ended_ms
FROM instants JOIN typed ON handling_ms <= t AND t < ended_ms
QUALIFY row_number() OVER (PARTITION BY t ORDER BY ended_ms, record_id) = 1"""


def _duck_time_text(ms: str) -> str:
    return (
        f"CASE WHEN {ms} BETWEEN -62135596800000 AND 253402300799999 THEN "
        f"regexp_replace(strftime(make_timestamp({ms} * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{{1,2}}$', '') END"
    )


# Call instants as UTC text with a trimmed millisecond fraction.
FORMAT_CALL_TIMES_SQL = f"""WITH {TYPED_CALLS_CTE}
SELECT record_id, {_duck_time_text('enter_ms')} AS enter_text, {_duck_time_text('handling_ms')} AS handling_text,
       {_duck_time_text('ended_ms')} AS ended_text
FROM typed"""

# Phone list with spaces, parentheses and dashes removed.
PHONE_LIST_CLEANUP_SQL = "SELECT line_no, translate(value, ' ()-', '') AS value FROM phone_book"

# The call feed, unchanged.
REBALANCE_FEED_SQL = "SELECT record_id, topic, make_timestamp(epoch_us(arrived_at)) AS arrived_at, value FROM call_feed"

# Lines numbered in record_id order.
NUMBER_LINES_SQL = "SELECT row_number() OVER (ORDER BY record_id) AS seq, record_id, value FROM call_feed"

# Per decoded text field: non-null values and values that are not integer text.
INTEGER_FIELD_CHECK_SQL = """
WITH framed AS (
    SELECT record_id, value,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS json_ok
    FROM call_feed
),
fields AS (
    SELECT f.record_id, e.key, arg_max(e.value, e.id) AS v, arg_max(e.type, e.id) AS t
    FROM (SELECT record_id, value FROM framed WHERE json_ok) AS f, json_each(f.value) AS e
    WHERE e.key IN ('PhoneNbr', 'CompanyID', 'Operators', 'Enter', 'Handling', 'Ended')
    GROUP BY f.record_id, e.key
),
texts AS (
    SELECT key AS field,
           CASE WHEN t = 'VARCHAR' THEN v ->> '$' WHEN t = 'NULL' THEN NULL ELSE CAST(v AS VARCHAR) END AS s
    FROM fields
),
names AS (SELECT unnest(['CompanyID', 'Ended', 'Enter', 'Handling', 'Operators', 'PhoneNbr']) AS field)
SELECT n.field, count(s) AS non_null,
       count(s) FILTER (WHERE NOT (regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL)) AS bad,
       count(s) FILTER (WHERE NOT (regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL)) = 0
           AS all_integer
FROM names AS n LEFT JOIN texts AS x USING (field)
GROUP BY n.field"""

# Busy and Available events of agents named in a nested Meta object.
CALLS_TO_AGENT_STATUS_SQL = f"""WITH {TYPED_CALLS_CTE},
meta AS (
    SELECT f.record_id, arg_max(e.value, e.id) AS m, arg_max(e.type, e.id) AS mt
    FROM (SELECT record_id, value FROM framed WHERE json_ok) AS f, json_each(f.value) AS e
    WHERE e.key = 'Meta' GROUP BY f.record_id
),
agents AS (
    SELECT record_id, CASE WHEN mt = 'OBJECT' AND json_type(m, '$.agent') = 'VARCHAR' THEN m ->> '$.agent' END AS agent
    FROM meta
)
SELECT * FROM (
    SELECT c.record_id, a.agent AS id, 'Busy' AS status, {_duck_time_text('c.handling_ms')} AS time_stamp,
           c.phone AS phone_nbr
    FROM typed AS c JOIN agents AS a USING (record_id) WHERE a.agent IS NOT NULL AND c.handling_ms IS NOT NULL
    UNION ALL
    SELECT c.record_id, a.agent, 'Available', {_duck_time_text('c.ended_ms')}, c.phone
    FROM typed AS c JOIN agents AS a USING (record_id) WHERE a.agent IS NOT NULL AND c.ended_ms IS NOT NULL
)"""

# Every line's text, as relays and topic consumers must deliver them.
FEED_LINES_SQL = "SELECT value FROM call_feed"
# Every line's text with its record_id.
FEED_RECORDS_SQL = "SELECT record_id, value FROM call_feed"
