"""Operators over completed-call records and their lifecycle events.

A completed call arrives as one JSON object per line with the wire keys
``PhoneNbr``, ``CompanyID``, ``Operators``, ``Enter``, ``Handling`` and
``Ended`` (the last three in epoch milliseconds). After decoding, columns use
snake_case: ``phone``, ``company_id``, ``operators``, ``enter_ms``,
``handling_ms``, ``ended_ms``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callstream.functions.json import (
    decode_json,
    encode_json,
    is_integer,
    schema_from_sample,
    strict_long,
    variant_string,
)
from callstream.functions.text import format_epoch_ms

# Lifecycle labels of a call, in the order they happen.
EVENT_LABELS = ("Enter", "Handling", "Ended")
# Agent status labels: busy from pickup, available again at hang-up.
BUSY, AVAILABLE = "Busy", "Available"

MS_PER_MINUTE = 60000

# Wire keys of a completed call and the typed columns they decode to.
INTEGER_WIRE_FIELDS = {
    "CompanyID": "company_id",
    "Operators": "operators",
    "Enter": "enter_ms",
    "Handling": "handling_ms",
    "Ended": "ended_ms",
}
TYPED_CALL_COLUMNS = ("phone", "company_id", "operators", "enter_ms", "handling_ms", "ended_ms")

# The shipped sample record; its top-level keys fix the decoded field set of the call feed.
SHIPPED_SAMPLE = (
    '{"Operators":125,"CompanyID":4,"Ended":1557240395390,'
    '"Enter":1557239975390,"PhoneNbr":"9496205439","Handling":1557240215390}'
)


def call_wire_schema(sample: str = SHIPPED_SAMPLE) -> T.StructType:
    """Decode schema for calls: the sample's keys, with ``PhoneNbr`` kept as a variant.

    Keeping the phone as a variant tells a JSON string from a number, so that
    only string phones are taken.
    """
    fields = schema_from_sample(sample).fields
    return T.StructType(
        [T.StructField(f.name, T.VariantType() if f.name == "PhoneNbr" else T.StringType(), True) for f in fields]
    )

_AGENT_WIRE_SCHEMA = T.StructType(
    [
        T.StructField("PhoneNbr", T.VariantType(), True),
        T.StructField("Handling", T.StringType(), True),
        T.StructField("Ended", T.StringType(), True),
        T.StructField("Meta", T.VariantType(), True),
    ]
)


def decode_calls(
    feed: DataFrame,
    column: str = "value",
    keep: Iterable[str] = ("record_id", "arrived_at"),
    sample: str = SHIPPED_SAMPLE,
) -> DataFrame:
    """Type the completed-call feed, one row per input line.

    ``phone`` is ``PhoneNbr`` when it is a JSON string, unchanged. The integer
    fields take a JSON integer or text of an optional sign and ASCII digits
    within 64 bits; anything else is null. A line that is not exactly one JSON
    object has all fields null and ``json_ok`` false. ``valid`` is true when
    all six fields are present.
    """
    keep = list(keep)
    schema = call_wire_schema(sample)
    present = set(schema.fieldNames())
    raw = decode_json(feed, schema, column=column, keep=keep, flag="json_ok")

    phone = variant_string("PhoneNbr") if "PhoneNbr" in present else F.lit(None)
    integers = [
        (strict_long(wire) if wire in present else F.lit(None)).cast("long").alias(name)
        for wire, name in INTEGER_WIRE_FIELDS.items()
    ]
    typed = raw.select(
        *keep,
        phone.cast("string").alias("phone"),
        *integers,
        "json_ok",
    )
    valid = F.lit(True)
    for c in TYPED_CALL_COLUMNS:
        valid = valid & F.col(c).isNotNull()
    return typed.withColumn("valid", valid)


def quarantine_reason(column: str = "value") -> Column:
    """Why a feed line is not one JSON object: empty, not_object or malformed."""
    v = F.col(column)
    return (
        F.when(v.isNull() | (F.trim(v) == ""), F.lit("empty"))
        .when(F.try_parse_json(v).isNotNull() & ~F.ltrim(v).startswith("{"), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def call_durations(typed: DataFrame, unit_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Wait and call length per record, as doubles in units of ``unit_ms`` (minutes by default).

    A difference beyond 64 bits is null, here and in every other measure.
    """
    return typed.select(
        "record_id",
        (F.try_subtract("handling_ms", "enter_ms") / F.lit(unit_ms)).alias("waiting_time"),
        (F.try_subtract("ended_ms", "handling_ms") / F.lit(unit_ms)).alias("duration"),
    )


def call_durations_strict(decoded: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Wait and call length in minutes, failing the job on any non-integer instant.

    ``decoded`` carries the text fields ``Enter``, ``Handling`` and ``Ended``
    (as decoded from a sample record). Any null or non-integer value among them
    raises an error when the job runs; no partial result is returned.
    """
    ok = F.lit(True)
    for c in ("Enter", "Handling", "Ended"):
        ok = ok & F.coalesce(is_integer(c), F.lit(False))
    guarded = decoded.where(
        F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.lit("a call lacks an integer Enter, Handling or Ended instant"))
        )
    )
    e, h, d = (F.col(c).cast("long") for c in ("Enter", "Handling", "Ended"))
    return guarded.select(
        time_col,
        (F.try_subtract(h, e) / F.lit(MS_PER_MINUTE)).alias("waiting_time"),
        (F.try_subtract(d, h) / F.lit(MS_PER_MINUTE)).alias("duration"),
    )


def spread_events(
    events: DataFrame,
    label_col: str = "event",
    time_col: str = "time_stamp_long",
    labels: tuple[str, ...] = EVENT_LABELS,
    fallback_label: str | None = None,
) -> DataFrame:
    """Put each event's time in the column of its label, with nulls in the others.

    Labels match exactly (case and spaces count). Other labels add no time,
    unless ``fallback_label`` names the column they should count as.
    """
    lab = F.col(label_col)
    cols = {}
    for name in labels:
        hit = lab == name
        if fallback_label == name:
            hit = hit | (lab.isNotNull() & ~lab.isin(*labels))
        cols[name.lower()] = F.when(hit, F.col(time_col))
    return events.withColumns(cols)


def rebuild_calls(
    spread: DataFrame,
    key_cols: Iterable[str] = ("phone_nbr",),
    time_col: str | None = "arrived_at",
    window: str = "5 seconds",
    keep_window: bool = False,
) -> DataFrame:
    """Rebuild wait and call length from spread events per key and time window.

    ``waiting_time`` is max(Handling) - max(Enter) and ``duration`` is
    max(Ended) - max(Handling), in the events' unit (milliseconds); a missing
    stage makes the result null. ``time_col=None`` groups by key alone.
    """
    keys = [F.col(k) for k in key_cols]
    if time_col is not None:
        keys.append(F.window(time_col, window).alias("window"))
    agg = spread.groupBy(*keys).agg(
        F.try_subtract(F.max("handling"), F.max("enter")).alias("waiting_time"),
        F.try_subtract(F.max("ended"), F.max("handling")).alias("duration"),
    )
    out = list(key_cols)
    if keep_window and time_col is not None:
        out.append(F.col("window.start").alias("window_start"))
    return agg.select(*out, "waiting_time", "duration")


def calls_to_events(typed: DataFrame, id_col: str = "record_id", keep: Iterable[str] = ()) -> DataFrame:
    """One lifecycle event per non-null instant of each call: Enter, Handling, Ended."""
    stacked = typed.select(
        id_col,
        *keep,
        "phone",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("event"), F.col(col).alias("event_ms"))
                    for label, col in zip(EVENT_LABELS, ("enter_ms", "handling_ms", "ended_ms"))
                ]
            )
        ),
    )
    return stacked.where(F.col("event_ms").isNotNull())


def lifecycle_json(events: DataFrame, phone_col: str = "phone", time_col: str = "event_ms") -> Column:
    """Wire JSON of a lifecycle event: keys PhoneNbr, Event, TimeStampLong."""
    return encode_json({"PhoneNbr": phone_col, "Event": "event", "TimeStampLong": time_col})


def decode_agent_calls(feed: DataFrame, column: str = "value", keep: Iterable[str] = ("record_id",)) -> DataFrame:
    """Calls that name their agent in a nested ``Meta`` object (``Meta.agent`` as a string)."""
    keep = list(keep)
    raw = decode_json(feed, _AGENT_WIRE_SCHEMA, column=column, keep=keep, flag=None)
    agent = variant_string(F.try_variant_get(F.col("Meta"), "$.agent", "variant"))
    return raw.select(
        *keep,
        agent.alias("agent_id"),
        variant_string("PhoneNbr").alias("phone"),
        strict_long("Handling").alias("handling_ms"),
        strict_long("Ended").alias("ended_ms"),
    ).where(F.col("agent_id").isNotNull())


def calls_to_agent_status(calls: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Busy at pickup and Available at hang-up for each call's agent.

    ``calls`` has ``agent_id``, ``phone``, ``handling_ms`` and ``ended_ms``. A
    row is made only for a non-null instant; ``time_stamp`` is that instant as
    UTC text with a trimmed millisecond fraction.
    """
    stacked = calls.select(
        id_col,
        "agent_id",
        "phone",
        F.inline(
            F.array(
                F.struct(F.lit(BUSY).alias("status"), F.col("handling_ms").alias("status_ms")),
                F.struct(F.lit(AVAILABLE).alias("status"), F.col("ended_ms").alias("status_ms")),
            )
        ),
    )
    return stacked.where(F.col("status_ms").isNotNull()).select(
        id_col,
        F.col("agent_id").alias("id"),
        "status",
        format_epoch_ms("status_ms").alias("time_stamp"),
        F.col("phone").alias("phone_nbr"),
    )


def agent_status_json() -> Column:
    """Wire JSON of an agent status event: keys ID, Status, TimeStamp, PhoneNbr."""
    return encode_json({"ID": "id", "Status": "status", "TimeStamp": "time_stamp", "PhoneNbr": "phone_nbr"})


def call_json() -> Column:
    """Wire JSON of a typed call: PhoneNbr as a string, the rest as integers; nulls left out."""
    return encode_json(
        {
            "PhoneNbr": "phone",
            "CompanyID": "company_id",
            "Operators": "operators",
            "Enter": "enter_ms",
            "Handling": "handling_ms",
            "Ended": "ended_ms",
        }
    )


def next_call_to_end(typed: DataFrame, at_ms: int) -> DataFrame:
    """The call in progress at ``at_ms`` that ends first (ties: smallest record_id).

    In progress means handling_ms <= at_ms < ended_ms. Spark plans the
    ordered limit as a per-partition top-1 followed by a merge, so no partition
    sorts or ships more than one row.
    """
    live = typed.where(
        (F.col("handling_ms") <= F.lit(at_ms)) & (F.lit(at_ms) < F.col("ended_ms"))
    )
    return live.select("record_id", "phone", "company_id", "handling_ms", "ended_ms").orderBy(
        "ended_ms", "record_id"
    ).limit(1)
