"""Reports for the people who run a call centre: real calls, load, repeat callers, agents' time, lost events.

All start from the raw feeds. A company, phone or agent may hold a large share of
all rows, so nothing here gathers one key's rows in a single task: rows are first
aggregated per instant, running values are taken inside one hour, and only one row
per key and hour is carried from hour to hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstream.functions.text import epoch_timestamp
from callstream.operators import calls as ops
from callstream.operators.agents import assign_free
from callstream.operators.joins import interval_join
from callstream.operators.windows import MS_PER_MINUTE, kpi_measures
from callstream.plans.lifecycle import DECODE_AGENT_STATUS_SQL, PHONE_PATTERN, checked_agent_status, lifecycle_reason
from callstream.plans.records import TYPED_CALLS_CTE
from callstream.session import run_folder, session_setting, use_utc
from callstream.sinks.files import read_written, sink_text, write_table
from callstream.sources.tables import read_table, spread_input

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
INSTANTS = ("enter_ms", "handling_ms", "ended_ms")
CALL_KEY = ("phone", *INSTANTS)


def one_phone_form(phone: str | Column) -> Column:
    """A phone number with ASCII digits and without spaces, parentheses, dashes and a leading +1."""
    plain = F.translate(phone, "０１２３４５６７８９ ()-", "0123456789")
    return F.regexp_replace(plain, r"^\+1", "")


def checked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The call feed's lines, typed, with the first check that each fails in ``reason`` (null for a real call)."""
    use_utc(spark)
    feed = spread_input(read_table(spark, tables_dir, "call_feed"))
    typed = ops.decode_calls(feed, keep=("record_id", "arrived_at", "value")).withColumn("phone", one_phone_form("phone"))
    timed = epoch_timestamp("enter_ms").isNotNull() & epoch_timestamp("handling_ms").isNotNull() & epoch_timestamp("ended_ms").isNotNull()
    return typed.withColumn(
        "reason",
        F.when(~F.col("json_ok"), F.lit("json"))
        .when(~F.coalesce(F.col("phone").rlike(PHONE_PATTERN), F.lit(False)), F.lit("phone"))
        .when(~timed, F.lit("time"))
        .when((F.col("enter_ms") > F.col("handling_ms")) | (F.col("handling_ms") > F.col("ended_ms")), F.lit("order")),
    )


def merge_copies(lines: DataFrame) -> DataFrame:
    """One row per call: lines equal in phone and all instants are copies, and the first to arrive gives the rest."""
    first = F.min(F.struct("arrived_at", "record_id", "company_id", "operators")).alias("first")
    merged = lines.groupBy(*CALL_KEY).agg(first, F.count("*").alias("copies"))
    return merged.select(
        "first.record_id", "first.arrived_at", "phone", "first.company_id", "first.operators", *INSTANTS, "copies"
    )


def real_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``call_ledger`` for further reports; nothing is written."""
    return merge_copies(checked_lines(spark, tables_dir).where("reason IS NULL"))


def call_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The table of real calls: checked, with one form of phone number, and re-sent copies merged.

    Under ``out_dir`` (a new folder by default), ``checked`` holds every line once,
    split by ``output``; its ``quarantine`` part has the lines that are no call with
    the first failed check (json, phone, time or order) in ``reason``. ``calls`` is the
    ledger, which is returned.
    """
    out = out_dir or run_folder(spark, "call_ledger")
    bad = F.col("reason").isNotNull()
    checked = checked_lines(spark, tables_dir).select(
        "record_id", "arrived_at", "phone", "company_id", "operators", *INSTANTS, F.when(bad, F.col("value")).alias("value"),
        "reason", F.when(bad, F.lit("quarantine")).otherwise(F.lit("calls")).alias("output"),
    )
    checked.write.partitionBy("output").parquet(f"{out}/checked")
    lines = read_written(spark, f"{out}/checked", schema=checked.schema)
    write_table(merge_copies(lines.where("output = 'calls'")), f"{out}/calls")
    return read_written(spark, f"{out}/calls")


def company_kpis_by_topic(spark: SparkSession, tables_dir: str, window: str = "5 seconds") -> DataFrame:
    """The company KPIs per feed channel beside those of all channels (null ``topic``), with lag and incomplete lines.

    Shows whether one channel skews a company's figures. ``avg_lag`` is the mean time
    in minutes from hang-up to arrival.
    """
    use_utc(spark)
    feed = spread_input(read_table(spark, tables_dir, "call_feed"))
    measured = kpi_measures(ops.decode_calls(feed, keep=("arrived_at", "topic"))).select(
        F.window("arrived_at", window)["start"].alias("window_start"), "company_id", "topic", "waiting_time", "duration", "operators",
        F.try_subtract(F.unix_millis("arrived_at"), F.col("ended_ms")).alias("lag"),
    )
    keys = [F.col("window_start"), F.col("company_id"), F.col("topic")]
    return measured.groupingSets([keys, keys[:2]], *keys).agg(
        (F.avg("waiting_time") / MS_PER_MINUTE).alias("avg_waiting_time"),
        (F.avg("duration") / MS_PER_MINUTE).alias("avg_duration"),
        F.min("operators").alias("min_operators"),
        F.count("*").alias("lines"),
        F.count_if(F.col("waiting_time").isNull() | F.col("duration").isNull()).alias("incomplete"),
        (F.avg("lag") / MS_PER_MINUTE).alias("avg_lag"),
    )


def _slot(ms: str, size: int) -> Column:
    """Number of the stretch of ``size`` milliseconds that an instant lies in."""
    return F.floor(F.col(ms) / F.lit(size))


def repeat_callers(spark: SparkSession, tables_dir: str, gap_ms: int = DAY_MS) -> DataFrame:
    """Per company and day of hang-up: calls, and those after which the caller rang the company again within ``gap_ms``.

    Time is cut into stretches as long as the gap. A call is then followed up when the
    last call of its own stretch, or the first of the next one, is near enough, so a
    caller's calls are never compared with each other.
    """
    calls = real_calls(spark, tables_dir).where("company_id IS NOT NULL").select("phone", "company_id", "enter_ms", "ended_ms")
    enters = calls.groupBy("phone", "company_id", "enter_ms").agg(F.count("*").alias("n")).withColumn("slot", _slot("enter_ms", gap_ms))
    last = F.struct("enter_ms", "n")
    stretches = (
        enters.select(
            "phone", "company_id",
            F.inline(F.array(
                F.struct("slot", last.alias("last"), F.lit(None).cast("long").alias("next_ms")),
                F.struct((F.col("slot") - 1).alias("slot"), F.when(F.lit(False), last).alias("last"), F.col("enter_ms").alias("next_ms")),
            )),
        )
        .groupBy("phone", "company_id", "slot").agg(F.max("last").alias("last"), F.min("next_ms").alias("next_ms"))
    )
    own = F.when(F.col("enter_ms") == F.col("ended_ms"), 1).otherwise(0)  # a call of no length does not follow itself
    followed = (
        (F.col("last.enter_ms") > F.col("ended_ms"))
        | ((F.col("last.enter_ms") == F.col("ended_ms")) & (F.col("last.n") > own))
        | (F.col("next_ms") <= F.col("ended_ms") + gap_ms)
    )
    joined = calls.withColumn("slot", _slot("ended_ms", gap_ms)).join(stretches, ["phone", "company_id", "slot"], "left")
    days = joined.groupBy("company_id", F.to_date(F.timestamp_millis("ended_ms")).alias("day")).agg(
        F.count("*").alias("calls"), F.count_if(followed).alias("followed_up")
    )
    return days.withColumn("share", F.col("followed_up") / F.col("calls"))


def peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and clock hour: the most callers waiting and the most calls in conversation at any one moment.

    Beside them stands the fewest operators on duty among the calls that entered in
    the hour. Hours without an instant of any call have no row.
    """
    calls = real_calls(spark, tables_dir).where("company_id IS NOT NULL")

    def change(ms: str, waiting: int, talking: int, operators: Column) -> Column:
        return F.struct(
            F.col(ms).alias("at_ms"), F.lit(waiting).alias("waiting"), F.lit(talking).alias("talking"), operators.alias("operators")
        )

    none = F.lit(None).cast("long")
    changes = calls.select("company_id", F.inline(F.array(
        change("enter_ms", 1, 0, F.col("operators")), change("handling_ms", -1, 1, none), change("ended_ms", 0, -1, none)
    )))
    instants = changes.groupBy("company_id", "at_ms").agg(
        F.sum("waiting").alias("waiting"), F.sum("talking").alias("talking"), F.min("operators").alias("operators")
    ).withColumn("hour", _slot("at_ms", HOUR_MS))
    inside = Window.partitionBy("company_id", "hour").orderBy("at_ms").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.withColumns({f"{state}_now": F.sum(state).over(inside) for state in ("waiting", "talking")})
    hours = running.groupBy("company_id", "hour").agg(
        *[F.max(f"{state}_now").alias(f"{state}_top") for state in ("waiting", "talking")],
        *[F.sum(state).alias(state) for state in ("waiting", "talking")],
        F.min("at_ms").alias("first_ms"), F.min("operators").alias("min_operators"),
    )
    earlier = Window.partitionBy("company_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.when(F.col("first_ms") > F.col("hour") * HOUR_MS, 0)  # calls carried over count until the first change

    def peak(state: str) -> Column:
        return (F.coalesce(F.sum(state).over(earlier), F.lit(0)) + F.greatest(f"{state}_top", opening)).alias(f"peak_{state}")

    return hours.select(
        "company_id", F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"), peak("waiting"), peak("talking"), "min_operators"
    )


def agent_busy_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and day: Busy events, and the time in ms spent busy in the spells that began that day.

    A spell lasts from the Busy event that finds the agent free to the next Available
    event, whichever phone it names. One that never ends adds nothing.
    """
    valid = checked_agent_status(spark, tables_dir).where("valid").select("id", "status_clean", "event_at", "phone_nbr").distinct()
    busy = F.col("status_clean") == ops.BUSY
    instants = valid.groupBy("id", "event_at").agg(F.count_if(busy).alias("calls"), F.count_if(~busy).alias("ends")).select(
        "id", "calls", F.unix_millis("event_at").alias("at_ms"), (F.col("calls") > 0).alias("busy_after"), (F.col("ends") > 0).alias("frees")
    ).withColumn("hour", _slot("at_ms", HOUR_MS))

    freed_at = F.when(F.col("frees"), F.col("at_ms"))
    inside = Window.partitionBy("id", "hour").orderBy("at_ms")
    near = instants.withColumns({
        "busy_before": F.lag("busy_after").over(inside),
        "free_next": F.min(freed_at).over(inside.rowsBetween(1, Window.unboundedFollowing)),
    })
    hours = instants.groupBy("id", "hour").agg(F.max_by("busy_after", "at_ms").alias("busy_last"), F.min(freed_at).alias("free_first"))
    order = Window.partitionBy("id").orderBy("hour")
    carried = hours.select(
        "id", "hour", F.lag("busy_last").over(order).alias("busy_carried"),
        F.min("free_first").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("free_later"),
    )
    starts = F.col("busy_after") & (F.col("frees") | ~F.coalesce("busy_before", "busy_carried", F.lit(False)))
    length = F.coalesce("free_next", "free_later") - F.col("at_ms")
    return (
        near.join(carried, ["id", "hour"]).where("calls > 0")
        .groupBy("id", F.to_date(F.timestamp_millis("at_ms")).alias("day"))
        .agg(F.sum("calls").alias("calls"), F.coalesce(F.sum(F.when(starts, length)), F.lit(0)).alias("busy_ms"))
    )


def lost_lifecycle_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lifecycle events missing from the feed for calls of which it holds at least one event.

    They are also written to ``out_dir`` (a new folder by default) as JSON lines with
    the keys PhoneNbr, Event and TimeStampLong, ready to be sent again.

    Calls and events meet by phone and quarter of a day, so most calls are shuffled once
    for this and only become three events where these are looked up.
    """
    calls = real_calls(spark, tables_dir).select("record_id", "phone", *INSTANTS)
    slots = F.array_distinct(F.array(*[_slot(ms, DAY_MS // 4) for ms in INSTANTS]))
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # smaller ones, as each call becomes three rows to sort
    calls = calls.withColumn("slot", F.explode(slots)).repartition(tasks, "phone", "slot")
    expected = ops.calls_to_events(calls, keep=("slot", *INSTANTS)).where(F.col("slot") == _slot("event_ms", DAY_MS // 4))
    present = read_table(spark, tables_dir, "lifecycle_feed").where(lifecycle_reason().isNull()).select(
        F.col("phone_nbr").alias("phone"), "event", F.col("time_stamp_long").alias("event_ms"), F.lit(True).alias("present")
    ).distinct()
    present = present.withColumn("slot", _slot("event_ms", DAY_MS // 4)).repartition(tasks, "phone", "slot")
    lost = [
        F.max(F.when(F.col("present").isNull() & (F.col("event") == label), F.col("event_ms"))).alias(f"lost_{ms}")
        for label, ms in zip(ops.EVENT_LABELS, INSTANTS)
    ]
    checked = expected.join(present, ["phone", "slot", "event", "event_ms"], "left").groupBy("record_id", "phone", "slot", *INSTANTS).agg(
        *lost, F.max("present").alias("present")
    )
    seen = F.max("present").over(Window.partitionBy("record_id", "phone"))
    partly = checked.select("record_id", "phone", *[F.col(f"lost_{ms}").alias(ms) for ms in INSTANTS], seen.alias("seen")).where("seen")
    staged = run_folder(spark, "lost_events")
    with session_setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):  # phone and slot are enough
        write_table(ops.calls_to_events(partly), staged)
    events = read_written(spark, staged)
    sink_text(events, ops.lifecycle_json(events), out_dir or run_folder(spark, "lost_events_jsonl"))
    return events


def service_level(spark: SparkSession, tables_dir: str, target_minutes: float = 4) -> DataFrame:
    """Per company and day: the share of calls picked up within ``target_minutes``, and the median and 95th-percentile wait.

    Both waits (in minutes) are those of a real call: the smallest that at least so many
    of the day's calls do not exceed. Calls are counted per length of wait first and added
    up inside each minute, so that only one row per minute of wait is carried on.
    """
    wait = F.col("handling_ms") - F.col("enter_ms")
    day = F.to_date(F.timestamp_millis("enter_ms"))
    calls = real_calls(spark, tables_dir).where("company_id IS NOT NULL").select("company_id", day.alias("day"), wait.alias("wait"))
    waits = calls.groupBy("company_id", "day", "wait").agg(F.count("*").alias("n")).withColumn("minute", _slot("wait", MS_PER_MINUTE))
    group = ["company_id", "day"]
    minutes = waits.groupBy(*group, "minute").agg(F.sum("n").alias("n")).select(
        *group, "minute", F.sum("n").over(Window.partitionBy(*group)).alias("calls"),
        (F.sum("n").over(Window.partitionBy(*group).orderBy("minute")) - F.col("n")).alias("shorter"),
    )
    inside = F.sum("n").over(Window.partitionBy(*group, "minute").orderBy("wait"))
    ranked = waits.withColumn("up_to", inside).join(minutes, [*group, "minute"])

    def least(percent: int) -> Column:
        reached = (F.col("shorter") + F.col("up_to")) * 100 >= F.col("calls") * percent
        return F.min(F.when(reached, F.col("wait"))) / MS_PER_MINUTE

    in_time = F.sum(F.when(F.col("wait") <= int(target_minutes * MS_PER_MINUTE), F.col("n")).otherwise(0))
    levels = ranked.groupBy(*group).agg(
        F.sum("n").alias("calls"), in_time.alias("in_time"), least(50).alias("median_wait"), least(95).alias("p95_wait")
    )
    return levels.select(*group, "calls", "in_time", (F.col("in_time") / F.col("calls")).alias("share"), "median_wait", "p95_wait")


def agent_scorecard(spark: SparkSession, tables_dir: str, bound_ms: int = 2000) -> DataFrame:
    """Per agent and company: calls taken, and their average wait and length in minutes.

    A call belongs to the agent named by the Busy events of its phone within ``bound_ms``
    after pickup. Calls without such an event, or whose events name several agents, stand
    under a null agent.
    """
    pickup = F.timestamp_millis("handling_ms").alias("handling_at")
    calls = real_calls(spark, tables_dir).select("record_id", "phone", "company_id", *INSTANTS, pickup)
    busy = checked_agent_status(spark, tables_dir).where(F.col("valid") & (F.col("status_clean") == ops.BUSY))
    busy = busy.select(F.col("id").alias("agent_id"), "phone_nbr", "event_at").distinct()
    fitting = interval_join(calls, busy, "phone", "phone_nbr", "handling_at", "event_at", lower_ms=0, upper_ms=bound_ms)
    one_agent = F.when(F.min("agent_id") == F.max("agent_id"), F.min("agent_id")).alias("agent_id")
    served = fitting.groupBy("record_id", "company_id", *INSTANTS).agg(one_agent)
    return served.groupBy("agent_id", "company_id").agg(
        F.count("*").alias("calls"),
        (F.avg(F.col("handling_ms") - F.col("enter_ms")) / MS_PER_MINUTE).alias("avg_waiting_time"),
        (F.avg(F.col("ended_ms") - F.col("handling_ms")) / MS_PER_MINUTE).alias("avg_duration"),
    )


def forecast_call_volume(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-23 00:00:00") -> DataFrame:
    """Expected calls per company and hour for the week from ``cutoff`` (UTC), beside those that came.

    Only calls that arrived before the cutoff are learned from: a weekday's usual number
    of calls is spread over the day as the company's calls usually are. Calls still under
    way at the cutoff are unknown, so the last hour or two before it count a little low.
    """
    use_utc(spark)
    begin = F.lit(cutoff).cast("timestamp")
    hour = F.floor((F.col("enter_ms") - F.unix_millis(begin)) / HOUR_MS)  # counted from the cutoff, negative before it
    staged = run_folder(spark, "calls_per_hour")
    calls = real_calls(spark, tables_dir).where("company_id IS NOT NULL").groupBy("company_id", hour.alias("hour"), (F.col("arrived_at") < begin).alias("known"))
    write_table(calls.agg(F.count("*").alias("n")), staged)
    hours = read_written(spark, staged)

    past = hours.where("known AND hour < 0").withColumns({"day": F.floor(F.col("hour") / 24), "of_day": F.pmod("hour", F.lit(24))})
    first = past.agg(F.min("day")).first()[0] or 0
    seen = F.floor((F.pmod("day", F.lit(7)) - 7 - first) / 7) + 1  # how often a weekday came since the first day
    weekdays = past.groupBy("company_id", F.pmod("day", F.lit(7)).alias("weekday")).agg((F.sum("n") / F.max(seen)).alias("a_day"))
    usual = past.groupBy("company_id", "of_day").agg(F.sum("n").alias("n"))
    usual = usual.select("company_id", "of_day", (F.col("n") / F.sum("n").over(Window.partitionBy("company_id"))).alias("share"))
    actual = hours.groupBy("company_id", "hour").agg(F.sum("n").alias("actual"))
    coming = hours.where("known").select("company_id").distinct().select("company_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(7 * 24 - 1).cast("long"))).alias("hour"))
    coming = coming.withColumns({"weekday": F.floor(F.col("hour") / 24), "of_day": F.col("hour") % 24})
    joined = coming.join(weekdays, ["company_id", "weekday"], "left").join(usual, ["company_id", "of_day"], "left").join(actual, ["company_id", "hour"], "left")
    return joined.select(
        "company_id", F.timestamp_millis(F.unix_millis(begin) + F.col("hour") * HOUR_MS).alias("hour_start"),
        F.coalesce(F.col("a_day") * F.col("share"), F.lit(0.0)).alias("forecast"), F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
    )


def assign_free_agents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every real call an agent who is free, with as few agents as possible.

    The agents' Busy and Available events are also written to ``out_dir`` (a new folder
    by default) as JSON lines with the keys ID, Status, TimeStamp and PhoneNbr.
    """
    staged = run_folder(spark, "free_agents")
    write_table(real_calls(spark, tables_dir).select("record_id", "phone", "handling_ms", "ended_ms"), f"{staged}/calls")
    write_table(assign_free(read_written(spark, f"{staged}/calls"), "record_id", "handling_ms", "ended_ms"), f"{staged}/assigned")
    assigned = read_written(spark, f"{staged}/assigned")
    events = ops.calls_to_agent_status(assigned.withColumn("agent_id", F.col("agent_no").cast("string")))
    sink_text(events, ops.agent_status_json(), out_dir or run_folder(spark, "free_agents_jsonl"))
    return assigned.select("record_id", "agent_no")


# Expected results as DuckDB SQL over the raw tables (as views).

_LEDGER_CTE = f"""{TYPED_CALLS_CTE},
formed AS (
    SELECT * REPLACE (regexp_replace(regexp_replace(translate(phone, '０１２３４５６７８９', '0123456789'), '[ ()-]', '', 'g'), '^\\+1', '') AS phone)
    FROM typed
),
ledger AS (
    SELECT arg_min(record_id, (arrived_at, record_id)) AS record_id, min(arrived_at) AS arrived_at, phone,
           list(company_id ORDER BY arrived_at, record_id)[1] AS company_id, list(operators ORDER BY arrived_at, record_id)[1] AS operators,
           enter_ms, handling_ms, ended_ms, count(*) AS copies
    FROM formed
    WHERE regexp_full_match(phone, '[0-9]{{10}}') AND enter_ms <= handling_ms AND handling_ms <= ended_ms
      AND enter_ms >= -62135596800000 AND ended_ms <= 253402300799999
    GROUP BY phone, enter_ms, handling_ms, ended_ms
)"""

# The real calls of the feed, copies merged.
CALL_LEDGER_SQL = f"WITH {_LEDGER_CTE} SELECT * FROM ledger"

# Company KPIs per channel, and over all channels with a null topic.
COMPANY_KPIS_BY_TOPIC_SQL = f"""WITH {TYPED_CALLS_CTE}
SELECT make_timestamp(CAST(floor(epoch_ms(calls.arrived_at) / 5000) AS BIGINT) * 5000000) AS window_start, company_id, topic,
       avg(handling_ms - enter_ms) / 60000 AS avg_waiting_time, avg(ended_ms - handling_ms) / 60000 AS avg_duration,
       min(operators) AS min_operators, count(*) AS lines,
       count(*) FILTER (handling_ms - enter_ms IS NULL OR ended_ms - handling_ms IS NULL) AS incomplete,
       avg(epoch_ms(calls.arrived_at) - ended_ms) / 60000 AS avg_lag
FROM calls JOIN call_feed USING (record_id) GROUP BY GROUPING SETS ((1, 2, 3), (1, 2))"""

# Calls per company and day, and those followed by another call of the same caller within 24 hours.
REPEAT_CALLERS_SQL = f"""WITH {_LEDGER_CTE},
marked AS (
    SELECT company_id, ended_ms, EXISTS (
        SELECT 1 FROM ledger n WHERE n.phone = c.phone AND n.company_id = c.company_id AND n.record_id <> c.record_id
          AND n.enter_ms BETWEEN c.ended_ms AND c.ended_ms + 86400000) AS again
    FROM ledger c WHERE company_id IS NOT NULL
)
SELECT company_id, CAST(make_timestamp(ended_ms * 1000) AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (again) AS followed_up, count(*) FILTER (again) / count(*) AS share
FROM marked GROUP BY 1, 2"""

# Most callers waiting and talking at once per company and hour, looked up at each instant and each hour's start.
PEAK_LOAD_SQL = f"""WITH {_LEDGER_CTE},
real AS (SELECT * FROM ledger WHERE company_id IS NOT NULL),
ticks AS (
    SELECT company_id, enter_ms AS t, 1 AS w, 0 AS k, operators FROM real
    UNION ALL SELECT company_id, handling_ms, -1, 1, NULL FROM real
    UNION ALL SELECT company_id, ended_ms, 0, -1, NULL FROM real
),
opened AS (SELECT * FROM ticks UNION ALL SELECT DISTINCT company_id, CAST(floor(t / 3600000) AS BIGINT) * 3600000, 0, 0, CAST(NULL AS BIGINT) FROM ticks),
counted AS (
    SELECT company_id, t, operators, sum(w) OVER moment AS w, sum(k) OVER moment AS k
    FROM opened WINDOW moment AS (PARTITION BY company_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT company_id, make_timestamp(CAST(floor(t / 3600000) AS BIGINT) * 3600000000) AS hour_start,
       CAST(max(w) AS BIGINT) AS peak_waiting, CAST(max(k) AS BIGINT) AS peak_talking, min(operators) AS min_operators
FROM counted GROUP BY 1, 2"""

# Busy events per agent and day, and the length of the spells that began that day.
AGENT_BUSY_TIME_SQL = f"""WITH events AS (
    SELECT DISTINCT id, status_clean, event_at, phone_nbr FROM ({DECODE_AGENT_STATUS_SQL}) WHERE valid
),
ordered AS (
    SELECT *, lag(status_clean) OVER (PARTITION BY id ORDER BY event_at, status_clean) AS before,
           min(CASE WHEN status_clean = 'Available' THEN event_at END)
             OVER (PARTITION BY id ORDER BY event_at, status_clean ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS freed_at
    FROM events
)
SELECT id, CAST(event_at AS DATE) AS day, count(*) AS calls,
       CAST(coalesce(sum(epoch_ms(freed_at) - epoch_ms(event_at)) FILTER (before IS DISTINCT FROM 'Busy'), 0) AS BIGINT) AS busy_ms
FROM ordered WHERE status_clean = 'Busy' GROUP BY 1, 2"""

# Events absent from the lifecycle feed, for calls that have another one there.
LOST_LIFECYCLE_EVENTS_SQL = f"""WITH {_LEDGER_CTE},
expected AS (
    SELECT record_id, phone, 'Enter' AS event, enter_ms AS event_ms FROM ledger
    UNION ALL SELECT record_id, phone, 'Handling', handling_ms FROM ledger
    UNION ALL SELECT record_id, phone, 'Ended', ended_ms FROM ledger
),
checked AS (
    SELECT *, EXISTS (SELECT 1 FROM lifecycle_feed f
                      WHERE f.phone_nbr = e.phone AND f.event = e.event AND f.time_stamp_long = e.event_ms) AS present
    FROM expected e
)
SELECT record_id, phone, event, event_ms FROM checked
WHERE NOT present AND record_id IN (SELECT record_id FROM checked WHERE present)"""

# Share of calls picked up within 4 minutes, and the waits that half and 95 % of the calls do not exceed.
SERVICE_LEVEL_SQL = f"""WITH {_LEDGER_CTE},
waits AS (
    SELECT company_id, CAST(make_timestamp(enter_ms * 1000) AS DATE) AS day, handling_ms - enter_ms AS wait FROM ledger WHERE company_id IS NOT NULL
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY company_id, day) AS n,
           count(*) OVER (PARTITION BY company_id, day ORDER BY wait RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS up_to
    FROM waits
)
SELECT company_id, day, count(*) AS calls, count(*) FILTER (wait <= 240000) AS in_time, count(*) FILTER (wait <= 240000) / count(*) AS share,
       min(wait) FILTER (up_to * 100 >= n * 50) / 60000 AS median_wait, min(wait) FILTER (up_to * 100 >= n * 95) / 60000 AS p95_wait
FROM ranked GROUP BY company_id, day"""

# Calls per agent and company, by the Busy events of the call's phone within two seconds after pickup.
AGENT_SCORECARD_SQL = f"""WITH {_LEDGER_CTE},
busy AS (SELECT id, phone_nbr, event_at FROM ({DECODE_AGENT_STATUS_SQL}) WHERE valid AND status_clean = 'Busy'),
served AS (
    SELECT l.record_id, any_value(company_id) AS company_id, any_value(handling_ms - enter_ms) AS wait, any_value(ended_ms - handling_ms) AS talk,
           CASE WHEN count(DISTINCT id) = 1 THEN min(id) END AS agent_id
    FROM ledger l LEFT JOIN busy b ON b.phone_nbr = l.phone AND epoch_ms(b.event_at) - l.handling_ms BETWEEN 0 AND 2000
    GROUP BY l.record_id
)
SELECT agent_id, company_id, count(*) AS calls, avg(wait) / 60000 AS avg_waiting_time, avg(talk) / 60000 AS avg_duration
FROM served GROUP BY agent_id, company_id"""
