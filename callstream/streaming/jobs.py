"""Continuous jobs over the feeds, written with Structured Streaming.

Each job reads a feed table as a stream of files (or a topic), runs the same
operators as its batch twin and writes to a sink with a checkpoint. Called
without ``out_dir``/``checkpoint`` a job runs once over what is available in
new folders and returns what it wrote; called again with the same folders it
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.functions.json import normalize_json
from callstream.functions.text import epoch_timestamp
from callstream.operators import calls as ops
from callstream.operators import generate as gen
from callstream.operators.joins import interval_join
from callstream.operators.sequence import count_rows, number_records
from callstream.operators.windows import company_kpis
from callstream.plans.generation import DEFAULT_CALLS, phone_pool
from callstream.plans.lifecycle import busy_events, pickup_calls
from callstream.session import run_folder, use_utc
from callstream.sinks.files import print_lines, read_written, write_table
from callstream.sinks.topics import sink_kafka, write_topic
from callstream.sources.lines import source_replay
from callstream.sources.tables import stream_table
from callstream.sources.topics import Topic, keyless_records, read_topic, source_kafka
from callstream.streaming.runner import drain, file_sink, folders, run_paced, stream_session
from callstream.streaming.state import WAITING, BatchOutputs, drain_batches


def arrives_in_time(time: str, delay: str) -> Column:
    """True for rows that arrive at or after their event time and within ``delay`` of it.

    The watermark then never passes a row still to come when the feed is read in
    arrival order: it trails the latest such time by ``delay``.
    """
    on_time = F.col("arrived_at").between(F.col(time), F.col(time) + F.expr(f"INTERVAL {delay}"))
    return F.coalesce(on_time, F.lit(False))


def write_late_calls(spark: SparkSession, tables_dir: str, instant: str, delay: str, out: str, checkpoint: str) -> None:
    """Write the calls that ``arrives_in_time`` rejects, with their typed fields, to ``out``."""
    typed = ops.decode_calls(stream_table(spark, tables_dir, "call_feed", spread=True)).where(F.col(instant).isNotNull())
    late = typed.withColumn("_time", epoch_timestamp(instant)).where(~arrives_in_time("_time", delay)).drop("_time")
    drain(file_sink(late, out, checkpoint))


def kpi_stream(
    spark: SparkSession,
    tables_dir: str,
    time: str = "arrived_at",
    window: str = "5 seconds",
    delay: str = "2 seconds",
    max_files_per_trigger: int | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """The company KPI aggregation over the call feed read as a stream.

    The feed is the ``call_feed`` table's files, or the records of ``topic``
    (the record timestamp is the arrival time). ``time`` is ``arrived_at``,
    ``enter`` (the caller's Enter instant) or ``processing`` (the time each
    micro-batch runs).
    """
    use_utc(spark)
    if topic is not None:
        feed = source_kafka(spark, topic).select(
            F.col("value").cast("string").alias("value"), F.col("timestamp").alias("arrived_at")
        )
        typed = ops.decode_calls(feed, keep=("arrived_at",))
    else:
        feed = stream_table(spark, tables_dir, "call_feed", max_files_per_trigger=max_files_per_trigger, spread=True)
        typed = ops.decode_calls(feed)
    if time == "enter":
        typed = typed.withColumn("_time", epoch_timestamp("enter_ms")).where(arrives_in_time("_time", delay))
    elif time == "processing":
        typed = typed.withColumn("_time", F.current_timestamp())
    elif time == "arrived_at":
        typed = typed.withColumn("_time", F.col("arrived_at"))
    else:
        raise ValueError(f"unknown time {time!r}")
    return company_kpis(typed, time_col="_time", size=window, watermark=delay)


def call_kpis_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    window: str = "5 seconds",
    delay: str = "2 seconds",
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Company KPIs per 5-second arrival window as a continuous job.

    Reads the call feed's files, or ``topic``. The watermark trails the latest
    arrival by ``delay``; each window is written once, in append mode, after
    the watermark passes its end, to a Parquet folder with exactly-once
    commits. Returns the folder's rows.
    """
    out, ck = folders(spark, "call_kpis_stream", out_dir, checkpoint)
    kpis = kpi_stream(spark, tables_dir, "arrived_at", window, delay, max_files_per_trigger, topic)
    with stream_session(spark, state_partitions):
        drain(file_sink(kpis, out, ck))
    return spark.read.parquet(out)


def call_kpis_event_time_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    window: str = "5 seconds",
    delay: str = "90 minutes",
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Company KPIs per 5-second window of the Enter instant as a continuous job.

    A call is sent when it ends, up to about 85 minutes after its Enter
    instant (25 minutes' wait, 60 minutes' talk), so the default watermark
    delay is 90 minutes. Calls later than that, or that arrive before their Enter
    instant, are written to ``<out_dir>-late`` instead.
    """
    out, ck = folders(spark, "call_kpis_event_time_stream", out_dir, checkpoint)
    with stream_session(spark, state_partitions):
        drain(file_sink(kpi_stream(spark, tables_dir, "enter", window, delay, max_files_per_trigger), out, ck))
    write_late_calls(spark, tables_dir, "enter_ms", delay, f"{out}-late", f"{ck}-late")
    return spark.read.parquet(out)


def call_kpis_processing_time(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    window: str = "5 seconds",
    delay: str = "2 seconds",
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Company KPIs with windows on processing time, as the shipped socket job computes them.

    Every line of a micro-batch gets that batch's time, so results depend on
    when batches run; a window is emitted once a later batch moves the
    watermark past its end. ``interval`` spaces the micro-batches out; without it
    they follow each other at once.
    """
    out, ck = folders(spark, "call_kpis_processing_time", out_dir, checkpoint)
    with stream_session(spark, state_partitions):
        writer = file_sink(kpi_stream(spark, tables_dir, "processing", window, delay, max_files_per_trigger), out, ck)
        run_paced(writer, interval) if interval else drain(writer)
    return spark.read.parquet(out)


def rebuild_calls_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    window: str = "5 seconds",
    delay: str = "5 seconds",
    state_partitions: int | None = None,
) -> DataFrame:
    """Per phone and 5-second arrival window, wait and length (ms) from lifecycle events.

    Append mode with a watermark ``delay`` behind the latest arrival: each
    closed window's rows are written once.
    """
    use_utc(spark)
    out, ck = folders(spark, "rebuild_calls_stream", out_dir, checkpoint)
    events = stream_table(spark, tables_dir, "lifecycle_feed").where(F.col("phone_nbr").isNotNull())
    spread = ops.spread_events(events.withWatermark("arrived_at", delay))
    rebuilt = ops.rebuild_calls(spread, time_col="arrived_at", window=window)
    with stream_session(spark, state_partitions):
        drain(file_sink(rebuilt, out, ck))
    return spark.read.parquet(out)


def count_records_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Running count of call-feed lines, restated after every micro-batch (complete mode).

    Each micro-batch writes its one-row total to a folder of its own (a retry
    replaces only that folder); the result is the row of the latest batch. The
    count lives in the checkpointed state, so a restart continues it.
    """
    use_utc(spark)
    out, ck = folders(spark, "count_records_stream", out_dir, checkpoint)
    counts = count_rows(stream_table(spark, tables_dir, "call_feed"))

    def restate(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1).write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}"
        )

    with stream_session(spark, state_partitions):
        drain(counts.writeStream.outputMode("complete").option("checkpointLocation", ck).foreachBatch(restate))
    totals = spark.read.parquet(out)
    return totals.orderBy(F.col("batch_id").desc()).limit(1).select("records")


def _logged(spark: SparkSession, path: str):
    """The entry stored at ``path`` (one small JSON row), or None."""
    from pyspark.errors import AnalysisException

    try:
        found = spark.read.json(path).limit(1).collect()
    except AnalysisException:
        return None
    return found[0] if found else None


def _batch_start(spark: SparkSession, log: str, batch_id: int, first: int) -> int:
    """Starting number of micro-batch ``batch_id``.

    A retried batch finds its own entry; a new batch starts after the
    previous batch's entry. Only when that entry is missing (a log kept
    elsewhere before) is the latest earlier entry looked up with an aggregate.
    """
    from pyspark.errors import AnalysisException

    own = _logged(spark, f"{log}/batch={batch_id}")
    if own is not None:
        return own["start"]
    previous = _logged(spark, f"{log}/batch={batch_id - 1}") if batch_id > 0 else None
    if previous is not None:
        return previous["start"] + previous["count"]
    try:
        entries = spark.read.json(log).where(F.col("batch_id") < batch_id)
    except AnalysisException:
        return first
    latest = entries.agg(F.max_by(F.col("start") + F.col("count"), F.col("batch_id")).alias("next")).first()
    return latest["next"] if latest and latest["next"] is not None else first


def number_lines_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    first: int = 1,
) -> DataFrame:
    """Number call-feed lines continuously: seq = 1 + lines that arrived before.

    Within a micro-batch lines are numbered in record_id order. Each batch's
    starting number is stored under its batch id before its rows are written,
    and rows go to a folder per batch id, so a retried batch rewrites the same
    numbers and a restart continues after the last stored batch.
    """
    use_utc(spark)
    out, ck = folders(spark, "number_lines_stream", out_dir, checkpoint)
    log = f"{out}/_batches"
    lines = stream_table(spark, tables_dir, "call_feed").select("record_id", "value")

    def number(batch: DataFrame, batch_id: int) -> None:
        start = _batch_start(spark, log, batch_id, first)
        numbered = number_records(batch, "record_id", name="seq", start=start)
        count = numbered.count()
        spark.createDataFrame([(batch_id, start, count)], "batch_id long, start long, count long").coalesce(1).write.mode(
            "overwrite"
        ).json(f"{log}/batch={batch_id}")
        numbered.select("seq", "record_id", "value").write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")

    drain(lines.writeStream.option("checkpointLocation", ck).foreachBatch(number))
    return spark.read.parquet(f"{out}/rows").select("seq", "record_id", "value")


def echo_feed(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    console: bool = True,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Relay every call-feed line unchanged to the console (no truncation).

    Each task prints its own lines. A second query over the same source appends
    the relayed lines to a text folder, whose lines are returned.
    """
    out, ck = folders(spark, "echo_feed", out_dir, checkpoint)
    if console:
        paced = stream_table(spark, tables_dir, "call_feed", max_files_per_trigger=max_files_per_trigger)
        drain(print_lines(paced, "value", f"{ck}/console"))
    lines = stream_table(spark, tables_dir, "call_feed").select("value")
    drain(file_sink(lines, out, f"{ck}/file", fmt="text"))
    return spark.read.text(out)


def stamp_arrival(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Each call-feed line with ``processed_at``: the time of the micro-batch that read it."""
    use_utc(spark)
    out, ck = folders(spark, "stamp_arrival", out_dir, checkpoint)
    stamped = stream_table(spark, tables_dir, "call_feed").withColumn("processed_at", F.current_timestamp())
    drain(file_sink(stamped, out, ck))
    return spark.read.parquet(out)


def replay_feed(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int = 1,
    interval: str = "1 second",
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Replay recorded call-feed files as a paced stream, a bounded number of files per batch.

    ``feed_dir`` is a folder of Parquet files with the call feed's columns.
    Returns every replayed line once, with its record_id.
    """
    out, ck = folders(spark, "replay_feed", out_dir, checkpoint)
    stream = source_replay(spark, feed_dir, max_files_per_trigger, max_bytes_per_trigger)
    run_paced(file_sink(stream.select("record_id", "value"), out, ck), interval)
    return spark.read.parquet(out)


# A call waiting for Busy events has no busy_at, and a Busy event kept for calls still to come no handling_ms.
PICKUPS = "record_id long, phone string, handling_ms long, agent_id string, busy_at timestamp"
JOINED = "joined"
NOTHING_SETTLED = -(2**62)  # before any instant


def join_waiting(events: DataFrame, bound_ms: int, settled_ms: int | None) -> DataFrame:
    """Calls matched to the Busy events known so far, and what must wait, as ``PICKUPS`` with their ``output``.

    ``fresh`` marks events that no earlier batch has seen: a pair is written when its later
    half comes. A call without a match is written once no event before ``settled_ms`` is
    still to come that could match it. None settles everything.
    """

    def waits(ms: Column) -> Column:
        return F.lit(False) if settled_ms is None else ms >= settled_ms - bound_ms

    calls = events.where("handling_ms IS NOT NULL").select(
        "record_id", "phone", "handling_ms", epoch_timestamp("handling_ms").alias("handling_at"), F.col("fresh").alias("fresh_call")
    )
    busy = events.where("busy_at IS NOT NULL").select("agent_id", F.col("phone").alias("phone_nbr"), "busy_at", "fresh")
    pairs = interval_join(calls, busy, "phone", "phone_nbr", "handling_at", "busy_at", lower_ms=0, upper_ms=bound_ms)
    due = F.when(F.col("busy_at").isNull(), ~waits(F.col("handling_ms"))).otherwise(F.col("fresh_call") | F.col("fresh"))
    columns = ["record_id", "phone", "handling_ms", "agent_id", "busy_at"]
    waiting = events.where(waits(F.coalesce("handling_ms", F.unix_millis("busy_at"))))
    return pairs.where(due).select(*columns, F.lit(JOINED).alias("output")).union(waiting.select(*columns, F.lit(WAITING).alias("output")))


def pickup_join_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    bound_ms: int = 2000,
    delay: str = "90 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pickup join of two streams: calls at their pickup instant and agent Busy events.

    A call is sent at hang-up, long after its pickup, so events are kept until both
    streams are ``delay`` past them. A call is matched to Busy events of its phone up to
    ``bound_ms`` after pickup, and written without a match once none can come any more.
    Calls that arrive more than ``delay`` after their pickup, or before it, go to
    ``<out_dir>-late`` instead.

    What waits is a table that each micro-batch joins with its own events, so the work is
    shuffled by data size. With folders of its own to resume from, the job leaves the latest
    calls waiting for events still to come; a run without them is final and lets them out.
    """
    use_utc(spark)
    out, ck = folders(spark, "pickup_join_stream", out_dir, checkpoint)
    outputs = BatchOutputs(spark, out, PICKUPS)
    feed = stream_table(spark, tables_dir, "call_feed", max_files_per_trigger, spread=True)
    calls = ops.decode_calls(feed).withColumn("_time", epoch_timestamp("handling_ms")).where(arrives_in_time("_time", delay))
    busy = busy_events(stream_table(spark, tables_dir, "agent_status", max_files_per_trigger)).withColumnRenamed("phone_nbr", "phone")
    events = pickup_calls(calls).drop("handling_at").unionByName(busy, allowMissingColumns=True)

    def join(batch: DataFrame, batch_id: int) -> None:
        waiting, _ = outputs.before(batch_id)
        # Written first, as they are read several times, and by a session that sizes its shuffles by the data.
        staged = run_folder(spark, "pickup-batch")
        write_table(batch, staged)
        known = read_written(spark, staged).withColumn("fresh", F.lit(True)).unionByName(waiting.withColumn("fresh", F.lit(False)))
        latest = known.agg(F.max(epoch_timestamp("handling_ms")).alias("call"), F.max("busy_at").alias("busy"))
        both = F.col("call").isNotNull() & F.col("busy").isNotNull()
        settled = latest.select(F.unix_millis(F.when(both, F.least("call", "busy") - F.expr(f"INTERVAL {delay}")))).first()[0]
        outputs.write(batch_id, join_waiting(known, bound_ms, NOTHING_SETTLED if settled is None else settled), settled)

    drain_batches(events, ck, join)
    if out_dir is None and checkpoint is None:
        last = outputs.last_batch()
        waiting, settled = outputs.before(last + 1)
        outputs.write(last + 1, join_waiting(waiting.withColumn("fresh", F.lit(False)), bound_ms, None), settled)
    write_late_calls(spark, tables_dir, "handling_ms", delay, f"{out}-late", f"{ck}-late")
    return outputs.results(JOINED)


def line_relay_to_topic(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "calls",
    bootstrap_servers: str | None = None,
    topics_root: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Relay each call-feed line unchanged to a topic as a keyless record.

    Delivery is at least once: the checkpoint makes a restart resend at most
    the last batch, never lose it. Returns the topic's records.
    """
    root, ck = folders(spark, "line_relay", topics_root, checkpoint)
    target = Topic(topic, bootstrap_servers, root)
    lines = stream_table(spark, tables_dir, "call_feed")
    drain(sink_kafka(keyless_records(lines, topic), target, ck))
    return read_topic(spark, target).select("key", "value", "topic")


def json_relay_to_topic(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "calls",
    bootstrap_servers: str | None = None,
    out_dir: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Relay lines as normalized JSON to a topic; invalid lines go to a reject output.

    Each micro-batch writes its checked lines once, to a folder of its own that a retried
    batch replaces: ``output=delivered`` is the delivery log (record_id and normalized
    value), ``output=rejected`` holds the rest (record_id and original value). The
    records are made from the log. A Kafka topic gets at-least-once delivery instead.
    """
    out, ck = folders(spark, "json_relay", out_dir, checkpoint)
    target = Topic(topic, bootstrap_servers, f"{out}/topics")
    ok, normalized = normalize_json("value")
    checked = stream_table(spark, tables_dir, "call_feed", spread=True).select(
        "record_id", "value", ok.alias("ok"), normalized.alias("normalized")
    )

    def delivered(batch: str) -> DataFrame:
        lines = spark.read.schema("record_id long, value string, output string").parquet(f"{out}/lines/{batch}")
        return lines.where("output = 'delivered'").select("record_id", "value")

    def relay(batch: DataFrame, batch_id: int) -> None:
        value = F.when(F.col("ok"), F.col("normalized")).otherwise(F.col("value")).alias("value")
        output = F.when(F.col("ok"), "delivered").otherwise("rejected").alias("output")
        lines = batch.select("record_id", value, output)
        lines.write.mode("overwrite").partitionBy("output").parquet(f"{out}/lines/batch={batch_id}")
        records = keyless_records(delivered(f"batch={batch_id}"), topic)
        if bootstrap_servers:
            write_topic(records, target)
        else:
            records.write.mode("overwrite").parquet(f"{target.folder}/batch={batch_id}")

    drain(checked.writeStream.option("checkpointLocation", ck).foreachBatch(relay))
    return delivered("")


def topic_to_file(
    spark: SparkSession,
    topic: Topic,
    out_dir: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Consume a topic and append each record's value as one text line to a folder.

    The checkpoint stores the consumed offsets (or files) and the file sink
    commits each batch once, so a restart neither loses nor doubles lines.
    """
    out, ck = folders(spark, "topic_to_file", out_dir, checkpoint)
    lines = source_kafka(spark, topic).select(F.col("value").cast("string").alias("value"))
    drain(file_sink(lines, out, ck, fmt="text"))
    return spark.read.text(out)


def generate_call_stream(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = DEFAULT_CALLS,
    rate: int = 50,
    seed: int = 0,
    start_ms: int = gen.DEFAULT_START_MS,
    percent: int = 100,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    timeout: float | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Emit generated calls as wire JSON lines, ``rate`` calls per second, in call_no order.

    Call numbers come from a micro-batch rate source, which numbers rows from 0
    and resumes after the last committed batch. Each micro-batch writes its
    calls to a folder of its own (or, for a topic, its records), replacing
    what a failed attempt of the same batch left, so a restart continues the
    sequence with no call skipped or repeated. Draws depend only on (seed,
    call_no), so the output equals the batch generator's first rows.

    With ``n`` set the job stops after call n - 1: a batch that reaches n
    writes the calls below n and ends the run without committing, so a later
    run with a larger n redoes that batch in full.
    """
    use_utc(spark)
    out, ck = folders(spark, "generate_call_stream", out_dir, checkpoint)
    pool = gen.IndexedPool(phone_pool(spark, tables_dir, percent), "phone")
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rate).load()
    numbers = ticks.select(F.col("value").alias("call_no"))
    calls = pool.lookup(gen.calls_from_numbers(numbers, seed, start_ms), seed, "call_no", "phone", "phone")
    feed = calls.select("call_no", ops.call_json().alias("value"))

    reached: list[int] = []

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            kept = batch if n is None else batch.where(F.col("call_no") < F.lit(n))
            kept.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            if topic is not None:
                written = spark.read.parquet(f"{out}/batch={batch_id}")
                if topic.bootstrap_servers:
                    write_topic(keyless_records(written, topic.name), topic)
                else:
                    keyless_records(written, topic.name).write.mode("overwrite").parquet(f"{topic.folder}/batch={batch_id}")
            if n is not None and batch.where(F.col("call_no") >= F.lit(n)).limit(1).count() > 0:
                reached.append(batch_id)
                raise StopIteration(f"all {n} calls are written")  # ends the run before this batch is committed
        finally:
            batch.unpersist()

    writer = feed.writeStream.option("checkpointLocation", ck).foreachBatch(emit)
    try:
        run_paced(writer, "1 second", done=lambda query: query.exception() is not None, poll_seconds=0.2, timeout=timeout)
    except StreamingQueryException:
        if not reached:
            raise
    return spark.read.parquet(out).select("call_no", "value")
