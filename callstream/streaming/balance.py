"""Event-time company KPIs as a stream that loses no line, with an account of where each line went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.functions.text import epoch_timestamp
from callstream.operators import calls as ops
from callstream.operators.windows import MS_PER_MINUTE, kpi_measures
from callstream.session import run_folder, use_utc
from callstream.sinks.files import read_written, write_table
from callstream.sources.tables import stream_table
from callstream.streaming.runner import folders
from callstream.streaming.state import WAITING, BatchOutputs, drain_batches

KPIS, READ = "kpis", "read"
LATE_LINES = "record_id long, topic string, arrived_at timestamp, value string, window_start timestamp, company_id long"
# Sums and counts from which a window's means follow, however many batches its lines come in.
SUMS = ("lines", "wait_sum", "waits", "talk_sum", "talks")
ROWS = (
    "window_start timestamp, company_id long, lines long, wait_sum double, waits long, talk_sum double, talks long, "
    "min_operators long, avg_waiting_time double, avg_duration double"
)


def _merge(parts: DataFrame) -> DataFrame:
    """One row per window and company from partial sums."""
    return parts.groupBy("window_start", "company_id").agg(*[F.sum(c).alias(c) for c in SUMS], F.min("min_operators").alias("min_operators"))


def _shaped(parts: DataFrame, output: str) -> DataFrame:
    """Partial sums as output rows; only finished windows get their means."""
    means = {"avg_waiting_time": ("wait_sum", "waits"), "avg_duration": ("talk_sum", "talks")}
    finished = F.lit(output == KPIS)
    return parts.withColumns(
        {name: F.when(finished & (F.col(n) > 0), F.col(total) / F.col(n) / MS_PER_MINUTE) for name, (total, n) in means.items()}
    ).withColumn("output", F.lit(output))


def kpi_stream_balance(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    window: str = "5 seconds",
    delay_minutes: float = 90,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per window of the Enter instant and company: lines read, counted in its KPI row, late, and still waiting.

    The call feed's files may come in any order. The watermark trails the greatest Enter
    read so far by ``delay_minutes``; a window whose end it has reached is closed and its
    KPI row written, once. Lines that come later go to ``<out_dir>/late`` as they are,
    beside their window and company. ``<out_dir>/rows`` holds the KPI rows (output
    ``kpis``) and the sums of open windows (``waiting``) per micro-batch. Lines without an
    Enter instant between the years 1 and 9999 belong to no window.
    """
    use_utc(spark)
    out, ck = folders(spark, "kpi_stream_balance", out_dir, checkpoint)
    outputs = BatchOutputs(spark, out, ROWS)
    end_ms = F.unix_millis(F.col("window_start") + F.expr(f"INTERVAL {window}"))

    def count(batch: DataFrame, batch_id: int) -> None:
        waiting, watermark = outputs.before(batch_id)
        late = F.lit(False) if watermark is None else end_ms <= watermark
        typed = ops.decode_calls(batch, keep=("record_id", "topic", "arrived_at", "value"))
        timed = kpi_measures(typed.withColumn("enter_at", epoch_timestamp("enter_ms")).where("enter_at IS NOT NULL"))
        lines = timed.withColumn("window_start", F.window("enter_at", window)["start"]).withColumn("late", late).select(
            "window_start", "company_id", "enter_ms", "waiting_time", "duration", "operators", "late",
            F.when(F.col("late"), F.struct("record_id", "topic", "arrived_at", "value")).alias("line"),  # text is kept of late lines only
        ).persist()
        try:
            lines.where("late").select("line.*", "window_start", "company_id").write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
            newest = lines.agg(F.max("enter_ms")).first()[0]
            marks = [ms for ms in (watermark, None if newest is None else newest - int(delay_minutes * MS_PER_MINUTE)) if ms is not None]
            reached = max(marks, default=None)
            parts = lines.groupBy("window_start", "company_id", "late").agg(
                F.count("*").alias("lines"),
                F.sum(F.col("waiting_time").cast("double")).alias("wait_sum"), F.count("waiting_time").alias("waits"),
                F.sum(F.col("duration").cast("double")).alias("talk_sum"), F.count("duration").alias("talks"),
                F.min("operators").alias("min_operators"),
            )
            # Written, as they are read several times, and by a session that sizes its shuffles by the data.
            staged = run_folder(spark, "balance-batch")
            write_table(parts, staged)
            parts = read_written(spark, staged)
            timely = parts.where(~F.col("late")).drop("late")
            merged = _merge(timely.unionByName(waiting.select(timely.columns)))
            closed = F.lit(False) if reached is None else end_ms <= reached
            rows = (
                _shaped(merged.where(closed), KPIS)
                .unionByName(_shaped(merged.where(~closed), WAITING))
                .unionByName(_shaped(parts.drop("late"), READ))
            )
            outputs.write(batch_id, rows, reached)
        finally:
            lines.unpersist()

    drain_batches(stream_table(spark, tables_dir, "call_feed", max_files_per_trigger, spread=True), ck, count)
    open_windows, _ = outputs.before(outputs.last_batch() + 1)
    late_lines = spark.read.schema(LATE_LINES).parquet(f"{out}/late").withColumn("lines", F.lit(1))
    counts = {"lines": outputs.results(READ), "counted_lines": outputs.results(KPIS), "late_lines": late_lines, "waiting_lines": open_windows}
    account = None
    for name, rows in counts.items():
        part = rows.select("window_start", "company_id", *[(F.col("lines") if name == c else F.lit(0)).cast("long").alias(c) for c in counts])
        account = part if account is None else account.union(part)
    return account.groupBy("window_start", "company_id").agg(*[F.sum(c).alias(c) for c in counts])
