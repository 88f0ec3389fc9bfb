"""A recorded feed replayed line by line, so many lines a second."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from callstream.operators.sequence import number_records
from callstream.session import run_folder, use_utc
from callstream.sources.tables import read_table
from callstream.streaming.runner import folders, run_paced

STRETCH = 1_000_000  # lines of the recording in one folder, so that a second's lines are found without listing them all
NOTE = "folder string, lines long, rate long, speed long"


def _recording(spark: SparkSession, tables_dir: str, note: str, rate: int, speed: int) -> Row:
    """Where the numbered recording lies; it is written at the first start and kept for all later ones."""
    try:
        return spark.read.schema(NOTE).json(note).first()
    except AnalysisException:  # the first start
        folder = run_folder(spark, "recording")
    numbered = number_records(read_table(spark, tables_dir, "call_feed").select("record_id", "value"), "record_id")
    numbered.withColumn("stretch", F.floor(F.col("seq") / STRETCH)).write.partitionBy("stretch").parquet(folder)
    lines = spark.read.schema("seq long, record_id long, value string, stretch long").parquet(folder).count()
    spark.createDataFrame([(folder, lines, rate, speed)], NOTE).coalesce(1).write.json(note)
    return spark.read.schema(NOTE).json(note).first()


def replay_feed_by_line(
    spark: SparkSession,
    tables_dir: str,
    rate: int = 100,
    speed: int = 1,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Replay the call feed as a stream in record_id order, ``rate`` lines per second of the replay.

    ``seq`` numbers the lines from 1; ``due_second`` is the second in which a line is due,
    and none is released earlier. ``speed`` seconds of the replay pass in one real second.
    Each micro-batch writes its lines to a folder of its own, so a restart with the same
    folders goes on with the next line. The recording, ``rate`` and ``speed`` are fixed at
    the first start. ``timeout`` (seconds) ends a run that has not finished with an error.
    """
    for name, value in (("rate", rate), ("speed", speed)):
        if not isinstance(value, int) or isinstance(value, bool) or value < 1:
            raise ValueError(f"{name} must be a whole number from 1, not {value!r}")
    use_utc(spark)
    out, ck = folders(spark, "replay_feed_by_line", out_dir, checkpoint)
    recording = _recording(spark, tables_dir, f"{ck}-recording", rate, speed)
    if (recording.rate, recording.speed) != (rate, speed):
        raise ValueError(f"this replay was started with rate {recording.rate} and speed {recording.speed}")
    lines = spark.read.schema("seq long, record_id long, value string, stretch long").parquet(recording.folder)
    run: dict[str, float] = {}

    def due(batch_id: int) -> int:
        """How many lines are due when the batch starts: batch b starts b real seconds into the replay."""
        return rate * (batch_id * speed + 1) if batch_id >= 0 else 0

    def release(_: DataFrame, batch_id: int) -> None:
        began = run.setdefault("began", time.monotonic() - batch_id)
        time.sleep(max(0.0, began + batch_id - time.monotonic()))
        first, last = due(batch_id - 1) + 1, due(batch_id)
        if batch_id == 0 or first <= recording.lines:
            near = F.col("stretch").between(first // STRETCH, last // STRETCH)
            part = lines.where(near & F.col("seq").between(first, last))
            due_second = F.floor((F.col("seq") - 1) / rate).alias("due_second")
            part.select("seq", "record_id", "value", due_second).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        run["released"] = last

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = ticks.writeStream.option("checkpointLocation", ck).foreachBatch(release)
    run_paced(writer, "0 seconds", done=lambda query: run.get("released", 0) >= recording.lines and "released" in run, poll_seconds=0.1, timeout=timeout)
    return spark.read.parquet(out).select("seq", "record_id", "value", "due_second")
