"""Starting, draining and reading back Structured Streaming queries.

Every durable stream here runs with a checkpoint folder, so that a restart
with the same folder resumes from the last committed micro-batch: file sinks
then neither repeat nor lose rows, and stateful operators keep their state.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callstream.session import run_folder, use_utc

log = logging.getLogger(__name__)


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stateful stream: the session's explicit shuffle
    partition count, or else one per core of the cluster."""
    explicit = spark.conf.getAll.get(_SHUFFLE_PARTITIONS)
    return int(explicit) if explicit else spark.sparkContext.defaultParallelism


@contextmanager
def stream_session(spark: SparkSession, state_partitions: int | None = None) -> Iterator[None]:
    """Settings for starting a stateful stream, restored once it has started.

    The number of state partitions is fixed into the checkpoint at the first
    start (later restarts keep it); a query copies the session settings when it
    starts, so the session's own value is put back afterwards.
    """
    use_utc(spark)
    previous = spark.conf.getAll.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(state_partitions or default_state_partitions(spark)))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS, previous)


def folders(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders: the given ones, or new ones under the shared root."""
    base = None if out_dir and checkpoint else run_folder(spark, name)
    return out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"


def drain(writer: DataStreamWriter, timeout: float | None = None) -> StreamingQuery:
    """Run a query over everything available now, then stop; raise if it failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    dropped = rows_dropped_by_watermark(query)
    if dropped:
        log.warning("stream %s dropped %d late rows behind its watermark", query.name or query.id, dropped)
    return query


def run_paced(
    writer: DataStreamWriter,
    interval: str,
    done: Callable[[StreamingQuery], bool] | None = None,
    poll_seconds: float = 0.5,
    timeout: float | None = None,
) -> StreamingQuery:
    """Run a query on a processing-time trigger until ``done`` says so (or all input is read)."""
    import time

    query = writer.trigger(processingTime=interval).start()
    began = time.monotonic()
    try:
        if done is None:
            query.processAllAvailable()
        else:
            while query.isActive and not done(query):
                if timeout is not None and time.monotonic() - began > timeout:
                    raise TimeoutError("the paced stream did not finish in time")
                time.sleep(poll_seconds)
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query


def file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    mode: str = "append",
    name: str | None = None,
) -> DataStreamWriter:
    """Writer for an exactly-once file sink (append mode) with its checkpoint."""
    writer = stream.writeStream.format(fmt).outputMode(mode).option("path", path).option("checkpointLocation", checkpoint)
    return writer.queryName(name) if name else writer


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Late rows the query's stateful operators dropped, from its recent progress reports."""
    return sum(
        int(op.get("numRowsDroppedByWatermark", 0))
        for p in query.recentProgress
        for op in p.get("stateOperators", [])
    )


def rows_written(query: StreamingQuery) -> int:
    """Input rows the query has processed so far, from its progress reports."""
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)
