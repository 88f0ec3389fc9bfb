"""Tables stored as Parquet, read in batch or as a stream of new files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callstream.session import local_path, table_is_single_file, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores when it has fewer splits than cores.

    Parquet splits at row groups, so a small table in one file is read by one
    task; CPU-heavy per-row work (JSON decoding) on it would use one core. A
    large input already has at least one split per core and is left as it is,
    so no raw data is shuffled at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spread_stream(spark: SparkSession, stream: DataFrame, file_bytes: int) -> DataFrame:
    """Spread the rows of a stream read from one file over all cores, or more tasks if the file is large."""
    return stream.repartition(max(spark.sparkContext.defaultParallelism, -(-file_bytes // TASK_BYTES)))


TASK_BYTES = 64 << 20  # of a file, for one task


# Most input that one micro-batch of a stream takes, so that a backlog is not held in state at once.
MAX_BATCH_BYTES = 16 << 30


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read table ``name`` as a stream: every file in it now, then each new file.

    A table stored as a folder is watched as that folder. A table stored as a
    single file is watched through its parent folder with a file-name filter,
    since Spark's file stream source needs a folder. The schema is taken from
    the Parquet footers once, at start. ``spread`` spreads the rows of a
    single-file table over all cores before CPU-heavy work (see ``spread_input``).
    """
    schema = spark.read.parquet(table_path(tables_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger or MAX_BATCH_BYTES)
    if table_is_single_file(tables_dir, name):
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
        return spread_stream(spark, stream, os.path.getsize(local_path(table_path(tables_dir, name)))) if spread else stream
    return reader.parquet(table_path(tables_dir, name))
