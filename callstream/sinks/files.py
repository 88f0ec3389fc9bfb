"""Batch writers for tables and line files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from callstream.functions.json import encode_json


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write a result table (Parquet by default)."""
    df.write.mode(mode).format(fmt).save(path)


def read_written(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read a written table back; with ``schema`` also one that is split by a column and holds no rows."""
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(path)


def sink_text(df: DataFrame, line: Column | str, path: str, mode: str = "errorifexists") -> None:
    """Write one UTF-8 text line per row (for example JSON lines)."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).text(path)


def sink_jsonl(df: DataFrame, fields: Mapping[str, Column | str], path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row (keys from ``fields``; null values left out) as text lines."""
    sink_text(df, encode_json(fields), path, mode)


def print_lines(stream: DataFrame, column: str, checkpoint: str) -> DataStreamWriter:
    """Writer that prints one column's text from the tasks that hold it, each line whole."""

    def show(row) -> None:
        print(row[0], flush=True)

    return stream.select(column).writeStream.foreach(show).option("checkpointLocation", checkpoint)


def sink_console(
    stream: DataFrame, checkpoint: str, mode: str = "append", truncate: bool = False, rows: int = 2**31 - 1
) -> DataStreamWriter:
    """Writer that prints each micro-batch (from Spark's driver) without truncating values."""
    return (
        stream.writeStream.format("console")
        .outputMode(mode)
        .option("truncate", str(truncate).lower())
        .option("numRows", rows)
        .option("checkpointLocation", checkpoint)
    )
