"""Small helpers for building feed tables in tests."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "record_id long, topic string, arrived_at timestamp, value string"
LIFECYCLE_SCHEMA = "event_no long, phone_nbr string, event string, time_stamp_long long, arrived_at timestamp"
STATUS_SCHEMA = "status_no long, id string, status string, time_stamp string, phone_nbr string"

EPOCH = datetime.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> datetime.datetime:
    """A UTC instant ``seconds`` after 2026-03-02 00:00:00."""
    return EPOCH + datetime.timedelta(seconds=seconds)


def ms(seconds: float) -> int:
    return int((at(seconds) - datetime.datetime(1970, 1, 1)).total_seconds() * 1000)


def feed(spark: SparkSession, values: list[str], arrived: list[float] | None = None) -> DataFrame:
    arrived = arrived or [float(i) for i in range(len(values))]
    rows = [(i + 1, "calls-east", at(a), v) for i, (v, a) in enumerate(zip(values, arrived))]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    """Write each DataFrame as ``<folder>/<name>.parquet`` (a folder table)."""
    os.makedirs(folder, exist_ok=True)
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def call_line(phone="7315550123", company=3, operators=166, enter=0, handling=60000, ended=180000) -> str:
    return (
        f'{{"PhoneNbr":"{phone}","CompanyID":{company},"Operators":{operators},'
        f'"Enter":{enter},"Handling":{handling},"Ended":{ended}}}'
    )


def rows(df: DataFrame, *order: str) -> list[tuple]:
    ordered = df.orderBy(*order) if order else df
    return [tuple(r) for r in ordered.collect()]
