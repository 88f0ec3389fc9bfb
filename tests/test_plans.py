"""Physical plans: one shuffle for the KPIs, pruned scans, no Python rows, no cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from callstream.plans import records


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_large_inputs_are_not_spread(spark, scratch):
    from callstream.sources.tables import spread_input
    from tests.helpers import FEED_SCHEMA, at, call_line

    rows = [(i, "calls-east", at(i), call_line()) for i in range(64)]
    folder = f"{scratch}/tables/call_feed.parquet"
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(16).write.parquet(folder)
    cores = spark.sparkContext.defaultParallelism
    many = spark.read.option("maxPartitionBytes", 1).parquet(folder)
    assert many.rdd.getNumPartitions() >= cores
    assert "RoundRobinPartitioning" not in plan_text(spread_input(many))
    one = spark.read.parquet(folder).coalesce(1)
    assert spread_input(one).rdd.getNumPartitions() == cores
