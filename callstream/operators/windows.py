"""Windowed and grouped aggregation of call measures.

``window_aggregate`` is the general form: tumbling windows on a time column,
any group keys, and a list of (column, function) pairs whose results are named
``function_column``. It works on batch and streaming input alike; on a stream
give it a watermark delay so that closed windows can be emitted and evicted.
Spark plans every aggregation here as a partial aggregate before the shuffle,
so a hot key is collapsed to one row per task before it moves.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstream.operators.calls import MS_PER_MINUTE

# The aggregates of the company KPI job: mean wait, mean length, fewest operators on duty.
KPI_AGGREGATES = (("waiting_time", "avg"), ("duration", "avg"), ("operators", "min"))


def derive_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Keep every column and add (or replace) named SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def aggregate_name(function: str, column: str) -> str:
    """SQL-safe name of an aggregate result: ``function_column``."""
    return f"{function}_{column}"


def name_aggregates(pairs: Sequence[tuple[str, str]]) -> list[Column]:
    """Aggregate expressions for (column, function) pairs, named ``function_column``."""
    return [F.call_function(fn, F.col(c)).alias(aggregate_name(fn, c)) for c, fn in pairs]


def window_start(df: DataFrame, window_col: str = "window", name: str = "window_start") -> DataFrame:
    """Replace a window struct by its start, keeping the column's position."""
    return df.select(*[F.col(f"{c}.start").alias(name) if c == window_col else F.col(c) for c in df.columns])


def window_aggregate(
    df: DataFrame,
    time_col: str,
    size: str,
    keys: Iterable[str | Column],
    pairs: Sequence[tuple[str, str]],
    watermark: str | None = None,
    scale: Mapping[str, float] | None = None,
) -> DataFrame:
    """Group by a tumbling window of ``time_col`` and ``keys``; apply each (column, function).

    Output: ``window_start``, the keys, then one ``function_column`` per pair.
    ``scale`` divides chosen results once, after aggregating (for example
    milliseconds to minutes), so that means are taken over exact integers.
    """
    if watermark is not None:
        df = df.withWatermark(time_col, watermark)
    keys = list(keys)
    grouped = df.groupBy(F.window(time_col, size).alias("window"), *keys).agg(*name_aggregates(pairs))
    out = window_start(grouped)
    if scale:
        out = out.withColumns({name: F.col(name) / F.lit(div) for name, div in scale.items()})
    return out


def kpi_measures(typed: DataFrame) -> DataFrame:
    """Wait and call length in integer milliseconds, named for the KPI aggregates."""
    return typed.withColumns(
        {
            "waiting_time": F.try_subtract("handling_ms", "enter_ms"),
            "duration": F.try_subtract("ended_ms", "handling_ms"),
        }
    )


def company_kpis(
    typed: DataFrame,
    time_col: str = "arrived_at",
    size: str = "5 seconds",
    watermark: str | None = None,
) -> DataFrame:
    """Per window and company: average wait and length in minutes, fewest operators.

    Means are taken over integer milliseconds and converted to minutes once.
    A null company is its own group.
    """
    measured = kpi_measures(typed)
    out = window_aggregate(
        measured,
        time_col,
        size,
        ["company_id"],
        KPI_AGGREGATES,
        watermark=watermark,
        scale={"avg_waiting_time": MS_PER_MINUTE, "avg_duration": MS_PER_MINUTE},
    )
    return out.select("window_start", "company_id", "avg_waiting_time", "avg_duration", "min_operators")


def window_averages(
    typed: DataFrame,
    time_col: str = "arrived_at",
    size: str = "5 seconds",
    watermark: str | None = None,
) -> DataFrame:
    """Average wait and length in minutes per window over all companies (serving-table shape)."""
    measured = kpi_measures(typed)
    out = window_aggregate(
        measured,
        time_col,
        size,
        [],
        (("waiting_time", "avg"), ("duration", "avg")),
        watermark=watermark,
        scale={"avg_waiting_time": MS_PER_MINUTE, "avg_duration": MS_PER_MINUTE},
    )
    return out.select(
        F.col("window_start").alias("time"),
        F.col("avg_waiting_time").alias("avg_waitingtime"),
        F.col("avg_duration").alias("avg_phonecallduration"),
    )


def threshold_filter(
    kpis: DataFrame,
    max_wait: float = 4.0,
    max_duration: float = 9.0,
    wait_col: str = "avg_waiting_time",
    duration_col: str = "avg_duration",
) -> DataFrame:
    """Windows whose average wait exceeds ``max_wait`` and average length ``max_duration`` (both strict)."""
    return kpis.where((F.col(wait_col) > F.lit(max_wait)) & (F.col(duration_col) > F.lit(max_duration)))


def aggregate_columns(
    df: DataFrame,
    keys: Iterable[str],
    columns: Sequence[str],
    function: str = "max",
) -> DataFrame:
    """Apply one aggregate function to several columns per group, named ``function_column``."""
    keys = list(keys)
    return df.groupBy(*keys).agg(*name_aggregates([(c, function) for c in columns]))


def fill_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace nulls by zero (``0``, ``0.0`` or ``"0"`` by type) in the given columns."""
    types = dict(df.dtypes)
    cols = list(columns) if columns is not None else list(df.columns)
    repl = {}
    for c in cols:
        t = types[c]
        zero = F.lit("0") if t == "string" else F.lit(0).cast(t)
        repl[c] = F.coalesce(F.col(c), zero)
    return df.withColumns(repl)

