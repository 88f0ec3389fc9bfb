"""Counting and numbering records at any scale, and spreading them evenly.

``number_records`` gives consecutive numbers 1..n in the order of a key
without a single-partition window: rows are range-partitioned on the key and
sorted within partitions, the partitioned data is checkpointed so that its
layout is fixed, the rows of each partition are counted (one small row per
partition), and each row's number is its partition's offset plus its position
in the partition. Only the per-partition counts reach the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callstream.session import shared_root


def range_layout(df: DataFrame, order_by: list[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order_by``, with ``_part`` and ``_row``, checkpointed.

    Partition ``_part`` holds a contiguous stretch of the global order, sorted;
    ``_row`` is ``monotonically_increasing_id``, whose low 33 bits are the row's
    position in its partition. Range boundaries come from a sample of the keys,
    so partitions are balanced even when one leading value holds a large share
    of the rows (later keys split it). The reliable checkpoint fixes the layout,
    so every later read, and any recomputation after a lost executor, sees the
    same partitions. Without ``partitions`` adaptive execution sizes them by
    data volume, merging only neighbours, so their order holds.
    """
    shared_root(df.sparkSession)
    keys = [F.col(c) for c in order_by]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return (
        ranged.sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def position_in_part() -> Column:
    # monotonically_increasing_id puts the partition id in the upper 31 bits and the
    # row's position within the partition in the lower 33 bits.
    return F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)


def number_records(
    df: DataFrame,
    order_by: str,
    name: str = "seq",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... in ascending ``order_by`` order (ties in row order).

    The result does not depend on the input's partitioning when ``order_by`` is
    unique. Runs two jobs: one to lay out and checkpoint the data
    (``range_layout``), one to count the rows of each partition; only those
    counts (one per partition) reach the driver.
    """
    laid_out = range_layout(df, [order_by], partitions)
    counts = dict(
        (r["_part"], r["n"]) for r in laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    top = max(counts) + 1 if counts else 0
    sizes = [counts.get(p, 0) for p in range(top)]
    offsets = [start + o for o in [0, *accumulate(sizes)][:top]]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part") + 1) if offsets else F.lit(start)
    return laid_out.withColumn(name, offset + position_in_part()).drop("_part", "_row")


def count_rows(df: DataFrame, name: str = "records") -> DataFrame:
    """One row: the number of rows of ``df`` (a running total on a stream in complete mode)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def running_max_before(df: DataFrame, value: str, order_by: list[str], name: str = "max_before") -> DataFrame:
    """Add ``name``: the largest ``value`` among rows strictly earlier in ``order_by`` order.

    A running maximum over one global order, done in two levels so that no
    task holds more than one range partition: the rows are laid out by range
    (``range_layout``); the maximum before each partition is a prefix over the
    small table of per-partition maxima (one row per partition, broadcast), and
    the maximum within a partition is a window over that partition alone.
    """
    laid_out = range_layout(df, order_by)
    per_part = laid_out.groupBy("_part").agg(F.max(value).alias("_part_max"))
    before_part = per_part.select(
        "_part",
        F.max("_part_max").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    with_inside = laid_out.withColumn("_inside", F.max(value).over(inside))
    joined = with_inside.join(F.broadcast(before_part), "_part")
    return joined.withColumn(name, F.greatest("_before", "_inside")).drop("_part", "_row", "_before", "_inside")


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over ``partitions`` partitions, without looking at their content."""
    return df.repartition(partitions)
