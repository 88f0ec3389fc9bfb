"""What is under way at many instants, without comparing every instant with every interval.

The time line is cut into blocks of 1, 2, 4, ... steps. An interval is the union of a
few such blocks (about twice the logarithm of its length), and an instant lies in one
block of each size. So the best interval of each block is found first, and an instant
then only compares the blocks around it. Instants and blocks meet in stretches of the time
line, so that neither is copied to find the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callstream.session import run_folder
from callstream.sinks.files import read_written, write_table


def _blocks(first: Column, last: Column, levels: int) -> Column:
    """The blocks (``size``, ``block``) that make up the steps from ``first`` up to, not including, ``last``."""

    def edges(level: Column) -> Column:
        width = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        left, right = F.floor((first + width - 1) / width), F.floor(last / width)
        ends = F.array(F.when(left % 2 == 1, left), F.when(right % 2 == 1, right - 1))
        fitting = F.when(left < right, ends).otherwise(F.array().cast("array<long>"))
        return F.transform(F.filter(fitting, lambda b: b.isNotNull()), lambda b: F.struct(level.alias("size"), b.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), edges))


TASK_INTERVALS = 150_000
STRETCH = 10  # the size of a stretch: 1024 steps


def in_small_tasks(intervals: DataFrame, *order: str) -> DataFrame:
    """The intervals in tasks of about ``TASK_INTERVALS``: each becomes some twenty blocks, which a task sorts in memory.

    With ``order``, a task gets neighbours in that order.
    """
    folder = run_folder(intervals.sparkSession, "intervals")
    write_table(intervals, folder)
    stored = read_written(intervals.sparkSession, folder)
    tasks = -(-stored.count() // TASK_INTERVALS)
    if tasks <= stored.rdd.getNumPartitions():
        return stored
    return stored.repartitionByRange(tasks, *order) if order else stored.repartition(tasks)


def _best_of_stretches(best: DataFrame, stretches: DataFrame, levels: int) -> DataFrame:
    """For each stretch, the best interval of the blocks that cover all of it."""
    sizes = range(STRETCH, max(STRETCH, levels) + 1)
    around = F.array(*[F.struct(F.lit(size).alias("size"), F.shiftright("stretch", size - STRETCH).alias("block")) for size in sizes])
    wide = best.where(F.col("size") >= STRETCH)
    return stretches.select("stretch", F.inline(around)).join(wide, ["size", "block"]).groupBy("stretch").agg(F.min("best").alias("best"))


def best_at_instants(intervals: DataFrame, instants: DataFrame, begin: str, end: str, order: list[str], step_ms: int) -> DataFrame:
    """For each instant, the first in ``order`` of the intervals with ``begin`` <= instant < ``end``.

    ``instants`` has ``at_ms``, multiples of ``step_ms``. Returns ``at_ms`` and the columns
    of the interval; instants without one give no row. All times are epoch ms.
    """
    spark = intervals.sparkSession
    folder = run_folder(spark, "instants")
    write_table(instants.select("at_ms").where("at_ms IS NOT NULL").distinct(), folder)
    asked = read_written(spark, folder)
    low, high = asked.agg(F.min("at_ms"), F.max("at_ms")).first()
    if low is None:
        return intervals.withColumn("at_ms", F.lit(0).cast("long")).limit(0)

    def steps_before(ms: Column) -> Column:  # instants asked for that lie before ms
        inside = F.greatest(F.lit(low), F.least(ms, F.lit(high + step_ms)))
        return F.floor((inside - low + step_ms - 1) / step_ms)

    levels = ((high - low) // step_ms + 1).bit_length()
    columns = [*order, *[c for c in intervals.columns if c not in order]]
    # Neighbours in time share most blocks, which a task then merges before they are shuffled.
    blocks = in_small_tasks(intervals.where((F.col(begin) <= high) & (F.col(end) > low)), begin, *order).select(
        F.struct(*columns).alias("best"),
        F.inline(_blocks(steps_before(F.col(begin)), steps_before(F.col(end)), levels)),
    )
    folder = run_folder(spark, "busy-blocks")
    write_table(blocks.groupBy("size", "block").agg(F.min("best").alias("best")), folder)
    best = read_written(spark, folder)

    step = F.floor((F.col("at_ms") - low) / step_ms)
    asked = asked.select("at_ms", step.alias("step"), F.shiftright(step, STRETCH).alias("stretch"))
    first_step = F.call_function("shiftleft", "block", "size")
    inside = best.where(F.col("size") < STRETCH).select(first_step.alias("step"), F.shiftright(first_step, STRETCH).alias("stretch"), "size", "best")
    covering = _best_of_stretches(best, asked.select("stretch").distinct(), levels)
    covering = covering.select(F.shiftleft("stretch", STRETCH).alias("step"), "stretch", F.lit(STRETCH).alias("size"), "best")

    # The block of a size around an instant can only be the last one that began by then.
    so_far = Window.partitionBy("stretch").orderBy("step", F.col("at_ms").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)

    def around(size: int) -> Column:
        latest = F.last(F.when(F.col("size") == size, F.struct("step", "best")), ignorenulls=True).over(so_far)
        return F.when(latest["step"] + (1 << size) > F.col("step"), latest["best"])

    met = inside.unionByName(covering).unionByName(asked, allowMissingColumns=True)
    found = met.select("at_ms", F.array_min(F.array(*[around(size) for size in range(STRETCH + 1)])).alias("best"))
    return found.where("at_ms IS NOT NULL AND best IS NOT NULL").select("at_ms", "best.*")
