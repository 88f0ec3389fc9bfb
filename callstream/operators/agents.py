"""Giving every interval of work to somebody who is free, with as few people as possible.

If at most N intervals overlap, the j-th to end has ended when the (N + j)-th begins, so
whoever did the one can take the other. Numbering the intervals by begin and by end
therefore links each one to the one before it of the same person, without any task
seeing them all. The links are first followed inside long stretches of the order of
begins; only the first interval of each person in a stretch is then traced back further.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstream.operators.sequence import number_records
from callstream.session import run_folder
from callstream.sinks.files import read_written, write_table

HOUR_MS = 3_600_000


def most_at_once(intervals: DataFrame, begin: str, end: str) -> int:
    """The greatest number of intervals [begin, end) that overlap at any one instant.

    Changes are summed inside each hour first, so that only one row per hour is carried
    on. ``begin`` and ``end`` are epoch ms.
    """
    change = F.inline(F.array(F.struct(F.col(begin).alias("at"), F.lit(1).alias("n")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("n"))))
    instants = intervals.select(change).groupBy("at").agg(F.sum("n").alias("n")).withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    inside = instants.withColumn("now", F.sum("n").over(Window.partitionBy("hour").orderBy("at")))
    hours = inside.groupBy("hour").agg(F.max("now").alias("top"), F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return hours.select((before + F.col("top")).alias("peak")).agg(F.max("peak")).first()[0] or 0


def assign_free(intervals: DataFrame, key: str, begin: str, end: str, name: str = "agent_no", stretch: int = 1_000_000) -> DataFrame:
    """Add ``name``: who of 1 to N takes the interval, so that nobody has two at once and N is the least possible.

    Somebody is free again at the very instant an interval ends. One without length keeps
    nobody busy and goes to number 1. ``key`` must be unique, ``begin`` <= ``end``.
    """
    spark = intervals.sparkSession
    folder = run_folder(spark, "free-agents")
    idle = intervals.where(F.col(begin) == F.col(end)).withColumn(name, F.lit(1).cast("long"))
    busy = intervals.where(F.col(begin) < F.col(end))
    people = most_at_once(busy, begin, end)
    if not people:
        return idle

    begins = number_records(busy, begin, name="_begin")
    numbered = number_records(begins, end, name="_end")
    # The last to end are linked to numbers that no interval has; these drop out when the numbers are looked up again.
    links = numbered.select((F.col("_end") + people).alias("_begin"), F.col("_begin").alias("_before"))
    links = links.union(spark.range(1, people + 1).select("id", F.lit(None).cast("long")))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(numbers: Iterable, heads: Iterable, earlier: Iterable) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (numbers, heads, earlier)], ["_begin", "_head", "_before"])

        def latest() -> pa.RecordBatch:  # the last interval of each person in the stretch, with its head and no number of its own
            return table([None] * len(firsts), firsts.values(), firsts)

        part, firsts = None, {}
        for batch in batches:
            numbers, heads, earlier = [], [], []
            for number, link, inside in zip(*(column.to_pylist() for column in batch.columns)):
                if inside != part:
                    yield latest()
                    part, firsts = inside, {}
                head = firsts.pop(link, None)  # each interval has one successor, so only the latest of each person is kept
                numbers.append(number)
                heads.append(head or number)
                earlier.append(None if head else link)
                firsts[number] = heads[-1]
            yield table(numbers, heads, earlier)
        yield latest()

    parts = links.withColumn("_part", F.floor(F.col("_begin") / stretch)).repartition("_part").sortWithinPartitions("_part", "_begin")
    write_table(parts.mapInArrow(follow, "_begin long, _head long, _before long"), f"{folder}/followed")
    followed = read_written(spark, f"{folder}/followed")

    # The heads of all stretches; one that goes on from an earlier stretch points to the head there.
    write_table(followed.where("_begin IS NULL OR _begin = _head"), f"{folder}/ends")
    ends = read_written(spark, f"{folder}/ends")
    heads = ends.where("_begin IS NOT NULL").select("_head", F.col("_before").alias("_link"))
    towards = ends.where("_begin IS NULL").select(F.col("_before").alias("_link"), F.col("_head").alias("_to"))
    heads = heads.join(towards, "_link", "left").select("_head", F.coalesce("_to", "_head").alias("_to"))
    last = ends.agg(F.max("_head")).first()[0]
    for step in range((last // stretch).bit_length()):  # each step doubles how far back a head points
        write_table(heads, f"{folder}/heads-{step}")
        heads = read_written(spark, f"{folder}/heads-{step}")
        further = heads.select(F.col("_head").alias("_to"), F.col("_to").alias("_further"))
        heads = heads.join(further, "_to").select("_head", F.col("_further").alias("_to"))

    people_of = followed.select("_begin", "_head").join(heads, "_head").select("_begin", F.col("_to").alias(name))
    return numbered.join(people_of, "_begin").select(*intervals.columns, name).unionByName(idle)
