"""First come, first served: matching what opens with what closes it, per key and in order of time.

Who is served next depends on everyone served before, yet a key may hold a large
share of all rows. Time is therefore cut into stretches as long as the longest wait.
Inside one, the number of openers used up at its end is a simple function of the
number used up at its start: add the closers, then keep within a lower and an upper
bound. A first pass finds these three numbers for each stretch, a second one carries
the counts from stretch to stretch (one small row each), and a third matches the rows
of all stretches side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CARRIED, _OPENER, _CLOSER = 0, 1, 2  # an opener also stands in the next stretch, as carried
_START = -1  # how many of the carried openers are used up already
_ROWS = "key string, slot long, at long, kind int, tag long"
_STRETCHES = "key string, slot long, carried long, closers long, least long, most long"
_MATCHES = "key string, opened_at long, tag long, closed_at long"
_BATCH = 10_000


def serve_in_turn(openers: DataFrame, closers: DataFrame, limit_ms: int) -> DataFrame:
    """Match each closer with the opener of its key that has waited longest, ``limit_ms`` at most.

    ``openers`` has ``key``, ``at`` (epoch ms) and ``tag`` (a long that is passed on);
    ``closers`` has ``key`` and ``at``. At one instant openers come first. Returns
    ``key``, ``opened_at``, ``tag`` and ``closed_at``: one row per match, one per opener
    that nobody closed (null ``closed_at``) and one per closer that found none (null
    ``opened_at``). Rows without a key or time are left out.
    """
    slot = F.expr(f"(at - pmod(at, {limit_ms}L)) div {limit_ms}L")

    def numbered(events: DataFrame, kind: int, later: int = 0) -> DataFrame:
        events = events.dropna(subset=["key", "at"])
        tag = F.col("tag") if "tag" in events.columns else F.lit(None).cast("long").alias("tag")
        return events.select("key", (slot + later).alias("slot"), "at", F.lit(kind).alias("kind"), tag)

    rows = numbered(openers, _OPENER).union(numbered(openers, _CARRIED, 1)).union(numbered(closers, _CLOSER))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_summaries(_rows(batches), limit_ms), _STRETCHES)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_starts(_rows(batches)), _ROWS)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_matches(_rows(batches), limit_ms), _MATCHES)

    order = ["key", "slot", "at", "kind"]
    stretches = rows.repartition("key", "slot").sortWithinPartitions(*order).mapInArrow(summarise, _STRETCHES)
    starts = stretches.repartition("key").sortWithinPartitions("key", "slot").mapInArrow(carry, _ROWS)
    starts_first = ["key", "slot", F.col("kind") != _START, "at", "kind"]
    return rows.union(starts).repartition("key", "slot").sortWithinPartitions(*starts_first).mapInArrow(match, _MATCHES)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    fields = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in schema.split(","))])
    while held := list(islice(rows, _BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), fields.types)], schema=fields)


def _summaries(rows: Iterator[tuple], limit_ms: int) -> Iterator[tuple]:
    """Per stretch: carried openers, closers, and openers used up at its end if none or all carried ones were at its start."""
    stretch, openers, carried, closers, least, most = None, [], 0, 0, 0, 0
    for key, slot, at, kind, _ in rows:
        if (key, slot) != stretch:
            if stretch:
                yield *stretch, carried, closers, least, most
            stretch, openers, carried, closers, least, most = (key, slot), [], 0, 0, 0, 0
        if kind == _CLOSER:
            closers += 1
            least, most = (min(_next(openers, used, at - limit_ms) + 1, len(openers)) for used in (least, most))
        else:
            openers.append(at)
            if kind == _CARRIED:
                carried += 1
                most += 1
    if stretch:
        yield *stretch, carried, closers, least, most


def _next(openers: list[int], used: int, earliest: int) -> int:
    """Place of the first opener that is neither used up nor older than ``earliest``."""
    while used < len(openers) and openers[used] < earliest:
        used += 1
    return used


def _starts(stretches: Iterator[tuple]) -> Iterator[tuple]:
    """For each stretch in which some carried openers are used up already: how many."""
    before, left_over = None, 0
    for key, slot, carried, closers, least, most in stretches:
        start = left_over if before == (key, slot - 1) else 0
        if start:
            yield key, slot, 0, _START, start
        left_over = max(0, min(max(start + closers, least), most) - carried)
        before = (key, slot)


def _matches(rows: Iterator[tuple], limit_ms: int) -> Iterator[tuple]:
    """The matches of each stretch; a carried opener that stays unmatched is settled here."""
    stretch, openers, carried, used = None, [], 0, 0
    for key, slot, at, kind, tag in rows:
        if (key, slot) != stretch:
            yield from ((stretch[0], *openers[place], None) for place in range(used, carried))
            stretch, openers, carried, used = (key, slot), [], 0, 0
        if kind == _START:
            used = tag
        elif kind == _CLOSER:
            while used < len(openers) and openers[used][0] < at - limit_ms:
                yield key, *openers[used], None
                used += 1
            if used < len(openers):
                yield key, *openers[used], at
                used += 1
            else:
                yield key, None, None, at
        else:
            openers.append((at, tag))
            carried += kind == _CARRIED
    if stretch:
        yield from ((stretch[0], *openers[place], None) for place in range(used, carried))
