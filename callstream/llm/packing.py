"""Pack tokenized documents into sequences of a fixed capacity.

Where a document goes depends only on its length, and lengths are bounded by the
capacity. So the plan is made on the number of documents of each length, a table
of at most ``capacity`` rows, and says which ranks among the documents of one
length go to which sequences. Ranking and placing the documents is left to Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstream.llm.tokens import text_encoder
from callstream.session import run_folder

BROADCAST_ROWS = 500_000


class Run(NamedTuple):
    """Documents ``first``... of one length, ``per_sequence`` to each of ``sequences`` sequences at ``position``."""

    length: int
    first: int
    sequences: int
    per_sequence: int
    sequence: int
    position: int


class Gaps:
    """Open sequences by free space, in a segment tree that finds the smallest sufficient space."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.size)
        self.ranges: dict[int, list[tuple[int, int]]] = {}

    def add(self, space: int, sequence: int, count: int) -> None:
        if not space or not count:
            return
        self.ranges.setdefault(space, []).append((sequence, count))
        node = self.size + space
        while node and not self.filled[node]:
            self.filled[node] = True
            node //= 2

    def take(self, space: int) -> tuple[int, int, int] | None:
        """Remove a range of sequences with the smallest free space of at least ``space``."""
        node = self.size + space
        while not self.filled[node]:
            while node & 1:  # right child: everything to its right hangs under a later parent
                node //= 2
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # wrapped to the next level: nothing to the right
                return None
        while node < self.size:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        found = node - self.size
        sequence, count = self.ranges[found].pop()
        if not self.ranges[found]:
            self.filled[node] = False
            while (node := node // 2) and not (self.filled[2 * node] or self.filled[2 * node + 1]):
                self.filled[node] = False
        return found, sequence, count


def best_fit(lengths: dict[int, int], capacity: int, gaps: Gaps, runs: list[Run], used: int, ranks: dict[int, int]) -> int:
    """Place documents, longest first, each where it leaves the least space; returns the sequences in use.

    Equal documents in equally filled sequences are placed together: the fullest
    sequence that takes one takes as many as fit, since it stays the fullest.
    """
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            space, sequence, count = gaps.take(length) or (capacity, used, -(-left // (capacity // length)))
            if sequence == used:
                used += count
            each = min(space // length, left)
            full = min(count, left // each)
            runs.append(Run(length, ranks.get(length, 0), full, each, sequence, capacity - space))
            ranks[length] = ranks.get(length, 0) + full * each
            left -= full * each
            gaps.add(space - each * length, sequence, full)
            gaps.add(space, sequence + full, count - full)
    return used


def plan_best_fit_decreasing(lengths: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over all documents."""
    runs: list[Run] = []
    best_fit(lengths, capacity, Gaps(capacity), runs, 0, {})
    return runs


def plan_matching(lengths: dict[int, int], capacity: int) -> list[Run]:
    """Match the large documents in pairs, then best-fit the small ones into the gaps.

    Of documents above a third of the capacity a sequence holds two at most. Each
    large document, longest first, is paired with the longest one that still fits.
    """
    large = {length: count for length, count in lengths.items() if 3 * length > capacity}
    runs: list[Run] = []
    ranks: dict[int, int] = {}
    gaps = Gaps(capacity)
    used = 0

    def place(length: int, sequences: int, each: int, position: int) -> None:
        runs.append(Run(length, ranks.get(length, 0), sequences, each, used, position))
        ranks[length] = ranks.get(length, 0) + sequences * each
        large[length] -= sequences * each

    order = sorted(large, reverse=True)
    for length in order:
        while large[length]:
            fits = (other for other in order if other <= capacity - length and large[other] > (other == length))
            partner = next(fits, None)
            if partner is None:
                sequences, free = large[length], capacity - length
                place(length, sequences, 1, 0)
            elif partner == length:
                sequences, free = large[length] // 2, capacity - 2 * length
                place(length, sequences, 2, 0)
            else:
                sequences, free = min(large[length], large[partner]), capacity - length - partner
                place(length, sequences, 1, 0)
                place(partner, sequences, 1, length)
            gaps.add(free, used, sequences)
            used += sequences
    best_fit({length: count for length, count in lengths.items() if length not in large}, capacity, gaps, runs, used, ranks)
    return runs


def tokenize_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, dtype: str = "<u4", doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of ``capacity`` ids where longer.

    Columns ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian
    bytes of ``dtype``), and ``part`` and ``rank``, which number the pieces of one
    length within the task that made them. A null text counts as empty.
    """
    width = np.dtype(dtype).itemsize
    end = np.array([end_id], dtype).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer, dtype)
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows, pieces, starts, lengths, ids, ranks = [], [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                coded = encode(value.as_py() or "") + end
                for piece, start in enumerate(range(0, len(coded) // width, capacity)):
                    cut = coded[start * width : (start + capacity) * width]
                    length = len(cut) // width
                    for column, item in zip((rows, pieces, starts, lengths, ids, ranks), (row, piece, start, length, cut, seen[length])):
                        column.append(item)
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array([part] * len(rows), pa.int32()), pa.array(ranks, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids", "part", "rank"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary, part int, rank long"
    )


def pack(pieces: DataFrame, capacity: int, plan: Callable[[dict[int, int], int], list[Run]]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of ``tokenize_pieces``.

    The pieces are written once to the shared folder, so that ranks and ids stay
    the same when a task is run again. A piece's rank among all of its length is its
    rank in its part plus the pieces in earlier parts.
    """
    spark = pieces.sparkSession
    folder = run_folder(spark, "token-pieces")
    pieces.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(pieces.schema).parquet(folder)
    counts = stored.groupBy("part", "length").agg(F.count("*").alias("n")).checkpoint()
    per_length = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(
        [tuple(run) for run in plan(per_length, capacity)],
        "length long, first long, sequences long, per_sequence long, sequence long, position long",
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if counts.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)
    ranked = stored.join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before")).alias("p")
    inside = (F.col("p.length") == F.col("r.length")) & F.col("rank").between(
        F.col("first"), F.col("first") + F.col("sequences") * F.col("per_sequence") - 1
    )
    step = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(runs.alias("r")), inside).select(
        "doc_id", "piece", "start", "p.length", "ids",
        (F.col("sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("position") + step % F.col("per_sequence") * F.col("p.length")).alias("offset"),
    )


def sequence_matrix(packed: DataFrame, capacity: int, pad_id: int = 0, dtype: str = "<u2") -> DataFrame:
    """One row per sequence, ready to be written as a training table.

    ``ids`` holds ``capacity`` little-endian ids, padded with ``pad_id``: the rows of
    a file, put end to end, are a matrix. ``segment_ends`` are the cumulative segment
    lengths from 0, and ``position_resets`` the offsets at which positions count from 0 again. ``doc_ids``
    and ``starts`` tell which document, and which of its tokens, opens each segment.
    """
    pad = np.array([pad_id], dtype).tobytes()
    segments = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    joined = F.aggregate("segments", F.lit(b""), lambda ids, segment: F.concat(ids, segment["ids"]))
    return packed.groupBy("sequence_id").agg(segments.alias("segments")).select(
        "sequence_id",
        F.rpad(joined, capacity * len(pad), F.lit(pad)).alias("ids"),
        F.concat(F.array(F.lit(0).cast("long")), F.transform("segments", lambda s: s["offset"] + s["length"])).alias("segment_ends"),
        F.col("segments.offset").alias("position_resets"),
        F.col("segments.doc_id").alias("doc_ids"), F.col("segments.start").alias("starts"),
    )
