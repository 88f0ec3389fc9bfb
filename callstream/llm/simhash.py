"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

Fingerprints that link agree in at least two of ``max_distance + 2`` bit bands,
so each distinct fingerprint is filed once per pair of bands and compared only
inside those buckets. The comparison is bit-sliced: bit j of 64 fingerprints
sits in one machine word, and a fingerprint is held against 64 others at once by
adding up differing bits in carry-save counters; blocks in which every distance
has exceeded the radius are abandoned. Each bucket reports links to the smallest
member of each linked cluster, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstream.llm.batches import text_column
from callstream.llm.components import connected_components

BITS = 64
SEED = 42
BLOCK_ROWS = 16_384
COMPARISONS = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
ZERO, ONE = np.uint64(0), np.uint64(1)


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode("utf-8").lower().split()  # bytes fold and split ASCII only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[:-width] + 1).tolist()] if len(words) > width else [0]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int) -> Column:
    """Struct column ``value``: the fingerprint as a signed 64-bit integer (null text: no words)."""

    def make():
        return lambda texts: [pa.array([text_fingerprint(text, shingle_words) for text in texts], pa.int64())]

    return text_column(make, "value long", text)


def close_pairs(prints: np.ndarray, group_end: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j < ``group_end[i]``, whose fingerprints differ in at most ``max_distance`` bits.

    Works on (fingerprint, word of 64 fingerprints) comparisons, a bounded number at a time.
    """
    count = len(prints)
    words = -(-count // 64)
    bits = np.zeros((words * 64, BITS), np.uint8)
    bits[:count] = np.unpackbits(prints.view(np.uint8).reshape(count, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)

    rows = np.arange(count)
    first, last = (rows + 1) // 64, (group_end - 1) // 64
    spans = np.where(group_end > rows + 1, last - first + 1, 0)
    done = np.cumsum(spans)
    begin = 0
    while begin < count:
        end = max(begin + 1, int(np.searchsorted(done, (done[begin - 1] if begin else 0) + COMPARISONS, side="right")))
        sizes = spans[begin:end]
        left = np.repeat(rows[begin:end], sizes)
        inside = np.arange(len(left)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield from _compare(planes, prints, left, first[left] + inside, group_end, max_distance)
        begin = end


def _compare(planes, prints, left, word, group_end, max_distance) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    low = np.maximum(left + 1 - word * 64, 0).astype(np.uint64)
    high = np.minimum(group_end[left] - word * 64, 64).astype(np.uint64)
    far = ~((ALL << low) & (ALL >> (np.uint64(64) - high)))  # lanes outside the group count as too far
    width = max(1, int(max_distance).bit_length())
    # Counters start so that they overflow at the first bit beyond the radius.
    start = (1 << width) - 1 - max_distance
    counters = [np.full(len(left), ALL if start >> bit & 1 else ZERO) for bit in range(width)]
    own = prints[left]
    for bit in range(0, BITS, 2):
        one = planes[bit][word] ^ (ZERO - (own >> np.uint64(bit) & ONE))
        two = planes[bit + 1][word] ^ (ZERO - (own >> np.uint64(bit + 1) & ONE))
        mixed = counters[0] ^ one
        carry = counters[0] & one | mixed & two
        counters[0] = mixed ^ two
        for place in range(1, width):
            counters[place], carry = counters[place] ^ carry, counters[place] & carry
        far |= carry
        if bit % 8 == 6:
            alive = far != ALL
            if not alive.any():
                return
            if alive.mean() < 0.7:
                left, word, far, own = left[alive], word[alive], far[alive], own[alive]
                counters = [counter[alive] for counter in counters]
    near = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(near)
    yield left[at], word[at] * 64 + lane


def _join_clusters(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the clusters of each pair; ``parent`` always points at the smallest member."""
    while len(left):
        a, b = parent[left], parent[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (up := parent[parent])).any():
            parent[:] = up


def _bucket_links(max_distance: int):
    """Links inside each run of equal bucket keys, for rows sorted by bucket."""

    def links(prints: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
        change = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]).any(axis=1)]))
        sizes = np.diff([*change, len(prints)])
        shared = np.repeat(sizes > 1, sizes)
        prints, sizes = np.ascontiguousarray(prints[shared]), sizes[sizes > 1]
        parent = np.arange(len(prints))
        if len(prints):
            for left, right in close_pairs(prints.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), max_distance):
                _join_clusters(parent, left, right)
        linked = parent != np.arange(len(parent))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[parent[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.column_stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
            held = np.concatenate([held, rows])
            if len(held) < 4 * BLOCK_ROWS:
                continue
            last = np.flatnonzero((held[:, 1:] != held[-1, 1:]).any(axis=1))
            if len(last):  # keep the last bucket: it may go on in the next batch
                cut = last[-1] + 1
                yield links(held[:cut, 0], held[:cut, 1:])
                held = held[cut:]
        if len(held):
            yield links(held[:, 0], held[:, 1:])

    return run


def link_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct longs in ``value`` within ``max_distance`` bits.

    A bucket of more than ``BLOCK_ROWS`` fingerprints is cut into parts, and every
    two parts meet in a task of their own, so no task holds more than two parts.
    """
    bands = [sum(1 << bit for bit in part.tolist()) for part in np.array_split(np.arange(BITS), max_distance + 2)]
    masks = [(a | b) - (1 << 64) if (a | b) >> 63 else a | b for a, b in combinations(bands, 2)]
    keyed = prints.select("value", F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(m)) for m in masks])).alias("bands", "bits"))
    large = (
        keyed.groupBy("bands", "bits").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
        .withColumn("parts", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")).drop("n")
    )
    part = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    cells = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != part),
        lambda other: F.least(other, part) * 65536 + F.greatest(other, part),
    )
    placed = keyed.join(large, ["bands", "bits"], "left").select(
        "value", "bands", "bits",
        F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(cells)).alias("cell"),
    )
    return (
        placed.repartition("bands", "bits", "cell").sortWithinPartitions("bands", "bits", "cell")
        .mapInArrow(_bucket_links(max_distance), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable over links. Texts without
    words (null, empty, blank) have fingerprint 0 and link like any other. Equal
    fingerprints are collapsed before the comparison, so a text repeated any
    number of times costs one entry. Rows with a null id take part and get the
    smallest id of their group, null if it has none.
    """
    shared = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle_words)["value"].alias("value")).checkpoint()
    distinct = shared.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(link_fingerprints(distinct.select("value"), max_distance))
    rooted = distinct.join(components, distinct["value"] == components["node"], "left").select(
        "value", "first_id", F.coalesce("component", "value").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("value", "component_id")
    return shared.join(groups, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )
