"""Runs of repeating words in a text (the same phrase over and over), and texts with the repeats taken out.

Suffixes of a text that begin with the same words are put in one class, longest
common beginning first, as Kruskal's algorithm joins the dearest edges first. Where
two positions become neighbours in a class and lie no further apart than the words
they share, the stretch between them repeats: every run shows up exactly once, as the
pair formed by its first word and the same word one period later.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from callstream.llm.batches import text_column

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CHUNK_CHARS = 1_000_000
RESULT = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _repeats_window(words: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Numbers of the texts in which some ``window`` words in a row occur twice.

    Equal hashes alone decide, so a text may be named in error but none is missed.
    """
    hashes = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    total, covered = np.zeros(len(words), np.uint64), 0
    for bit in range(window.bit_length()):  # windows of 1, 2, 4, ... words, joined to one of the wanted length
        if window >> bit & 1:
            total[: len(words) - covered] = total[: len(words) - covered] * np.uint64(0xD6E8FEB86659FD93) + hashes[covered:]
            covered += 1 << bit
        further = np.zeros_like(hashes)
        further[: max(0, len(words) - (1 << bit))] = hashes[1 << bit :]
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + further
    total = total[: max(0, len(words) - window + 1)]
    order = np.argsort(total)
    same = total[order][1:] == total[order][:-1]
    return np.unique(owner[order[1:][same]])


def _common_beginnings(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted order of all suffixes that share at least ``least`` words, most shared words first.

    Suffixes are ranked by their first 1, 2, 4, ... words until all differ (every text
    ends in a mark of its own); the same ranks then give the number of shared words.
    """
    size = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() < size - 1:
        step = 1 << len(ranks) - 1
        pairs = ranks[-1].astype(np.int64) * (size + 1)
        pairs[: size - step] += ranks[-1][step:] + 1
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(ranks[-1])
    left, right = order[:-1], order[1:]
    shared = np.zeros(size - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = np.maximum(a, b) < size
        equal = np.zeros(size - 1, bool)
        equal[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        shared[equal] += 1 << level
    kept = np.flatnonzero(shared >= least)
    kept = kept[np.argsort(-shared[kept], kind="stable")]
    return left[kept], right[kept], shared[kept]


def _seeds(left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Pairs of positions that become neighbours in a class, with the number of words they share."""
    class_of: dict[int, list[int]] = {}  # each position's class: its positions in order
    for one, other, common in zip(left.tolist(), right.tolist(), shared.tolist()):
        large, small = class_of.setdefault(one, [one]), class_of.setdefault(other, [other])
        if len(large) < len(small):
            large, small = small, large
        inserted = None
        for position, following in zip(small, [*small[1:], None]):
            place = bisect(large, position)
            if place and large[place - 1] != inserted:
                yield large[place - 1], position, common
            if place < len(large) and (following is None or following > large[place]):
                yield position, large[place], common
            large.insert(place, position)
            class_of[position] = large
            inserted = position


def find_runs(texts: list[list[str]], min_words: int = 24, min_repeats: int = 3) -> list[list[Run]]:
    """The runs of each text, given as its words, by start and then period.

    A run is a longest stretch in which words one period apart are equal, for its
    smallest period, of at least ``min_words`` words and ``min_repeats`` periods.
    """
    found: list[list[Run]] = [[] for _ in texts]
    window = min_words - min_words // min_repeats  # what the first word of a run shares with its next copy, at least
    lengths = np.array([len(words) for words in texts], np.int64)
    if not lengths.sum():
        return found
    flat = pa.array([word for words in texts for word in words], pa.string()).dictionary_encode().indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    chosen = _repeats_window(flat, owner, window)
    if not len(chosen):
        return found
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    marks = flat.max() + 1 + np.arange(len(chosen))
    words = np.concatenate([part for at, mark in zip(chosen, marks) for part in (flat[bounds[at] : bounds[at + 1]], [mark])])
    starts = np.concatenate([[0], np.cumsum(lengths[chosen] + 1)])
    plain = words.tolist()
    for first, second, common in _seeds(*_common_beginnings(words, window)):
        period = second - first
        length = common + period
        if period <= common and length >= max(min_words, min_repeats * period) and (first == 0 or plain[first - 1] != plain[second - 1]):
            at = int(np.searchsorted(starts, first, side="right")) - 1
            found[chosen[at]].append(Run(first - int(starts[at]), length, period))
    return [sorted(runs, key=lambda run: (run.start, run.period)) for runs in found]


def collapse(words: list[str], runs: list[Run]) -> str:
    """The words joined by one space, without those that a run repeats after its first period."""
    if not runs:
        return " ".join(words)
    repeated = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        repeated[run.start + run.period] += 1
        repeated[run.start + run.length] -= 1
    return " ".join(words[at] for at in np.flatnonzero(np.cumsum(repeated[:-1]) == 0))


def periodic_runs(text: str | Column, min_words: int = 24, min_repeats: int = 3) -> Column:
    """A struct per text: its ``runs`` (see ``find_runs``) and the ``collapsed`` text without the repeats.

    Words are what stands between ASCII white space, compared exactly. A null, empty or
    blank text has no runs and collapses to the empty text.
    """

    def work(texts: list[str]) -> list[pa.Array]:
        words = [WORD.findall(text) for text in texts]
        runs = find_runs(words, min_words, min_repeats)
        return [
            pa.array([[run._asdict() for run in found] for found in runs], RUNS_TYPE),
            pa.array([collapse(*pair) for pair in zip(words, runs)], pa.string()),
        ]

    return text_column(lambda: work, RESULT, text, CHUNK_CHARS)
