"""Language identification with spans for mixed-language texts.

Every word (a run of letters) gets a score per language: the summed log
probabilities of its character trigrams. The script of a word narrows its
candidates to the languages written in that script. A Viterbi pass over the
words of a text, in which changing the language costs ``switch_penalty``, then
labels spans; a text's language is the one that covers most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstream.llm.batches import text_chunks, text_column

UNDETERMINED = "und"
BUCKETS = 1 << 16
SMOOTHING = 0.5
SWITCH_PENALTY = 12.0
SCRIPT_SHARE = 0.01
CHUNK_CHARS = 1_000_000  # arrays over all characters of a chunk take about 40 bytes for each

# First and last code point of each script's letters; letters elsewhere share one further script.
SCRIPTS = (
    ("latin", 0x0041, 0x024F), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F), ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF),
    ("tamil", 0x0B80, 0x0BFF), ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF),
    ("latin", 0x1E00, 0x1EFF), ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF), ("han", 0x20000, 0x3FFFF),
)
SCRIPT_NAMES = ("none", "other", *dict.fromkeys(name for name, _, _ in SCRIPTS))


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities per trigram bucket, and which scripts each language is written in."""

    languages: list[str]
    trigrams: np.ndarray  # (BUCKETS, languages)
    scripts: np.ndarray  # (scripts, languages): 0 where the language is a candidate, else a large negative score


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its script (0 for what is no letter) and its lower-case form."""
    script = np.zeros(0x110000, np.uint8)
    lower = np.arange(0x110000, dtype=np.uint32)
    for point in range(0x40000):  # no letters beyond
        char = chr(point)
        if char.isalpha():
            script[point] = 1
            if len(small := char.lower()) == 1:
                lower[point] = ord(small)
    for name, first, last in SCRIPTS:
        part = script[first : last + 1]
        part[part > 0] = SCRIPT_NAMES.index(name)
    return script, lower


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Script and trigram bucket of every character of the texts joined by line breaks; start of each text."""
    script_of, lower = _characters()
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    script = script_of[codes]
    folded = np.where(script > 0, lower[codes], np.uint32(32))
    mixed = np.zeros(len(codes), np.uint32)
    mixed[1:-1] = folded[:-2] * np.uint32(0x9E3779B1) ^ folded[1:-1] * np.uint32(0x85EBCA77) ^ folded[2:] * np.uint32(0xC2B2AE3D)
    starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return script, (mixed ^ mixed >> np.uint32(15)) & np.uint32(BUCKETS - 1), starts


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel | None:
    """Learn from all rows of ``docs`` that have a text and a language; None when no row has.

    Counts trigrams and scripts per language over whole texts. What reaches the
    driver is at most one row per language and bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in batch.column(1).unique().to_pylist():
                rows = batch.filter(pc.equal(batch.column(1), name))
                total = totals.setdefault(name, np.zeros(BUCKETS + len(SCRIPT_NAMES), np.int64))
                for texts in text_chunks(rows.column(0), CHUNK_CHARS):
                    script, bucket, _ = _trigrams(texts)
                    letters = script > 0
                    total[:BUCKETS] += np.bincount(bucket[letters], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(script[letters], minlength=len(SCRIPT_NAMES))
        for name, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(total[slots])],
                ["language", "slot", "n"],
            )

    labelled = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = (
        labelled.mapInArrow(count, "language string, slot int, n long")
        .groupBy("language", "slot").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    )
    if counts.empty:
        return None
    languages = sorted(counts["language"].unique())
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    table[counts["slot"], np.searchsorted(languages, counts["language"])] = counts["n"]
    grams, scripts = table[:BUCKETS], table[BUCKETS:]
    known = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    known &= scripts > 0
    known[~known.any(axis=1)] = True  # a script never seen narrows nothing
    trigrams = np.log((grams + SMOOTHING) / (grams.sum(axis=0) + SMOOTHING * BUCKETS))
    return LanguageModel(languages, trigrams.astype(np.float32), np.where(known, 0, -1e6).astype(np.float32))


def viterbi(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, switch_penalty: float) -> np.ndarray:
    """Best label per row of ``scores``, for many sequences at once.

    Sequence i takes ``lengths[i]`` rows from ``starts[i]``. Sequences advance in
    step, longest first, so each step is one numpy pass over those still running.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    labels = np.zeros(len(scores), np.int32)
    if not len(starts) or not lengths[0]:
        return labels
    running = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    stays = np.zeros(scores.shape, bool)
    best_before = np.zeros(len(scores), np.int32)
    total = scores[starts[: running[0]]].astype(np.float64)
    final = np.zeros(running[0], np.int32)
    for step, active in enumerate(running):
        if step:
            rows = starts[:active] + step
            if active < len(total):
                final[active : len(total)] = total[active:].argmax(axis=1)
                total = total[:active]
            best = total.argmax(axis=1)
            switched = total[np.arange(active), best][:, None] - switch_penalty
            best_before[rows] = best
            stays[rows] = total >= switched
            total = np.maximum(total, switched) + scores[rows]
    final[: len(total)] = total.argmax(axis=1)
    now = final
    for step in range(len(running) - 1, -1, -1):
        rows = starts[: running[step]] + step
        current = now[: running[step]]
        labels[rows] = current
        if step:
            now[: running[step]] = np.where(stays[rows, current], current, best_before[rows])
    return labels


def _label(texts: list[str], model: LanguageModel, switch_penalty: float) -> list[pa.Array]:
    script, bucket, starts = _trigrams(texts)
    letters = script > 0
    first = np.flatnonzero(letters & ~np.concatenate([[False], letters[:-1]]))
    last = np.flatnonzero(letters & ~np.concatenate([letters[1:], [False]]))
    names, shares, spans = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    if len(first):
        positions = np.flatnonzero(letters)
        scores = np.add.reduceat(model.trigrams[bucket[positions]], np.searchsorted(positions, first), axis=0)
        scores += model.scripts[script[first]]
        bounds = np.searchsorted(first, starts)
        counts = np.diff(bounds)
        labels = viterbi(scores, bounds[:-1], counts, switch_penalty)
        text_of = np.repeat(np.arange(len(texts)), counts)
        cover = np.zeros((len(texts), len(model.languages)))
        np.add.at(cover, (text_of, labels), last - first + 1)
        change = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(text_of, prepend=-1) != 0))
        for begin, end in zip(change, [*change[1:], len(first)]):
            at = text_of[begin]
            spans[at].append({"start": int(first[begin] - starts[at]), "end": int(last[end - 1] + 1 - starts[at]),
                              "language": model.languages[labels[begin]]})
        for at in np.flatnonzero(counts):
            top = cover[at].argmax()
            names[at], shares[at] = model.languages[top], cover[at, top] / cover[at].sum()
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("language", pa.string())])
    return [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, pa.list_(span))]


def detect_language(text: str | Column, model: LanguageModel | None, switch_penalty: float = SWITCH_PENALTY) -> Column:
    """A struct per text: ``language``, ``score`` and ``spans``.

    ``score`` is the share of the text's letters that the language covers; the
    spans (code points, end exclusive) name the language of each stretch. A text
    that is null or holds no letter, and any text when ``model`` is None, gets
    ``und``, 0 and no spans.
    """
    fallback = model or LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros((len(SCRIPT_NAMES), 1), np.float32))

    def undetermined(texts: list[str]) -> list[pa.Array]:
        return _label(["" for _ in texts], fallback, switch_penalty)

    def make():
        return (lambda texts: _label(texts, model, switch_penalty)) if model else undetermined

    return text_column(make, "language string, score double, spans array<struct<start:int,end:int,language:string>>", text, CHUNK_CHARS)
