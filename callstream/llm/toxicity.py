"""Toxicity scores that see through disguised spelling.

Disguised words (``1d10t``, ``i d i o t``, ``idiooot``) are read as a message that came
through a noisy channel: each character may stand for itself, for a letter that it
resembles, or for nothing. A Viterbi pass finds the most likely original under a
model of the corpus's letters. A classifier learned from labelled texts then scores
the restored text by the beginnings of its words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstream.llm.batches import text_chunks, text_column
from callstream.session import run_folder

CHUNK_CHARS = 1_000_000

# Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
# What a change costs, as a negative log probability.
LOOKALIKE_COST, SIGN_COST, GAP_COST, REPEAT_COST = 1.0, 4.0, 0.5, 1.0

_LETTER, _SIGN, _EDGE = "a-zß-öø-ÿ", "0-9@$", "!|+"
_WITH_SIGNS = re.compile(
    f"(?<![{_LETTER}{_SIGN}{_EDGE}])(?:[{_LETTER}]++(?=[{_SIGN}]|[{_EDGE}]+[{_LETTER}{_SIGN}])|[{_SIGN}{_EDGE}]++(?=[{_LETTER}]))"
    f"[{_LETTER}{_SIGN}]*+(?:[{_EDGE}]++[{_LETTER}{_SIGN}]++)*+"
)
_SPACED = re.compile(rf"(?<!\w)[{_LETTER}{_SIGN}!](?:[ ._*-]{{1,2}}[{_LETTER}{_SIGN}!](?!\w)){{2,}}")
_TRIPLE = re.compile(f"([{_LETTER}])\\1\\1")
_STRETCHED = re.compile(f"(?<![{_LETTER}])[{_LETTER}]*?([{_LETTER}])\\1\\1[{_LETTER}]*+")

# Symbols of the letter model: 0 for what is no letter, a to z without accents, and one for all other letters.
SYMBOLS = 28
CONTEXTS = SYMBOLS**3
SMOOTHING = 4.0

# The classifier's features: the first 3 to 7 letters of each word, hashed; shorter words count whole.
BEGINNINGS = range(3, 8)
BUCKETS = 1 << 18


@cache
def _symbols() -> np.ndarray:
    """The model's symbol of every code point below 0x40000 (there are no letters beyond)."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x40000):
        if (char := chr(point)).isalpha():
            place = ord(unicodedata.normalize("NFKD", char)[0].lower()) - 96
            table[point] = place if 1 <= place <= 26 else 27
    return table


def _codes(texts: list[str]) -> np.ndarray:
    return np.frombuffer("\n".join(["", *texts, "", *[""] * BEGINNINGS.stop]).encode("utf-32-le", "replace"), np.uint32)


def learn_letters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each symbol after every three others, from all texts.

    The driver receives one count per row of four symbols that occurs, of which there
    are at most 28 to the fourth. Rarer contexts lean on shorter ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS * SYMBOLS, np.int64)
        for batch in batches:
            for texts in text_chunks(batch.column(0), CHUNK_CHARS):
                row = _symbols()[_codes(texts)].astype(np.int64)
                row = row[(row > 0) | (np.append(0, row[:-1]) > 0)]  # one sign between words
                row = np.concatenate([[0, 0, 0], row])
                fours = ((row[:-3] * SYMBOLS + row[1:-2]) * SYMBOLS + row[2:-1]) * SYMBOLS + row[3:]
                total += np.bincount(fours, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["four", "n"])

    found = docs.select(text).mapInArrow(count, "four int, n long").groupBy("four").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CONTEXTS * SYMBOLS)
    counts[found["four"].to_numpy()] = found["n"].to_numpy()
    share = np.full(SYMBOLS, 1 / SYMBOLS)
    for context in range(4):  # from no context to three symbols
        sums = counts.reshape(-1, SYMBOLS**context, SYMBOLS).sum(axis=0)
        share = (sums + SMOOTHING * np.tile(share.reshape(-1, SYMBOLS), (len(sums) // (share.size // SYMBOLS), 1))) / (
            sums.sum(axis=1, keepdims=True) + SMOOTHING
        )
    return np.log(share).astype(np.float32).ravel()


class Restorer:
    """Puts disguised words of a text back into plain spelling."""

    def __init__(self, letters: np.ndarray):
        self._likely = letters
        self._word = lru_cache(1 << 16)(self._decode)

    def restore(self, text: str) -> str:
        """The text in lower case, with what looks disguised replaced by its likeliest original."""
        text = _WITH_SIGNS.sub(self._read, text.lower())
        text = _SPACED.sub(self._read, text)
        return _STRETCHED.sub(self._read, text) if _TRIPLE.search(text) else text

    def _read(self, found: re.Match) -> str:
        return self._word(found[0])

    def _decode(self, disguised: str) -> str:
        """Best path through the readings of each character; a state is the last three symbols read."""
        symbols, likely = _symbols(), self._likely
        best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        before = ""
        for char in disguised:
            readings = [(letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(char, "")]
            readings.append((char, SIGN_COST if readings else 0.0))
            if char == before:
                readings.append(("", REPEAT_COST))
            elif char in " ._*-":
                readings.append(("", GAP_COST))
            before = char
            choices = [(reading, cost, int(symbols[ord(reading)]) if reading else -1) for reading, cost in readings]
            after: dict[int, tuple[float, tuple | None]] = {}
            for context, (score, path) in best.items():
                for reading, cost, symbol in choices:
                    total, state, way = score - cost, context, path
                    if reading:
                        way = (path, reading)
                        if symbol or context % SYMBOLS:
                            place = context * SYMBOLS + symbol
                            total += likely.item(place)
                            state = place % CONTEXTS
                    if state not in after or total > after[state][0]:
                        after[state] = (total, way)
            best = after
        path = max(best.items(), key=lambda item: item[1][0] + likely.item(item[0] * SYMBOLS))[1][1]
        restored = []
        while path:
            path, reading = path
            restored.append(reading)
        return "".join(reversed(restored))


def _word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every beginning of every word."""
    codes = _codes(texts)
    letters = _symbols()[codes] > 0
    first = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
    owner = np.searchsorted(np.cumsum([1, *(len(text) + 1 for text in texts)]), first, side="right") - 1
    inside = np.ones(len(first), bool)
    mixed = np.full(len(first), 0x9E3779B97F4A7C15, np.uint64)
    buckets = []
    for at in range(BEGINNINGS.stop - 1):
        inside &= letters[first + at]
        mixed = (mixed ^ np.where(inside, codes[first + at], 0).astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(31)
        if at + 1 in BEGINNINGS:
            buckets.append(mixed & np.uint64(BUCKETS - 1))
    return np.tile(owner, len(buckets)), np.concatenate(buckets).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """The letter model, and the classifier's weight of each chosen bucket."""

    letters: np.ndarray
    buckets: np.ndarray  # in order
    weights: np.ndarray
    offset: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each restored text is toxic."""
        owner, place, value = _chosen_features(texts, self.buckets)
        sums = np.bincount(owner, value * self.weights[place], minlength=len(texts)) + self.offset
        return 1 / (1 + np.exp(-sums))


def _chosen_features(texts: list[str], buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place among ``buckets`` and log count of each of them that a text has."""
    owner, bucket = _word_features(texts)
    place = np.searchsorted(buckets, bucket)
    place[place == len(buckets)] = 0
    hits = buckets[place] == bucket
    found, counts = np.unique(owner[hits] * len(buckets) + place[hits], return_counts=True)
    return found // len(buckets), found % len(buckets), np.log1p(counts)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = 20_000, doc_id: str = "doc_id", label: str = "toxic") -> DataFrame:
    """Texts and labels to learn from: ``limit`` labelled ids at most, picked by a hash of the id.

    The picked ids are few, so they are sent to the documents and no text is shuffled.
    Rows without an id, text or label are left out.
    """
    picked = labels.select(F.col(doc_id).alias("_id"), F.col(label).alias("label")).dropna().distinct()
    picked = picked.orderBy(F.xxhash64("_id"), "_id", "label").limit(limit)
    texts = docs.select(F.col(doc_id).alias("_id"), "text").dropna()
    return texts.join(F.broadcast(picked), "_id").select("text", (F.col("label") == 1).alias("toxic"))


def train(sample: DataFrame, letters: np.ndarray, features: int = 512, penalty: float = 1e-4) -> ToxicityModel | None:
    """Learn from a bounded sample with ``text`` and ``toxic``; None when it lacks one of the two classes.

    The ``features`` word beginnings that tell the classes apart best are chosen by
    their document counts; a logistic regression over their log counts weighs them.
    """

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in batches:
            for part in _parts(batch):
                yield pa.RecordBatch.from_arrays([pa.array([restorer.restore(text) for text in part[0]], pa.string()), part[1]], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        documents = np.zeros(2, np.int64)
        for batch in batches:
            for texts, toxic in _parts(batch):
                kind = toxic.to_numpy(zero_copy_only=False).astype(np.int64)
                owner, bucket = _word_features(texts)
                once = np.unique(owner * BUCKETS + bucket)
                totals += np.bincount(kind[once // BUCKETS] * BUCKETS + once % BUCKETS, minlength=2 * BUCKETS).reshape(2, BUCKETS)
                documents += np.bincount(kind, minlength=2)
        for kind in (0, 1):
            seen = np.append(np.flatnonzero(totals[kind]), -1)  # -1 counts the documents
            n = np.append(totals[kind][seen[:-1]], documents[kind])
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(seen), pa.int32()), pa.array(seen, pa.int32()), pa.array(n)], ["kind", "bucket", "n"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, toxic in _parts(batch):
                owner, place, value = _chosen_features(texts, chosen)
                ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [toxic, pa.ListArray.from_arrays(ends, place.astype(np.int32)), pa.ListArray.from_arrays(ends, value)], ["toxic", "places", "counts"]
                )

    names = ["text", "toxic"]
    folder = run_folder(sample.sparkSession, "toxicity-sample")
    sample.select(names).mapInArrow(restore, "text string, toxic boolean").write.parquet(folder)
    restored = sample.sparkSession.read.parquet(folder)

    found = restored.mapInArrow(count, "kind int, bucket int, n long").groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, BUCKETS + 1))
    counts[found["kind"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    documents, counts = counts[:, -1:], counts[:, :-1]
    if not documents.all():
        return None
    share = np.log((counts + 0.5) / (documents + 1))
    strength = np.abs(share[1] - share[0]) / np.sqrt((1 / (counts + 0.5)).sum(axis=0))
    chosen = np.sort(np.argsort(-strength, kind="stable")[:features])

    rows = restored.mapInArrow(describe, "toxic boolean, places array<int>, counts array<double>").toArrow().combine_chunks()
    table = np.zeros((len(rows), features + 1), np.float32)
    table[:, -1] = 1
    places, values = rows["places"].combine_chunks(), rows["counts"].combine_chunks()
    table[np.repeat(np.arange(len(rows)), places.value_lengths().to_numpy()), places.flatten().to_numpy()] = values.flatten().to_numpy()
    weights = _logistic_regression(table, rows["toxic"].to_numpy().astype(np.float32), penalty)
    return ToxicityModel(letters, chosen, weights[:-1], float(weights[-1]))


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[list[str], pa.Array]]:
    """The texts of a batch in chunks of bounded size, with their labels."""
    at = 0
    for texts in text_chunks(batch.column(0), CHUNK_CHARS):
        yield texts, batch.column(1).slice(at, len(texts))
        at += len(texts)


def _logistic_regression(table: np.ndarray, truth: np.ndarray, penalty: float, steps: int = 25) -> np.ndarray:
    """Weights of the columns by Newton's method; the last column is the offset and carries no penalty."""
    ridge = np.full(table.shape[1], penalty * len(table))
    ridge[-1] = 1e-6
    weights = np.zeros(table.shape[1])
    for _ in range(steps):
        likely = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (truth - likely) - ridge * weights
        bend = (table * (likely * (1 - likely)).astype(np.float32)[:, None]).T @ table + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max() / 5)  # short steps while far from the optimum
        if np.abs(step).max() < 1e-4:
            break
    return weights


def score_toxicity(text: str | Column, model: ToxicityModel | None) -> Column:
    """A struct per text: ``score`` (0 to 1) and ``restored``, the text that was scored, in lower case and plain spelling.

    A null text reads as empty. Without a model every score is 0.
    """

    def make():
        restorer = Restorer(model.letters if model else np.zeros(CONTEXTS * SYMBOLS, np.float32))

        def work(texts: list[str]) -> list[pa.Array]:
            restored = [restorer.restore(text) for text in texts]
            scores = model.scores(restored) if model else np.zeros(len(texts))
            return [pa.array(scores, pa.float64()), pa.array(restored, pa.string())]

        return work

    return text_column(make, "score double, restored string", text, CHUNK_CHARS)
