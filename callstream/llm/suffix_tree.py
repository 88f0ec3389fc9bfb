"""Score texts with a probabilistic suffix tree, a language model with contexts of variable length.

The symbols are the bytes of a text's words, joined by single spaces and closed by
a line break. A context (up to ``MAX_CONTEXT`` preceding bytes) is kept when it is
common enough and its next-symbol distribution diverges from that of the longest
kept context it ends with. Distributions are smoothed towards that shorter
context. The kept contexts become a state machine whose state is always the
longest one that applies, and many stretches of text run through it side by side.

Beside the tree, a smoothed word-frequency score is worked out as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.llm.batches import text_chunks
from callstream.session import shared_root

MAX_CONTEXT = 5
MIN_SHARE = 1e-5  # of all positions; bounds the kept contexts to MAX_CONTEXT / MIN_SHARE
MIN_DIVERGENCE = 0.0005  # nats
SMOOTHING = 3.0
FREQUENT_SHARE = 2e-6  # words above it, at most 500,000, are sent to every task; the others are joined
PSEUDO_COUNT = 0.1
LANES = 2048
HELD_COUNTS = 3_000_000
END = b"\n"


def text_words(text: str) -> list[bytes]:
    return text.encode("utf-8").lower().split()  # bytes fold and split ASCII only


class _WordKeys(dict):
    def __missing__(self, word: bytes) -> int:
        key = xxhash.xxh64_intdigest(word) - (1 << 63)
        if len(self) < 500_000:
            self[word] = key
        return key


def _word_keys(words: list[list[bytes]], keys: _WordKeys) -> np.ndarray:
    """64-bit keys of all words, each text closed by its end token."""
    return np.array([keys[word] for text in words for word in (*text, END)], np.int64)


def _symbols(words: list[list[bytes]]) -> np.ndarray:
    data = np.frombuffer(b"".join(b" ".join(text) + END for text in words), np.uint8)
    return np.maximum(data, 1)  # 0 marks "no symbol" in context codes


def _context_codes(symbols: np.ndarray) -> np.ndarray:
    """Per position: its symbol in the low byte, then the symbols before it back to the text's start."""
    padded = np.concatenate([np.full(MAX_CONTEXT, END[0], np.uint8), symbols])
    code = symbols.astype(np.int64)
    inside = np.ones(len(symbols), bool)
    for back in range(1, MAX_CONTEXT + 1):
        symbol = padded[MAX_CONTEXT - back : len(padded) - back]
        code |= np.where(inside, symbol, 0).astype(np.int64) << 8 * back
        inside &= symbol != END[0]
    return code


class _Counter:
    """Counts of integer codes, merged now and then to bound memory."""

    def __init__(self, kind: int) -> None:
        self.kind, self.parts, self.size = kind, [], 0

    def add(self, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.parts.append(np.unique(codes, return_counts=True))
        self.size += len(self.parts[-1][0])
        if self.size > HELD_COUNTS:
            yield self.take()

    def take(self) -> pa.RecordBatch:
        codes, counts = (np.concatenate([part[side] for part in self.parts] or [np.zeros(0, np.int64)]) for side in (0, 1))
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
        first = np.flatnonzero(np.diff(codes, prepend=codes[:1] - 1))
        sums = np.add.reduceat(counts, first) if len(first) else counts
        self.parts, self.size = [], 0
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(first), self.kind, np.int32)), pa.array(codes[first]), pa.array(sums)], ["kind", "code", "n"]
        )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, contexts, vocabulary = _WordKeys(), _Counter(0), _Counter(1)
    for batch in batches:
        for texts in text_chunks(batch.column(0)):
            words = [text_words(text) for text in texts]
            yield from contexts.add(_context_codes(_symbols(words)))
            yield from vocabulary.add(_word_keys(words, keys))
    yield contexts.take()
    yield vocabulary.take()


@dataclass
class SuffixTree:
    """State machine over byte classes: log10 probability and next state per (state, class)."""

    classes: np.ndarray
    log_probability: np.ndarray
    following: np.ndarray

    def score(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log10 probability of each text in ``symbols``, which begin at ``starts``.

        The symbols are cut into equal lanes that advance together. A state depends
        on the last MAX_CONTEXT symbols alone, so each lane first runs over those
        before it and then scores exactly as one long run would.
        """
        steps = -(-len(symbols) // LANES)
        padded = np.full(MAX_CONTEXT + steps * LANES, self.classes[END[0]], np.int64)
        padded[MAX_CONTEXT : MAX_CONTEXT + len(symbols)] = self.classes[symbols]
        lane = np.arange(LANES) * steps
        width = self.log_probability.shape[1]
        following, logs = self.following.ravel(), self.log_probability.ravel()
        state = np.zeros(LANES, np.int64)
        for step in range(MAX_CONTEXT):
            state = following[state * width + padded[lane + step]]
        body = np.ascontiguousarray(padded[MAX_CONTEXT:].reshape(LANES, steps).T)
        out = np.empty((steps, LANES), np.float32)
        for step in range(steps):
            at = state * width + body[step]
            out[step] = logs[at]
            state = following[at]
        return np.add.reduceat(out.T.ravel()[: len(symbols)].astype(np.float64), starts)


def build_tree(contexts: list[tuple[bytes, np.ndarray]]) -> SuffixTree:
    """Keep the contexts that pass the divergence test; the first one must be the empty context, others follow by length.

    Each comes as its bytes in reading order and the counts of the 256 next symbols.
    """
    total = contexts[0][1]
    used = np.flatnonzero(total)
    classes = np.full(256, len(used))  # symbols never seen share the last class
    classes[used] = np.arange(len(used))
    root = (total + PSEUDO_COUNT) / (total + PSEUDO_COUNT).sum()
    kept = {b"": np.append(root[used], PSEUDO_COUNT / (total + PSEUDO_COUNT).sum())}
    for context, counts in contexts[1:]:
        shorter = next(kept[context[cut:]] for cut in range(1, len(context) + 1) if context[cut:] in kept)
        own = (np.append(counts[used], 0) + SMOOTHING * shorter) / (counts.sum() + SMOOTHING)
        if (own * np.log(own / shorter)).sum() >= MIN_DIVERGENCE:
            kept[context] = own

    # States are all beginnings of kept contexts, so that longer ones can be reached symbol by symbol.
    names = sorted({context[:end] for context in kept for end in range(len(context) + 1)}, key=lambda name: (len(name), name))
    number = {name: at for at, name in enumerate(names)}
    following = np.zeros((len(names), len(used) + 1), np.int32)
    logs = np.zeros(following.shape, np.float32)
    inner: dict[bytes, list[int]] = {}
    for name in names[1:]:
        inner.setdefault(name[:-1], []).append(name[-1])
    for at, name in enumerate(names):
        fallback = next((number[name[cut:]] for cut in range(1, len(name) + 1) if name[cut:] in number), 0)
        following[at] = following[fallback]
        logs[at] = np.log10(kept[name]) if name in kept else logs[fallback]
        for symbol in inner.get(name, []):
            following[at, classes[symbol]] = number[name + bytes([symbol])]
    return SuffixTree(classes, logs, following)


def _collect_contexts(counts: DataFrame) -> list[tuple[bytes, np.ndarray]]:
    """The contexts common enough to be kept, by length, with their next-symbol counts."""
    codes = counts.where("kind = 0")
    positions = codes.agg(F.sum("n")).first()[0] or 0
    lengths = F.explode(F.sequence(F.lit(0), F.lit(MAX_CONTEXT))).alias("length")
    context = F.expr("shiftright(code, 8) & (shiftleft(1L, 8 * length) - 1)")
    common = (
        codes.select("code", "n", lengths)
        .select("length", context.alias("context"), F.col("code").bitwiseAND(F.lit(255)).alias("symbol"), "n")
        .where("length = 0 OR shiftright(context, 8 * (length - 1)) > 0")  # a context cut short by the text's start is a shorter one
        .groupBy("length", "context", "symbol").agg(F.sum("n").alias("n"))
        .groupBy("length", "context").agg(F.sum("n").alias("total"), F.collect_list("symbol").alias("symbols"), F.collect_list("n").alias("counts"))
        .where(F.col("total") >= MIN_SHARE * positions)
        .toArrow().sort_by([("length", "ascending"), ("context", "ascending")])
    )
    found = [(b"", np.zeros(256))] if not len(common) else []
    for length, context, symbols, numbers in zip(*(common[name].to_pylist() for name in ("length", "context", "symbols", "counts"))):
        row = np.zeros(256, np.float32)
        row[symbols] = numbers
        found.append((context.to_bytes(8, "big")[8 - length :] if length else b"", row))
    return found


def score_texts(docs: DataFrame, training: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every text, with the model learned from the rows where the boolean column ``training`` is true.

    Columns ``doc_id``, ``training``, ``n_tokens`` (words and one end token),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (word
    frequencies with a pseudo count) and ``score`` (the tree), both log10
    probabilities. A null text counts as empty: its end token alone is scored.
    Without training rows every symbol is equally likely. Words are told apart by a
    64-bit hash.
    """
    shared_root(docs.sparkSession)
    counts = (
        docs.where(F.col(training)).select(F.col(text).alias("text")).mapInArrow(_count, "kind int, code long, n long")
        .groupBy("kind", "code").agg(F.sum("n").alias("n")).checkpoint()
    )
    tree = build_tree(_collect_contexts(counts))
    vocabulary = counts.where("kind = 1").select(F.col("code").alias("word"), "n")
    train_tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = vocabulary.where(F.col("n") >= max(1, FREQUENT_SHARE * train_tokens)).toArrow().sort_by("word")
    known_words = np.append(frequent["word"].to_numpy(), np.iinfo(np.int64).max)
    known_logs = np.append(np.log10(frequent["n"].to_numpy() + PSEUDO_COUNT), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = _WordKeys()
        for batch in batches:
            begin = 0
            for texts in text_chunks(batch.column(3)):
                row_ids, ids, learned = (batch.column(at).slice(begin, len(texts)) for at in range(3))
                row_ids = row_ids.to_numpy()
                begin += len(texts)
                words = [text_words(text) for text in texts]
                sizes = np.array([len(text) + 1 for text in words])
                lengths = np.array([sum(map(len, text)) + max(len(text), 1) for text in words])
                score = tree.score(_symbols(words), np.cumsum(lengths) - lengths)
                key, text_of = _word_keys(words, keys), np.repeat(np.arange(len(texts)), sizes)
                slot = np.searchsorted(known_words, key)
                known = known_words[slot] == key
                logs = np.bincount(text_of[known], known_logs[slot[known]], len(texts))
                hits = np.bincount(text_of[known], minlength=len(texts))
                rare, owner = key[~known], text_of[~known]
                order = np.lexsort((rare, owner))
                rare, owner = rare[order], owner[order]
                first = np.flatnonzero((np.diff(rare, prepend=0) != 0) | (np.diff(owner, prepend=-1) != 0))
                repeats = np.diff(np.append(first, len(rare)))
                # One row per text with its sums, under a key of its own, then one per rare word.
                own_key = (row_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)).view(np.int64)
                none = np.zeros(len(first))
                sums = [pa.array(np.concatenate(pair)) for pair in (
                    (row_ids, row_ids[owner[first]]), (own_key, rare[first]), (np.zeros(len(texts), np.int64), repeats),
                    (sizes, none.astype(np.int64)), (hits, none.astype(np.int64)), (logs, none), (score, none),
                )]
                about = [pa.concat_arrays([column, pa.nulls(len(first), column.type)]) for column in (ids, learned)]
                yield pa.RecordBatch.from_arrays(
                    [*about, *sums], ["doc_id", "training", "row", "word", "repeats", "n_tokens", "hits", "logs", "score"]
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(training).alias("training"), F.col(text).alias("text")
    ).mapInArrow(
        run,
        f"doc_id {kind}, training boolean, row long, word long, repeats long, n_tokens long, hits long, logs double, score double",
    )
    total = float(np.log10(train_tokens + PSEUDO_COUNT * (distinct + 1)))
    sums = scored.join(vocabulary, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("training").alias("training"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("hits") + F.when(F.col("n").isNull(), 0).otherwise(F.col("repeats"))).alias("n_known"),
        F.sum(F.col("logs") + F.col("repeats") * F.log10(F.coalesce("n", F.lit(0)) + PSEUDO_COUNT)).alias("logs"),
        F.sum("score").alias("score"),
    )
    return sums.select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * total).alias("base_score"), "score",
    )
