"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names (capitalised words inside a sentence) and
units after a number turn into typed placeholders, other words are folded to
lower case. A capitalised word that opens a sentence may be a name or not, so its
windows come in both readings. Windows of five template words are joined by hash,
and beside them windows of five words as they stand, so that an exact copy is found
whatever the question is made of.
The values in the placeholders are then compared along each passage: a
re-parameterised question replaces every value by one other value throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstream.llm.batches import text_chunks

WINDOW_WORDS = 5
MIN_COVERAGE = 0.8
MIN_LITERALS = 2  # plain words that a window needs, so that placeholders alone never match
FILTER_BITS = 22
CHUNK_CHARS = 1_000_000

WORDS = re.compile(r"[^\W\d_]+|\d(?:[\d.,:]*\d)?|[.!?\n]+")
# Units of length, mass, volume, time, data, temperature and money, as written after a number.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons tonnes pound pounds "
    "ounce ounces ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years kb mb gb tb celsius fahrenheit degrees percent cent cents dollar dollars euro euros".split()
)
NUMBER_WORDS = frozenset(
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million".split()
)
PLAIN, TITLE, NUMBER, UNIT, STOP = range(5)


class _WordCodes(dict):
    """Word to its hash, with the word's kind in the low three bits; remembers a bounded number of words."""

    LIMIT = 100_000

    def __missing__(self, word: str) -> int:
        small = word.lower()
        if word[0].isdigit() or small in NUMBER_WORDS:
            kind = NUMBER
        elif not word[0].isalpha():
            kind = STOP
        elif small in UNITS:
            kind = UNIT
        else:
            kind = TITLE if len(word) > 1 and word[0].isupper() and word[1:].islower() else PLAIN
        code = xxhash.xxh64_intdigest(small) & ~7 | kind
        if len(self) < self.LIMIT:
            self[word] = code
        return code


def _windows(texts: list[str], codes: _WordCodes, wanted: np.ndarray | None, source: bool):
    """Text number, word position, hash, slot values, reading and exactness of the windows whose hash passes ``wanted``.

    The reading is true where a capitalised sentence opener is taken for a name. Exact
    windows hold the words as they stand, in lower case, and have no slots.
    """
    found = [WORDS.findall(text) for text in texts]
    words = [word for words in found for word in words]
    text_of = np.repeat(np.arange(len(texts)), [len(words) for words in found])
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    kind = code & np.uint64(7)
    opens = np.diff(text_of, prepend=-1) != 0
    before = np.concatenate([[STOP], kind[:-1]])[: len(kind)]
    starts = opens | (before == STOP)
    name = (kind == TITLE) & ~starts
    unit = (kind == UNIT) & (before == NUMBER) & ~opens
    slot = (kind == NUMBER) | name | unit
    symbol = np.where(slot, np.where(name, np.uint64(TITLE), kind), code & ~np.uint64(7))

    kept = np.flatnonzero(kind != STOP)
    size = len(kept) - WINDOW_WORDS + 1
    if size <= 0:
        return [np.zeros(0, np.int64)] * 3 + [[], np.zeros(0, bool), np.zeros(0, bool)]
    symbol, text_of, literal, opener = symbol[kept], text_of[kept], ~slot[kept], ((kind == TITLE) & starts)[kept]
    literals, openers = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for ahead in range(WINDOW_WORDS):
        literals += literal[ahead : ahead + size]
        openers |= opener[ahead : ahead + size].astype(np.int64) << ahead
    together = text_of[:size] == text_of[WINDOW_WORDS - 1 :]
    good = together & (literals >= MIN_LITERALS)
    first_word = np.searchsorted(text_of, text_of)
    if source:  # a document may hold the passage mid-sentence, where its capital reads as a name
        good &= ~((np.arange(size) == first_word[:size]) & (kind[kept][:size] == TITLE))
    plain = np.flatnonzero(good)
    opened = plain[openers[plain] > 0]
    places, values, slots, named = [], [], [], []

    def add(at: np.ndarray, symbols: list[np.ndarray], seed: int, taken_for_name: bool) -> np.ndarray:
        """Hash the windows at ``at`` from their symbols, and keep those that are wanted."""
        value = np.full(len(at), seed, np.uint64)
        for part in symbols:
            value = (value ^ part) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        if wanted is not None:
            passed = wanted[value & np.uint64(len(wanted) - 1)]
            at, value = at[passed], value[passed]
        places.append(at)
        values.append(value)
        named.append(np.full(len(at), taken_for_name))
        return at

    for names in range(1 << WINDOW_WORDS):  # the bits of the openers taken for names
        at = opened[(openers[opened] & names == names) & (literals[opened] > names.bit_count())] if names else plain
        at = add(at, [np.uint64(TITLE) if names >> ahead & 1 else symbol[at + ahead] for ahead in range(WINDOW_WORDS)], 0, names > 0)
        slots += [
            [words[kept[begin + ahead]].lower() for ahead in range(WINDOW_WORDS) if names >> ahead & 1 or not literal[begin + ahead]]
            for begin in at.tolist()
        ]
    at, word = np.flatnonzero(together), code[kept] & ~np.uint64(7)
    slots += [[]] * len(add(at, [word[at + ahead] for ahead in range(WINDOW_WORDS)], 1, False))
    at = np.concatenate(places)
    exact = np.arange(len(at)) >= len(at) - len(places[-1])
    return [text_of[at], at - first_word[at], np.concatenate(values).view(np.int64), slots, np.concatenate(named), exact]


def template_windows(df: DataFrame, row_id: str, text: str, wanted: np.ndarray | None = None, source: bool = False) -> DataFrame:
    """Windows of every text: ``id``, ``row``, ``position``, ``window``, ``slots``, ``named``, ``exact``.

    ``wanted`` is a bitmap over the low bits of window hashes; others are left out
    where they are made. ``source`` marks the benchmark side. ``named`` tells that a
    sentence opener is taken for a name; the same position then has other rows too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _WordCodes()
        for batch in batches:
            begin = 0
            for texts in text_chunks(batch.column(2), CHUNK_CHARS):
                text_of, position, window, slots, named, exact = _windows(texts, codes, wanted, source)
                rows = pa.array(text_of + begin)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(position, pa.int64()),
                     pa.array(window, pa.int64()), pa.array(slots, pa.list_(pa.string())), pa.array(named), pa.array(exact)],
                    ["id", "row", "position", "window", "slots", "named", "exact"],
                )
                begin += len(texts)

    kind = df.schema[row_id].dataType.simpleString()
    rows = df.select(F.col(row_id).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, row long, position long, window long, slots array<string>, named boolean, exact boolean")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``coverage``, ``reworded``.

    ``coverage`` is the share of the item's windows found in the document (at least
    ``min_coverage``), of the exact or of the template windows, whichever is greater;
    ``reworded`` tells that some slot values differ. Exact windows always count.
    Template windows count when the passage around them maps each slot value of the item to
    one value, or when their own values are unchanged. Those that match only with a
    sentence opener taken for a name need one value throughout for each of their own
    slots, and leave the other windows as they are. Null and empty texts, and
    items of fewer than five words, match nothing; a repeated item counts once.
    The hash bitmap sent to the tasks has a fixed size whatever the benchmark's.
    """
    items = template_windows(benchmark, item_id, text, source=True).select(
        F.col("id").alias("item_id"), F.col("position").alias("item_position"), "window", F.col("slots").alias("item_slots"),
        F.col("named").alias("item_named"), "exact",
    ).distinct().checkpoint()
    sizes = items.groupBy("item_id", "exact").agg(F.countDistinct("item_position").alias("windows"))
    wanted = np.zeros(1 << FILTER_BITS, bool)
    low_bits = items.select(F.col("window").bitwiseAND(F.lit(len(wanted) - 1)).alias("low")).distinct()
    wanted[low_bits.toArrow()["low"].to_numpy()] = True

    pairs = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))
    match = F.struct(
        F.col("item_position").alias("position"), (F.col("named") | F.col("item_named")).alias("named"),
        (F.col("slots") == F.col("item_slots")).alias("unchanged"), pairs.alias("pairs"),
    )

    def values(matches: Column) -> Column:
        """The item's slot values, each as often as it has different values in the document."""
        return F.transform(F.array_distinct(F.flatten(F.transform(matches, lambda m: m["pairs"]))), lambda pair: pair["item"])

    passages = (
        template_windows(docs, doc_id, text, wanted).join(items, ["window", "exact"])
        .groupBy("id", "row", "item_id", "exact", (F.col("position") - F.col("item_position")).alias("shift"))
        .agg(F.collect_set(match).alias("matches"))
        .withColumn("sure", values(F.filter("matches", lambda m: ~m["named"])))
        .withColumn("every", values(F.col("matches")))
        .withColumn("consistent", F.size("sure") == F.size(F.array_distinct("sure")))
        .withColumn("clashing", F.when(F.size("every") == F.size(F.array_distinct("every")), F.array().cast("array<string>")).otherwise(
            F.filter(F.array_distinct("every"), lambda value: F.size(F.filter("every", lambda other: other == value)) > 1)))
    )
    steady = ~F.arrays_overlap(F.transform("match.pairs", lambda pair: pair["item"]), "clashing")
    counts = F.col("match.unchanged") | F.when(F.col("match.named"), steady).otherwise(F.col("consistent"))
    return (
        passages.select("id", "row", "item_id", "exact", "consistent", "clashing", F.explode("matches").alias("match"))
        .select(
            "id", "row", "item_id", "exact", F.when(counts, F.col("match.position")).alias("position"),
            F.when(F.col("match.unchanged"), F.col("match.position")).alias("same"),
            (~F.col("match.named") & ~F.col("match.unchanged")).alias("changed"),
        )
        .groupBy("id", "row", "item_id", "exact")
        .agg(F.size(F.collect_set("position")).alias("found"), F.size(F.collect_set("same")).alias("same"), F.max("changed").alias("changed"))
        .join(sizes, ["item_id", "exact"])
        .select(
            "id", "row", "item_id", (F.col("found") / F.col("windows")).alias("coverage"),
            (F.col("changed") | (F.col("found") > F.col("same"))).alias("reworded"),
        )
        .where(F.col("coverage") >= min_coverage)
        .groupBy("id", "row", "item_id").agg(F.max("coverage").alias("coverage"), F.max("reworded").alias("reworded"))
        .select(F.col("id").alias("doc_id"), "item_id", "coverage", "reworded")
    )
