"""Token counts of whole texts, with a shortcut for units that are a single token.

Which vocabulary entries encode to themselves is settled once, before any text is
read: every entry is encoded alone. In a text, a pre-token on that list counts as
one; only the others go through the tokenizer's merges.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import Column

from callstream.llm.batches import text_column
from callstream.llm.tokens import MEMORY_CHARS, MEMORY_UNITS, Units


def whole_tokens(units: Units) -> list[str]:
    """The vocabulary strings that are one unit and encode alone to one token."""
    tokenizer = units.tokenizer
    entries = [tokenizer.decode([token], skip_special_tokens=False) for token in range(tokenizer.get_vocab_size())]
    single = [entry for entry in entries if entry and "�" not in entry]
    return [entry for entry, code in zip(single, tokenizer.encode_batch_fast(single, add_special_tokens=False)) if len(code) == 1]


class UnitCounts(dict):
    """Unit to its number of tokens: 1 for whole tokens, else found by merging."""

    def __init__(self, path: str) -> None:
        self.split = Units(path)
        super().__init__(dict.fromkeys(whole_tokens(self.split), 1))
        self.limit = len(self) + MEMORY_UNITS

    def __missing__(self, unit: str) -> int:
        count = len(self.split.encode(unit)) if unit else 0
        if len(self) < self.limit and len(unit) <= MEMORY_CHARS:
            self[unit] = count
        return count

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.split(text)))


@cache
def unit_counts(path: str) -> UnitCounts:
    return UnitCounts(path)


def count_tokens(text: str | Column, path: str) -> Column:
    """Struct per text: ``n_bytes`` (UTF-8) and ``n_tokens`` by the tokenizer file at ``path`` (null counts as empty).

    No begin, end or padding tokens are counted; special strings inside a text are
    one token each, as the library reads them.
    """

    def make():
        counts = unit_counts(path)
        return lambda texts: [
            pa.array([len(text.encode("utf-8")) for text in texts], pa.int64()),
            pa.array([counts.count(text) for text in texts], pa.int64()),
        ]

    return text_column(make, "n_bytes long, n_tokens long", text)
