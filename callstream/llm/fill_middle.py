"""Fill-in-the-middle training texts: a text is cut twice, and its middle moves to the end behind markers.

A text is a row of units, each a word with the white space before it (white space at
the end is a unit of its own). One match of the repeated unit over the whole text
keeps the end of every repetition, which gives both the number of units and the
places of the cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# Quantifiers that never give back keep the match linear, also over very long white space.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")

RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


class Transformed(NamedTuple):
    """``output`` with its ``form``; ``n`` units; lengths of prefix and middle in code points (None when plain)."""

    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def transform_text(text: str, key: str, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> Transformed:
    """Cut one text at two places drawn from ``seed`` and ``key``.

    ``percent`` of the texts are transformed, ``suffix_first_percent`` of these with
    the suffix ahead of the prefix. Empty texts and those that hold a marker stay plain.
    """
    ends = UNITS.fullmatch(text).ends(1)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or chosen % 100 >= percent or any(marker in text for marker in MARKERS):
        return Transformed(len(ends), PLAIN, None, None, text)
    units = len(ends) + 1
    first, last = (ends[cut - 1] if cut else 0 for cut in sorted((one % units, other % units)))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if order % 100 < suffix_first_percent:
        form, output = SUFFIX_FIRST, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = PREFIX_FIRST, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return Transformed(len(ends), form, first, last - first, output)


def fill_in_middle(
    text: str | Column, key: str | Column, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80
) -> Column:
    """A struct per text: ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` (see ``transform_text``).

    The draws depend on ``seed`` and the row's ``key`` alone, so repeated rows agree and
    any partitioning gives the same result. A null text reads as empty, a null key as
    the empty text.
    """

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            rows = [
                transform_text(t.as_py() or "", k.as_py() or "", seed, percent, suffix_first_percent)._asdict()
                for t, k in zip(texts, keys)
            ]
            yield pa.array(rows, RESULT_TYPE)

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    key = F.col(key) if isinstance(key, str) else key
    return F.arrow_udf(run, RESULT).asNondeterministic()(text, key.cast("string"))


RESULT_TYPE = pa.struct(
    [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


def restore_text(output: str | Column, form: str | Column) -> Column:
    """The original text, put together again from an output and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    return (
        F.when(form == PREFIX_FIRST, F.regexp_replace(output, r"(?s)\A<P>(.*?)<S>(.*?)<M>(.*)\z", "$1$3$2"))
        .when(form == SUFFIX_FIRST, F.regexp_replace(output, r"(?s)\A<S>(.*?)<P>(.*?)<M>(.*)\z", "$2$3$1"))
        .otherwise(output)
    )
