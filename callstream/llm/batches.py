"""Helpers for the Python side of text operators: bounded chunks of Arrow data."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 4_000_000


def text_chunks(texts: pa.Array, limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order (null as empty), in lists of about ``limit`` characters.

    Bounds the working memory of operators that build arrays over all characters
    of a list. A text longer than the limit gets a list of its own.
    """
    chunk: list[str] = []
    size = 0
    for value in texts:
        text = value.as_py() or ""
        if chunk and size + len(text) > limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def text_column(
    make: Callable[[], Callable[[list[str]], list[pa.Array]]], schema: str, text: str | Column, limit: int = CHUNK_CHARS
) -> Column:
    """A struct column computed from a text column, chunk by chunk.

    ``make`` runs once per task and returns the function from a list of texts to
    one Arrow array per field of ``schema``. The column is marked nondeterministic
    so that a later filter on it is not pushed below it and computed twice.
    """
    names = [field.split()[0] for field in _fields(schema)]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for texts in batches:
            parts = [pa.StructArray.from_arrays(work(chunk), names) for chunk in text_chunks(texts, limit)]
            yield pa.concat_arrays(parts) if parts else pa.StructArray.from_arrays(work([]), names)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, schema).asNondeterministic()(text)


def _fields(schema: str) -> list[str]:
    """Split a DDL schema at its top-level commas."""
    fields, depth, start = [], 0, 0
    for at, char in enumerate(schema):
        depth += (char == "<") - (char == ">")
        if char == "," and not depth:
            fields.append(schema[start:at].strip())
            start = at + 1
    return [*fields, schema[start:].strip()]
