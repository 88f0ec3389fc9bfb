"""Marked stretches of a text: kind, start and end in code points, and whether a fixed rule found them."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool = True


def span_array(found: list[list[Span]]) -> pa.Array:
    return pa.array([[span._asdict() for span in spans] for spans in found], ARROW_SPANS)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_spans(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["base"])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")
