"""Find credentials in texts, also inside encoded and compressed passages.

Fixed patterns scan the text itself. A worklist then unwraps what is encoded in
it: percent, Unicode and character-entity escapes, base64, also wrapped over
lines, and compressed data inside base64. Each decoded layer is scanned and unwrapped in turn until nothing
new appears; a layer seen before at the same place is not entered again. Finds
are mapped back to the stretch of the original text that they came from.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import html
import lzma
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import Column

from callstream.llm.batches import text_column
from callstream.llm.spans import SPANS, Span, span_array

KINDS = ("assign", "access", "hex")
MAX_LAYER_BYTES = 64 << 20
# Escapes nested deeper than so many layers are resolved at once, so that the work stays in proportion to the text.
MAX_ESCAPE_LAYERS = 8

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # the whole run, as the pattern is greedy
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#(?:x[0-9A-Fa-f]{1,6}|[0-9]{1,7});")
ESCAPE_MARK = re.compile(r"%[0-9A-Fa-f]{2}|\\[ux][0-9A-Fa-f]{2}|&#")
ESCAPE_ENDS = frozenset("0123456789abcdefABCDEF;")
LAST_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#(?:x[0-9A-Fa-f]{1,6}|[0-9]{1,7});)\Z")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)++={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")


def scan(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost and non-overlapping per kind."""
    found = [Span("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [Span("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def _inflate(data: bytes) -> Iterator[bytes]:
    """Decompressed data in parts of at most half a layer, up to any damage; the data itself when it is not compressed."""
    for magic, opener in (
        (b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"\x78", zlib.decompressobj),
        (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ\x00", lzma.LZMADecompressor),
    ):
        if data.startswith(magic):
            unpacker, rest, unpacked = opener(), data, False
            try:
                while part := unpacker.decompress(rest, MAX_LAYER_BYTES // 2):
                    unpacked = True
                    yield part
                    rest = getattr(unpacker, "unconsumed_tail", b"")
                    if unpacker.eof:  # another archive may follow at once
                        rest = unpacker.unused_data
                        if not rest.startswith(magic):
                            return
                        unpacker = opener()
            except (zlib.error, OSError, EOFError, lzma.LZMAError):
                pass
            if unpacked or magic != b"\x78":  # text may start with x
                return
    yield data


def _decode_base64(run: str) -> Iterator[str]:
    """The text in a base64 run, if it holds text. More than a layer comes in pieces, each of which repeats half of the one before."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:
        return
    parts = map(codecs.getincrementaldecoder("utf-8")().decode, _inflate(base64.b64decode(body + "=" * (-len(body) % 4))))
    try:
        before, part = next(parts, ""), next(parts, "")
        while before:
            yield before + part
            before, part = part, part and next(parts, "")
            if not part:
                return
    except UnicodeDecodeError:
        return


def _wrapped_blocks(text: str) -> Iterator[list[tuple[int, int]]]:
    """The places of lines that may be one wrapped base64 run, the longest first, block by block.

    Wrapped lines are equally long, but for a shorter last one and, after other text, the
    first one. A word of the text around them may also look like a first or last line.
    """
    for m in WRAPPED.finditer(text):
        if m.end() - m.start() <= 16:
            continue
        lines = [line.span() for line in LINE.finditer(text, m.start(), m.end())]
        end = 0
        for size, group in groupby(lines, key=lambda line: len(text[line[0] : line[1]].rstrip("="))):
            begin, end = end, end + len(list(group))
            longer = end < len(lines) and len(text[slice(*lines[end])].rstrip("=")) < size
            yield [
                lines[first:last] for last in ([end + 1, end] if longer else [end]) for first in ([begin - 1, begin] if begin else [begin])
                if last - first > 1
            ]


def _unescape(escape: str) -> str:
    if escape[0] == "%":
        return bytes.fromhex(escape.replace("%", "")).decode("utf-8", "replace")
    if escape[0] == "&":
        return html.unescape(escape)
    point = int(escape[2:], 16)
    return "�" if 0xD800 <= point < 0xE000 else chr(point)


Layer = tuple[str, Sequence[int], Sequence[int]]  # text, and the source start and end of each of its characters


def _packed(text: str, start: int, end: int) -> Layer:
    """A layer in which every character maps to the whole run it was packed in."""
    return text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text))


def _collapse_escapes(layer: Layer) -> Layer:
    """The layer with escapes of ASCII characters resolved until none is left, in one pass.

    A resolved character may complete another escape with what stands before it or
    follows, so the end of the text so far is looked at after each character.
    """
    text, starts, ends = layer
    out, first, last = [], [], []
    for char, start, end in zip(text, starts, ends):
        out.append(char)
        first.append(start)
        last.append(end)
        while out[-1] in ESCAPE_ENDS and (m := LAST_ESCAPE.search("".join(out[-11:]))) and (plain := _unescape(m[0])).isascii() and len(plain) == 1:
            begin = len(m[0])
            start, end = first[-begin], last[-1]
            del out[-begin:], first[-begin:], last[-begin:]
            out.append(plain)
            first.append(start)
            last.append(end)
    return "".join(out), first, last


def _unwrap(layer: Layer, depth: int = 0) -> Iterator[Layer]:
    """The layers encoded in ``layer``: its text with escapes resolved, and each base64 run decoded."""
    text, starts, ends = layer
    if depth >= MAX_ESCAPE_LAYERS and ESCAPE_MARK.search(text):
        plain = _collapse_escapes(layer)
        if plain[0] != text:
            yield plain
            return
    if ESCAPE_MARK.search(text):
        if isinstance(starts, np.ndarray):
            plain = ESCAPES.sub(lambda m: _unescape(m[0]), text)
            if plain != text:
                yield _packed(plain, starts[0], ends[0])
        else:
            yield from _resolve_escapes(layer)
    for m in BASE64.finditer(text):
        for plain in _decode_base64(m[0]):
            yield _packed(plain, starts[m.start()], ends[m.end() - 1])
    done = 0
    for choices in _wrapped_blocks(text):
        for lines in choices:
            if lines[-1][1] <= done:  # the end of a block that is decoded already
                break
            for plain in _decode_base64("".join(text[start:end] for start, end in lines)):
                yield _packed(plain, starts[lines[0][0]], ends[lines[-1][1] - 1])
                done = lines[-1][1]
            if done == lines[-1][1]:
                break


def _resolve_escapes(layer: Layer) -> Iterator[Layer]:
    text, starts, ends = layer
    parts, first, last, at = [], [], [], 0
    for m in ESCAPES.finditer(text):
        parts.append(text[at : m.start()])
        first.extend(starts[at : m.start()])
        last.extend(ends[at : m.start()])
        plain = _unescape(m[0])
        parts.append(plain)
        if m[0][0] == "%" and 3 * len(plain) == len(m[0]):  # one character per escape
            first.extend(starts[m.start() : m.end() : 3])
            last.extend(ends[m.start() + 2 : m.end() : 3])
        else:
            first += [starts[m.start()]] * len(plain)
            last += [ends[m.end() - 1]] * len(plain)
        at = m.end()
    if at:
        yield "".join([*parts, text[at:]]), [*first, *starts[at:]], [*last, *ends[at:]]


def find_in_text(text: str) -> list[Span]:
    """All finds in one text, ordered by start and kind; ``base`` marks those in the text itself."""
    found = scan(text)
    known = {span[:3] for span in found}
    seen = set()
    work = [_unwrap((text, range(len(text)), range(1, len(text) + 1)))]
    while work:  # innermost first, so that only one layer of each depth is held
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        inner, starts, ends = layer
        if not inner or (place := (xxhash.xxh3_128_digest(inner), int(starts[0]), int(ends[-1]))) in seen:
            continue
        seen.add(place)
        work.append(_unwrap(layer, len(work)))
        for kind, start, end, _ in scan(inner):
            span = Span(kind, int(starts[start]), int(ends[end - 1]), False)
            if span[:3] not in known:
                known.add(span[:3])
                found.append(span)
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind), span.end))


def find_secrets(text: str | Column) -> Column:
    """Array of spans per text (null and empty texts: none)."""

    def make():
        return lambda texts: [span_array([find_in_text(text) for text in texts])]

    return text_column(make, f"spans {SPANS}", text)["spans"]
