"""Find and mask personal data: e-mail and IP addresses, payment cards, phone numbers, names and street addresses.

Fixed patterns find the regular forms. A linear-chain conditional random field
over word shapes, trained from a small labelled table, adds forms that the
patterns miss, such as phone numbers without a country code. Only words that hold
a digit or an at sign can be such data; all others are fixed to
"outside", so a text falls apart into short independent runs, which are decoded
in batches. A second field finds names and street addresses (see ``names``).
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Sequence
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from callstream.llm import crf, names
from callstream.llm.batches import text_column
from callstream.llm.spans import SPANS, Span, span_array

KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*KINDS, names.NAME, names.ADDRESS)
OUTSIDE = "outside"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED_WORD = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")

# Labelled lines, made up for training: [kind words] is personal data, all else is not.
LABELLED = (
    "call me on [phone 555-013-4477] after noon", "tel. [phone (030) 555 0199 21] or write", "phone: [phone 0171 555 0134]",
    "ring [phone 020-5550-1234] today", "fax [phone 555.013.2210] office", "mobile [phone (555) 010-9921] please",
    "her number is [phone +1 (212) 555-0175] at home", "reach us at [phone +49 30 5550 1234]", "call [phone 1-800-555-0199] now",
    "tel [phone 030/5550123] in the morning", "phone [phone 555-0142-77] extension", "the desk: [phone (0221) 555-0142]",
    "write to [email anna@example.com] soon", "mail [email j.doe.12@mail3.example.org] about it", "contact [email admin@intranet] for access",
    "send it to [email root@localhost] please", "from [email b_4@post.example.net] yesterday", "ask [email info@büro.example] for help",
    "host [ip 10.0.12.7] is down", "ping [ip 192.168.1.254] again", "server [ip 172.16.0.9:8080] answered", "from [ip 203.0.113.77] at night",
    "paid with card [card 4111 1111 1111 1111] yesterday", "card [card 5500-0000-0000-0004] expired", "number [card 4012888888881881] on file",
    "visa [card 4111.1111.1111.1111] charged", "card [card 4012/8888/8888/1881] refused",
    "version 3.", "License, Version 2.0.", "CC BY-NC 4.0.", "release 1.2.3 came out", "build 10.4.22.1875 failed", "version 4.12.300.7 is old",
    "on 2024-05-17 we met", "dated 17.05.2024 in town", "at 10:30 sharp", "born 12/08/1974 there", "from 1990-2005 he worked", "in 1987 it began",
    "it costs 12,500.00 in all", "about 3.5 percent", "chapter 12 page 345", "pages 120-135 of it", "rows 10 20 30 40 50", "order 100234 shipped",
    "isbn 978-3-16-148410-0 in print", "the code a1b2c3d4e5f6a7b8c9d0 is odd", 'value = "04dbebab91ab85687d33" here', "id 4111111111111112 unknown",
    "number 9807915762804490 there", "| 4026083977531332 |", "a total of 9,000,000 people", "room 101 and room 2b", "scores 3-1 and 2-2",
    "@ home", "follow @someone there", "5 @ 20 each", "population 1234567 in 2020", "item 12345678901234 sold", "case 2021-00045 closed",
    "serial 4929348385146306 noted", "lot 2390409500648960 again", "address 10.300.2.999 is no host", "1 2 3 4 5 6 7 8 9",
)


def luhn(digits: str) -> bool:
    """True when the last digit of a card number checks."""
    doubled = [int(digit) * (1 + at % 2) for at, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(len(short := part.lstrip("0")) <= 3 and int(short or 0) <= 255 for part in text.split("."))


def scan(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost and non-overlapping per kind, ordered by kind and start."""
    found = []
    done, sign = 0, text.find("@")
    while sign >= 0:  # grows each address from its at sign, so long texts take linear time
        before = text[done:sign]
        start = done + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            found.append(Span("email", start, domain.end()))
        done = domain.end() if domain else sign + 1
        sign = text.find("@", done)
    found += [Span("ip", m.start(), m.end()) for m in IP.finditer(text) if _is_ip(m[0])]
    for m in CARD.finditer(text):
        if 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(Span("card", m.start(), m.end()))
    return found + [Span("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def _core(word: str) -> tuple[int, int]:
    """Start and end of a word without the punctuation around it."""
    start = len(word) - len(word.lstrip("\"'([{<|=:;,.!?"))
    if start and word[start - 1] == "(" and ")" in word[start:]:
        start -= 1
    return start, max(start, len(word.rstrip("\"']}>|=:;,.!?")))


def word_features(word: str, before: str, run_digits: str) -> list[str]:
    """Shape features of a word in a run whose digits are ``run_digits``; ``before`` is the word ahead of the run."""
    core = word[slice(*_core(word))]
    shape = re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", core))
    digits = _digits(core)
    features = [
        "bias", f"shape:{shape[:24]}", "short:" + re.sub(r"(.)\1+", r"\1", shape)[:24], f"digits:{min(len(digits), 20)}",
        f"run:{min(len(run_digits), 20)}", f"before:{before.strip('.,:;').lower()}", f"first:{shape[:1]}",
    ]
    if 16 <= len(run_digits) <= 19:
        features.append(f"check:{luhn(run_digits)}")
    if re.fullmatch(r"9+(\.9+){3}(:9+)?", shape):
        features.append(f"octets:{_is_ip(core.split(':')[0])}")
    return features


def _runs(text: str) -> list[list[tuple[int, int]]]:
    """Stretches of neighbouring words that hold a digit or an at sign."""
    runs: list[list[tuple[int, int]]] = []
    for m in MARKED_WORD.finditer(text):
        if runs and not text[runs[-1][-1][1] : m.start()].strip():
            runs[-1].append(m.span())
        else:
            runs.append([m.span()])
    return runs


def _run_features(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    ahead = text[max(0, run[0][0] - 40) : run[0][0]].split()
    digits = _digits(text[run[0][0] : run[-1][1]][:80])
    return [word_features(text[start:end], ahead[-1] if ahead else "", digits) for start, end in run]


class Model(NamedTuple):
    """The trained fields: one for words with a digit or an at sign, one for names and street addresses."""

    marked: crf.ChainModel
    named: crf.ChainModel


def train() -> Model:
    return Model(_train_marked(), names.train())


@cache
def _train_marked(labelled: Sequence[str] = LABELLED) -> crf.ChainModel:
    """Train the field from lines that mark personal data as ``[kind words]``."""
    sequences, tags = [], []
    for line in labelled:
        text, marks = "", []
        for part in re.split(r"(\[[a-z]+ [^\]]+\])", line):
            if marked := re.fullmatch(r"\[([a-z]+) ([^\]]+)\]", part):
                marks.append((len(text), len(text) + len(marked[2]), marked[1]))
                part = marked[2]
            text += part
        for run in _runs(text):
            sequences.append(_run_features(text, run))
            tags.append([next((kind for a, b, kind in marks if a < end and start < b), OUTSIDE) for start, end in run])
    return crf.train(sequences, tags, OUTSIDE)


def _merged(spans: list[Span]) -> list[list[int]]:
    """The stretches that the spans cover, in order and apart."""
    merged: list[list[int]] = []
    for _, start, end, _ in sorted(spans, key=lambda span: span.start):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def _overlaps(taken: list[list[int]], start: int, end: int) -> bool:
    at = bisect_left(taken, end, key=lambda stretch: stretch[0])
    return at > 0 and taken[at - 1][1] > start


def find_in_texts(texts: list[str], model: Model) -> list[list[Span]]:
    """All personal data of each text, ordered by kind and start; added spans never overlap those of the patterns."""
    runs = [(at, run) for at, text in enumerate(texts) for run in _runs(text)]
    paths = model.marked.decode([np.stack([model.marked.scores(row) for row in _run_features(texts[at], run)]) for at, run in runs])
    found = [scan(text) for text in texts]
    taken = [_merged(spans) for spans in found]
    for (at, run), path in zip(runs, paths):
        cores = [(start + a, start + b) for start, end in run for a, b in [_core(texts[at][start:end])]]
        free = [0 if label and _overlaps(taken[at], *core) else label for label, core in zip(path, cores)]
        for label, words in groupby(range(len(run)), key=free.__getitem__):
            if not label:
                continue
            members = list(words)
            start, end = cores[members[0]][0], cores[members[-1]][1]
            if start < end:
                found[at].append(Span(model.marked.labels[label], start, end, False))
    for spans, named in zip(found, names.find_names(texts, model.named)):
        covered = _merged(spans)
        spans += [span for span in named if not _overlaps(covered, span.start, span.end)]
    return [sorted(spans, key=lambda span: (ALL_KINDS.index(span.kind), span.start, span.end)) for spans in found]


def mask(text: str, spans: list[Span]) -> str:
    """The text with each stretch of personal data replaced by its kind, as in ``<EMAIL>``."""
    kinds = {span.start: span.kind for span in reversed(spans)}
    parts, at = [], 0
    for start, end in _merged(spans):
        parts += [text[at:start], f"<{kinds[start].upper()}>"]
        at = end
    return "".join([*parts, text[at:]])


def find_personal_data(text: str | Column, model: Model) -> Column:
    """Array of spans per text (null and empty texts: none)."""

    def make():
        return lambda texts: [span_array(find_in_texts(texts, model))]

    return text_column(make, f"spans {SPANS}", text)["spans"]


def mask_personal_data(text: str | Column, model: Model) -> Column:
    """The texts with personal data masked (null becomes the empty text)."""

    def make():
        return lambda texts: [pa.array([mask(t, spans) for t, spans in zip(texts, find_in_texts(texts, model))], pa.string())]

    return text_column(make, "masked string", text)["masked"]
