"""Token ids and counts of long texts, unit by unit, as the ``tokenizers`` library gives them.

A tokenizer that first splits a text into units (words, or pre-tokens with their
leading space) encodes each unit by itself. So a text's ids are those of its
units, and a unit met before needs no second encoding.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

MEMORY_UNITS = 400_000  # about 100 MB in each worker process
MEMORY_CHARS = 48

# The split pattern of byte-level tokenizers, for texts without the characters in UNSETTLED: those that Python's
# character classes, or its Unicode version, may sort differently.
PRE_TOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
UNSETTLED = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u0530\u2010-\u2050\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]")
CLOSING = re.compile(r"[.,](?=\s)(?<=[^\W_\u0130].)")  # U+0130 ends in a combining mark when folded

# A tokenizer with these rules lower-cases a word of these characters, and splits it into these parts.
WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
}
PLAIN_WORD = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
WORD_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")

# Byte-level vocabularies write a byte as the character of that number, or as one from 256 on where that is none to be seen.
HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: 256 + place for place, byte in enumerate(HIDDEN_BYTES)}


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Units:
    """Splits texts into units that the tokenizer at ``path`` encodes independently."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        splitter, added = settings["pre_tokenizer"], settings["added_tokens"]
        if any(token[flag] for token in added for flag in ("lstrip", "rstrip", "single_word")):
            raise ValueError(f"{path}: added tokens that depend on their surroundings are not supported")
        self.byte_level = splitter["type"] == "ByteLevel"
        if self.byte_level and (settings["normalizer"] or splitter["add_prefix_space"] or not splitter["use_regex"]):
            raise ValueError(f"{path}: only plain byte-level splitting is supported")
        if not self.byte_level and not splitter["pretokenizers"][0].get("invert"):
            raise ValueError(f"{path}: only tokenizers that drop white space are supported")
        self.folds = '"Lowercase"' in json.dumps(settings["normalizer"])
        self.added = re.compile("(" + "|".join(re.escape(token["content"]) for token in added) + ")") if added else None
        self.merges = self.tokenizer.model if all(settings[part] == rules for part, rules in WORD_RULES.items()) else None

    def __call__(self, text: str) -> list[str]:
        if not self.byte_level:
            return self._words(text)
        parts = self.added.split(text) if self.added else [text]
        units = self._pre_tokens(parts[0])
        for at in range(1, len(parts), 2):
            units += [parts[at], *self._pre_tokens(parts[at + 1])]
        return units

    def _words(self, text: str) -> list[str]:
        """Words with added tokens left inside. Case is folded as the tokenizer does, and a comma or full stop
        that closes a word stands alone, so that fewer different words come up."""
        folded = text.encode("utf-8").lower().decode("utf-8")  # A-Z only
        if self.folds and not (self.added and self.added.search(folded)):
            text = folded
        return CLOSING.sub(r" \g<0>", text).replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")

    def _pre_tokens(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return PRE_TOKENS.findall(text)

    def encode(self, unit: str) -> list[int]:
        """The ids of a unit. The parts of a plain word go straight to the tokenizer's merges."""
        if self.merges and PLAIN_WORD.fullmatch(unit) and not (self.added and self.added.search(unit)):
            parts = WORD_PARTS.findall(unit.lower())
            if not unit.isascii():
                parts = [part.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS) for part in parts]
            return [token.id for part in parts for token in self.merges.tokenize(part)]
        return self.tokenizer.encode(unit, add_special_tokens=False).ids


class UnitIds(dict):
    """Unit to its token ids as little-endian bytes; remembers a bounded number of short units."""

    def __init__(self, path: str, dtype: str) -> None:
        self.split, self.dtype = Units(path), dtype

    def __missing__(self, unit: str) -> bytes:
        ids = np.array(self.split.encode(unit) if unit else [], self.dtype).tobytes()
        if len(self) < MEMORY_UNITS and len(unit) <= MEMORY_CHARS:
            self[unit] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))


@cache  # one per worker process, so tasks share what has been encoded
def unit_ids(path: str, dtype: str = "<u4") -> UnitIds:
    return UnitIds(path, dtype)


BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file (base64 token and rank per line)."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})


# Runs of white space that the encoding's own pattern cannot take in one piece.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}+")


def _encode_ordinary(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, in which special tokens are ordinary text.

    A long run of white space is encoded by itself. Its last character belongs to the
    word that follows, if one does, as in the encoding's pattern.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        done = end
    return ids + encoding.encode_ordinary(text[done:]) if done else encoding.encode_ordinary(text)


def text_encoder(path: str, dtype: str) -> Callable[[str], bytes]:
    """Text to its token ids as little-endian bytes, by a ``.tiktoken`` rank file or a ``tokenizers`` JSON file."""
    if path.endswith(".tiktoken"):
        encoding = byte_level_encoding(path)
        return lambda text: np.array(_encode_ordinary(encoding, text), dtype).tobytes()
    return unit_ids(path, dtype).text_ids
