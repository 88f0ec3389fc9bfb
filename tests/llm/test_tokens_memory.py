"""New words are encoded cheaply, and those that a tokenizer remembers take a bounded part of a worker's memory."""

from __future__ import annotations

import sys

from callstream.llm.tokens import UnitIds, Units, tokenizer_path


def test_remembered_words_stay_small(monkeypatch):
    memory = UnitIds(tokenizer_path("word_bpe_49k.json"), "<u4")
    monkeypatch.setattr(memory.split, "encode", lambda unit: [1, 2, 3])
    for number in range(900_000):  # made-up words
        memory[f"w{number:07d}"]
    assert sys.getsizeof(memory) + sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in memory.items()) < 110 << 20


def test_plain_words_go_straight_to_the_merges():
    units = Units(tokenizer_path("word_bpe_49k.json"))
    library = units.tokenizer
    words = ["hestsh$$$", "Évieux", "don't", "'Tis", "''s", "x86_64", "straße,!!", "×", "a×b", "<|x|>", "12,5", "ÀÖØÞàöøÿ~"]  # some made up
    expected = [library.encode(word, add_special_tokens=False).ids for word in words]
    assert [units.encode(word) for word in words] == expected
    special = "a<|endoftext|>b"
    assert units.encode(special) == library.encode(special, add_special_tokens=False).ids
    units.tokenizer = None  # normalizing and splitting again costs most of the time
    assert [units.encode(word) for word in words if "×" not in word] == [ids for word, ids in zip(words, expected) if "×" not in word]
