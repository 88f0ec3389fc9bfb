"""Fill-in-the-middle texts, runs of repeating words and disguised toxic words, against plain restatements."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from callstream.llm import fill_middle, periodic_runs, queries, toxicity

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize("suffix_first", [0, 100])
def test_cut_texts_are_restored(spark, suffix_first):
    pick = random.Random(2)
    texts = ["".join(pick.choices(["a", "é😀", " ", "\n", "\x0b", "\x85", "<", "<P", "S>", "$1", "\\"], k=pick.randint(0, 30))) for _ in range(400)]
    texts += ["", None, " " * 1_000_000, "holds <M> itself", "word " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    made = rows.select("text", fill_middle.fill_in_middle("text", "id", percent=100, suffix_first_percent=suffix_first).alias("m")).select("text", "m.*")
    cut = 0
    for row in made.withColumn("restored", fill_middle.restore_text("output", "form")).collect():
        text = row.text or ""
        assert row.restored == text and row.n == len(UNITS.findall(text))
        assert (row.form == "plain") == (not text or any(m in text for m in fill_middle.MARKERS))
        if row.form != "plain":
            prefix, middle = text[: row.prefix_chars], text[row.prefix_chars :][: row.middle_chars]
            assert row.output.endswith(f"<M>{middle}") and f"<P>{prefix}<" in row.output
            assert len(UNITS.findall(prefix)) + len(UNITS.findall(middle)) <= row.n
            cut += 0 < row.middle_chars
    assert cut > 200


def _plain_runs(words, min_words=24, min_repeats=3):
    """Every period by itself: stretches in which words one period apart are equal, unless a divisor has the same stretch."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            same = any((start, length) == run[:2] and period % run[2] == 0 for run in found)
            if at > start and length >= max(min_words, min_repeats * period) and not same:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_search_over_every_period():
    pick = random.Random(1)
    total = 0
    for _ in range(400):
        texts = []
        for _ in range(pick.randint(0, 5)):
            words = []
            while len(words) < pick.choice([0, 30, 120]):
                unit = [pick.choice(pick.choice(["ab", "abcdef"])) for _ in range(pick.choice([1, 2, 3, 5, 9, 14]))]
                words += (unit * pick.randint(1, 12))[: pick.randint(1, 60)]
            texts.append(words)
        expected = [_plain_runs(words) for words in texts]
        assert [[tuple(run) for run in runs] for runs in periodic_runs.find_runs(texts)] == expected
        total += sum(map(len, expected))
    assert total > 100


def test_repeats_are_taken_out_and_the_most_repeated_run_is_named(spark, make_docs):
    texts = ["start " + "one two three " * 10 + "end", "x " * 24, "x " * 23, "a b " * 15 + "- " * 30, None]
    found = [tuple(r)[1:6] for r in queries.repeated_stretches(make_docs(texts)).orderBy("doc_id").collect()]
    nothing = (0, None, None, None, None)
    assert found == [(1, 1, 30, 3, 10_000), (1, 0, 24, 1, 24_000), nothing, (2, 30, 30, 1, 30_000), nothing]
    collapsed = make_docs(texts).select("doc_id", periodic_runs.periodic_runs("text")["collapsed"].alias("c")).orderBy("doc_id").collect()
    assert [r.c for r in collapsed] == ["start one two three end", "x", " ".join("x" * 23), "a b -", ""]


def test_disguised_words_are_restored_and_scored(spark, sf001):
    """The toxic words and their disguises are made up for the test or stand in the labelled documents."""
    docs = queries.documents(spark, sf001).select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    letters = toxicity.learn_letters(docs)
    restorer = toxicity.Restorer(letters)
    for disguised in ("1d10t", "i d i o t", "i.d.i.0.t", "IDIOOOOT", "id!ot"):
        assert restorer.restore(f"the {disguised}, and") == "the idiot, and"
    for plain in ("the and of 2026-03-02", "call +1 555 0100!", "one!! two!!", "a - b"):
        assert restorer.restore(plain) == plain
    model = toxicity.train(toxicity.labelled_sample(docs, labels), letters)
    texts = ["the 1d10t and m0r0n of the s t u p i d cl0wn", "the and of the that with", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    scores = [r.s for r in rows.select("id", toxicity.score_toxicity("text", model)["score"].alias("s")).orderBy("id").collect()]
    assert scores[0] > 0.5 > max(scores[1:])


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = queries.document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    shares = found.groupBy("toxic").agg(F.avg("predicted").alias("p")).where("toxic IS NOT NULL").collect()
    shares = {r.toxic: r.p for r in shares}
    assert shares[1] >= 0.85 and shares[0] <= 0.01
