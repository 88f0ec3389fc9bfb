"""Document rows with the oddities that every corpus job must take."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, piece string"


@pytest.fixture()
def make_docs(spark):
    """Documents from texts, numbered from 0; two further columns clash with names that jobs return."""

    def make(texts, lang="en"):
        rows = [(i, t, lang, "web", len(t or ""), 0.5, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture()
def odd_docs(spark, make_docs):
    """Null, empty, blank, symbol-only, very long and repeated texts, a repeated row and nulls in every column."""
    docs = make_docs([None, "", " \n\t ", "?!", "one", "same words in here again", "same words in here again", "long text " * 30_000])
    repeated = docs.where("doc_id = 5")
    nulls = spark.createDataFrame([(None, None, None, None, None, None, None)], DOCS)
    return docs.union(repeated).union(nulls)
