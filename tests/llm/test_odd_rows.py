"""Every corpus operator over null, empty, very long and repeated texts, nulls in all columns, and an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callstream.llm import (
    decontaminate, fill_middle, language, packing, periodic_runs, personal_data, queries, secret_scan, simhash, suffix_tree, token_counts,
    toxicity,
)
from callstream.llm.tokens import tokenizer_path
from callstream.llm.top_inner_products import top_inner_products
from tests.helpers import write_tables


def _benchmark(spark):
    return spark.createDataFrame([(1, "same words in here again"), (2, None), (None, "x")], "item_id long, text string")


def _pack(docs):
    pieces = packing.tokenize_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=0, capacity=64)
    return packing.pack(pieces, 64, packing.plan_matching).where("piece = 0")


def _toxicity(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.train(toxicity.labelled_sample(docs, labels), toxicity.learn_letters(docs))
    return docs.select(toxicity.score_toxicity("text", model))


ONE_ROW_EACH = {
    "toxicity": _toxicity,
    "fill in the middle": lambda docs: docs.select(fill_middle.fill_in_middle("text", "doc_id")),
    "periodic runs": lambda docs: docs.select(periodic_runs.periodic_runs("text")),
    "repeated stretches": queries.repeated_stretches,
    "language": lambda docs: docs.select(language.detect_language("text", language.train(docs))),
    "near duplicates": simhash.near_duplicates,
    "personal data": lambda docs: docs.select(personal_data.find_personal_data("text", personal_data.train())),
    "secrets": lambda docs: docs.select(secret_scan.find_secrets("text")),
    "token counts": lambda docs: docs.select(token_counts.count_tokens("text", tokenizer_path("byte_bpe_50k.json"))),
    "packing": _pack,
    "scores": lambda docs: suffix_tree.score_texts(docs.withColumn("learn", F.lit(True)), "learn"),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_result_per_row(odd_docs, name):
    assert len(ONE_ROW_EACH[name](odd_docs).collect()) == odd_docs.count()


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_empty_table(odd_docs, name):
    assert ONE_ROW_EACH[name](odd_docs.limit(0)).collect() == []


def test_leaks_in_odd_rows(spark, odd_docs):
    found = decontaminate.find_leaks(odd_docs, _benchmark(spark)).select("doc_id", "item_id").distinct().collect()
    assert sorted(map(tuple, found)) == [(5, 1), (6, 1)]
    assert decontaminate.find_leaks(odd_docs, _benchmark(spark).limit(0)).count() == 0
    assert decontaminate.find_leaks(odd_docs.limit(0), _benchmark(spark)).count() == 0


def test_vectors_with_nulls_ties_and_repeats(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 0.0]), (7, [None, 1.0]), (None, [1.0, 1.0]), (8, [-1.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, rank string")
    found = top_inner_products(vectors.where("vec_id = 1").union(vectors.where("vec_id = 1")), vectors, k=5)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 1, 2, 4096), (1, 2, 3, 4096), (1, 3, 8, -4096)]
    assert top_inner_products(vectors.limit(0), vectors).count() == 0


def test_pipeline_stages_on_odd_rows(spark, odd_docs, scratch):
    write_tables(spark, scratch, benchmark=_benchmark(spark), documents=odd_docs)
    docs = odd_docs
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(os.path.join(scratch, name))
        docs = spark.read.parquet(os.path.join(scratch, name))
        kept.append(sorted({r.doc_id for r in docs.select("doc_id").collect()}))
    assert kept == [[4, 5, 6, 7], [4, 5, 7], [4, 7], [4, 7], [4, 7]]
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == 2
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs.limit(0), scratch).count() == 0


def test_pipeline_keeps_clean_documents_without_an_id_of_their_own(spark, make_docs, scratch):
    leak = _benchmark(spark).first()["text"]
    texts = ["a plain text about old ships", "quite another story of two towns", "A plain text about old ships", leak]
    write_tables(spark, scratch, benchmark=_benchmark(spark))
    for doc_id in (None, 7):
        docs = make_docs(texts).withColumn("doc_id", F.lit(doc_id).cast("long"))
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
        assert sorted(r.text.lower() for r in kept.collect()) == sorted([*texts[:2], leak.lower()])
        kept = corpus_pipeline.drop_benchmark_leaks(spark, kept, scratch)
        assert sorted(r.text.lower() for r in kept.collect()) == sorted(texts[:2])
