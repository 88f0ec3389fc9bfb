"""Corpus jobs over whole tables; each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.llm import (
    decontaminate, fill_middle, language, packing, periodic_runs, personal_data, secret_scan, simhash, suffix_tree, token_counts,
    top_inner_products, toxicity,
)
from callstream.llm.spans import base_spans, count_kind, spans_text
from callstream.llm.tokens import tokenizer_path
from callstream.sources.tables import read_table


def held_out(doc_id: str, folds: int) -> Column:
    """True for the documents kept from training: one in ``folds``, by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table; one with fewer splits than cores is spread, in the same way each time it is read."""
    docs = read_table(spark, tables_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) < cores and docs.rdd.getNumPartitions() < cores:
        return docs.repartition(cores, "doc_id").sortWithinPartitions("doc_id")
    return docs


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model trained on four fifths of the labelled ones."""
    docs = documents(spark, tables_dir).withColumn("held_out", held_out("doc_id", 5))
    model = language.train(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.detect_language("text", model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"), "found.spans"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id of its near-duplicate group."""
    return simhash.near_duplicates(documents(spark, tables_dir), shingle_words=4, max_distance=4)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, as it stands or with other numbers, names or units."""
    return decontaminate.find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and digest of the plain finds, and all spans with encoded ones."""
    found = documents(spark, tables_dir).select("doc_id", secret_scan.find_secrets("text").alias("found"))
    return found.select(
        "doc_id", *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(spans_text(base_spans(F.col("found"))), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern finds, and all spans with the model's."""
    found = documents(spark, tables_dir).select(
        "doc_id", personal_data.find_personal_data("text", personal_data.train()).alias("found")
    )
    return found.select(
        "doc_id", *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(spans_text(base_spans(F.col("found"))), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens, in as few as can be."""
    pieces = packing.tokenize_pieces(documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"), end_id=0, capacity=2048)
    packed = packing.pack(pieces, 2048, packing.plan_matching)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of a token-id matrix of 2,048 columns, with segment ends and positions."""
    pieces = packing.tokenize_pieces(
        documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.tiktoken"), end_id=50256, capacity=2048, dtype="<u2"
    )
    return packing.sequence_matrix(packing.pack(pieces, 2048, packing.plan_best_fit_decreasing), 2048, pad_id=50256)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens("text", tokenizer_path("byte_bpe_50k.json"))
    return documents(spark, tables_dir).select("doc_id", counts.alias("c")).select(
        "doc_id", "c.n_bytes", "c.n_tokens", (F.col("c.n_tokens") > 512).alias("over_limit")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product of the scaled components."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_inner_products.top_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document beside a word-frequency score, both learned from nine tenths of them."""
    docs = documents(spark, tables_dir).withColumn("learned", ~held_out("doc_id", 10))
    return suffix_tree.score_texts(docs, "learned").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 5))
    model = toxicity.train(toxicity.labelled_sample(docs, labels), toxicity.learn_letters(docs))
    score = toxicity.score_toxicity("text", model)["score"]
    return docs.select("doc_id", held_out("doc_id", 5).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text: where it was cut, and digests of output and restored text."""
    docs = documents(spark, tables_dir).select("doc_id", fill_middle.fill_in_middle("text", "doc_id").alias("made"))
    made = docs.select("doc_id", "made.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document: its runs of repeating words, the one repeated most often, and digests of all runs and the collapsed text."""
    found = docs.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).select("doc_id", "found.*")

    def longer(best: Column, run: Column) -> Column:  # runs come by start and period, so the first of equals stays
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", F.aggregate("runs", none, longer)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


# What nearest_embeddings returns, stated plainly: every query against every vector.
NEAREST_EMBEDDINGS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, CAST(list_inner_product(CAST(q.v AS DOUBLE[]), CAST(d.v AS DOUBLE[])) AS BIGINT) AS score
    FROM whole q JOIN whole d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
