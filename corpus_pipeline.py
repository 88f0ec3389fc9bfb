"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the documents that the stage before it kept and returns the next
ones with the same columns (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``); the last one returns packed training sequences. Every stage's output
is written as Parquet to the shared folder and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.llm import decontaminate, language, packing, personal_data, simhash
from callstream.llm.tokens import tokenizer_path
from callstream.session import run_folder
from callstream.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
CAPACITY = 2048
BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of bounded size: 10,000 long texts at once fill an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language; texts without letters (null and empty ones too) are left out."""
    bound_batches(spark)
    model = language.train(docs)
    if model is None:  # nothing to learn from: only texts without letters can be told
        return docs.select(*COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(*COLUMNS, language.detect_language("text", model)["language"].alias("found"))
    return found.where(F.col("found") != language.UNDETERMINED).withColumn("lang", F.col("found")).select(*COLUMNS)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` of their own, as ids may be missing or repeated.

    They are written to the shared folder, so that every later read sees the same keys.
    """
    folder = run_folder(spark, "corpus-rows")
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key")).write.parquet(folder)
    return spark.read.parquet(folder)


def without_rows(spark: SparkSession, rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``row_key`` is not in ``dropped``.

    The keys are written first. Spark then knows how few they are and sends them to the
    documents, instead of shuffling all texts to leave out some.
    """
    folder = run_folder(spark, "corpus-dropped")
    dropped.select("row_key").write.parquet(folder)
    return rows.join(spark.read.parquet(folder), "row_key", "left_anti").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    bound_batches(spark)
    rows = with_row_keys(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "row_key")
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "text"), shingle_words=4, max_distance=4, doc_id="place")
    return without_rows(spark, rows, groups.where("NOT (doc_id = component_id)").select("doc_id.row_key"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, also with other numbers, names or units."""
    bound_batches(spark)
    rows = with_row_keys(spark, docs)
    leaks = decontaminate.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), doc_id="row_key")
    return without_rows(spark, rows, leaks.select(F.col("doc_id").alias("row_key")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    bound_batches(spark)
    masked = docs.withColumn("text", personal_data.mask_personal_data("text", personal_data.train()))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of every document and its place in sequences of 2,048 tokens."""
    bound_batches(spark)
    pieces = packing.tokenize_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=0, capacity=CAPACITY)
    return packing.pack(pieces, CAPACITY, packing.plan_matching)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = run_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
