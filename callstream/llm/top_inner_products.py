"""Exact top-k search by inner product, pruned block by block.

Candidate vectors are stored in blocks of similar ones, each with the largest and
smallest value of every component. For one query these give an upper bound of any
score in the block. A query visits blocks in order of their bounds, scores a block
through its stored vectors, and stops when the next bound falls below its k-th
best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 256
CHUNK_QUERIES = 8_192
CHUNK_VECTORS = 65_536
EXACT = 2.0**53  # up to here doubles hold every integer
LARGEST = 2.0**63  # scores are long integers


def _order(vectors: np.ndarray) -> np.ndarray:
    """An order that puts similar vectors next to each other: by the nearest of some pivots taken from them."""
    pivots = vectors[:: max(1, len(vectors) // 64)]
    scores = vectors @ pivots.T - (pivots**2).sum(axis=1) / 2
    return np.argsort(scores.argmax(axis=1), kind="stable")


def search_blocks(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query row, vector id, score) per query among vectors of another id, ties to the smaller id.

    All values are whole numbers held as doubles. Where a score could pass 2^53, scores are
    computed in integers, and blocks are only left out when their bound falls short by
    more than its rounding error.
    """
    largest = queries.shape[1] * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
    number = np.float64 if largest <= EXACT else np.int64
    slack = 0.0 if largest <= EXACT else largest * queries.shape[1] / EXACT
    order = _order(vectors)
    vectors, ids = vectors[order], ids[order]
    edges = np.arange(0, len(vectors), BLOCK_VECTORS)
    highest, lowest = np.maximum.reduceat(vectors, edges), np.minimum.reduceat(vectors, edges)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    bounds += slack
    queries, vectors = queries.astype(number, copy=False), vectors.astype(number, copy=False)
    kth = np.full(len(queries), -LARGEST, number)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, number))
    active = np.arange(len(queries))
    for turn in range(len(edges)):
        active = active[bounds[active, visits[active, turn]] >= kth[active]]
        if not len(active):
            break
        found = [best]
        block_of = visits[active, turn]
        by_block = np.argsort(block_of, kind="stable")
        for group in np.split(by_block, np.flatnonzero(np.diff(block_of[by_block])) + 1):
            rows, begin = active[group], edges[block_of[group[0]]]
            block, block_ids = vectors[begin : begin + BLOCK_VECTORS], ids[begin : begin + BLOCK_VECTORS]
            scores = queries[rows] @ block.T
            row, column = np.nonzero((scores >= kth[rows, None]) & (block_ids != query_ids[rows, None]))
            found.append((rows[row], block_ids[column], scores[row, column]))
        row, vector, score = map(np.concatenate, zip(*found))
        ranked = np.lexsort((vector, -score, row))
        row, vector, score = row[ranked], vector[ranked], score[ranked]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = row[rank < k], vector[rank < k], score[rank < k]
        full = rank == k - 1
        kth[row[full]] = score[full]
    return best


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, short ones padded with zeros."""
    values = column.combine_chunks()
    lengths = values.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(values), width))
    out[np.arange(width) < lengths[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    return out


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 20, scale: float = 64.0, vector_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k best vectors for every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Components become floor(scale * component); the score is their integer inner
    product, ties go to the smaller id. A query is never matched with its own id,
    and one that appears several times is answered once. Vectors that are null or
    hold a null or non-finite component take no part, nor do rows without an id.
    Components missing from the shorter of two vectors count as 0. Values so large
    that a score might not fit in 64 bits raise an error.

    Both sides are dealt into chunks of bounded size, and every query chunk meets
    every vector chunk in one task, which keeps the k best of each query.
    """
    queries = _whole(queries, vector_id, vector, scale).dropDuplicates(["id"])
    vectors = _whole(vectors, vector_id, vector, scale)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_queries, n_vectors = queries.count(), vectors.count()
    query_chunks = max(1, -(-n_queries // CHUNK_QUERIES))
    vector_chunks = max(1, -(-n_vectors // CHUNK_VECTORS), min(cores, -(-n_vectors // 1024)))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")

    left = queries.select(dealt(query_chunks).alias("q"), every(vector_chunks).alias("v"), "id", "vector")
    right = vectors.select(every(query_chunks).alias("q"), dealt(vector_chunks).alias("v"), "id", "vector")

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        rows = vector = score = np.zeros(0, np.int64)
        if len(asked) and len(stored):
            width = max(table["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for table in (asked, stored))
            query_ids = asked["id"].to_numpy()
            wanted, vectors = _matrix(asked["vector"], width), _matrix(stored["vector"], width)
            if width * np.abs(wanted).max(initial=0) * np.abs(vectors).max(initial=0) >= LARGEST:
                raise ValueError("vector components are so large that a score may not fit in 64 bits")
            rows, vector, score = search_blocks(wanted, query_ids, vectors, stored["id"].to_numpy(), k)
            rows = query_ids[rows]
        return pa.table({"query_id": pa.array(rows, pa.int64()), "vec_id": pa.array(vector, pa.int64()), "score": pa.array(score.astype(np.int64))})

    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(search, "query_id long, vec_id long, score long")
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _whole(df: DataFrame, vector_id: str, vector: str, scale: float) -> DataFrame:
    """Ids and scaled vectors of the rows that take part."""
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    good = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN sorts above infinity
    return df.where(F.col(vector_id).isNotNull() & good).select(F.col(vector_id).cast("long").alias("id"), scaled.alias("vector"))
