"""Load generation: key pools and synthetic completed calls, repeatable from a seed.

Every random draw is a hash of (seed, row number, draw name), so the same
parameters give the same rows on any cluster and under any partitioning, and a
stream can resume a generated sequence at any row. Draws of a whole number in
``lo..hi`` take the hash modulo the range size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.operators.sequence import number_records

# Calls per block that share one wait boost and one length boost.
BOOST_BLOCK = 1000
# Milliseconds between consecutive generated calls (50 calls per second).
CALL_SPACING_MS = 20
# Default first Enter instant: 2026-03-02 00:00:00 UTC.
DEFAULT_START_MS = 1772409600000
# Largest pool that is shipped whole to every task for the key lookup.
BROADCAST_POOL_LIMIT = 1_000_000


def check_percent(percent: int) -> int:
    if isinstance(percent, bool) or not isinstance(percent, int) or not 0 <= percent <= 100:
        raise ValueError(f"percent must be a whole number from 0 to 100, got {percent!r}")
    return percent


def key_share(key: Column) -> Column:
    """A stable number 0..99 for a key, from the first 8 hex digits of its MD5."""
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % 100).cast("int")


def key_pool(keys: DataFrame, key_col: str, name: str, percent: int = 100) -> DataFrame:
    """Distinct non-empty keys, each marked available for a ``percent`` share of keys.

    ``available`` depends only on the key and ``percent``: none at 0, all at
    100, and raising ``percent`` never withdraws a key.
    """
    check_percent(percent)
    distinct = keys.select(F.col(key_col).alias(name)).where(F.col(name).isNotNull() & (F.col(name) != "")).distinct()
    return distinct.withColumn("available", key_share(F.col(name)) < F.lit(percent))


def draw(seed: int, row: Column, tag: str, lo: int, hi: int) -> Column:
    """Whole number in ``lo..hi`` drawn from (seed, row, tag)."""
    h = F.xxhash64(F.lit(seed).cast("long"), row.cast("long"), F.lit(tag))
    return (F.pmod(h, F.lit(hi - lo + 1).cast("long")) + F.lit(lo)).cast("long")


def calls_from_numbers(numbers: DataFrame, seed: int, start_ms: int = DEFAULT_START_MS, col: str = "call_no") -> DataFrame:
    """Completed calls for rows of call numbers.

    Blocks of 1,000 consecutive calls share a wait boost ``bw`` and a length
    boost ``bd`` (1..5). Company is 1..5, operators = 500 div bw, calls enter
    20 ms apart from ``start_ms``, the wait is (0..5) x bw minutes and the
    length (1..12) x bd minutes.
    """
    n = F.col(col)
    block = F.floor(n / F.lit(BOOST_BLOCK))
    bw = draw(seed, block, "wait_boost", 1, 5)
    bd = draw(seed, block, "length_boost", 1, 5)
    enter = F.lit(start_ms).cast("long") + n * F.lit(CALL_SPACING_MS)
    handling = enter + F.lit(60000) * draw(seed, n, "wait", 0, 5) * bw
    ended = handling + F.lit(60000) * draw(seed, n, "length", 1, 12) * bd
    return numbers.select(
        n.cast("long").alias("call_no"),
        draw(seed, n, "company", 1, 5).alias("company_id"),
        F.floor(F.lit(500) / bw).cast("long").alias("operators"),
        enter.alias("enter_ms"),
        handling.alias("handling_ms"),
        ended.alias("ended_ms"),
    )


def generate_calls(spark: SparkSession, n: int, seed: int = 0, start_ms: int = DEFAULT_START_MS) -> DataFrame:
    """``n`` generated calls numbered 0..n-1 (see ``calls_from_numbers``)."""
    return calls_from_numbers(spark.range(n).withColumnRenamed("id", "call_no"), seed, start_ms)


class IndexedPool:
    """Available keys of a pool numbered 0..size-1 in key order, for uniform draws."""

    def __init__(self, pool: DataFrame, key_col: str):
        available = pool.where("available").select(key_col)
        numbered = number_records(available, key_col, name="key_index", start=0)
        self.key_col = key_col
        self.size = numbered.count()
        self.table = numbered

    def lookup(self, rows: DataFrame, seed: int, row_col: str, tag: str, out: str) -> DataFrame:
        """Give every row a key drawn uniformly, with replacement, from (seed, row, tag)."""
        if self.size == 0:
            raise ValueError("the key pool has no available key to draw from")
        picked = rows.withColumn("_key_index", draw(seed, F.col(row_col), tag, 0, self.size - 1))
        table = self.table.select(F.col("key_index").alias("_key_index"), F.col(self.key_col).alias(out))
        if self.size <= BROADCAST_POOL_LIMIT:
            table = F.broadcast(table)
        return picked.join(table, "_key_index").drop("_key_index")


def assign_keys(calls: DataFrame, pool: DataFrame, key_col: str, seed: int, out: str, tag: str) -> DataFrame:
    """Draw a key for every call from the pool's available keys (see ``IndexedPool``)."""
    return IndexedPool(pool, key_col).lookup(calls, seed, "call_no", tag, out)
