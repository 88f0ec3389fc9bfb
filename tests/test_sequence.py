"""Numbering, counting and rebalancing."""

from __future__ import annotations

from pyspark.sql import functions as F

from callstream.operators.sequence import count_rows, number_records, rebalance


def test_number_records_ignores_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k"), F.col("id").alias("v"))
    expected = sorted((i + 1, k) for i, k in enumerate(sorted(r.k for r in base.collect())))
    for parts in (1, 3, 16):
        numbered = number_records(base.repartition(parts), "k", partitions=parts + 2)
        assert sorted((r.seq, r.k) for r in numbered.collect()) == expected


def test_number_records_start_and_empty(spark):
    df = spark.createDataFrame([(5,), (3,)], "k long")
    assert sorted(tuple(r) for r in number_records(df, "k", start=10).collect()) == [(3, 10), (5, 11)]
    assert number_records(df.where("k > 100"), "k").count() == 0


def test_count_and_rebalance(spark):
    df = spark.range(0, 10007).coalesce(1)
    assert count_rows(df).first().records == 10007
    spread = rebalance(df, 20)
    sizes = [r[1] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 20
    mean = sum(sizes) / 20
    assert all(abs(s - mean) <= 0.1 * mean for s in sizes)
    assert spread.count() == 10007


def test_number_records_with_adaptive_partitions(spark):
    base = spark.range(0, 3000).select((F.col("id") * 7 % 3001).alias("k"))
    got = sorted((r.seq, r.k) for r in number_records(base.repartition(5), "k").collect())
    assert got == [(i + 1, k) for i, k in enumerate(sorted(r.k for r in base.collect()))]


def test_running_max_before_with_a_hot_time(spark):
    import random

    from callstream.operators.sequence import running_max_before

    rnd = random.Random(3)
    rows = [(i, 7 if i % 3 == 0 else rnd.randint(0, 50), rnd.randint(-1000, 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, t long, v long").repartition(4)
    got = {r.id: r.max_before for r in running_max_before(df, "v", ["t", "id"]).collect()}
    best, expected = None, {}
    for i, t, v in sorted(rows, key=lambda r: (r[1], r[0])):
        expected[i] = best
        best = v if best is None else max(best, v)
    assert got == expected
