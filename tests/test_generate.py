"""Key pools and generated calls: properties the load generator promises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callstream.operators import generate as gen


def _keys(spark, n):
    return spark.range(n).select(F.format_string("k%06d", "id").alias("key"))


def test_key_pool_properties(spark):
    keys = _keys(spark, 4000).union(spark.createDataFrame([("",), ("k000001",)], "key string"))
    shares = {}
    for pct in (0, 10, 35, 100):
        pool = gen.key_pool(keys, "key", "key", pct)
        shares[pct] = {r.key for r in pool.where("available").collect()}
        assert pool.count() == 4000
    assert shares[0] == set() and len(shares[100]) == 4000
    assert shares[10] <= shares[35] <= shares[100]
    assert abs(len(shares[35]) / 4000 - 0.35) <= 0.03


@pytest.mark.parametrize("bad", [-1, 101, 50.5, True, "10"])
def test_key_pool_rejects_percent(spark, bad):
    with pytest.raises(ValueError):
        gen.key_pool(_keys(spark, 3), "key", "key", bad)


def test_generate_calls_ranges_and_repeatability(spark):
    a = gen.generate_calls(spark, 5000, seed=7)
    b = gen.calls_from_numbers(spark.range(0, 5000, numPartitions=13).withColumnRenamed("id", "call_no"), seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    assert {r.company_id for r in rows} == {1, 2, 3, 4, 5}
    assert {r.operators for r in rows} <= {500, 250, 166, 125, 100}
    for r in rows:
        assert r.enter_ms == gen.DEFAULT_START_MS + 20 * r.call_no
        wait, length = (r.handling_ms - r.enter_ms) / 60000, (r.ended_ms - r.handling_ms) / 60000
        assert wait == int(wait) and 0 <= wait <= 25 and 1 <= length <= 60
    per_block = {}
    for r in rows:
        per_block.setdefault(r.call_no // 1000, set()).add(r.operators)
    assert all(len(v) == 1 for v in per_block.values())
    assert gen.generate_calls(spark, 50, seed=8).collect() != gen.generate_calls(spark, 50, seed=7).collect()


def test_assign_keys_draws_available_keys(spark):
    pool = gen.key_pool(_keys(spark, 50), "key", "key", 40)
    allowed = {r.key for r in pool.where("available").collect()}
    calls = gen.generate_calls(spark, 3000, seed=1)
    picked = gen.assign_keys(calls, pool, "key", 1, "phone", "phone")
    got = picked.collect()
    assert len(got) == 3000 and {r.phone for r in got} <= allowed
    assert len({r.phone for r in got}) == len(allowed)
    again = gen.assign_keys(calls.repartition(7), pool, "key", 1, "phone", "phone")
    assert sorted((r.call_no, r.phone) for r in again.collect()) == sorted((r.call_no, r.phone) for r in got)


def test_assign_keys_empty_pool_fails(spark):
    pool = gen.key_pool(_keys(spark, 10), "key", "key", 0)
    with pytest.raises(ValueError, match="no available key"):
        gen.assign_keys(gen.generate_calls(spark, 5), pool, "key", 0, "phone", "phone")
