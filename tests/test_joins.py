"""Interval join: fixture cases and agreement with a brute-force pairing."""

from __future__ import annotations

import random

import pytest

from callstream.operators.joins import interval_join
from tests.helpers import at

LEFT = "key string, lt timestamp, lid int"
RIGHT = "rkey string, rt timestamp, rid int"


def _pairs(df):
    return sorted((r.lid, r.rid) for r in df.collect())


def test_fixture_case(spark):
    left = spark.createDataFrame([(str(k), at(0), k) for k in (1, 2, 3, 4)] + [("9", at(100), 9)], LEFT)
    right = spark.createDataFrame(
        [("1", at(0), 10), ("1", at(2), 11), ("2", at(3), 20), ("3", at(-1), 30), ("9", at(100), 90)], RIGHT
    )
    got = _pairs(interval_join(left, right, "key", "rkey", "lt", "rt", 0, 2000))
    assert got == [(1, 10), (1, 11), (2, None), (3, None), (4, None), (9, 90)]


def _brute(left_rows, right_rows, lower, upper):
    out = []
    for k, lt, lid in left_rows:
        hits = [rid for rk, rt, rid in right_rows if rk == k and lower <= (rt - lt).total_seconds() * 1000 <= upper]
        out += [(lid, h) for h in hits] or [(lid, None)]
    return sorted(out, key=lambda p: (p[0], -1 if p[1] is None else p[1]))


@pytest.mark.parametrize("lower,upper,bucket", [(0, 2000, None), (0, 2000, 700), (-1500, 2500, None), (0, 0, None), (0, 3000, 2000)])
def test_matches_brute_force(spark, lower, upper, bucket):
    rnd = random.Random(lower * 7 + upper + (bucket or 0))
    keys = ["hot"] * 6 + ["a", "b", "c"]
    left_rows = [(rnd.choice(keys), at(rnd.randint(0, 20000) / 1000), i) for i in range(80)]
    right_rows = [(rnd.choice(keys), at(rnd.randint(0, 20000) / 1000), 1000 + i) for i in range(120)]
    right_rows += [(left_rows[i][0], left_rows[i][1], 5000 + i) for i in range(10)]  # exact-bound ties
    left = spark.createDataFrame(left_rows, LEFT)
    right = spark.createDataFrame(right_rows, RIGHT)
    got = interval_join(left, right, "key", "rkey", "lt", "rt", lower, upper, bucket_ms=bucket)
    ordered = sorted(_pairs_with_none(got), key=lambda p: (p[0], -1 if p[1] is None else p[1]))
    assert ordered == _brute(left_rows, right_rows, lower, upper)


def _pairs_with_none(df):
    return [(r.lid, r.rid) for r in df.collect()]


def test_rejects_inverted_range(spark):
    df = spark.createDataFrame([("a", at(0), 1)], LEFT)
    with pytest.raises(ValueError):
        interval_join(df, df, "key", "key", "lt", "lt", 10, 0)
