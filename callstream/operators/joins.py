"""Interval join: match rows of two feeds on a key when the right time falls in a range.

A plain join on the key alone would pair every left row of a busy key with
every right row of it before the time test, which is quadratic in the size of
the busiest key. ``interval_join`` adds a time bucket to the equality key: the
left row goes to the bucket of its time, the right row to every bucket its
range can reach (two when the bucket is at least as wide as the range). Each
matching pair meets in exactly one bucket, so rows are never doubled, and the
work per bucket is bounded by the rows of one key within about twice the range.
The same plan runs on streams, where watermarks on both sides bound the state.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _millis(ms: int) -> Column:
    return F.lit(datetime.timedelta(milliseconds=ms))


def _bucket(ts: Column, width_ms: int) -> Column:
    return F.floor(F.unix_millis(ts) / F.lit(width_ms)).cast("long")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    lower_ms: int = 0,
    upper_ms: int = 2000,
    how: str = "left_outer",
    bucket_ms: int | None = None,
) -> DataFrame:
    """Join rows whose keys are equal and whose times satisfy
    ``left_time + lower_ms <= right_time <= left_time + upper_ms`` (both ends included).

    Every matching pair is returned; with ``how="left_outer"`` a left row without
    a match appears once, padded with nulls. Times are timestamps. The bucket
    width defaults to the length of the range (at least one millisecond).
    """
    if upper_ms < lower_ms:
        raise ValueError("upper_ms must not be below lower_ms")
    width = bucket_ms or max(upper_ms - lower_ms, 1)
    lo = F.col(f"_l.{left_time}") + _millis(lower_ms)
    hi = F.col(f"_l.{left_time}") + _millis(upper_ms)
    # The left row's range starts in bucket floor((t + lower) / width); the right
    # row is copied to its own bucket and each earlier bucket its range can start in.
    reach = -(-(upper_ms - lower_ms) // width) + 1
    l = left.withColumn(
        "_bucket", _bucket(F.col(left_time) + _millis(lower_ms), width)
    ).alias("_l")
    r = right.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                _bucket(F.col(right_time), width) - F.lit(reach - 1).cast("long"),
                _bucket(F.col(right_time), width),
            )
        ),
    ).alias("_r")
    cond = (
        (F.col(f"_l.{left_key}") == F.col(f"_r.{right_key}"))
        & (F.col("_l._bucket") == F.col("_r._bucket"))
        & (F.col(f"_r.{right_time}") >= lo)
        & (F.col(f"_r.{right_time}") <= hi)
    )
    joined = l.join(r, cond, how)
    left_cols = [F.col(f"_l.{c}") for c in left.columns]
    right_cols = [F.col(f"_r.{c}") for c in right.columns if c not in left.columns]
    return joined.select(*left_cols, *right_cols)
