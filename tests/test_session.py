"""Session helpers: the shared folder and stream settings."""

from __future__ import annotations

from callstream.session import run_folder, shared_root, table_path
from callstream.streaming.runner import default_state_partitions, stream_session


def test_shared_root_comes_from_the_session(spark):
    root = shared_root(spark)
    assert root and run_folder(spark, "x").startswith(f"{root}/callstream/x-")
    assert run_folder(spark, "x") != run_folder(spark, "x")


def test_table_path():
    assert table_path("/data/feeds/", "call_feed") == "/data/feeds/call_feed.parquet"


def test_stream_session_restores_the_shuffle_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with stream_session(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert default_state_partitions(spark) == int(before)
