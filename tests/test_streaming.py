"""Streaming behaviour: watermarks and late rows, closed windows, restarts from checkpoints."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from callstream.operators.windows import window_aggregate
from callstream.streaming import jobs
from callstream.streaming.runner import drain, file_sink
from tests.helpers import FEED_SCHEMA, at, call_line, ms


def _add_file(spark, folder, rows, schema, stamp):
    """Write one Parquet file into ``folder`` with modification time ``stamp``."""
    tmp = f"{folder}_staging_{stamp}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(tmp):
        if name.endswith(".parquet"):
            target = os.path.join(folder, f"part-{stamp:05d}.parquet")
            os.rename(os.path.join(tmp, name), target)
            os.utime(target, (1_700_000_000 + stamp, 1_700_000_000 + stamp))


def test_late_rows_and_closed_windows(spark, scratch):
    source = f"{scratch}/source"
    for i, times in enumerate([[1, 4], [8], [2], [3, 9], [13]]):
        _add_file(spark, source, [(at(t), 1) for t in times], "t timestamp, x int", i)
    stream = spark.readStream.schema("t timestamp, x int").option("maxFilesPerTrigger", 1).parquet(source)
    counts = window_aggregate(stream, "t", "5 seconds", [], [("x", "count")], watermark="2 seconds")
    drain(file_sink(counts, f"{scratch}/out", f"{scratch}/ck"))
    got = {r.window_start: r.count_x for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {at(0): 3, at(5): 2}


def _feed_rows(start_id, arrivals):
    return [(start_id + i, "calls-east", at(a), call_line(company=1 + i % 2, enter=0, handling=60000 * (i % 3), ended=240000))
            for i, a in enumerate(arrivals)]


def test_kpi_stream_restart_neither_repeats_nor_loses(spark, scratch):
    tables = f"{scratch}/tables"
    table = f"{tables}/call_feed.parquet"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _add_file(spark, table, _feed_rows(1, [0.5, 1.0, 4.0, 7.5]), FEED_SCHEMA, 0)
    first = jobs.call_kpis_stream(spark, tables, out_dir=out, checkpoint=ck)
    assert {r.window_start for r in first.collect()} == {at(0)}
    _add_file(spark, table, _feed_rows(10, [8.0, 11.0, 12.5, 21.0]), FEED_SCHEMA, 1)
    second = jobs.call_kpis_stream(spark, tables, out_dir=out, checkpoint=ck)
    windows = [(r.window_start, r.company_id) for r in second.collect()]
    assert len(windows) == len(set(windows))
    assert {w for w, _ in windows} == {at(0), at(5), at(10)}


def test_number_lines_stream_continues_after_restart(spark, scratch):
    tables = f"{scratch}/tables"
    table = f"{tables}/call_feed.parquet"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _add_file(spark, table, _feed_rows(1, [0, 1, 2]), FEED_SCHEMA, 0)
    jobs.number_lines_stream(spark, tables, out_dir=out, checkpoint=ck)
    _add_file(spark, table, _feed_rows(4, [3, 4]), FEED_SCHEMA, 1)
    _add_file(spark, table, _feed_rows(6, [5]), FEED_SCHEMA, 2)
    result = jobs.number_lines_stream(spark, tables, out_dir=out, checkpoint=ck)
    assert sorted((r.seq, r.record_id) for r in result.collect()) == [(i, i) for i in range(1, 7)]


def test_count_stream_continues_after_restart(spark, scratch):
    tables = f"{scratch}/tables"
    table = f"{tables}/call_feed.parquet"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _add_file(spark, table, _feed_rows(1, [0, 1, 2]), FEED_SCHEMA, 0)
    assert jobs.count_records_stream(spark, tables, out_dir=out, checkpoint=ck).first().records == 3
    _add_file(spark, table, _feed_rows(4, [3, 4]), FEED_SCHEMA, 1)
    assert jobs.count_records_stream(spark, tables, out_dir=out, checkpoint=ck).first().records == 5


def test_stamp_and_echo_and_relay(spark, scratch):
    tables = f"{scratch}/tables"
    # Made-up lines, one of them deliberately broken and one empty.
    rows = [(1, "calls-east", at(0), call_line()), (2, "calls-west", at(1), "PING"), (3, "calls-east", at(2), "")]
    _add_file(spark, f"{tables}/call_feed.parquet", rows, FEED_SCHEMA, 0)
    stamped = jobs.stamp_arrival(spark, tables)
    assert stamped.select(F.countDistinct("processed_at")).first()[0] == 1 and stamped.count() == 3
    echoed = jobs.echo_feed(spark, tables, console=False)
    assert sorted(r.value for r in echoed.collect()) == sorted(r[3] for r in rows)
    records = jobs.line_relay_to_topic(spark, tables)
    assert sorted(bytes(r.value).decode() for r in records.collect()) == sorted(r[3] for r in rows)
    assert {r.key for r in records.collect()} == {None} and {r.topic for r in records.collect()} == {"calls"}
    relayed = jobs.json_relay_to_topic(spark, tables)
    assert [r.record_id for r in relayed.collect()] == [1]


def test_generated_stream_equals_batch_prefix(spark, scratch):
    tables = f"{scratch}/tables"
    phones = spark.createDataFrame([(i, f"(731) 555-01{i:02d}") for i in range(30)], "line_no long, value string")
    phones.coalesce(1).write.parquet(f"{tables}/phone_book.parquet")
    from callstream.plans.generation import generate_call_feed

    streamed = jobs.generate_call_stream(spark, tables, n=120, rate=50, seed=3)
    batch = generate_call_feed(spark, tables, n=120, seed=3)
    assert streamed.count() == 120
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_generated_stream_resumes_call_numbers(spark, scratch):
    tables = f"{scratch}/tables"
    phones = spark.createDataFrame([(i, f"(731) 555-02{i:02d}") for i in range(10)], "line_no long, value string")
    phones.coalesce(1).write.parquet(f"{tables}/phone_book.parquet")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    first = jobs.generate_call_stream(spark, tables, n=70, rate=50, out_dir=out, checkpoint=ck)
    assert sorted(r.call_no for r in first.collect()) == list(range(70))
    both = jobs.generate_call_stream(spark, tables, n=200, rate=50, out_dir=out, checkpoint=ck)
    assert sorted(r.call_no for r in both.collect()) == list(range(200))


def test_event_time_stream_drops_and_counts_late_lines(spark, scratch, caplog):
    import logging

    tables = f"{scratch}/tables"
    table = f"{tables}/call_feed.parquet"
    def line(i, entered):
        return (i, "calls-east", at(entered + 1), call_line(company=1, enter=ms(entered), handling=ms(entered), ended=ms(entered)))

    # Spark drops a row behind the watermark that the previous micro-batch set, so the late line
    # comes two files after the one that moved the watermark to 30 - 10 = 20 s.
    _add_file(spark, table, [line(1, 0), line(2, 3), line(3, 30)], FEED_SCHEMA, 0)
    _add_file(spark, table, [line(4, 31)], FEED_SCHEMA, 1)
    _add_file(spark, table, [line(5, 1), line(6, 32)], FEED_SCHEMA, 2)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    with caplog.at_level(logging.WARNING, logger="callstream.streaming.runner"):
        got = jobs.call_kpis_event_time_stream(
            spark, tables, out_dir=out, checkpoint=ck, delay="10 seconds", max_files_per_trigger=1
        )
    assert [(r.window_start, r.min_operators) for r in got.collect()] == [(at(0), 166)]
    assert any("dropped 1 late rows" in m for m in caplog.messages)
