"""Streams that stop at bad moments, stand still for long, or find their table replaced.

The events are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larkspur.streaming import events as streams

SCHEMA = pa.schema([
    ("event_time", pa.timestamp("us", tz="UTC")), ("event_type", pa.string()), ("product_id", pa.int64()),
    ("category_id", pa.int64()), ("category_code", pa.string()), ("brand", pa.string()),
    ("price", pa.float64()), ("user_id", pa.int64()), ("user_session", pa.string())])


def _write(path: str, first: int, count: int) -> None:
    start = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [{"event_time": start + dt.timedelta(minutes=i), "event_type": "view", "product_id": i,
             "category_id": 1, "category_code": None, "brand": None, "price": 0.1, "user_id": i % 5,
             "user_session": "s"} for i in range(first, first + count)]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), path)


@pytest.fixture
def source() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_standing_still_forgets_no_row(spark, source):
    folder = tempfile.mkdtemp(prefix="run-")
    run = lambda: streams.run_to_end(streams.start_dedup(spark, source, folder, lateness="2 seconds"))
    _write(os.path.join(source, "a.parquet"), 0, 50)
    written = os.stat(os.path.join(source, "a.parquet")).st_mtime
    run()
    time.sleep(5)
    # Copies written right after the first file, read long after it.
    _write(os.path.join(source, "b.parquet"), 0, 60)
    os.utime(os.path.join(source, "b.parquet"), (written + 1, written + 1))
    run()
    got = spark.read.parquet(f"{folder}/events")
    assert got.count() == got.distinct().count() == 60


def test_files_without_a_date_lose_no_row(spark, source):
    folder = tempfile.mkdtemp(prefix="run-")
    _write(os.path.join(source, "a.parquet"), 0, 50)
    os.utime(os.path.join(source, "a.parquet"), (0, 0))
    streams.run_to_end(streams.start_dedup(spark, source, folder))
    assert spark.read.parquet(f"{folder}/events").count() == 50


def test_replaced_table_is_counted_anew(spark, source):
    path = os.path.join(source, "shop_events.parquet")
    for rows in (30, 90):
        _write(path, 0, rows)
        counts = streams.stream_hourly_event_counts(spark, source)
        assert sum(r.event_count for r in counts.collect()) == rows


@pytest.mark.parametrize("merge_every", [1, 2, 20])
def test_half_written_batch_is_applied_once(spark, source, merge_every):
    table = tempfile.mkdtemp(prefix="run-")
    batches = []
    for i in range(4):
        _write(os.path.join(source, f"{i}.parquet"), 100 * i, 100)
        batches.append(spark.read.parquet(os.path.join(source, f"{i}.parquet")))
    for i, batch in enumerate(batches):
        streams.apply_activity_batch(spark, batch, i, f"{table}/table", merge_every)
    # The last batch's write stops before its commit; then the batch is replayed.
    last = "merged" if 4 % merge_every == 0 else "changes"
    os.remove(f"{table}/table/{last}=3/_SUCCESS")
    assert sum(r.event_count for r in streams.current_activity(spark, table).collect()) == 300
    for _ in range(2):
        streams.apply_activity_batch(spark, batches[3], 3, f"{table}/table", merge_every)
        got = streams.current_activity(spark, table).collect()
        assert sorted((r.user_id, r.event_count, r.total_price) for r in got) == [(u, 80, 8.0) for u in range(5)]
