"""Streaming jobs: results after a stop and restart equal the batch answer.

The event log is split, in arrival order, into files.  Each job first runs
over a source folder holding only the first files, stops, then restarts from
its checkpoint after the rest have arrived (they include late rows).  The
regular table keeps the log's promise that rows are at most three days late;
the odd table is shuffled, and the jobs must lose nothing on it either.
"""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
from larkspur.sources.tables import read_table
from larkspur.streaming import events as streams
from tests.conftest import assert_same_rows


def _staged_source(base_dir, chunks: int = 5):
    """Arrival-ordered slices of the event log as separate files.

    The log is in arrival order, so consecutive slices keep its lateness
    (at most three days); the first two slices arrive before the stop.
    """
    table = pq.read_table(os.path.join(base_dir, "shop_events.parquet"))
    scratch = tempfile.mkdtemp(prefix="run-")
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    size = -(-table.num_rows // chunks)
    files = []
    for i in range(chunks):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    return scratch, source, files[:2], files[2:]


def _copy(files, source, tag):
    for f in files:
        shutil.copy(f, os.path.join(source, f"{tag}-{os.path.basename(f)}"))


def test_hourly_counts_survive_restart(spark, sf_small):
    scratch, source, first, second = _staged_source(sf_small)
    folder = os.path.join(scratch, "job")
    _copy(first, source, "a")
    streams.run_to_end(streams.start_hourly_counts(spark, source, folder, files_per_batch=1))
    _copy(second, source, "b")
    streams.run_to_end(streams.start_hourly_counts(spark, source, folder, files_per_batch=1))
    streams.run_to_end(streams.start_hourly_counts(spark, source, folder, files_per_batch=1))
    got = streams.current_hourly_counts(spark, folder)
    assert_same_rows(got, streams.STREAM_HOURLY_EVENT_COUNTS_SQL, sf_small)


def test_hourly_counts_keep_rows_of_any_lateness(spark, odd_dir):
    # The odd table is shuffled: rows arrive weeks out of order.
    scratch, source, first, second = _staged_source(odd_dir)
    folder = os.path.join(scratch, "job")
    _copy(first, source, "a")
    streams.run_to_end(streams.start_hourly_counts(spark, source, folder, files_per_batch=1))
    _copy(second, source, "b")
    streams.run_to_end(streams.start_hourly_counts(spark, source, folder, files_per_batch=1))
    got = streams.current_hourly_counts(spark, folder)
    assert_same_rows(got, streams.STREAM_HOURLY_EVENT_COUNTS_SQL, odd_dir)


def test_dedup_survives_restart(spark, sf_small):
    scratch, source, first, second = _staged_source(sf_small)
    folder = os.path.join(scratch, "job")
    _copy(first, source, "a")
    streams.run_to_end(streams.start_dedup(spark, source, folder, files_per_batch=1))
    _copy(second, source, "b")
    streams.run_to_end(streams.start_dedup(spark, source, folder, files_per_batch=1))
    got = spark.read.parquet(os.path.join(folder, "events"))
    assert_same_rows(got.select(*streams.EVENT_COLUMNS), streams.STREAM_DEDUP_EVENTS_SQL, sf_small)


def test_dedup_keeps_rows_of_any_lateness(spark, odd_dir):
    # The odd table is shuffled: rows and their repeats arrive weeks apart in event time.
    scratch, source, first, second = _staged_source(odd_dir)
    folder = os.path.join(scratch, "job")
    _copy(first, source, "a")
    streams.run_to_end(streams.start_dedup(spark, source, folder, files_per_batch=1))
    _copy(second, source, "b")
    streams.run_to_end(streams.start_dedup(spark, source, folder, files_per_batch=1))
    got = spark.read.parquet(os.path.join(folder, "events"))
    assert_same_rows(got.select(*streams.EVENT_COLUMNS), streams.STREAM_DEDUP_EVENTS_SQL, odd_dir)


def test_activity_upsert_survives_restart_and_replay(spark, sf_small):
    scratch, source, first, second = _staged_source(sf_small)
    folder = os.path.join(scratch, "job")
    _copy(first, source, "a")
    streams.run_to_end(streams.start_activity_upsert(spark, source, folder, files_per_batch=2))
    _copy(second, source, "b")
    streams.run_to_end(streams.start_activity_upsert(spark, source, folder, files_per_batch=2))
    got = streams.current_activity(spark, folder)
    assert_same_rows(got, streams.STREAM_USER_ACTIVITY_UPSERT_SQL, sf_small)
    # Forget that the last batch was committed: the restart replays it.
    commits = os.path.join(folder, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    streams.run_to_end(streams.start_activity_upsert(spark, source, folder, files_per_batch=2))
    assert_same_rows(streams.current_activity(spark, folder),
                     streams.STREAM_USER_ACTIVITY_UPSERT_SQL, sf_small)
