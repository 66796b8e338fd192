"""Streaming jobs over the shop event log.

The log is consumed with ``readStream`` as an append-only file source and
each job keeps its offsets and state in a checkpoint folder, so a stopped job
resumes where it left off.  Sinks are exactly-once:

* the file sink's commit log drops a re-run batch's duplicate files;
* ``foreachBatch`` sinks write each micro-batch to a folder named by its
  batch id with ``overwrite``, so a batch replayed after a failure replaces
  its own earlier output instead of adding to it;
* the per-user upsert keeps each batch's changes in such a folder too, and
  merges them into a new copy of the table from time to time.

Hour counts are additive and kept without state, so they accept rows of any
lateness; de-duplication keeps seen rows for 3 days after they arrive.

``run_to_end`` processes everything available and stops (``availableNow``),
which is how the batch reports call these jobs; in production the same
queries run with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.functions.columns import money_sum, utc_hour_start
from larkspur.session import (
    folder_names,
    input_fingerprint,
    is_complete,
    is_folder,
    job_folder,
    table_path,
)
from larkspur.sources.tables import SHOP_EVENTS

LATENESS = "3 days"
# A backlog is read in batches of about this many bytes.
MAX_BATCH_BYTES = 64_000_000_000
EVENT_COLUMNS = [f.name for f in SHOP_EVENTS.fields]


def file_stream(spark: SparkSession, source: str, schema,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files at ``source`` as a stream with a declared schema.

    ``source`` is normally a folder that new files land in.  A table stored
    as a single file is read through an exact-match glob with its folder as
    base path, since the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if is_folder(spark, source):
        return reader.parquet(source)
    exact = f"{source[:-1]}[{source[-1]}]"
    return reader.option("basePath", source.rsplit("/", 1)[0]).parquet(exact)


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a stream over ``source``.

    A folder of files keeps its job folder as files are added.  A table in a
    single file can only change by being replaced, and a new version of it
    starts a new job.
    """
    version = [] if is_folder(spark, source) else [input_fingerprint(spark, source)]
    return job_folder(spark, job, source, *version)


def event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The shop events at ``source`` as a stream with the declared schema."""
    return file_stream(spark, source, SHOP_EVENTS, files_per_batch)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Rows per (UTC hour, event type) of one batch of events."""
    hour = utc_hour_start("event_time")
    return events.groupBy(hour.alias("window_start"), F.col("event_type")).agg(
        F.count(F.lit(1)).alias("event_count"))


def start_hourly_counts(spark: SparkSession, source: str, folder: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Write each micro-batch's hour counts under ``folder/updates/batch=<id>``.

    Counts are additive, so each batch stores only its own partial counts and
    the table is their sum: no state is kept and no late row is ever dropped,
    however late it arrives (a watermark would discard rows behind it).  A
    replayed batch overwrites its own folder, so nothing is counted twice.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (hourly_counts(batch).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{folder}/updates/batch={batch_id}"))

    return (event_stream(spark, source, files_per_batch).writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start())


def current_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per (hour, type) summed over every written micro-batch."""
    updates = spark.read.parquet(f"{folder}/updates")
    totals = updates.groupBy("window_start", "event_type").agg(
        F.sum("event_count").alias("event_count"))
    return totals.select("window_start",
                         (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "event_type", "event_count")


def stream_hourly_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts per UTC hour and type, computed as a stream over the log."""
    source = table_path(base_dir, "shop_events")
    folder = stream_folder(spark, "stream_hourly_event_counts", source)
    run_to_end(start_hourly_counts(spark, source, folder))
    return current_hourly_counts(spark, folder)


def dedup_stream(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Events with exact repeats removed (all nine columns, null equal to null).

    Each distinct row is remembered for ``lateness`` after it first arrives.
    The watermark runs on arrival time, not event time, so a row is never
    dropped for being old in event time, however late it comes.  A row arrives
    when its file is written, so a job that stood still for long forgets
    nothing.  Files must keep the times at which they were written.
    """
    # Some copies date their files at the very start of 1970, where the watermark begins;
    # rows at the watermark would count as late.
    earliest = F.timestamp_seconds(F.lit(86_400))
    arrived = events.select(
        "*", F.greatest("_metadata.file_modification_time", earliest).alias("_arrival"))
    return (arrived.withWatermark("_arrival", lateness)
            .dropDuplicatesWithinWatermark(EVENT_COLUMNS).drop("_arrival"))


def start_dedup(spark: SparkSession, source: str, folder: str,
                files_per_batch: int | None = None, lateness: str = LATENESS) -> StreamingQuery:
    """Append each distinct event once to the parquet table ``folder/events``."""
    return (dedup_stream(event_stream(spark, source, files_per_batch), lateness).writeStream
            .format("parquet").outputMode("append")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start(f"{folder}/events"))


def stream_dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events of the log, de-duplicated as a stream."""
    source = table_path(base_dir, "shop_events")
    folder = stream_folder(spark, "stream_dedup_events", source)
    run_to_end(start_dedup(spark, source, folder))
    return spark.read.schema(SHOP_EVENTS).parquet(f"{folder}/events")


ACTIVITY_SCHEMA = ("user_id bigint, event_count bigint, view_count bigint, cart_count bigint, "
                   "purchase_count bigint, total_price double, first_event_time timestamp, "
                   "last_event_time timestamp")


def batch_activity(events: DataFrame) -> DataFrame:
    """Per-user activity of one batch of events (null users ignored)."""
    t = F.col("event_type")
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(t == "view").alias("view_count"),
        F.count_if(t == "cart").alias("cart_count"),
        F.count_if(t == "purchase").alias("purchase_count"),
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("total_price"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))


def upsert_activity(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch's per-user activity into the table: insert new users, update others."""
    both = current.unionByName(batch)
    return both.groupBy("user_id").agg(
        F.sum("event_count").alias("event_count"), F.sum("view_count").alias("view_count"),
        F.sum("cart_count").alias("cart_count"), F.sum("purchase_count").alias("purchase_count"),
        money_sum("total_price").alias("total_price"),
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"))


# Batches between two full merges of the per-user table.
MERGE_EVERY = 20


def _written_parts(spark: SparkSession, table: str, kind: str) -> list[int]:
    """Batch ids of the complete ``kind=<id>`` folders of ``table``, ascending."""
    return sorted(int(name.split("=")[1]) for name in folder_names(spark, table)
                  if name.startswith(f"{kind}=") and is_complete(spark, f"{table}/{name}"))


def _activity_parts(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """Folders that together hold the table: the last full merge and the changes since.

    ``before`` leaves out batches from that id on.
    """
    wanted = lambda ids: [i for i in ids if before is None or i < before]
    merged = wanted(_written_parts(spark, table, "merged"))[-1:]
    changes = [i for i in wanted(_written_parts(spark, table, "changes")) if not merged or i > merged[0]]
    return [f"{table}/merged={i}" for i in merged] + [f"{table}/changes={i}" for i in changes]


def apply_activity_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str,
                         merge_every: int = MERGE_EVERY) -> None:
    """Upsert one batch of events into the per-user table at ``table``.

    A batch writes its users' activity to a folder named by its id, so it
    costs its own size, not the table's.  Every ``merge_every`` batches the
    last merged table and the changes since are merged into a new folder.
    Nothing that readers use is ever changed in place: a folder counts once its
    write has committed, and a batch replayed after a stop, at whatever point,
    writes its own folder again.
    """
    changes = batch_activity(batch)
    if (batch_id + 1) % merge_every:
        changes.write.mode("overwrite").parquet(f"{table}/changes={batch_id}")
        return
    parts = _activity_parts(spark, table, before=batch_id)
    if parts:
        changes = upsert_activity(spark.read.schema(ACTIVITY_SCHEMA).parquet(*parts), changes)
    changes.write.mode("overwrite").parquet(f"{table}/merged={batch_id}")


def start_activity_upsert(spark: SparkSession, source: str, folder: str,
                          files_per_batch: int | None = None,
                          merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Upsert each micro-batch into the per-user table ``folder/table``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        apply_activity_batch(spark, batch, batch_id, f"{folder}/table", merge_every)

    return (event_stream(spark, source, files_per_batch).writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start())


def current_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The per-user activity table as it stands, one row per user."""
    parts = _activity_parts(spark, f"{folder}/table")
    empty = spark.createDataFrame([], ACTIVITY_SCHEMA)
    table = upsert_activity(spark.read.schema(ACTIVITY_SCHEMA).parquet(*parts), empty) if parts else empty
    return table.withColumn("total_price", F.col("total_price").cast("double"))


def stream_user_activity_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user activity table kept current by upserting each streamed batch."""
    source = table_path(base_dir, "shop_events")
    folder = stream_folder(spark, "stream_user_activity_upsert", source)
    run_to_end(start_activity_upsert(spark, source, folder))
    return current_activity(spark, folder)


STREAM_HOURLY_EVENT_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       event_type, CAST(count(*) AS BIGINT) AS event_count
FROM shop_events GROUP BY 1, 2, 3
"""

STREAM_DEDUP_EVENTS_SQL = """
SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session
FROM shop_events
"""

STREAM_USER_ACTIVITY_UPSERT_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS view_count,
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart_count,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_count,
       coalesce(CAST(sum(CAST(price AS DECIMAL(26,8))) AS DOUBLE), 0.0) AS total_price,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
"""


# Report functions of this module, by name.
REPORTS = [
    "stream_hourly_event_counts",
    "stream_dedup_events",
    "stream_user_activity_upsert",
]
