"""Exact de-duplication by a streaming keyed state that never expires.

Arriving documents are reduced to fingerprints: a digest of the normalised
text, the text's length, its id and the file it lies in.  A streaming
aggregation keeps, for each digest, the fingerprint of the document to keep
and a count.
Its state lives on disk (RocksDB) and has no watermark, so a copy is found
however late it comes.  Texts of one call that share a digest are compared in
full before any document counts as a copy; those of earlier calls are known by
their digest only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import folder_exists, scratch_folder, written

# Keyed state on disk.  Without file pre-allocation, a small partition of it takes little room.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_BLANKS = " \t\n\x0b\x0c\r"


def normalised(text: str | Column) -> Column:
    """Text without ASCII white space; null reads as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _BLANKS, "")


def fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """digest, n_points (length of the original text), doc_id and source file of every row."""
    text = F.col(text_col)
    return docs.select(F.sha2(normalised(text), 256).alias("digest"),
                       F.coalesce(F.char_length(text), F.lit(0)).alias("n_points"),
                       F.col(id_col).cast("long").alias("doc_id"),
                       F.input_file_name().alias("file"))


def _compare_texts(docs: DataFrame, text_col: str) -> None:
    """Fail if two different normalised texts have the same digest.

    Equal texts collapse inside each task before the shuffle, so a text with
    very many copies costs no more than one copy for each task.
    """
    text = normalised(F.col(text_col))
    differing = (docs.select(F.sha2(text, 256).alias("digest"), text.alias("text")).distinct()
                 .groupBy("digest").count().filter("count > 1").limit(1).collect())
    if differing:
        raise ValueError(f"different texts share the digest {differing[0].digest}")


def update_state(spark: SparkSession, arrivals: DataFrame, state_dir: str) -> DataFrame:
    """Feed ``arrivals`` (see ``fingerprints``) into the state and return its rows.

    ``state_dir`` holds the inbox, the stream's checkpoint and what each batch
    changed.  Calling again with new arrivals goes on from there.  A batch that
    is repeated after a failure replaces its own changes.  Returns digest,
    keep_id, keep_file and group_size for each digest seen so far.
    """
    inbox, changes = f"{state_dir}/inbox", f"{state_dir}/changes"
    arrivals.write.mode("append").parquet(inbox)
    # The longest text stays, then the smallest id; a null id comes last.
    rank = F.struct("n_points", F.col("doc_id").isNotNull().alias("has_id"),
                    (-F.col("doc_id")).alias("order"), "file")
    kept = (spark.readStream.schema(arrivals.schema).parquet(inbox)
            .groupBy("digest").agg(F.max(rank).alias("best"), F.count("*").alias("group_size")))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        stream = (kept.writeStream.outputMode("update").foreachBatch(store)
                  .option("checkpointLocation", f"{state_dir}/checkpoint")
                  .trigger(availableNow=True).start())
        stream.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if not folder_exists(spark, changes):
        return spark.createDataFrame([], "digest string, keep_id long, keep_file string, group_size long")
    latest = F.max_by(F.struct("best", "group_size"), "batch").alias("now")
    return spark.read.parquet(changes).groupBy("digest").agg(latest).select(
        "digest", (-F.col("now.best.order")).alias("keep_id"),
        F.col("now.best.file").alias("keep_file"), F.col("now.group_size").alias("group_size"))


def find_copies(docs: DataFrame, state_dir: str | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Returns for each row: doc_id, keep_id (the document with the longest
    original text, then the smallest id), group_size, kept, text_sha256.
    With ``state_dir`` earlier documents count too, and may be the ones to
    keep.  Null and empty texts are equal to each other.  An empty table gives
    no rows.  If an id repeats, all its rows are marked alike.  Two texts of
    this call with one digest that differ raise an error instead of losing
    one; texts of earlier calls are not read again.  Other columns are ignored.
    """
    spark = docs.sparkSession
    seen = written(spark, fingerprints(docs, id_col, text_col), "fingerprints")
    state = written(spark, update_state(spark, seen, state_dir or scratch_folder(spark, "dedup-state")),
                    "dedup-groups")
    _compare_texts(docs, text_col)
    return seen.join(state, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
