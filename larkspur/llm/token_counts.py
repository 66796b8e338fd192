"""Token counts from a digest cache: only texts never counted before are encoded.

The cache is a Parquet table on the shared folder, partitioned by the
tokenizer file's own digest, with one count for each content digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.encoding import TokenizerFile
from larkspur.session import folder_exists, scratch_folder


def _count(batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [tokenizer.count(text.as_py()) for text in batch.column(1)]
        yield pa.record_batch({"digest": batch.column(0), "n_tokens": pa.array(counts, pa.int64())})


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, limit: int = 1024,
                 cache_dir: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Contents are normalised only by reading null as empty, because any other
    change could alter the count.  Their SHA-256 digests are looked up in the
    table at ``cache_dir`` under the tokenizer's digest; each distinct missing
    content is encoded once and appended there.  Without ``cache_dir`` the
    cache lasts for this program.

    Returns doc_id, n_bytes, n_tokens, over_limit for each input row, repeated
    rows included.  Null and empty texts count 0 tokens; an empty table gives
    no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    cache = f"{cache_dir or scratch_folder(spark, 'token-counts')}/tokenizer={tokenizer.version}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("digest"))
    missing = texts.select("digest", "text")
    if folder_exists(spark, cache):
        missing = missing.join(spark.read.parquet(cache).select("digest"), "digest", "left_anti")
    (missing.dropDuplicates(["digest"])
     .mapInArrow(lambda b: _count(b, tokenizer), "digest binary, n_tokens long")
     .write.mode("append").parquet(cache))
    # Two programs may have appended the same content at the same time.
    known = spark.read.schema("digest binary, n_tokens long").parquet(cache).dropDuplicates(["digest"])
    return texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(
        known, "digest").select("doc_id", "n_bytes", "n_tokens",
                                (F.col("n_tokens") > limit).alias("over_limit"))
