"""The operators applied to their whole tables, as functions of (spark, base_dir).

Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import (
    alignment,
    dedup,
    fill_middle,
    licences,
    near_duplicates,
    neighbours,
    packing,
    quality,
    secrets,
    token_counts,
    token_ids,
    warc,
)
from larkspur.llm.encoding import TokenizerFile
from larkspur.session import scratch_folder, table_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _tokenizer(name: str = BYTE_BPE) -> TokenizerFile:
    return TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    documents = _table(spark, base_dir, "documents")
    return token_ids.encode_corpus(documents, _tokenizer(), decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces placed in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), _tokenizer())


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, from the digest cache."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), _tokenizer())


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the equal document to keep instead of it."""
    return dedup.find_copies(_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets.find_secrets(_table(spark, base_dir, "documents").select("doc_id", "text"), keep_text=False)
    base = F.filter("secrets", lambda s: s["kind"] < 3)

    def count(kind: str) -> Column:
        number = secrets.KINDS.index(kind)
        return F.size(F.filter("secrets", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document states, with the sentences that show it."""
    return licences.find_licences(_table(spark, base_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are 90 % similar or more."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), words=3, percent=90)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's chance of good quality, learned without the held-out third of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _table(spark, base_dir, "documents")
    network = quality.train(docs, _table(spark, base_dir, "labels").filter(~held_out))
    return quality.score_documents(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, base_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def fill_in_middle_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document as fill-in-the-middle text and of the text restored from it."""
    made = fill_middle.fill_in_middle(_table(spark, base_dir, "documents"))
    text = fill_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as it is read back from the web archives that it was written to."""
    folder = scratch_folder(spark, "web-archives")
    index = warc.write_archives(_table(spark, base_dir, "pages"), folder)
    return warc.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    aligned = alignment.align_corpus(_table(spark, base_dir, "documents"), _tokenizer(), _tokenizer(PIECE_BPE))
    return alignment.link_support(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
