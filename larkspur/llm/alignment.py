"""Alignment of two tokenizers on the same texts, by the bytes at which their tokens end.

Texts are encoded twice in one task.  Where tokens of both end at the same
byte, the text is cut: the tokens between two such places form a group that covers the same
bytes on both sides.  The common ends come from a galloping intersection of
the two sorted lists of ends.  How often two ids end together in the whole corpus is
counted and joined back by Spark.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.encoding import TextEncoder, TokenizerFile, byte_pieces
from larkspur.llm.token_ids import take_runs
from larkspur.session import written

# Characters that are encoded and aligned at a time, unless a single text has more.
CHARS_AT_ONCE = 500_000


@dataclass
class Runs:
    """A piece of bytes for each number."""

    flat: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> Runs:
        return cls(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)]))

    def sizes(self, at: np.ndarray) -> np.ndarray:
        return self.edges[at + 1] - self.edges[at]

    def join(self, at: np.ndarray) -> bytes:
        return take_runs(self.flat, self.edges, at).tobytes()


class _ByteSide:
    """Ids and token bytes of a byte-level tokenizer; special strings in texts are plain text."""

    def __init__(self, content: bytes):
        self.encoder = TextEncoder(content)
        self.encoder.special = None
        self.encoder.tokenizer.encode_special_tokens = True
        known = byte_pieces(content)
        self.pieces = [known.get(i, b"") for i in range(max(known) + 1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(self.encoder.encode(" " + text), "<u4").astype(np.int64) for text in texts]


class _PieceSide:
    """Ids and token bytes of a sentencepiece model, which adds the space itself."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.pieces = [self._bytes(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]

    @staticmethod
    def _bytes(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode("utf-8")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short``, the position of the first one in ``long`` that is not smaller.

    All searches run side by side.  Each starts where its value would be if ``long`` were
    even, and doubles its steps until the value is enclosed.  Then the
    enclosed stretch is halved until one position is left.
    """
    low = np.minimum(short * len(long) // max(int(long[-1]), 1), len(long) - 1)
    high, step = low.copy(), 1
    below, above = np.flatnonzero(long[low] >= short), np.flatnonzero(long[high] < short)
    while len(below) or len(above):
        # low ends at -1 or at a smaller value, high at the end or at one that is not smaller.
        low[below] = np.maximum(low[below] - step, -1)
        below = below[(low[below] >= 0) & (long[low[below]] >= short[below])]
        high[above] = np.minimum(high[above] + step, len(long))
        above = above[(high[above] < len(long)) & (long[np.minimum(high[above], len(long) - 1)] < short[above])]
        step *= 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        smaller = long[middle] < short[open_]
        low[open_[smaller]], high[open_[~smaller]] = middle[smaller], middle[~smaller]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in both increasing lists of the values that they share; the shorter one drives the search."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    at = gallop(short, long)
    found = np.flatnonzero((at < len(long)) & (long[np.minimum(at, len(long) - 1)] == short))
    return (found, at[found]) if len(a) <= len(b) else (at[found], found)


class Aligner:
    """Aligns texts under two tokenizers; built once in each worker process."""

    _built: dict[str, Aligner] = {}

    def __init__(self, a: TokenizerFile, b: TokenizerFile):
        self.sides = [(_PieceSide if file.is_pieces else _ByteSide)(file.content) for file in (a, b)]
        self.runs = [Runs.of(side.pieces) for side in self.sides]
        # Each id as text with a comma after it, and with the mark that ends its part of a group.
        self.names = [Runs.of([f"{i}{mark}".encode() for i in range(len(side.pieces)) for mark in f",{end}"])
                      for side, end in zip(self.sides, "|;")]

    @classmethod
    def of(cls, a: TokenizerFile, b: TokenizerFile) -> Aligner:
        key = f"{a.version}-{b.version}"
        if key not in cls._built:
            cls._built[key] = cls(a, b)
        return cls._built[key]

    def ids(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides; none where the bytes of either differ from the text with a space before it."""
        none = np.zeros(0, np.int64)
        encoded = zip(*(side.encode(texts) for side in self.sides))
        return [(a, b) if text and all(
            runs.join(ids) == b" " + text.encode("utf-8") for runs, ids in zip(self.runs, (a, b))) else (none, none)
            for text, (a, b) in zip(texts, encoded)]

    def align(self, texts: list[str]) -> list[dict]:
        """Sizes, groups and links of each text.

        All texts together are one list of bytes; every text's end is common
        to both sides, so no group reaches over it.
        """
        ids = self.ids(texts)
        flat = [np.concatenate([pair[side] for pair in ids]) for side in (0, 1)]
        last = common_ends(*(np.cumsum(runs.sizes(tokens)) for runs, tokens in zip(self.runs, flat)))
        links = (flat[0][last[0]] << 32) | flat[1][last[1]]
        names, order = [], []
        for side in (0, 1):
            code = flat[side] * 2
            code[last[side]] += 1
            # A group's tokens of the first side come before those of the second.
            other = last[1 - side] + 1
            group = np.searchsorted(last[side], np.arange(len(code)))
            before = np.concatenate([[0], other])[group + side]
            names.append(code)
            order.append(np.arange(len(code)) + before)
        edges = [np.cumsum([0, *(len(pair[side]) for pair in ids)]) for side in (0, 1)]
        groups = np.searchsorted(last[0], edges[0])
        texts_of = self._written(names, order)
        out = []
        for i, (a, b) in enumerate(ids):
            own = np.unique(links[groups[i]:groups[i + 1]], return_counts=True)
            place = slice(edges[0][i] + edges[1][i], edges[0][i + 1] + edges[1][i + 1])
            out.append({"n_a": len(a), "n_b": len(b), "n_groups": int(groups[i + 1] - groups[i]),
                        "groups": texts_of(place), "links": own[0], "times": own[1]})
        return out

    def _written(self, names: list[np.ndarray], order: list[np.ndarray]):
        """A function that gives the groups between two places as text, such as ``1,2|3;4|5,6``."""
        n_first = len(self.names[0].edges) - 1
        codes = np.zeros(sum(map(len, names)), np.int64)
        codes[order[0]], codes[order[1]] = names[0], names[1] + n_first
        both = Runs(np.concatenate([r.flat for r in self.names]), np.concatenate(
            [self.names[0].edges, self.names[1].edges[1:] + self.names[0].edges[-1]]))
        return lambda place: both.join(codes[place])[:-1]


_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("groups_sha256", pa.string()), ("links", pa.list_(pa.int64())),
                      ("times", pa.list_(pa.int32()))])


def _align(batches: Iterator[pa.RecordBatch], a: TokenizerFile, b: TokenizerFile) -> Iterator[pa.RecordBatch]:
    aligner = Aligner.of(a, b)
    docs: list[int | None] = []
    texts: list[str] = []

    def aligned() -> pa.RecordBatch:
        rows = aligner.align(texts)
        for row in rows:
            groups = row.pop("groups")
            row["groups_sha256"] = hashlib.sha256(groups).hexdigest() if row["n_a"] else ""
        columns = {name: [row[name] for row in rows] for name in rows[0]} | {"doc_id": docs}
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in _ALIGNED], schema=_ALIGNED)

    chars = 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            docs.append(doc)
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars >= CHARS_AT_ONCE:
                yield aligned()
                docs, texts, chars = [], [], 0
    if docs:
        yield aligned()


def align_corpus(docs: DataFrame, a: TokenizerFile, b: TokenizerFile, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers share the bytes of each text.

    Returns for each row:

    - doc_id, n_a, n_b: its tokens under both tokenizers
    - n_groups: stretches that both cut in the same places
    - groups_sha256: digest of the groups' ids, written as ``a1,a2|b1;a3|b2,b3``
    - links, times: each pair of ids that end together, as ``a << 32 | b``, and how often they do

    Special strings inside texts are plain text.  Null and empty texts, and
    texts that a tokenizer changes, have no tokens: numbers are 0, the digest
    is empty.  A repeated row counts again, an empty table gives no rows, other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _align(batches, a, b),
        "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<int>")


def link_support(aligned: DataFrame) -> DataFrame:
    """Add to each row of ``align_corpus`` how well its links are supported by the whole corpus.

    n_links counts the row's links, count_sum adds up the corpus-wide counts of their
    id pairs, and n_best counts links whose pair is the most frequent one of its second id, ties
    included.  links and times are left out.
    """
    spark = aligned.sparkSession
    rows = written(spark, aligned.withColumn("_row", F.monotonically_increasing_id()), "alignments", "zstd")
    pairs = rows.select("_row", F.explode(F.arrays_zip("links", "times")).alias("_l")).select(
        "_row", F.col("_l.links").alias("link"), F.col("_l.times").alias("times"))
    counts = written(spark, pairs.groupBy("link").agg(F.sum("times").alias("count")), "link-counts")
    second = F.col("link").bitwiseAND(0xFFFFFFFF)
    best = counts.groupBy(second.alias("_b")).agg(F.max("count").alias("_most"))
    judged = counts.withColumn("_b", second).join(best, "_b").select(
        "link", "count", (F.col("count") == F.col("_most")).alias("is_best"))
    support = pairs.join(judged, "link").groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return rows.drop("links", "times").join(support, "_row", "left").drop("_row").fillna(
        0, ["n_links", "n_best", "count_sum"])
