"""Encoding and decoding of a corpus through a table of its distinct words.

Texts are split into words that a byte-level tokenizer encodes on their own.
Each block of documents lists its distinct words and writes its documents as
positions in that list.  The lists meet by word, so each distinct word of the
corpus is encoded once; its ids return to the blocks and, by position, to the
documents.  Texts themselves are never shuffled, only positions.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.encoding import TokenizerFile
from larkspur.llm.packed import pack, unpack

# Characters of text in one block, which a task holds at a time.
BLOCK_CHARS = 8_000_000
DOCS_ON_SHEET = 500
# Words whose ids a task holds before it sends them back.
WORDS_AT_ONCE = 500_000

# Each word keeps the space before it.  See encoding.WORD_CUT.
_WORDS = re.compile(r"(?= \S)")
_SPACE_BEFORE_BLANK = re.compile(r" (?!\S)")


def split_words(text: str) -> list[str]:
    """Cut ``text`` before every space that something other than white space follows."""
    if "\0" in text or _SPACE_BEFORE_BLANK.search(text):
        return _WORDS.split(text)
    # Here every space starts a word, and plain string methods are faster.
    return text.replace(" ", "\0 ").split("\0")


class _Positions(dict):
    """Numbers words in order of first use."""

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


def take_runs(flat: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Join the runs of ``flat`` numbered ``at``; run i is flat[ends[i]:ends[i + 1]]."""
    n = ends[at + 1] - ends[at]
    total = np.cumsum(n)
    return flat[np.repeat(ends[at] - total + n, n) + np.arange(total[-1] if len(at) else 0)]


def _blocks(batches: Iterator[pa.RecordBatch], special: re.Pattern | None):
    """(block, [(document id, its positions), ...], distinct words) for each block of documents."""
    block, chars = TaskContext.get().partitionId() << 10, 0
    docs: list[tuple[int | None, array]] = []
    words = _Positions()
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            found = array("i")
            # Every second part is a special string.
            for k, part in enumerate(special.split(text) if special else [text]):
                found.extend(map(words.__getitem__, [part] if k % 2 else split_words(part)))
            docs.append((doc, found))
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield block, docs, words
                block, chars, docs, words = block + 1, 0, [], _Positions()
    if docs:
        yield block, docs, words


_SHEETS = "block long, n_words long, docs array<long>, sizes array<int>, n_codes long, codes binary"


def _documents(batches, special) -> Iterator[pa.RecordBatch]:
    """Sheets of documents, their positions compressed byte by byte (all low bytes first)."""
    for block, docs, words in _blocks(batches, special):
        for a in range(0, len(docs), DOCS_ON_SHEET):
            ids, codes = zip(*docs[a:a + DOCS_ON_SHEET])
            joined = np.concatenate([np.frombuffer(c, np.int32) for c in codes])
            yield pa.record_batch({
                "block": [block], "n_words": [len(words)], "docs": pa.array([ids], pa.list_(pa.int64())),
                "sizes": pa.array([list(map(len, codes))], pa.list_(pa.int32())),
                "n_codes": [len(joined)], "codes": [pack(joined)]})


_LISTS = "part int, block long, n_words long, n_bytes long, sizes binary, codes binary, words binary"


def _word_lists(batches, special, parts: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words, dealt over ``parts`` compressed lists by their hash."""
    for block, _, words in _blocks(batches, special):
        listed = [word.encode("utf-8") for word in words]
        part = np.fromiter(map(crc32, listed), np.int64, len(listed)) % parts
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        for p in np.unique(part).tolist():
            codes = order[edges[p]:edges[p + 1]]
            own = [listed[i] for i in codes.tolist()]
            joined = b"".join(own)
            yield pa.record_batch({
                "part": pa.array([p], pa.int32()), "block": [block], "n_words": [len(own)], "n_bytes": [len(joined)],
                "sizes": [pack(np.fromiter(map(len, own), np.int32, len(own)))],
                "codes": [pack(np.diff(codes, prepend=0))], "words": [pa.compress(joined, "zstd", asbytes=True)]})


def _listed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of such lists; ``place`` holds the block above the position."""
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.cumsum(np.concatenate([[0], unpack(row["sizes"], row["n_words"])])).astype(np.int32)
            words = pa.StringArray.from_buffers(row["n_words"], pa.py_buffer(ends), pa.decompress(
                row["words"], row["n_bytes"], "zstd"))
            yield pa.record_batch({"word": words, "place": (row["block"] << 32) + np.cumsum(
                unpack(row["codes"], row["n_words"]), dtype=np.int64)})


_RETURNS = "block long, n_words long, n_ids long, codes binary, sizes binary, ids binary"


def _encode_words(batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by word, so equal words follow each other and are encoded once.

    The ids for each block leave together, ordered by their positions there.
    """
    encode, last, ids = tokenizer.encoder().encode_word, None, b""
    places: list[np.ndarray] = []
    found: list[bytes] = []

    def returns() -> Iterator[pa.RecordBatch]:
        place = np.concatenate(places)
        order = np.argsort(place, kind="stable")
        place, block = place[order], place[order] >> 32
        first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(block)]):
            own = [found[i] for i in order[a:b].tolist()]
            flat = np.frombuffer(b"".join(own), "<i4")
            sizes = np.fromiter(map(len, own), np.int32, len(own)) // 4
            yield pa.record_batch({
                "block": [int(block[a])], "n_words": [b - a], "n_ids": [len(flat)],
                "codes": [pack(np.diff(place[a:b] & 0xFFFFFFFF, prepend=0))],
                "sizes": [pack(sizes)], "ids": [pack(flat)]})

    for batch in batches:
        for word in batch.column(0).to_pylist():
            if word != last:
                last, ids = word, encode(word)
            found.append(ids)
        places.append(batch.column(1).to_numpy())
        if len(found) >= WORDS_AT_ONCE:
            yield from returns()
            places, found = [], []
    if found:
        yield from returns()


def _block_ids(returned: pa.Table, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a block's words in order of position, and where each word's ids end."""
    rows = returned.to_pylist()
    if sum(r["n_words"] for r in rows) != n_words:
        raise ValueError("the documents changed while they were read")
    codes = np.concatenate([np.cumsum(unpack(r["codes"], r["n_words"])) for r in rows])
    sizes = np.concatenate([unpack(r["sizes"], r["n_words"]) for r in rows])
    flat = np.concatenate([unpack(r["ids"], r["n_ids"]) for r in rows])
    order = np.argsort(codes)
    flat = take_runs(flat, np.cumsum(np.concatenate([[0], sizes])), order)
    return flat, np.cumsum(np.concatenate([[0], sizes[order]]))


def _piece_text(ids: pa.ListArray, tokenizer: TokenizerFile) -> pa.Array:
    """Join each id to its piece and the pieces of each row to a text."""
    pieces = tokenizer.pieces()
    table = [pieces.get(i, b"") for i in range(max(pieces) + 2)]  # the last one is for unknown ids
    ends, flat = np.cumsum([0, *map(len, table)]), np.frombuffer(b"".join(table), np.uint8)
    texts = []
    for row in ids:
        if row.is_valid:
            at = row.values.to_numpy(zero_copy_only=False)
            at = np.where((at >= 0) & (at < len(table)), at, len(table) - 1)
            texts.append(take_runs(flat, ends, at).tobytes().decode("utf-8", "replace"))
        else:
            texts.append(None)
    return pa.array(texts, pa.string())


def _join_by_position(sheets: pa.Table, words: pa.Table, decoder: TokenizerFile | None) -> pa.Table:
    """Replace each position by the ids of the word there; with ``decoder``, add the text that they stand for."""
    flat, ends = _block_ids(words, sheets["n_words"][0].as_py())
    docs, lengths, out = [], [], []
    for sheet in sheets.to_pylist():
        at = unpack(sheet["codes"], sheet["n_codes"])
        out.append(take_runs(flat, ends, at))
        before = np.cumsum(np.concatenate([[0], ends[at + 1] - ends[at]]))
        edges = np.cumsum([0, *sheet["sizes"]])
        lengths.append(np.diff(before[edges]))
        docs += sheet["docs"]
    starts = np.cumsum(np.concatenate([[0], *lengths]))
    ids = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(out)))
    joined = {"doc_id": pa.array(docs, pa.int64()), "ids": ids}
    return pa.table(joined | {"text": _piece_text(ids, decoder)} if decoder else joined)


def encode_corpus(docs: DataFrame, tokenizer: TokenizerFile, id_col: str = "doc_id",
                  text_col: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every text: doc_id, ids (array of int), a row for each input row.

    With ``decode``, column text holds what ``decode_corpus`` makes of the ids,
    made in the same pass, so that the ids need not travel to it.

    Ids equal those of the tokenizers library with add_special_tokens=False.
    Null and empty texts have an empty array; an empty table gives no rows;
    other columns are ignored.  ``docs`` is read twice and must give its rows
    in the same order both times, as files and written tables do.
    """
    special = tokenizer.encoder().special
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    special = re.compile(f"({special.pattern})") if special else None
    sheets = texts.mapInArrow(lambda b: _documents(b, special), _SHEETS)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = (texts.mapInArrow(lambda b: _word_lists(b, special, parts), _LISTS)
           .repartitionById(parts, F.col("part")).mapInArrow(_listed_words, "word string, place long")
           .sortWithinPartitions("word")
           .mapInArrow(lambda b: _encode_words(b, tokenizer), _RETURNS))
    decoder = tokenizer if decode else None
    return (sheets.groupBy("block").cogroup(ids.groupBy("block"))
            .applyInArrow(lambda documents, words: _join_by_position(documents, words, decoder),
                          "doc_id long, ids array<int>" + (", text string" if decode else "")))


def _decode(batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"doc_id": batch.column(0), "ids": batch.column(1),
                               "text": _piece_text(batch.column(1), tokenizer)})


def decode_corpus(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Texts of the ``ids`` column: doc_id, ids, text.

    Each id is joined to its piece where it lies.  The id-to-piece table has a
    row for each vocabulary entry, so its size is set by the tokenizer file.
    Ids outside it add nothing, bytes that are no UTF-8 become U+FFFD, and
    null ids give a null text.
    """
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda b: _decode(b, tokenizer), "doc_id long, ids array<int>, text string")
