"""Packing of token sequences: best fit per partition, then merging of half-empty bins.

Every partition packs its own pieces by best fit, longest first.  Bins with
little room left are final.  The others travel on as single items: the open
bins of many partitions are packed again by best fit, round after round.
Texts never move; only (bin, length) rows do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.encoding import TokenizerFile
from larkspur.session import written

PLACED = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "bin long, offset long, used long")
# Pieces, and later half-empty bins, that are packed together.
PIECES_AT_ONCE = 200_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number and offset of each item, and every bin's fill; longest items first.

    Each item goes to the bin whose free room is smallest among those it fits
    in.  ``rooms`` has a bit for each amount of room that some bin has left.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            b, room = len(used), capacity
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += need
        room -= need
        if room:
            by_room[room].append(b)
            rooms |= 1 << room
    return bins, offsets, np.array(used, np.int64)


def _pieces(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """(piece, start, length, crc) of a document; a longer one is cut, the short piece first."""
    n = len(ids) // 4
    first = n % capacity or capacity
    edges = [0, *range(first, n + 1, capacity)]
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        yield k, a, b - a, zlib.crc32(ids[4 * a:4 * b])


def _place(batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile, end_id: int,
           capacity: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), *(
        (c, pa.int64()) for c in ("start", "length", "ids_crc32", "bin", "offset", "used"))])
    encode, end = tokenizer.encoder().encode, int(end_id).to_bytes(4, "little")
    # Bin numbers are unique over all tasks and the same when a task is run again.
    next_bin = TaskContext.get().partitionId() << 40
    held: list[tuple] = []

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        nonlocal next_bin
        ids, piece, start, length, crc = zip(*rows)
        bins, offsets, used = best_fit(np.array(length, np.int64), capacity)
        out = [ids, piece, start, length, crc, bins + next_bin, offsets, used[bins]]
        next_bin += len(used)
        return pa.record_batch([pa.array(x, f.type) for x, f in zip(out, schema)], schema=schema)

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py() or "") + end
            held.extend((doc, *p) for p in _pieces(ids, capacity))
        if len(held) >= PIECES_AT_ONCE:
            yield packed(held)
            held = []
    if held:
        yield packed(held)


def _merge(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack half-empty bins as items; a merged bin takes the number of one of them."""
    table = pa.Table.from_batches(batches, pa.schema([("bin", pa.int64()), ("used", pa.int64())]))
    if not len(table):
        return
    table = table.sort_by("bin")
    names, used = table["bin"].to_numpy(), table["used"].to_numpy()
    bins, offsets, fills = best_fit(used, capacity)
    roots = np.zeros(len(fills), np.int64)
    roots[bins[::-1]] = names[::-1]
    yield pa.record_batch({"root": names, "to": roots[bins], "by": offsets, "new_fill": fills[bins]})


def _merge_rounds(spark: SparkSession, bins: DataFrame, capacity: int,
                  open_below: float) -> DataFrame:
    """(bin, root, shift): where the half-empty bins end up after all rounds.

    Every round deals the open bins anew.  The merging ends when one group held
    all of them, or when a round closed none.
    """
    where = bins.select("bin", F.col("bin").alias("root"), F.lit(0).cast("long").alias("shift"),
                        F.col("used").alias("fill"))
    left, rounds = where.count(), 0
    while left:
        items = where.filter((F.col("bin") == F.col("root")) & (F.col("fill") < open_below))
        groups = -(-left // PIECES_AT_ONCE)
        moved = (items.select("bin", F.col("fill").alias("used")).repartition(groups, F.xxhash64("bin", F.lit(rounds)))
                 .mapInArrow(lambda b: _merge(b, capacity), "root long, to long, by long, new_fill long"))
        where = written(spark, where.join(moved, "root", "left").select(
            "bin", F.coalesce("to", "root").alias("root"),
            (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"),
            F.coalesce("new_fill", "fill").alias("fill")), "packing-round")
        rounds += 1
        before, left = left, where.filter(
            (F.col("bin") == F.col("root")) & (F.col("fill") < open_below)).count()
        if groups == 1 or left == before:
            break
    return where.select("bin", "root", "shift")


def pack_documents(docs: DataFrame, tokenizer: TokenizerFile, capacity: int = 1024,
                   end_id: int = 2, nearly_full: float = 0.99, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every document's tokens, each ended by ``end_id``, into sequences of ``capacity``.

    Only documents longer than a sequence are cut, and only into full pieces
    after a shorter first one.  Returns a row for each piece: doc_id, piece,
    start (the document's ids before it), length, ids_crc32 (of the ids as
    little-endian 32-bit integers), sequence_id and offset (its place there;
    sequences have no gaps).  Null and empty texts give one piece that holds
    only ``end_id``; a repeated row is packed again; an empty table gives no
    rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    placed = written(spark, texts.mapInArrow(
        lambda b: _place(b, tokenizer, end_id, capacity), PLACED), "packing-pieces")
    half_empty = (placed.filter((F.col("offset") == 0) & (F.col("used") < nearly_full * capacity))
                  .select("bin", "used"))
    where = _merge_rounds(spark, half_empty, capacity, nearly_full * capacity)
    return placed.join(where, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("root", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
