"""Which documents have enough shingles in common with other texts to be similar to one.

A document can only be similar to another by ``percent`` % if at least that
share of its own shingles occurs elsewhere.  Most documents of a corpus fail
this, also those that quote passages many others have, so counting first keeps
them out of any later join.

Shingles are sorted over all documents; those of several texts then lie next
to each other and are counted as a stream.  Most documents already fail on a
small part of the hash range: of the shingles there, no more may be missing
elsewhere than of the whole set.  So all shingles are only sorted for the
sets that pass on that part, among themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.shingles import mix, shingle_set
from larkspur.session import written

# Shingles that a task holds before they are sorted.
BLOCK_SHINGLES = 2_000_000
# Up to this many ids (some 100 MB) go to all executors, so that texts need not be shuffled to meet them.
IDS_EVERYWHERE = 5_000_000
_BATCH = 100_000

_ROWS = "shingle long, id long, shared int"


def first_part(percent: int) -> float:
    """The part of the hash range to count first: 2.5 times the share in which similar sets can differ."""
    return min(1.0, 2.5 * (100 - percent) / 100)


def below(shingles: np.ndarray, part: float) -> np.ndarray:
    """The shingles (sorted) in the first ``part`` of the hash range."""
    return shingles if part >= 1 else shingles[:np.searchsorted(shingles, np.uint64(int(part * 2**64)))]


def _block_rows(owners: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each distinct shingle of a block once, with its document if only one text of the block has it.

    A shingle that several texts of the block hold has no document; it is
    counted for them here.  So a very common one brings a single row from each block.
    Rows with ``shared`` carry these counts under a shingle that spreads them.
    """
    docs = np.array(owners, np.int64)
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(len(docs)), [len(part) for part in sets])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    times = np.diff(np.append(starts, len(shingles)))
    counts = np.bincount(owner[np.repeat(times > 1, times)], minlength=len(docs))
    for a in range(0, len(starts), _BATCH):
        part = slice(a, a + _BATCH)
        yield pa.record_batch({
            "shingle": shingles[starts[part]].view(np.int64),
            "id": pa.array(docs[owner[starts[part]]], mask=times[part] > 1),
            "shared": pa.array(np.zeros(len(starts[part]), np.int32))})
    docs, counts = docs[counts > 0], counts[counts > 0].astype(np.int32)
    yield pa.record_batch({"shingle": mix(docs.astype(np.uint64)).view(np.int64), "id": docs, "shared": counts})


def _blocks(batches: Iterator[pa.RecordBatch], words: int | None, part: float) -> Iterator[pa.RecordBatch]:
    """Block rows of texts, or of sets that are made already if ``words`` is None."""
    places: dict[bytes, int] = {}  # by the digest of the whole set, since different sets can agree in a part
    docs: list[int] = []
    sets: list[np.ndarray] = []
    held = 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            whole = np.frombuffer(text.as_py(), np.uint64) if words is None else shingle_set(text.as_py(), words)
            shingles = below(whole, part)
            if not len(shingles):
                continue
            place = places.setdefault(hashlib.blake2b(whole.tobytes(), digest_size=16).digest(), len(docs))
            if place < len(docs):
                docs[place] = min(doc, docs[place])
                continue
            docs.append(doc)
            sets.append(shingles.copy())
            held += len(shingles)
            if held >= BLOCK_SHINGLES:
                yield from _block_rows(docs, sets)
                places, docs, sets, held = {}, [], [], 0
    if docs:
        yield from _block_rows(docs, sets)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of a document that stands next to an equal one; pass counts on."""
    last: tuple[int, int | None] | None = None  # the last shingle, and its document while that is uncounted
    for batch in batches:
        known = ~batch.column("id").is_null().to_numpy(zero_copy_only=False)
        doc = batch.column("id").fill_null(0).to_numpy()
        before = batch.column("shared").to_numpy()
        ids, counts = [doc[before > 0]], [before[before > 0].astype(np.int64)]
        is_run = before == 0
        shingle, doc, known = batch.column("shingle").to_numpy()[is_run], doc[is_run], known[is_run]
        if len(shingle):
            again = shingle[1:] == shingle[:-1]
            goes_on = last is not None and last[0] == shingle[0]
            if goes_on and last[1] is not None:
                ids.append(np.array([last[1]], np.int64))
            shared = np.concatenate([[goes_on], again]) | np.concatenate([again, [False]])
            ids.append(doc[shared & known])
            last = int(shingle[-1]), int(doc[-1]) if known[-1] and not shared[-1] else None
        found = np.concatenate(ids)
        counts.append(np.ones(len(found) - len(counts[0]), np.int64))
        yield pa.record_batch({"id": found, "shared": np.concatenate(counts)})


def shared_shingles(texts: DataFrame, words: int | None, part: float = 1.0) -> DataFrame:
    """(id, shared): for documents (id, text), how many of their shingles other texts have.

    With ``words`` None, the second column has sets of shingles instead of texts.
    Only shingles in the first ``part`` of the hash range count.  Of equal
    sets that meet in one task only the smallest id gets a count.  Rows without
    an id are left out; documents may be missing if their count is 0.
    """
    return (texts.filter("id IS NOT NULL").mapInArrow(lambda b: _blocks(b, words, part), _ROWS)
            .repartition("shingle").sortWithinPartitions("shingle")
            .mapInArrow(_count_runs, "id long, shared long")
            .groupBy("id").agg(F.sum("shared").alias("shared")))


def _shingle_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t.as_py(), words).tobytes() for t in batch.column(1)]
        yield pa.record_batch({"id": batch.column(0), "shingles": pa.array(sets, pa.binary())})


def _with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id is one of ``ids``, which are written first."""
    ids = written(rows.sparkSession, ids.select("id").distinct(), "candidate-ids")
    return rows.join(F.broadcast(ids) if ids.count() <= IDS_EVERYWHERE else ids, "id", "left_semi")


def candidate_sets(texts: DataFrame, leaders: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, shingles) of the ``leaders`` of which enough shingles occur in other texts (id, text) for a link.

    ``leaders`` has one row for each distinct set: leader (its smallest id),
    size, and part_size, its shingles in the first part of the hash range.
    """
    spark = texts.sparkSession
    counted = shared_shingles(texts, words, first_part(percent)).withColumnRenamed("id", "leader")
    differ = F.floor(F.col("size") * (100 - percent) / 100)
    in_part = leaders.join(counted, "leader", "left").filter(
        F.coalesce("shared", F.lit(0)) >= F.col("part_size") - differ).select(F.col("leader").alias("id"))
    sets = written(spark, _with_ids(texts, in_part).mapInArrow(
        lambda b: _shingle_rows(b, words), "id long, shingles binary").filter("length(shingles) > 0"),
        "sets-similar-in-part")
    sizes = sets.select("id", (F.length("shingles") / 8).alias("size"))
    return _with_ids(sets, sizes.join(shared_shingles(sets, None), "id").filter(
        F.col("shared") * 100 >= F.col("size") * percent))
