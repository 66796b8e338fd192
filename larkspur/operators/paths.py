"""Frequent paths: steps that many sequences take in the same order.

The events of a sequence are gathered in one row, once.  Each round then counts longer
paths where these rows lie, so that only counts move between machines.  A path
can be frequent only if it is still so without its first or its last step, which
leaves few paths to count.

Sequences too long for one row stay spread over many.  For each of them, the
earliest time at which it can end a path is kept, and the next time of every step is
looked up in a table made beforehand.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.timelines import carry_forward
from larkspur.session import written

Path = tuple[int, ...]
# Up to so many paths are counted in one round before it is known whether shorter ones are frequent.
COUNTED_AHEAD = 5_000
# So many events are looked at together in a task.
EVENTS_AT_ONCE = 500_000


def frequent_paths(events: DataFrame, sequence: str, time: str, step: str, least_count: int,
                   least_share: tuple[int, int], longest_row: int = 10_000) -> DataFrame:
    """(path, sequences, all_sequences) for each path of two or more steps that is frequent.

    A sequence takes a path when it has its steps in order, each strictly
    later than the one before.  ``least_share`` is a fraction (part, whole) of
    all sequences.  Both bounds must be met.  A path counts once in a sequence.  Rows
    with a null sequence, time or step must be left out beforehand.  Sequences of more
    than ``longest_row`` events are not gathered in one row.

    The frequent steps and paths are listed where the program runs.  A sequence has few
    different ones, so few can each be in such a share of all sequences.
    """
    spark = events.sparkSession
    rows = events.select(F.col(sequence).alias("seq"), F.col(time).alias("at"), F.col(step).alias("step"))
    long = written(spark, rows.groupBy("seq").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > longest_row).select("seq"), "long-sequences")
    n_long = long.count()
    short = rows.join(long, "seq", "left_anti") if n_long else rows
    gathered = written(spark, short.groupBy("seq").agg(
        F.sort_array(F.collect_set(F.struct("at", "step"))).alias("events")).select("events"), "path-sequences")
    total = gathered.count() + n_long
    part, whole = least_share
    least = max(least_count, -(-total * part // whole))

    held = gathered.select(F.explode(F.array_distinct("events.step")).alias("step"))
    if n_long:
        rows = written(spark, rows.join(long, "seq", "left_semi").distinct(), "path-steps")
        held = held.unionByName(rows.select("seq", "step").distinct().select("step"))
    steps = sorted(r.step for r in held.groupBy("step").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= least).collect())
    names = F.array(*map(F.lit, steps)).cast("array<string>")
    numbered = F.transform(F.filter("events", lambda e: F.array_contains(names, e.step)), lambda e: F.struct(
        e.at.alias("at"), (F.array_position(names, e.step) - 1).cast("int").alias("step")))
    gathered = written(spark, gathered.select(numbered.alias("events")).where(F.size("events") > 1), "path-numbers")
    spread = _SpreadSequences(rows, steps) if n_long and steps else None

    found: dict[Path, int] = {}
    newest: list[Path] = [(i,) for i in range(len(steps))]
    while paths := _longer(newest):
        counts = Counter({paths[r.path]: r.n for r in gathered.mapInArrow(
            lambda batches, paths=paths: _count(batches, paths, len(steps)), "path int, n long").groupBy("path").agg(
            F.sum("n").alias("n")).collect()})
        if spread:
            counts.update(spread.count(paths))
        frequent = {path: n for path, n in counts.items() if n >= least}
        found |= frequent
        length = max(map(len, paths))
        newest = [path for path in frequent if len(path) == length]
    return spark.createDataFrame([([steps[i] for i in path], n, total) for path, n in sorted(found.items())],
                                 "path array<string>, sequences long, all_sequences long")


def _longer(frequent: Collection[Path]) -> list[Path]:
    """Sorted paths that may be frequent and are longer than the given ones, which are all frequent ones of a length.

    They are one step longer, or up to twice as long while there are few.
    """
    found: list[Path] = []
    newest = frequent
    for _ in range(max(map(len, frequent), default=0)):
        last_steps = defaultdict(list)
        for path in newest:
            last_steps[path[:-1]].append(path[-1])
        newest = [(*path, step) for path in newest for step in last_steps.get(path[1:], [])]
        if found and len(found) + len(newest) > COUNTED_AHEAD:
            break
        found += newest
    return sorted(found)


def _count(batches: Iterator[pa.RecordBatch], paths: Sequence[Path], n_steps: int) -> Iterator[pa.RecordBatch]:
    """How many of the gathered sequences take each of the sorted ``paths``."""
    counts = np.zeros(len(paths), np.int64)
    for sequences in _pieces(batches):
        begin, following = _following(sequences, n_steps)
        # Where each sequence can first end the path so far, for each length of it.
        ends, before = [begin], ()
        for i, path in enumerate(paths):
            shared = next((k for k, (a, b) in enumerate(zip(before, path)) if a != b), min(len(before), len(path)))
            del ends[shared + 1:]
            for step in path[shared:]:
                moments = following[step][ends[-1]]
                ends.append(moments[moments >= 0])
            counts[i] += len(ends[-1])
            before = path
    taken = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(taken, pa.int32()), pa.array(counts[taken])], ["path", "n"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """The gathered sequences, as many at once as have about ``EVENTS_AT_ONCE`` events."""
    for batch in batches:
        sequences = batch.column(0)
        piece = np.cumsum(pc.list_value_length(sequences).to_numpy(), dtype=np.int64) // EVENTS_AT_ONCE
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(sequences))):
            yield sequences.slice(start, end - start)


def _following(sequences: pa.ListArray, n_steps: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The moment before each sequence, and for each step and moment the next later one with that step, or -1.

    Moments are the different times of all sequences, numbered in order.
    """
    events = sequences.flatten()
    at = pc.struct_field(events, "at").cast(pa.int64()).to_numpy()
    step = pc.struct_field(events, "step").to_numpy()
    owner = np.repeat(np.arange(len(sequences)), pc.list_value_length(sequences).to_numpy())
    is_first = np.diff(owner, prepend=-1) > 0
    moment = np.cumsum(is_first | (np.diff(at, prepend=0) != 0)) + owner
    begin = moment[is_first] - 1
    n_moments = moment[-1] + 1
    last = np.repeat(np.append(begin[1:], n_moments) - 1, np.diff(np.append(begin, n_moments)))
    following = []
    for s in range(n_steps):
        having = moment[step == s]
        later = np.full(n_moments, n_moments)
        later[having - 1] = having
        later = np.minimum.accumulate(later[::-1])[::-1]
        following.append(np.where(later <= last, later, -1))
    return begin, following


class _SpreadSequences:
    """Counts paths in sequences whose events, (seq, at, step), stay in many rows."""

    def __init__(self, rows: DataFrame, steps: Sequence[str]):
        self.spark = rows.sparkSession
        names = F.array(*map(F.lit, steps))
        rows = rows.where(F.col("step").isin(*steps))
        # For each time of a sequence, the next later time of every step.
        columns = [f"s{i}" for i in range(len(steps))]
        at_step = rows.groupBy("seq", "at").agg(
            *[F.max(F.when(F.col("step") == s, F.col("at"))).alias(c) for c, s in zip(columns, steps)])
        self.following = written(self.spark, carry_forward(at_step, ["seq"], [F.desc("at")], columns).select(
            "seq", "at", F.array(*columns).alias("next")), "path-following")
        self.ends = rows.groupBy("seq", "step").agg(F.min("at").alias("at")).select(
            "seq", "at", F.array((F.array_position(names, F.col("step")) - 1).cast("int")).alias("path"))

    def count(self, paths: Sequence[Path]) -> dict[Path, int]:
        """How many sequences take each path.  Paths must be longer than those counted before."""
        counts = {}
        for length in sorted({len(path) for path in paths}):
            wanted = self.spark.createDataFrame([(list(p),) for p in paths if len(p) == length], "path array<int>")
            grown = self.ends.join(self.following, ["seq", "at"]).select(
                "seq", "path", F.posexplode("next").alias("_step", "at")).where("at IS NOT NULL").select(
                "seq", "at", F.concat("path", F.array("_step")).alias("path"))
            self.ends = written(self.spark, grown.join(wanted, "path", "left_semi"), "path-ends")
            counts |= {tuple(r.path): r.n for r in self.ends.groupBy("path").agg(F.count(F.lit(1)).alias("n")).collect()}
        return counts
