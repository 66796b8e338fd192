"""Near-duplicate documents: an exact Jaccard join of word n-gram sets with a prefix tree.

1. Texts with equal sets are one node from here on.  Of these, only texts go on
   of which enough n-grams occur elsewhere (see shared_shingles).
2. Each set is cut into more segments than two linked sets can differ in, so
   they have a whole segment in common.  Sets that share one are candidates;
   connected candidates form groups.
3. In each group the sets go into a prefix tree, rarest n-grams first.  Walking
   it counts the overlaps with all other sets once for each shared prefix, and
   leaves a branch when the n-grams that remain cannot make up a link.
4. Very large groups are split.  Each part is joined on its own with the
   group's first set.  Sets that stay apart from the largest component then
   meet all other parts.

Only links that connect something new are written, never all pairs of a group.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.components import components
from larkspur.llm.shared_shingles import below, candidate_sets, first_part
from larkspur.llm.shingles import mix, shingle_set
from larkspur.session import written

# Sets that meet in one tree, and segment keys that a task holds at a time.
GROUP_SIZE = 2_000
KEYS_AT_ONCE = 500_000
# Sizes are classed in steps of this ratio; linked sets always share a class.
CLASS_RATIO = 1.3


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets have one in common if they reach ``percent`` similarity.

    For the size class of the smaller set, ``differ`` is the most elements in
    which a linked pair can differ.  Elements are dealt over more segments than
    that.  Empty segments only count where so many are empty that a pair might
    agree in no other.
    """
    n, keys = len(shingles), []
    step = np.log(CLASS_RATIO)
    low = int(np.log(max(1, -(-percent * n // 100))) / step)
    for size_class in range(low, int(np.log(n) / step) + 1):
        differ = int(CLASS_RATIO ** (size_class + 1) * (100 - percent) / percent + 1e-9)
        if not differ:
            continue  # only equal sets can link
        segments = differ + 2 + differ // 8
        at = ((shingles >> np.uint64(20)) % np.uint64(segments)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        filled, starts = np.unique(at[order], return_index=True)
        sums = np.add.reduceat(shingles[order], starts)
        if segments - len(filled) >= segments - differ:
            sums = np.concatenate([sums, np.zeros(segments - len(filled), np.uint64)])
            filled = np.concatenate([filled, np.setdiff1d(np.arange(segments), filled)])
        keys.append(mix(sums + mix(filled.astype(np.uint64) + np.uint64(size_class << 32))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _runs(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First id of each key, and links from each further id of a key to the first."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    heads = ids[first][np.cumsum(first) - 1]
    links = np.unique(np.column_stack([ids, heads])[(~first) & (ids != heads)], axis=0)
    return keys[first], ids[first], links[:, 0], links[:, 1]


def _profile(batches: Iterator[pa.RecordBatch], words: int, part: float) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set, and its size in the first ``part`` of the hash range.

    An empty set has no digest.
    """
    for batch in batches:
        sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
        yield pa.record_batch({
            "doc_id": batch.column(0), "n": pa.array(map(len, sets), pa.int64()),
            "n_part": pa.array([len(below(s, part)) for s in sets], pa.int64()),
            "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                                for s in sets], pa.binary())})


def _key_rows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Segment keys (b null) and links (b set) of sets.

    Sets with a common key that meet in one task leave links and a single row
    for the key, so a key of very many sets brings few rows to any later task.
    """
    keys: list[np.ndarray] = []
    ids: list[np.ndarray] = []

    def flush() -> Iterator[pa.RecordBatch]:
        key, first, a, b = _runs(np.concatenate(keys), np.concatenate(ids))
        yield _rows(key.view(np.int64), first)
        yield _rows(mix(a.astype(np.uint64)).view(np.int64), a, b)
        keys.clear()
        ids.clear()

    held = 0
    for batch in batches:
        for doc, data in zip(batch.column("id").to_pylist(), batch.column("shingles")):
            keys.append(segment_keys(np.frombuffer(data.as_py(), np.uint64), percent))
            ids.append(np.full(len(keys[-1]), doc, np.int64))
            held += len(keys[-1])
            if held >= KEYS_AT_ONCE:
                yield from flush()
                held = 0
    if held:
        yield from flush()


_ROWS = "key long, a long, b long"


def _rows(keys: np.ndarray, a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
    return pa.record_batch({"key": pa.array(keys, pa.int64()), "a": pa.array(a, pa.int64()),
                            "b": pa.nulls(len(a), pa.int64()) if b is None else pa.array(b, pa.int64())})


def _link_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn segment keys, which come sorted, into links between neighbours; pass links on."""
    last_key = last_id = None
    for batch in batches:
        is_key = batch.column("b").is_null()
        yield batch.filter(pc.invert(is_key)).select(["a", "b"])
        rows = batch.filter(is_key)
        if not len(rows):
            continue
        key, doc = rows.column("key").to_numpy(), rows.column("a").to_numpy()
        before_key = np.concatenate([[key[0] if last_key is None else last_key], key[:-1]])
        before = np.concatenate([[doc[0] if last_id is None else last_id], doc[:-1]])
        last_key, last_id = key[-1], doc[-1]
        same = (before_key == key) & (before != doc)
        pairs = np.unique(np.column_stack([doc[same], before[same]]), axis=0)
        yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})


def tree_links(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Positions of linked sets; sets with one label count as connected already.

    The links found connect all sets that links connect.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # An n-gram of one set only counts for its size.  The others, rarest first:
    shared = df[token] > 1
    rank = np.empty(len(df), np.int64)
    rank[np.argsort(df, kind="stable")] = np.arange(len(df))
    owner, token = owner[shared], rank[token[shared]]
    order = np.lexsort((token, owner))
    edges = np.searchsorted(owner[order], np.arange(len(sets) + 1))
    paths = [token[order[a:b]] for a, b in itertools.pairwise(edges)]
    by_token = np.argsort(token, kind="stable")
    holders, ends = owner[by_token], np.searchsorted(token[by_token], np.arange(len(df) + 1))

    def counted(path: np.ndarray) -> np.ndarray:
        """How many n-grams of ``path`` each set holds."""
        n = ends[path + 1] - ends[path]
        total = np.cumsum(n)
        if not len(total):
            return np.zeros(len(sets), np.int64)
        return np.bincount(holders[np.repeat(ends[path] - total + n, n) + np.arange(total[-1])],
                           minlength=len(sets))

    # In the order of their paths, sets come as a walk through the tree meets them.
    walk = sorted(range(len(sets)), key=lambda i: paths[i].astype(">i8").tobytes())
    labels, links = labels.copy(), []
    trail: list[tuple[int, np.ndarray]] = []  # (depth, overlaps up to there) on the current branch
    reach, before = 0, np.zeros(0, np.int64)

    def shared_depth(p: np.ndarray, q: np.ndarray) -> int:
        n = min(len(p), len(q))
        apart = np.flatnonzero(p[:n] != q[:n])
        return int(apart[0]) if len(apart) else n

    for place, i in enumerate(walk):
        path = paths[i]
        reach = min(reach, shared_depth(before, path)) if place else 0
        before = path
        while trail and trail[-1][0] > reach:
            trail.pop()
        others = labels != labels[i]
        if not others.any():
            continue
        # Overlap needed for a link, and depths at which to keep or test the counts.
        need = -(-percent * (sizes[i] + sizes) // (100 + percent))
        following = shared_depth(path, paths[walk[place + 1]]) if place + 1 < len(walk) else 0
        tests = {following, sizes[i] - -(-percent * sizes[i] // 100) + 1, len(path) // 2, len(path)}
        depth, overlap = trail[-1] if trail else (0, np.zeros(len(sets), np.int64))
        for stop in sorted(d for d in tests if depth <= d <= len(path)):
            overlap = overlap + counted(path[depth:stop])
            depth = stop
            if stop == following and (not trail or trail[-1][0] < stop):
                trail.append((stop, overlap))
            alive = others & (overlap + len(path) - depth >= need)
            if not alive.any():
                break
        else:
            for j in np.flatnonzero(others & (overlap >= need)):
                if labels[j] != labels[i]:
                    links.append((i, int(j)))
                    labels[labels == labels[j]] = labels[i]
        reach = len(path)
    return links


def _join_group(rows: pa.Table, percent: int) -> pa.Table:
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]]
    links = tree_links(sets, rows["label"].to_numpy(), percent) if len(ids) > 1 else []
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": ids[a], "b": ids[b]})


def _verified_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between ``members`` (id, family, shingles), enough to connect what is linked."""
    spark = members.sparkSession
    # Rows lie by family here; dealing them anew spreads the parts of a large one over many tasks.
    join = lambda rows, *keys: written(spark, rows.repartition("family", *keys).groupBy("family", *keys).applyInArrow(
        lambda t: _join_group(t, percent), "a long, b long"), "near-duplicate-links")
    sizes = members.groupBy("family").agg(F.count("*").alias("size"), F.min("id").alias("first"))
    parts = F.ceil(F.col("size") / GROUP_SIZE).cast("int")
    split = members.join(sizes, "family").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    every_part = F.explode(F.when(F.col("id") == F.col("first"), F.sequence(F.lit(0), F.col("parts") - 1))
                           .otherwise(F.array("part")))
    links = join(split.withColumn("part", every_part).withColumn("label", F.col("id")), "part")
    if sizes.filter(F.col("size") > GROUP_SIZE).isEmpty():
        return links
    # Large groups: what is not in the largest component meets all parts.
    # Who meets whom is settled on ids alone; only sets that still have to meet move again.
    known = split.filter("parts > 1").drop("shingles").join(components(links), "id", "left").withColumn(
        "label", F.coalesce("root", "id"))
    by_size = Window.partitionBy("family").orderBy(F.desc("count"), "label")
    main = (known.groupBy("family", "label").count().withColumn("place", F.row_number().over(by_size))
            .filter("place = 1").select("family", F.col("label").alias("main"), F.col("count").alias("main_size")))
    known = known.join(main, "family").filter("main_size < size").withColumn(
        "guests", F.ceil((F.col("size") - F.col("main_size")) / GROUP_SIZE).cast("int"))
    guest = F.pmod(F.xxhash64("id"), F.col("guests")).cast("int")
    hosts = known.withColumn("guest", F.explode(F.sequence(F.lit(0), F.col("guests") - 1)))
    guests = (known.filter("label != main").withColumn("guest", guest).withColumnRenamed("part", "own")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .filter("part != own").drop("own"))
    meetings = written(spark, hosts.unionByName(guests).select("id", "label", "part", "guest").distinct(),
                       "near-duplicate-meetings")
    if meetings.isEmpty():
        return links
    return links.unionByName(join(members.join(meetings, "id"), "part", "guest"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Documents linked by sets of ``words``-word shingles that are ``percent`` % similar or more.

    Returns a row for each input row: doc_id, n_shingles, component_id (the
    smallest id that links lead to, itself included).  Null, empty and blank
    texts have no shingles and no links.  Rows without an id have no
    component; rows that share an id count as linked.  An empty table gives no
    rows; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    part = first_part(percent)
    profiles = written(spark, texts.mapInArrow(
        lambda b: _profile(b, words, part), "doc_id long, n long, n_part long, digest binary"), "shingle-profiles")
    leaders = written(spark, profiles.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("leader"), F.first("n").alias("size"), F.first("n_part").alias("part_size")),
        "shingle-leaders")
    # One text for each distinct set, if enough of it occurs elsewhere.
    sets = written(spark, candidate_sets(texts, leaders, words, percent), "shingle-sets")
    families = components(sets.mapInArrow(lambda b: _key_rows(b, percent), _ROWS).repartition("key")
                          .sortWithinPartitions("key", "a").mapInArrow(_link_runs, "a long, b long"))
    links = _verified_links(sets.join(families.withColumnRenamed("root", "family"), "id"), percent)
    # Rows that share an id connect the sets they have.
    own = profiles.join(leaders, "digest").select("doc_id", "leader")
    least = own.groupBy("doc_id").agg(F.min("leader").alias("b"), F.max("leader").alias("most")).filter("b < most")
    roots = components(links.unionByName(own.join(least, "doc_id").select(F.col("leader").alias("a"), "b")))
    return (profiles.join(leaders, "digest", "left").join(roots, F.col("leader") == F.col("id"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("root", "leader", "doc_id").alias("component_id")))
