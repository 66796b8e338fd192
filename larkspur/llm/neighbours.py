"""Nearest neighbours by inner product, with a vantage-point tree for each shard.

Vectors are dealt over shards of bounded size, and each shard becomes one
tree.  Queries come in blocks; every block visits every tree, and the best
finds of all shards are merged.  With one more coordinate, which makes all
stored vectors equally long, a larger inner product means a smaller distance,
so the triangle inequality can prune subtrees.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import written

SHARD_SIZE = 20_000
QUERY_BLOCK = 4_000
LEAF_SIZE = 128


class VantageTree:
    """A vantage-point tree over ``vectors``; ties in nearness go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        length = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.reach = float(length.max())
        points = np.column_stack([vectors, np.sqrt(np.maximum(self.reach - length, 0))])
        order = np.arange(len(ids))
        # (first, last, vantage point, inner radius, outer radii, inner child, outer child)
        self.nodes: list[tuple] = []

        def build(first: int, last: int) -> int:
            node = len(self.nodes)
            self.nodes.append((first, last, None, 0.0, 0.0, 0.0, 0, 0))
            if last - first > LEAF_SIZE:
                own = order[first:last]
                # Of a few points, the one that sees the others at the most varied distances.
                tries = own[:: max(1, len(own) // 8)]
                seen = np.sqrt(((points[own[:: max(1, len(own) // 256)], None] - points[None, tries]) ** 2).sum(-1))
                vantage = points[tries[seen.var(axis=0).argmax()]]
                apart = np.sqrt(((points[own] - vantage) ** 2).sum(axis=1))
                half = len(own) // 2
                by = np.argpartition(apart, half)
                order[first:last], apart = own[by], apart[by]
                inner = build(first, first + half)
                outer = build(first + half, last)
                self.nodes[node] = (first, last, vantage, apart[:half].max(), apart[half:].min(),
                                    apart[half:].max(), inner, outer)
            return node

        build(0, len(ids))
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int,
               factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of each query's ``k`` best finds (id -1: none)."""
        queries = queries.astype(np.float64)
        placed = np.column_stack([queries, np.zeros(len(queries))])
        far = (queries ** 2).sum(axis=1) + self.reach
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1, np.int64)
        home = np.zeros(len(queries), np.int64)

        def look(node: int, which: np.ndarray) -> None:
            first, last = self.nodes[node][:2]
            ids = self.ids[first:last]
            score = queries[which] @ self.vectors[first:last].astype(np.float64).T
            score[query_ids[which, None] == ids] = -np.inf
            better = (score >= best[which, -1:]).any(axis=1)
            which, score = which[better], score[better]
            if len(which):
                scores = np.concatenate([best[which], score], axis=1)
                names = np.concatenate([found[which], np.broadcast_to(ids, score.shape)], axis=1)
                names[scores == -np.inf] = -1
                top = np.lexsort((names, -scores), axis=1)[:, :k]
                best[which] = np.take_along_axis(scores, top, axis=1)
                found[which] = np.take_along_axis(names, top, axis=1)

        def go_home(node: int, which: np.ndarray) -> None:
            _, _, vantage, radius, *_, inner, outer = self.nodes[node]
            if vantage is None:
                home[which] = node
                look(node, which)
                return
            near = np.sqrt(((placed[which] - vantage) ** 2).sum(axis=1)) <= radius
            for child, part in ((inner, which[near]), (outer, which[~near])):
                if len(part):
                    go_home(child, part)

        def visit(node: int, which: np.ndarray) -> None:
            _, _, vantage, radius, least, most, inner, outer = self.nodes[node]
            if vantage is None:
                which = which[home[which] != node]
                if len(which):
                    look(node, which)
                return
            apart = np.sqrt(((placed[which] - vantage) ** 2).sum(axis=1))
            for child, bound in ((inner, apart - radius), (outer, np.maximum(least - apart, apart - most))):
                limit = np.sqrt(np.maximum(far[which] - 2 * best[which, -1], 0))
                part = which[factor * bound <= limit + 1e-9]
                if len(part):
                    visit(child, part)

        everyone = np.arange(len(queries))
        go_home(0, everyone)
        visit(0, everyone)
        return found, best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    tree = VantageTree(rows["id"].to_numpy(), _matrix(rows["vector"]))
    return pa.table({"dim": rows["dim"][:1], "shard": rows["shard"][:1], "tree": [pickle.dumps(tree)]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.5,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query.

    A subtree is skipped when ``factor`` times its least possible distance
    exceeds that of the k-th find so far: 1 searches exactly, more is faster
    and may miss some.  Returns query_id, rank (from 1), ``id_col``, score, with
    ties to the smaller id.  A query never finds rows of its own id.  Vectors
    that are null, empty, zero or hold null or non-finite values take no part,
    nor do vectors of another dimension than the query's.  Empty tables give
    no rows; repeated rows are found as often as they occur.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("vector")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .filter(F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
                .withColumn("dim", F.size(v)))

    stored, asked = usable(vectors), usable(queries)
    shards = -(-stored.count() // SHARD_SIZE) or 1
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    trees = written(spark, stored.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
                    .groupBy("dim", "shard").applyInArrow(_build, "dim int, shard int, tree binary"), "vector-trees")
    every_block = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    every_shard = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(part: pa.Table, tree: pa.Table) -> pa.Table:
        names = pa.schema([("query_id", pa.int64()), (id_col, pa.int64()), ("score", pa.float64())])
        if not len(part) or not len(tree):
            return names.empty_table()
        ids = part["id"].to_numpy()
        found, score = pickle.loads(tree["tree"][0].as_py()).search(ids, _matrix(part["vector"]), k, factor)
        real = np.isfinite(score.ravel())
        return pa.table([np.repeat(ids, k)[real], found.ravel()[real], score.ravel()[real]], schema=names)

    keys = ["dim", "shard", "block"]
    finds = every_shard.groupBy(*keys).cogroup(every_block.groupBy(*keys)).applyInArrow(
        search, f"query_id long, `{id_col}` long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (finds.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
