"""Pack ordered events into fixed-length blocks of steps × features.

Each entity's rows are numbered in a given order and cut into blocks of
``steps`` rows; a block becomes an array of per-step feature arrays, the
shape a sequence model consumes.

Numbering does not use a window partitioned by entity, which would put an
entity holding a large share of the log into one task.  Rows are sorted
globally (range partitioning splits a hot entity over several tasks) and
written once; a row's position is its place among the entity's rows in its
partition plus the entity's rows in earlier partitions.  These counts join back
by (entity, partition), so no task gets more rows of an entity than one sorted
partition held.  Blocks are then grouped by (entity, block), so no group ever
holds more than ``steps`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.ranking import sorted_parts


def pack_sequences(df: DataFrame, entity: str, order: Sequence[Column],
                   step: Sequence[Column], steps: int = 8) -> DataFrame:
    """``(entity, block, steps)`` with ``steps`` an array of per-row feature arrays.

    ``order`` orders rows within an entity (the entity itself is prepended);
    ``step`` gives the per-row features, cast to double.
    """
    rows = df.select(entity, *[c.alias(f"_o{i}") for i, c in enumerate(order)],
                     F.array(*[c.cast("double") for c in step]).alias("_step"))
    order_cols = [F.asc(entity)] + [F.asc_nulls_first(f"_o{i}") for i in range(len(order))]
    ordered = sorted_parts(rows, order_cols)
    # One row for each entity and sorted partition that it reaches into.
    runs = ordered.groupBy(entity, "_part").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(entity).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(entity, "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    positioned = ordered.join(runs, [entity, "_part"]).select(
        entity, (F.col("_row") - F.col("_first") + F.col("_before")).alias("_pos"), "_step")
    blocks = positioned.withColumn("block", F.floor(F.col("_pos") / F.lit(steps)).cast("int"))
    packed = blocks.groupBy(entity, "block").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "_step"))).alias("_items"))
    return packed.select(entity, "block", F.transform("_items", lambda x: x["_step"]).alias("steps"))


def array_rank(df: DataFrame, col: str) -> int:
    """Number of array nesting levels of ``col``, read from the schema."""
    dtype, rank = df.schema[col].dataType, 0
    while isinstance(dtype, T.ArrayType):
        dtype, rank = dtype.elementType, rank + 1
    return rank


def array_shape(df: DataFrame, col: str) -> tuple[Column, Column, Column]:
    """(rank, outer length, largest inner length) of an array-of-arrays column."""
    rank = F.lit(array_rank(df, col))
    outer = F.size(col)
    inner = F.array_max(F.transform(col, lambda x: F.size(x)))
    return rank, outer, inner


def flatten_steps(col: str) -> Column:
    """A two-level array flattened in row-major order."""
    return F.flatten(col)
