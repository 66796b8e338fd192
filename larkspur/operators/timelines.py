"""Values that travel along time-ordered rows, whatever share of them one key holds.

A window over a key needs all of its rows in one task.  Here the rows are range
partitioned by key and time instead, so a hot key fills several partitions.
Windows run inside partitions, and what one partition passes on to later ones
is a single row that is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.ranking import sorted_parts

HOUR_MICROS = 3_600_000_000


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  values: Sequence[str]) -> DataFrame:
    """Replace each of ``values`` by its last non-null value in earlier rows of the same keys.

    It is null where no earlier row has one.  Rows come in ``order`` within
    their keys, and null keys are equal to each other.  With a descending order the
    values come from later rows.
    """
    rows = sorted_parts(df, [*keys, *order])
    ends = rows.groupBy("_part", *keys).agg(*[
        F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_row"))).alias(v) for v in values])
    earlier_parts = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a partition can have begun in an earlier one.
    passed_on = ends.select(
        F.col("_part").alias("_to"), *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        *[F.last(v, ignorenulls=True).over(earlier_parts).alias(f"_carried{i}") for i, v in enumerate(values)],
    ).where(reduce(lambda a, b: a | b, [F.col(f"_carried{i}").isNotNull() for i in range(len(values))]))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)],
                  F.col("_part") == F.col("_to"))
    in_part = Window.partitionBy("_part", *keys).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    found = {v: F.coalesce(F.last(v, ignorenulls=True).over(in_part), F.col(f"_carried{i}"))
             for i, v in enumerate(values)}
    return rows.join(F.broadcast(passed_on), same, "left").select(
        *[found[c].alias(c) if c in found else F.col(c) for c in df.columns])


def running_total(df: DataFrame, order: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """Append ``name``: the sum of ``value`` over all rows up to this one in ``order``."""
    rows = sorted_parts(df, order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        F.col("_part"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    so_far = F.sum(value).over(Window.partitionBy("_part").orderBy("_row"))
    return rows.join(F.broadcast(offsets), "_part").select(
        *df.columns, (so_far + F.col("_offset")).alias(name))


def hours_between(df: DataFrame, first: Column, last: Column, name: str = "hour_start") -> DataFrame:
    """The start of every UTC hour from the earliest ``first`` to the latest ``last``.

    An empty table has no hours.
    """
    def start(time: Column) -> Column:
        return time - F.pmod(time, F.lit(HOUR_MICROS))

    ends = df.agg(F.min(F.unix_micros(first)).alias("a"), F.max(F.unix_micros(last)).alias("b"))
    return ends.where(F.col("a").isNotNull()).select(F.explode(F.sequence(
        start(F.col("a")), start(F.col("b")), F.lit(HOUR_MICROS))).alias("_us")).select(
        F.timestamp_micros("_us").alias(name))
