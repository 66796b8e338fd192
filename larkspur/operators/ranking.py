"""Orderings, gap-free row numbers and frequency rankings.

A window ``row_number()`` without a partition key moves every row into one
task.  ``number_rows`` instead sorts with Spark's range-partitioned sort and
adds each partition's starting offset, so numbering scales with the cluster
and a single hot key is spread over several range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import written


def sorted_parts(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted and written once, with each row's partition (``_part``) and an
    increasing number (``_row``, gap-free within the partition).

    Reading written rows means that every later step sees the same order, also
    after a lost executor.
    """
    rows = (df.orderBy(*order).withColumn("_part", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id()))
    return written(df.sparkSession, rows, "sorted-rows")


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                start: int = 1) -> DataFrame:
    """Append ``name``: consecutive numbers ``start, start+1, ...`` in ``order``.

    Only one count per partition is combined in a single task; it is broadcast
    back, its size bounded by the number of partitions.
    """
    sorted_rows = sorted_parts(df, order)
    per_part = sorted_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first_row",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, F.col("_offset") + F.col("_row") - F.col("_first_row") + F.lit(start)
    ).drop("_part", "_row", "_first_row", "_offset")


def frequency_ranking(df: DataFrame, col: str, count_name: str = "event_count",
                      rank_name: str = "rank", include_null: bool = True) -> DataFrame:
    """One row per distinct value of ``col`` with its row count and rank.

    Ranks run 1..n by count descending, then value ascending (code-point
    order), with the null group after non-null values of equal count.  The
    count is a partial/final hash aggregate, so a very frequent value is
    collapsed on the map side before the shuffle.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    if not include_null:
        counts = counts.where(F.col(col).isNotNull())
    ranked = number_rows(counts, [F.desc(count_name), F.asc_nulls_last(col)], rank_name)
    return ranked.select(col, count_name, F.col(rank_name).cast("int").alias(rank_name))


def top_values(df: DataFrame, col: str, n: int, skip: int = 0,
               count_name: str = "event_count", rank_name: str = "rank",
               include_null: bool = True) -> DataFrame:
    """Ranks ``skip+1 .. skip+n`` of the frequency ranking of ``col``.

    The limit is part of the plan (a top-k, not a full sort), so at most
    ``skip + n`` rows ever leave the aggregation; numbering them in one task is
    bounded by that parameter.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    if not include_null:
        counts = counts.where(F.col(col).isNotNull())
    head = counts.orderBy(F.desc(count_name), F.asc_nulls_last(col)).limit(skip + n)
    order = Window.orderBy(F.desc(count_name), F.asc_nulls_last(col))
    ranked = head.withColumn(rank_name, F.row_number().over(order).cast("int"))
    return ranked.where(F.col(rank_name) > F.lit(skip)).select(col, count_name, rank_name)


def first_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a planned top-k, never a full sort)."""
    return df.orderBy(*order).limit(n)


def row_range(df: DataFrame, order: Sequence[Column | str], start: int, stop: int,
              columns: Sequence[str] | None = None,
              number_name: str = "row_number") -> DataFrame:
    """Rows ``start`` (included) to ``stop`` (excluded) in ``order``, numbered from 0.

    Only ``stop`` rows are kept by the top-k before numbering, so the numbering
    touches a bounded number of rows.  ``columns`` picks the columns to keep.
    """
    head = df.orderBy(*order).limit(stop)
    numbered = head.withColumn(
        number_name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
    kept = numbered.where(F.col(number_name) >= F.lit(start))
    return kept.select(number_name, *(columns if columns is not None else df.columns))


def sort_rows(df: DataFrame, col: str, ascending: bool = True) -> DataFrame:
    """Global sort on one column; nulls first when ascending (range-partitioned)."""
    return df.orderBy(F.asc_nulls_first(col) if ascending else F.desc_nulls_last(col))
