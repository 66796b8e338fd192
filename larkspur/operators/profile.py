"""Table profiles: per-column summaries, distinct counts and grouped counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.columns import exact_mean


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns in schema order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def describe_columns(df: DataFrame, columns: Sequence[str],
                     exact_means: bool = False) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column as typed rows.

    One aggregation computes every statistic of every column in a single scan
    (partial aggregates per partition, one small final merge); the one-row
    result is then unpivoted to one row per column.  Nulls and NaN-free
    doubles follow SQL aggregate rules; integer columns are reported as doubles.
    ``exact_means`` computes means from exact decimal sums, for measurements
    recorded with a few decimals, so they do not depend on partitioning.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        mean = exact_mean(v) if exact_means else F.avg(v)
        aggs += [F.count(v).alias(f"n{i}"), mean.alias(f"m{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
    one_row = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("value_count"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
        for i, c in enumerate(columns)])
    return one_row.select(F.inline(rows))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct combination of ``columns`` once (null is a value)."""
    return df.select(*columns).distinct()


def distinct_counts(df: DataFrame, columns: Sequence[str],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct values per column, counting null as a value."""
    names = list(names or [f"distinct_{c}" for c in columns])
    aggs = [
        (F.count_distinct(F.col(c))
         + F.coalesce(F.max(F.when(F.col(c).isNull(), 1).otherwise(0)), F.lit(0))).cast("bigint").alias(n)
        for c, n in zip(columns, names)
    ]
    return df.agg(*aggs)


def count_by_keys(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Rows per distinct key combination; null keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def group_means(df: DataFrame, key: str, columns: Sequence[str],
                prefix: str = "avg_") -> DataFrame:
    """Mean of each column per group, ignoring nulls."""
    return df.groupBy(key).agg(*[F.avg(c).alias(f"{prefix}{c}") for c in columns])


def group_sums(df: DataFrame, key: str, columns: Sequence[str],
               prefix: str = "sum_") -> DataFrame:
    """Sum of each column per group; the key itself is never summed."""
    return df.groupBy(key).agg(*[F.sum(c).alias(f"{prefix}{c}") for c in columns if c != key])
