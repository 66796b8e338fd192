"""Projections, renames, fills and null handling on any DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_named(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns; names may contain spaces, dots or brackets."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def select_positional(df: DataFrame, start: int, stop: int) -> DataFrame:
    """Keep the columns at positions ``start`` (included) to ``stop`` (excluded)."""
    return select_named(df, df.columns[start:stop])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old → new mapping."""
    return df.withColumnsRenamed(dict(mapping))


def unused_name(taken: Sequence[str], name: str) -> str:
    """``name``, with as many ``_`` behind it as it takes to differ from the columns ``taken``, in any case."""
    lowered = {column.lower() for column in taken}
    while name.lower() in lowered:
        name += "_"
    return name


def safe_name(name: str) -> str:
    """A column name usable by every ML stage: lower case, ``_`` for other characters."""
    out = "".join(ch if ch.isalnum() else "_" for ch in name.strip().lower())
    return out or "_"


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append or replace columns computed from expressions."""
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns."""
    return df.drop(*names)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; nulls never match."""
    return df.where(F.col(col) == F.lit(value))


def complete_rows(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null (or NaN, for float columns).

    Written as plain ``IS NOT NULL`` conditions so Parquet scans can skip on
    them, which ``dropna``'s combined null count does not allow.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in columns:
        col = F.col(f"`{c}`")
        cond = cond & col.isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(col)
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Narrow to ``columns`` and drop rows with a null, or NaN in a float column."""
    return select_named(df, columns).where(complete_rows(df, columns))


def fill_by_column(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls (and NaN in float columns) with a constant per column."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    exprs = {}
    for name, value in values.items():
        c = F.col(name)
        missing = c.isNull()
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs[name] = F.when(missing, F.lit(value).cast(types[name])).otherwise(c)
    return df.withColumns(exprs)


def fill_numeric(df: DataFrame, value: float = 0, exclude: Sequence[str] = ()) -> DataFrame:
    """Fill nulls and NaN in every numeric column except ``exclude``; strings stay."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    return fill_by_column(df, {c: value for c in numeric})


def cast_numeric(df: DataFrame, columns: Sequence[str], strict: bool = False) -> DataFrame:
    """Convert columns to double; bad text gives null, or an error when ``strict``."""
    return df.withColumns({c: (F.col(c).cast("double") if strict else F.col(c).try_cast("double"))
                           for c in columns})
