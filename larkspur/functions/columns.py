"""Column expressions shared by the jobs.

Every function returns a Spark ``Column`` built from SQL functions, so the
work stays inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event codes used in packed event sequences; anything else (or null) is -1.
EVENT_CODES = {"view": 0, "cart": 1, "remove_from_cart": 2, "purchase": 3}

# Amounts and measurements with few decimals are added as a decimal of this kind, so
# the result does not depend on the order in which partitions are combined.
EXACT_DECIMAL = "decimal(26,8)"

_BUCKETS = 10_000


def split_bucket(key: str | Column, seed: int) -> Column:
    """A bucket in 0..9999 that depends only on ``(seed, key)``.

    It is the first 32 bits of ``md5("<seed>:<key>")`` modulo 10,000, so an
    assignment built on it does not change with partitioning, row order or the
    other rows of the table, and different seeds give unrelated assignments.
    A null key has the bucket of the empty text.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    key_text = F.coalesce(key_col.cast("string"), F.lit(""))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(_BUCKETS)).cast("int")


def is_test_row(key: str | Column, seed: int, test_fraction: float) -> Column:
    """True for rows that the seeded split puts in the test set."""
    return split_bucket(key, seed) < F.lit(int(round(test_fraction * _BUCKETS)))


def text_length(text: str | Column) -> Column:
    """Number of characters (Unicode code points) of a text column."""
    return F.char_length(F.col(text) if isinstance(text, str) else text)


def threshold_label(score: str | Column, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above ``threshold``, otherwise 0 (null gives 0)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def event_code(event_type: str | Column) -> Column:
    """Integer code of an event type, -1 for any other or null value."""
    e = F.col(event_type) if isinstance(event_type, str) else event_type
    expr = F.lit(-1)
    for name, code in reversed(list(EVENT_CODES.items())):
        expr = F.when(e == F.lit(name), F.lit(code)).otherwise(expr)
    return expr


def trimmed(text: Column) -> Column:
    """Text without ASCII white space at either end."""
    return F.regexp_replace(text, "^\\s+|\\s+\\z", "")


def decimal_number(text: str | Column) -> Column:
    """Parse trimmed text as a double when it is a plain decimal number, else null.

    Accepts an optional sign, digits and an optional fraction (a point and
    digits); anything else (prefixes, spaces inside, exponents) gives null
    rather than an error.
    """
    t = trimmed(F.col(text) if isinstance(text, str) else text)
    is_number = t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
    return F.when(is_number, t.try_cast("double"))


def money_sum(value: str | Column) -> Column:
    """Sum of a money column as a double (null when no values).

    Amounts with up to eight decimals are added exactly, so totals do not
    depend on the order in which partitions are combined.  A group that holds
    a larger or finer number is added in double precision.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    exact = v.try_cast(EXACT_DECIMAL)
    inexact = F.count_if(v.isNotNull() & ~F.coalesce(exact.cast("double") == v, F.lit(False)))
    return F.coalesce(F.when(inexact == 0, F.try_sum(exact).cast("double")), F.sum(v))


def money_avg(value: str | Column) -> Column:
    """Mean of a money column (null when no values)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_divide(money_sum(v), F.count(v).cast("double"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    day = F.lit(86_400_000_000)
    whole_days = (micros - F.pmod(micros, day)) / day
    return F.date_from_unix_date(whole_days.cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def exact_mean(value: str | Column) -> Column:
    """Mean of a column of decimal-valued numbers from an exact decimal sum.

    For measurements recorded with a few decimals the sum is exact, so the
    mean does not depend on how rows are split over partitions.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.try_divide(exact_total(v), F.count(v).cast("double"))


def exact_total(value: str | Column) -> Column:
    """Exact sum of a column of decimal-valued numbers, as a double."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v.cast(EXACT_DECIMAL)).cast("double")
