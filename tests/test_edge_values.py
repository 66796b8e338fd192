"""Rows with unusual white space, null keys and equal totals; values are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from larkspur.operators.profile import distinct_counts


def test_empty_table_has_no_distinct_values(spark):
    assert distinct_counts(spark.range(0), ["id"]).first()[0] == 0


def test_distinct_counts_include_null(spark):
    rows = spark.range(3).select(F.when(F.col("id") > 0, F.col("id")).alias("v"))
    assert distinct_counts(rows, ["v"]).first()[0] == 3
