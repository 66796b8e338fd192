"""Readers and writers on small made-up files with awkward rows."""

from __future__ import annotations

import os
import tempfile
from pyspark.sql import types as T

from larkspur.operators.tables import safe_name, select_named, select_positional
from larkspur.sources.tables import table_from_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_awkward_names_and_positions(spark):
    df = table_from_rows(spark, [(1, 2, 3, "a")],
                         "`Bytes Transferred` long, `price.mean` long, `sum(x)` long, s string")
    assert select_named(df, ["price.mean", "sum(x)"]).columns == ["price.mean", "sum(x)"]
    assert select_positional(df, 1, 3).columns == ["price.mean", "sum(x)"]
    assert safe_name("Bytes Transferred") == "bytes_transferred"
