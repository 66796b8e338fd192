"""MLlib vector columns as long-form rows, without densifying.

An assembled feature vector may be dense or sparse per row, and a sparse one
may be hundreds of thousands wide.  ``vector_entries`` reads the stored
indices and values straight from the vector's struct form, so a row costs
only its non-zero entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_entries(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``(key, index, value)`` for every non-zero entry of each row's vector.

    Dense rows (type 1) carry values only, numbered from 0; sparse rows
    (type 0) carry their indices.  Stored zeros are dropped.
    """
    raw = df.select(key, F.unwrap_udt(F.col(vector)).alias("_v"))
    dense_idx = F.sequence(F.lit(0), F.size("_v.values") - 1)
    indices = F.when(F.col("_v.type") == 1, dense_idx).otherwise(F.col("_v.indices"))
    pairs = F.arrays_zip(indices.alias("index"), F.col("_v.values").alias("value"))
    return (raw.select(key, F.explode_outer(pairs).alias("_e"))
            .where(F.col("_e").isNotNull() & (F.col("_e.value") != 0))
            .select(key, F.col("_e.index").cast("int").alias("index"),
                    F.col("_e.value").alias("value")))


def matrix_sparsity(entries: DataFrame, rows: int, width: int) -> float | None:
    """Share of zero cells in a ``rows`` × ``width`` matrix with these non-zero entries."""
    cells = rows * width
    return 1.0 - entries.count() / cells if cells else None
