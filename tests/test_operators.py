"""Table operators on rows built by the tests, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T
from larkspur.operators import profile, tables
from larkspur.operators.ranking import frequency_ranking, number_rows, row_range, top_values
from larkspur.operators.vectors import vector_entries


def test_number_rows_is_gap_free_with_a_hot_key(spark):
    # Made-up rows: one key holds most of the table.
    rows = [(1 if i % 4 else i, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    got = number_rows(df, [F.asc("k"), F.asc("v")], "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 2001))
    assert [(r.k, r.v) for r in got] == sorted(rows)


def test_frequency_ranking_ties_and_nulls(spark):
    # Made-up values: a tie at the top, a null group tied with a value, case variants.
    values = ["b"] * 3 + ["a"] * 3 + [None] * 2 + ["C"] * 2 + ["c"]
    df = spark.createDataFrame([(v,) for v in values], "brand string")
    got = [(r.brand, r.event_count, r.rank) for r in frequency_ranking(df, "brand").collect()]
    assert sorted(got, key=lambda r: r[2]) == [("a", 3, 1), ("b", 3, 2), ("C", 2, 3),
                                               (None, 2, 4), ("c", 1, 5)]
    after = top_values(df, "brand", 5, skip=1).orderBy("rank").collect()
    assert [r.rank for r in after] == [2, 3, 4, 5]


def test_row_range_and_fills(spark):
    df = spark.createDataFrame([(i, float(i) if i % 3 else None, None if i % 2 else "x")
                                for i in range(40)], "id long, a double, s string")
    got = row_range(df, [F.asc("id")], 10, 30, ["a"]).collect()
    assert [r.row_number for r in got] == list(range(10, 30))
    filled = tables.fill_by_column(df.withColumn("a", F.when(F.col("id") == 1, F.lit(float("nan")))
                                                 .otherwise(F.col("a"))), {"a": 0.0, "s": "U"})
    assert filled.where("a IS NULL OR isnan(a) OR s IS NULL").count() == 0
    assert tables.drop_incomplete(df, ["id", "a"]).count() == df.where("a IS NOT NULL").count()
    numeric = tables.fill_numeric(df)
    assert numeric.where("a IS NULL").count() == 0 and numeric.where("s IS NULL").count() == 20


def test_describe_and_distinct_counts(spark):
    df = spark.createDataFrame([(1, 2.0, "a"), (2, None, None), (3, 4.0, "a")],
                               "i int, d double, s string")
    rows = {r.column_name: r for r in profile.describe_columns(df, ["i", "d"]).collect()}
    assert rows["i"].value_count == 3 and rows["i"].mean == 2.0 and rows["i"].stddev == 1.0
    assert rows["d"].value_count == 2 and rows["d"].min_value == 2.0
    counts = profile.distinct_counts(df, ["s", "d"]).first()
    assert counts.distinct_s == 2 and counts.distinct_d == 3


def test_vector_entries_dense_and_sparse(spark):
    df = spark.createDataFrame([(1, Vectors.dense([0.0, 2.0, 3.0])),
                                (2, SparseVector(100000, {5: 1.5, 99999: 0.0, 7: -2.0})),
                                (3, SparseVector(4, {}))],
                               T.StructType([T.StructField("id", T.LongType()),
                                             T.StructField("v", VectorUDT())]))
    got = sorted((r.id, r["index"], r.value) for r in vector_entries(df, "id", "v").collect())
    assert got == [(1, 1, 2.0), (1, 2, 3.0), (2, 5, 1.5), (2, 7, -2.0)]
    assembled = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(
        spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0)], "id long, a double, b double"))
    assert sorted((r.id, r["index"]) for r in vector_entries(assembled, "id", "v").collect()) == [(2, 0)]


def test_sequences_with_a_user_holding_a_third_of_rows(spark):
    from larkspur.operators.sequences import pack_sequences

    # Made-up events: user 7 holds a third of all rows; the rest are spread out.
    rows = []
    for i in range(3000):
        user = 7 if i % 3 == 0 else 100 + i % 41
        rows.append((user, i // 3 % 50, float(i % 13), i % 5))
    df = spark.createDataFrame(rows, "u long, t long, price double, code int").repartition(9)
    packed = pack_sequences(df, "u", order=[F.col("t"), F.col("code"), F.col("price")],
                            step=[F.col("price"), F.col("code")], steps=8)
    got = {(r.u, r.block): [tuple(s) for s in r.steps] for r in packed.collect()}
    expected = {}
    for user in {r[0] for r in rows}:
        ordered = sorted((t, code, price) for u, t, price, code in rows if u == user)
        for pos, (t, code, price) in enumerate(ordered):
            expected.setdefault((user, pos // 8), []).append((price, float(code)))
    assert got == expected
