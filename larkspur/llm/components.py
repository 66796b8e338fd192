"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import written


def components(links: DataFrame) -> DataFrame:
    """(id, root): the smallest id that each linked id reaches, itself included.

    ``links`` has columns a and b.  In every round, each group of ids joins the
    smallest group it has a link to, chains of such moves are shortened, and
    links inside a group fall away; it ends when no link is left.
    """
    spark = links.sparkSession
    left = written(spark, links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    roots = left.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id"))
    while not left.isEmpty():
        moves = written(spark, left.groupBy("a").agg(F.min("b").alias("to")), "component-moves")
        for _ in range(2):
            onward = moves.select(F.col("a").alias("to"), F.col("to").alias("next"))
            moves = moves.join(onward, "to", "left").select("a", F.coalesce("next", "to").alias("to"))
        moves = written(spark, moves, "component-moves")
        roots = written(spark, roots.join(moves.withColumnRenamed("a", "root"), "root", "left").select(
            "id", F.coalesce("to", "root").alias("root")), "component-roots")
        a = left.join(moves, "a").select(F.col("to").alias("x"), "b")
        both = a.join(moves.select(F.col("a").alias("b"), F.col("to").alias("y")), "b", "left").select(
            "x", F.coalesce("y", "b").alias("y")).filter("x != y")
        left = written(spark, both.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
                       .distinct(), "links")
    return roots
