"""Counting which items occur together, also where a basket holds very many."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import written

# Items of a basket that one row holds.
BLOCK_ITEMS = 200


def pair_counts(baskets: DataFrame, basket: str, item: str) -> DataFrame:
    """(a, b, together): baskets that hold both items, for each pair a < b that shares one.

    ``baskets`` has distinct (basket, item) rows without nulls.  A large
    basket is cut into blocks of about ``BLOCK_ITEMS`` items.  Every two of its blocks
    meet in a row of their own, so its pairs are listed by many tasks and are
    summed there before the counts are shuffled.
    """
    sizes = baskets.groupBy(basket).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    n_blocks = F.ceil(F.col("_n") / BLOCK_ITEMS).cast("int")
    block = F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int")
    blocks = (baskets.join(sizes, basket).withColumn("_blocks", n_blocks)
              .groupBy(basket, "_blocks", block.alias("_block")).agg(F.collect_list(item).alias("items")))
    # A block goes to each block of its basket, itself included; the two meet by their ordered numbers.
    meeting = blocks.select(basket, "_block", "items", F.explode(
        F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")).groupBy(
        basket, F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")).agg(
        F.max(F.when(F.col("_block") <= F.col("_other"), F.struct("_block", "items"))).alias("x"),
        F.max(F.when(F.col("_block") >= F.col("_other"), F.struct("_block", "items"))).alias("y"))
    x, y = F.col("_x"), F.col("_y")
    pairs = (meeting.select("_low", "_high", F.explode("x.items").alias("_x"), "y")
             .select("_low", "_high", "_x", F.explode("y.items").alias("_y"))
             .where((F.col("_low") < F.col("_high")) | (x < y)))
    return pairs.groupBy(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).agg(
        F.count(F.lit(1)).alias("together"))


def top_partners(baskets: DataFrame, basket: str, item: str, n: int = 10) -> DataFrame:
    """For each item the ``n`` others that share most baskets with it, ties by the smaller item.

    Returns ``item``, rank, other, together, item_baskets, other_baskets and
    all_baskets.  Items that share no basket are absent.
    """
    baskets = written(baskets.sparkSession, baskets, "baskets")
    held = baskets.groupBy(item).agg(F.count(F.lit(1)).alias("_baskets"))
    pairs = written(baskets.sparkSession, pair_counts(baskets, basket, item), "basket-pairs")
    both_ways = pairs.select("together", F.inline(F.array(
        F.struct(F.col("a").alias(item), F.col("b").alias("other")),
        F.struct(F.col("b").alias(item), F.col("a").alias("other")))))
    by_count = Window.partitionBy(item).orderBy(F.desc("together"), F.asc("other"))
    top = both_ways.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= n)
    total = baskets.agg(F.count_distinct(basket).alias("all_baskets"))
    return (top.join(held.withColumnRenamed("_baskets", "item_baskets"), item)
            .join(held.select(F.col(item).alias("other"), F.col("_baskets").alias("other_baskets")), "other")
            .join(F.broadcast(total))
            .select(item, "rank", "other", "together", "item_baskets", "other_baskets", "all_baskets"))
