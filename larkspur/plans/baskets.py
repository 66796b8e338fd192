"""What shop visitors put side by side, and the paths they take through the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.cooccurrence import top_partners
from larkspur.operators.paths import frequent_paths
from larkspur.plans.shop import shop_events


def products_carted_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product the ten others that most often share a basket with it.

    A basket is what one session put in the cart or bought.  ``lift`` compares
    how often the other product is in this product's baskets with how often it
    is in any basket.
    """
    baskets = shop_events(spark, base_dir).where(
        F.col("event_type").isin("cart", "purchase") & F.col("user_session").isNotNull()).select(
        "user_session", "product_id").distinct()
    confidence = F.col("together") / F.col("item_baskets")
    return top_partners(baskets, "user_session", "product_id").select(
        "product_id", "rank", F.col("other").alias("other_product_id"),
        F.col("together").alias("baskets_together"), confidence.alias("confidence"),
        (F.col("together") * F.col("all_baskets") / (F.col("item_baskets") * F.col("other_baskets"))).alias("lift"))


PRODUCTS_CARTED_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT user_session, product_id FROM shop_events
  WHERE event_type IN ('cart', 'purchase') AND user_session IS NOT NULL),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT x.product_id, y.product_id AS other_product_id, count(*) AS baskets_together
  FROM baskets x JOIN baskets y USING (user_session) WHERE x.product_id <> y.product_id GROUP BY ALL),
top AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY baskets_together DESC, other_product_id) AS rank
  FROM pairs QUALIFY rank <= 10)
SELECT t.product_id, CAST(rank AS INTEGER) AS rank, other_product_id,
       CAST(baskets_together AS BIGINT) AS baskets_together, baskets_together / a.n AS confidence,
       baskets_together / a.n / (b.n / (SELECT count(DISTINCT user_session) FROM baskets)) AS lift
FROM top t JOIN held a ON a.product_id = t.product_id JOIN held b ON b.product_id = other_product_id
"""


def frequent_event_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths of two or more steps that at least ten sessions and one in 50 of all sessions take.

    A step is an event type with the top level of the product's category, such
    as ``view:garden``.  Other events may lie between the steps of a path.
    """
    events = shop_events(spark, base_dir).where(F.col("user_session").isNotNull())
    top_category = F.coalesce(F.substring_index("category_code", ".", 1), F.lit(""))
    steps = events.select("user_session", "event_time", F.concat("event_type", F.lit(":"), top_category).alias("step"))
    return frequent_paths(steps, "user_session", "event_time", "step", least_count=10, least_share=(1, 50)).select(
        F.array_join("path", " > ").alias("path"), F.size("path").alias("step_count"),
        F.col("sequences").alias("session_count"), (F.col("sequences") / F.col("all_sequences")).alias("session_share"))


# Report functions of this module, by name.
REPORTS = ["products_carted_together", "frequent_event_paths"]
