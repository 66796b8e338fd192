"""Prices over time, rebuilt from the shop event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.timelines import carry_forward
from larkspur.plans.shop import shop_events


def _finite(price: str) -> Column:
    """True for numbers, false for NaN and infinities, which sort above them; null stays null."""
    return F.abs(price) < F.lit(float("inf"))


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's periods of constant price: product_id, valid_from, valid_to, price.

    The price at an instant is the highest one logged then.  A period ends
    where the next one starts; a product's last period has a null valid_to.
    Rows without a finite price are ignored.
    """
    instants = shop_events(spark, base_dir).where(_finite("price")).groupBy("product_id", "event_time").agg(
        F.max("price").alias("price")).withColumn("_before", F.col("price"))
    changes = carry_forward(instants, ["product_id"], ["event_time"], ["_before"]).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("price")))
    periods = changes.select("product_id", F.col("event_time").alias("valid_from"),
                             F.col("event_time").alias("valid_to"), "price")
    return carry_forward(periods, ["product_id"], [F.desc("valid_from")], ["valid_to"])


PRODUCT_PRICE_HISTORY_SQL = """
WITH instants AS (
  SELECT product_id, event_time, max(price) AS price
  FROM shop_events WHERE isfinite(price) GROUP BY ALL),
changes AS (
  SELECT * FROM instants
  QUALIFY lag(price) OVER (PARTITION BY product_id ORDER BY event_time) IS DISTINCT FROM price)
SELECT product_id, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS valid_to, price
FROM changes
"""


def price_before_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct purchase with the price last shown for its product before it.

    Views and purchases are sorted together by product and time, purchases
    first where times are equal, and the latest view travels on to the
    purchases after it.  Late rows count at their event time.
    """
    events = shop_events(spark, base_dir)
    purchases = events.where("event_type = 'purchase'").select(
        "event_time", "product_id", "user_id", "user_session", F.col("price").alias("price_paid")).distinct()
    shown = events.where((F.col("event_type") == "view") & _finite("price")).groupBy(
        "product_id", "event_time").agg(F.max("price").alias("price")).select(
        "event_time", "product_id", F.struct(F.col("event_time").alias("time"), "price").alias("shown"))
    both = purchases.withColumn("_is_view", F.lit(False)).unionByName(
        shown.withColumn("_is_view", F.lit(True)), allowMissingColumns=True)
    found = carry_forward(both, ["product_id"], ["event_time", "_is_view"], ["shown"]).where("NOT _is_view")
    return found.select(
        "event_time", "product_id", "user_id", "user_session", "price_paid",
        F.col("shown.time").alias("shown_time"), F.col("shown.price").alias("shown_price"),
        (F.col("price_paid") - F.col("shown.price")).alias("price_change"))


PRICE_BEFORE_PURCHASE_SQL = """
WITH purchases AS (
  SELECT DISTINCT event_time, product_id, user_id, user_session, price AS price_paid
  FROM shop_events WHERE event_type = 'purchase'),
shown AS (
  SELECT product_id, event_time AS shown_time, max(price) AS shown_price
  FROM shop_events WHERE event_type = 'view' AND isfinite(price) GROUP BY ALL)
SELECT event_time, p.product_id, user_id, user_session, price_paid, shown_time, shown_price,
       price_paid - shown_price AS price_change
FROM purchases p ASOF LEFT JOIN shown s ON p.product_id = s.product_id AND p.event_time > s.shown_time
"""


# Report functions of this module, by name.
REPORTS = ["product_price_history", "price_before_purchase"]
