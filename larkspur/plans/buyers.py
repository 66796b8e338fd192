"""Who buys, and when again: repeat purchases and the chance to buy next week."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import is_test_row, utc_date
from larkspur.models.classification import fit_logistic, positive_probability
from larkspur.operators.behavior import user_features
from larkspur.plans.shop import FEATURE_COLUMNS, shop_events
from larkspur.session import written

OUTCOME_DAYS = 7


def repeat_purchase_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of first-time buyers who have not bought again, by days since their first purchase.

    This is the Kaplan-Meier estimate: buyers without a second buying date
    count as at risk until the log ends.  Only days on which somebody returns
    are listed.  A buyer's dates are bounded by the calendar, and so is the
    table that the running product goes over.
    """
    events = shop_events(spark, base_dir)
    day = utc_date("event_time")
    log_end = events.agg(utc_date(F.max("event_time")).alias("_end"))
    dates = events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull()).groupBy(
        "user_id").agg(F.array_sort(F.collect_set(day)).alias("_dates"))
    second = F.get("_dates", F.lit(1))
    waits = dates.join(F.broadcast(log_end)).select(
        F.date_diff(F.coalesce(second, "_end"), F.get("_dates", F.lit(0))).alias("day_number"),
        second.isNotNull().alias("_returns"))
    per_day = waits.groupBy("day_number").agg(
        F.count(F.lit(1)).alias("_leave"), F.count_if("_returns").alias("returned"))
    later = Window.orderBy(F.desc("day_number"))
    so_far = Window.orderBy("day_number")
    at_risk = per_day.withColumn("at_risk", F.sum("_leave").over(later)).where("returned > 0")
    stay = F.lit(1.0) - F.col("returned") / F.col("at_risk")
    return at_risk.select("day_number", "at_risk", "returned",
                          F.product(stay).over(so_far).alias("not_returned_share"))


REPEAT_PURCHASE_CURVE_SQL = """
WITH dates AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM shop_events
  WHERE event_type = 'purchase' AND user_id IS NOT NULL),
buyers AS (
  SELECT min(d) AS a, min(d) FILTER (WHERE d > first) AS b
  FROM (SELECT *, min(d) OVER (PARTITION BY user_id) AS first FROM dates) GROUP BY user_id),
waits AS (
  SELECT coalesce(b, (SELECT max(CAST(event_time AS DATE)) FROM shop_events)) - a AS n, b IS NOT NULL AS returns
  FROM buyers),
days AS (
  SELECT n, (SELECT count(*) FROM waits w WHERE w.n >= d.n) AS at_risk, count(*) AS returned
  FROM waits d WHERE returns GROUP BY n)
SELECT CAST(n AS INTEGER) AS day_number, CAST(at_risk AS BIGINT) AS at_risk, CAST(returned AS BIGINT) AS returned,
       product(1 - returned / at_risk) OVER (ORDER BY n) AS not_returned_share
FROM days
"""


def purchase_propensity(spark: SparkSession, base_dir: str, test_share: float = 0.2,
                        seed: int = 17) -> DataFrame:
    """Each user's chance to buy in the log's last seven dates, from what they did before.

    The nine behaviour features come from rows before that week only.  The
    model is fitted on the users that a seeded hash marks ``train``.  Nobody
    else's outcome has any influence on a probability.  Users are written
    once, then fitted and scored from that table.
    """
    events = shop_events(spark, base_dir)
    last_day = events.agg(utc_date(F.max("event_time")).alias("d")).first().d
    day = utc_date("event_time")
    week_start = F.date_sub(F.lit(last_day), OUTCOME_DAYS - 1)
    buyers = events.where((day >= week_start) & (F.col("event_type") == "purchase")).select(
        "user_id", F.lit(1).alias("purchased")).distinct()
    is_test = is_test_row("user_id", seed, test_share)
    users = user_features(events.where(day < week_start)).join(buyers, "user_id", "left").select(
        "user_id", F.when(is_test, "test").otherwise("train").alias("split"),
        F.coalesce("purchased", F.lit(0)).alias("purchased"), *FEATURE_COLUMNS)
    rows = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="_features").transform(
        written(spark, users, "purchase-propensity"))
    train = rows.where("split = 'train'")
    outcomes = train.agg(F.min("purchased").alias("low"), F.max("purchased").alias("high")).first()
    if outcomes.low == outcomes.high:
        # No user to learn from, or all alike: the likelihood is highest at that outcome.
        scored = rows.withColumn("purchase_probability", F.lit(float(outcomes.low or 0)))
    else:
        model = fit_logistic(train, "_features", "purchased", tolerance=1e-10)
        scored = positive_probability(model.transform(rows), "purchase_probability")
    return scored.select("user_id", "split", "purchased", "purchase_probability")


# Report functions of this module, by name.
REPORTS = ["repeat_purchase_curve", "purchase_propensity"]
