"""Reports over the shop event log (``shop_events``).

Every function takes ``(spark, base_dir)``, reads ``shop_events`` from that
folder with its declared schema and returns a lazy DataFrame.  The SQL
constants state the same results in plain SQL over a view named
``shop_events``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import event_code, money_sum, utc_date
from larkspur.operators.behavior import top_category_ranks, user_features
from larkspur.operators.profile import count_by_keys, distinct_counts, distinct_values
from larkspur.operators.ranking import frequency_ranking, top_values
from larkspur.operators.sequences import array_shape, flatten_steps, pack_sequences
from larkspur.session import run_folder, table_path
from larkspur.sources.tables import read_table

FEATURE_COLUMNS = ["view_count", "cart_count", "brand1_count", "brand2_count",
                   "brand3_count", "brand4_count", "brand5_count", "total_price",
                   "mean_price"]


def shop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_events")


def brand_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which brand each feature rank 1..5 stands for (non-null users only)."""
    events = shop_events(spark, base_dir).where(F.col("user_id").isNotNull())
    return top_category_ranks(events, "brand", 5)


def user_behaviour_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per non-null user: view and cart counts, counts for the five
    most frequent brands, and exact total and mean price (0 when none).

    The job writes the feature table and the brand behind each rank to a new
    folder and returns the written table.
    """
    events = shop_events(spark, base_dir)
    known = events.where(F.col("user_id").isNotNull())
    folder = run_folder(spark, "user_behaviour_features", table_path(base_dir, "shop_events"))
    top_category_ranks(known, "brand", 5).write.parquet(f"{folder}/brand_ranks")
    ranks = spark.read.parquet(f"{folder}/brand_ranks")
    features = user_features(events, top_ranks=ranks).select("user_id", *FEATURE_COLUMNS)
    features.write.parquet(f"{folder}/features")
    return spark.read.parquet(f"{folder}/features")


USER_BEHAVIOUR_FEATURES_SQL = """
WITH ev AS (SELECT * FROM shop_events WHERE user_id IS NOT NULL),
counts AS (SELECT brand, count(*) AS n FROM ev WHERE brand IS NOT NULL GROUP BY brand),
top AS (SELECT brand, row_number() OVER (ORDER BY n DESC, brand ASC) AS rnk
        FROM (SELECT * FROM counts ORDER BY n DESC, brand ASC LIMIT 5))
SELECT user_id,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS view_count,
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart_count,
       CAST(count(*) FILTER (WHERE rnk = 1) AS BIGINT) AS brand1_count,
       CAST(count(*) FILTER (WHERE rnk = 2) AS BIGINT) AS brand2_count,
       CAST(count(*) FILTER (WHERE rnk = 3) AS BIGINT) AS brand3_count,
       CAST(count(*) FILTER (WHERE rnk = 4) AS BIGINT) AS brand4_count,
       CAST(count(*) FILTER (WHERE rnk = 5) AS BIGINT) AS brand5_count,
       coalesce(CAST(sum(CAST(price AS DECIMAL(26,8))) AS DOUBLE), 0.0) AS total_price,
       coalesce(CAST(sum(CAST(price AS DECIMAL(26,8))) AS DOUBLE) / count(price), 0.0)
           AS mean_price
FROM ev LEFT JOIN top USING (brand)
GROUP BY user_id
"""


def brand_frequency_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every brand value, null as one group, with its event count and a
    gap-free rank (count descending, brand ascending, null after ties)."""
    return frequency_ranking(shop_events(spark, base_dir), "brand")


BRAND_FREQUENCY_RANKING_SQL = """
SELECT brand, event_count,
       CAST(row_number() OVER (ORDER BY event_count DESC, brand ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT brand, CAST(count(*) AS BIGINT) AS event_count FROM shop_events GROUP BY brand)
"""


def brands_ranked_after_top(spark: SparkSession, base_dir: str, skip: int = 1,
                            n: int = 5) -> DataFrame:
    """Brand values ranked ``skip+1`` to ``skip+n`` (default 2..6), null group included."""
    return top_values(shop_events(spark, base_dir), "brand", n, skip=skip)


BRANDS_RANKED_AFTER_TOP_SQL = f"""
SELECT * FROM ({BRAND_FREQUENCY_RANKING_SQL}) WHERE rank BETWEEN 2 AND 6
"""


def user_event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (user, event type) that occurs; nulls form their own groups."""
    return count_by_keys(shop_events(spark, base_dir), ["user_id", "event_type"], "event_count")


USER_EVENT_TYPE_COUNTS_SQL = """
SELECT user_id, event_type, CAST(count(*) AS BIGINT) AS event_count
FROM shop_events GROUP BY user_id, event_type
"""


def distinct_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct brand value once, null included when present."""
    return distinct_values(shop_events(spark, base_dir), ["brand"])


DISTINCT_BRANDS_SQL = "SELECT DISTINCT brand FROM shop_events"


def distinct_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact cardinality of brand, user and session, null counted as a value."""
    return distinct_counts(shop_events(spark, base_dir), ["brand", "user_id", "user_session"],
                           ["distinct_brands", "distinct_users", "distinct_sessions"])


DISTINCT_VALUE_COUNTS_SQL = """
SELECT CAST(count(DISTINCT brand) + max(CASE WHEN brand IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS distinct_brands,
       CAST(count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS distinct_users,
       CAST(count(DISTINCT user_session)
            + max(CASE WHEN user_session IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS distinct_sessions
FROM shop_events
"""


def brand_event_rows(spark: SparkSession, base_dir: str, brand: str | None = None) -> DataFrame:
    """Every event of one brand, all columns unchanged, repeats kept.

    Without ``brand`` the most frequent non-null brand is used (ties: the
    smallest value); it is found by a top-1 in the same plan and applied as a
    one-row broadcast semi-join, so nothing goes through the driver.
    """
    events = shop_events(spark, base_dir)
    if brand is not None:
        return events.where(F.col("brand") == F.lit(brand))
    top = top_values(events, "brand", 1, include_null=False).select("brand")
    return events.join(F.broadcast(top), on="brand", how="left_semi").select(*events.columns)


BRAND_EVENT_ROWS_SQL = """
SELECT * FROM shop_events
WHERE brand = (SELECT brand FROM shop_events WHERE brand IS NOT NULL
               GROUP BY brand ORDER BY count(*) DESC, brand ASC LIMIT 1)
"""


def brand_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per non-null brand: events, distinct users, purchases and purchase value."""
    events = shop_events(spark, base_dir).where(F.col("brand").isNotNull())
    is_purchase = F.col("event_type") == F.lit("purchase")
    return events.groupBy("brand").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_if(is_purchase).alias("purchase_count"),
        F.coalesce(money_sum(F.when(is_purchase, F.col("price"))), F.lit(0.0))
        .alias("purchase_value"))


BRAND_REACH_SQL = """
SELECT brand, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS user_count,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_count,
       coalesce(CAST(sum(CAST(price AS DECIMAL(26,8))) FILTER (WHERE event_type = 'purchase')
                AS DOUBLE), 0.0) AS purchase_value
FROM shop_events WHERE brand IS NOT NULL GROUP BY brand
"""


def approx_brand_distinct_users(spark: SparkSession, base_dir: str,
                                relative_sd: float = 0.02) -> DataFrame:
    """Per non-null brand: exact event count and a HyperLogLog++ estimate of
    distinct users (relative standard deviation ``relative_sd``).

    The sketches merge map-side, so the shuffle carries one small sketch per
    brand and partition instead of every (brand, user) pair.
    """
    events = shop_events(spark, base_dir).where(F.col("brand").isNotNull())
    return events.groupBy("brand").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.approx_count_distinct("user_id", relative_sd).alias("users_estimate"))


def approx_category_price_quantiles(spark: SparkSession, base_dir: str,
                                    accuracy: int = 1000) -> DataFrame:
    """Per category: exact count of prices and approximate p25, p50, p75 and p99.

    ``percentile_approx`` with ``accuracy`` keeps the rank error below
    ``count / accuracy``; the summaries are mergeable, so each category is
    reduced map-side and no category is ever gathered into one task whole.
    """
    events = shop_events(spark, base_dir)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (events.groupBy("category_id")
            .agg(F.count("price").alias("price_count"), q.alias("_q"))
            .select("category_id", "price_count",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


def approx_top_products(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the most events.

    Counts are exact: a partial/final hash aggregate on product id costs no
    more than a sketch here and the top-k runs inside the plan, so the result
    has no counting error at all (ties broken by product id).
    """
    events = shop_events(spark, base_dir)
    counts = events.groupBy("product_id").agg(F.count(F.lit(1)).alias("count_estimate"))
    return counts.orderBy(F.desc("count_estimate"), F.asc("product_id")).limit(k)


APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS count_estimate
FROM shop_events GROUP BY product_id ORDER BY count_estimate DESC, product_id LIMIT 20
"""


def approx_daily_sessions(spark: SparkSession, base_dir: str,
                          relative_sd: float = 0.02) -> DataFrame:
    """Per UTC day: exact event count and an estimate of distinct sessions."""
    events = shop_events(spark, base_dir)
    return events.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.approx_count_distinct("user_session", relative_sd).alias("sessions_estimate"))


def event_sequences(spark: SparkSession, base_dir: str, steps: int = 8) -> DataFrame:
    """Each user's events in blocks of ``steps`` × [price (null as 0), event code].

    Rows are ordered by event time, event code, product id and price (nulls
    first); rows with a null user are dropped, repeated rows are kept.
    """
    events = shop_events(spark, base_dir).where(F.col("user_id").isNotNull())
    code = event_code("event_type")
    return pack_sequences(
        events, "user_id",
        order=[F.col("event_time"), code, F.col("product_id"), F.col("price")],
        step=[F.coalesce(F.col("price"), F.lit(0.0)), code], steps=steps)


def sequence_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank, number of steps and features per step of each packed block."""
    blocks = event_sequences(spark, base_dir)
    rank, outer, inner = array_shape(blocks, "steps")
    return blocks.select("user_id", "block", rank.cast("int").alias("array_rank"),
                         outer.cast("int").alias("n_steps"), inner.cast("int").alias("n_features"))


def sequence_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each packed block flattened row-major into one array of values."""
    blocks = event_sequences(spark, base_dir)
    return blocks.select("user_id", "block", flatten_steps("steps").alias("values"))


_SEQUENCE_ROWS_SQL = """
SELECT user_id,
       CAST(floor((row_number() OVER (PARTITION BY user_id ORDER BY event_time, code, product_id,
             price NULLS FIRST) - 1) / 8) AS INTEGER) AS block,
       row_number() OVER (PARTITION BY user_id ORDER BY event_time, code, product_id,
             price NULLS FIRST) AS pos,
       [coalesce(price, 0.0), CAST(code AS DOUBLE)] AS step
FROM (SELECT *, CASE event_type WHEN 'view' THEN 0 WHEN 'cart' THEN 1
                 WHEN 'remove_from_cart' THEN 2 WHEN 'purchase' THEN 3 ELSE -1 END AS code
      FROM shop_events WHERE user_id IS NOT NULL)
"""

EVENT_SEQUENCES_SQL = f"""
SELECT user_id, block, list(step ORDER BY pos) AS steps
FROM ({_SEQUENCE_ROWS_SQL}) GROUP BY user_id, block
"""

SEQUENCE_SHAPE_SQL = f"""
SELECT user_id, block, 2 AS array_rank, CAST(count(*) AS INTEGER) AS n_steps,
       2 AS n_features
FROM ({_SEQUENCE_ROWS_SQL}) GROUP BY user_id, block
"""

SEQUENCE_FLATTEN_SQL = f"""
SELECT user_id, block, flatten(list(step ORDER BY pos)) AS "values"
FROM ({_SEQUENCE_ROWS_SQL}) GROUP BY user_id, block
"""


def category_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, carts and purchases per top-level product category, with step rates.

    The top-level category is the part of ``category_code`` before the first
    dot (null codes form their own group).  ``view_to_cart`` is carts per
    view and ``cart_to_purchase`` purchases per cart, null when the
    denominator is 0.  One conditional aggregation, partial per partition.
    """
    events = shop_events(spark, base_dir)
    t = F.col("event_type")
    counts = events.groupBy(F.substring_index("category_code", ".", 1).alias("category")).agg(
        F.count_if(t == "view").alias("view_count"),
        F.count_if(t == "cart").alias("cart_count"),
        F.count_if(t == "purchase").alias("purchase_count"))
    return counts.select(
        "category", "view_count", "cart_count", "purchase_count",
        F.try_divide(F.col("cart_count"), F.col("view_count").cast("double")).alias("view_to_cart"),
        F.try_divide(F.col("purchase_count"), F.col("cart_count").cast("double"))
        .alias("cart_to_purchase"))


CATEGORY_FUNNEL_SQL = """
SELECT category, view_count, cart_count, purchase_count,
       CASE WHEN view_count > 0 THEN cart_count / view_count END AS view_to_cart,
       CASE WHEN cart_count > 0 THEN purchase_count / cart_count END AS cart_to_purchase
FROM (SELECT split_part(category_code, '.', 1) AS category,
             CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS view_count,
             CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart_count,
             CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_count
      FROM shop_events GROUP BY 1)
"""


def session_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per non-null shop session: its user, events, time span, distinct
    products and whether it contains a purchase.

    ``user_id`` is the smallest non-null user seen in the session.
    """
    events = shop_events(spark, base_dir).where(F.col("user_session").isNotNull())
    per_session = events.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.max((F.col("event_type") == "purchase").cast("int")).alias("_bought"))
    span = F.unix_micros("last_event_time") - F.unix_micros("first_event_time")
    return per_session.select(
        "user_session", "user_id", "event_count", "first_event_time", "last_event_time",
        (span / F.lit(1_000_000.0)).alias("duration_seconds"), "distinct_products",
        F.coalesce(F.col("_bought") == 1, F.lit(False)).alias("purchased"))


SESSION_ACTIVITY_SQL = """
SELECT user_session, min(user_id) AS user_id, CAST(count(*) AS BIGINT) AS event_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0 AS duration_seconds,
       CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products,
       coalesce(bool_or(event_type = 'purchase'), false) AS purchased
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
"""


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that a user put in the cart and then neither bought nor removed, for reminders.

    A purchase or removal at or after the latest cart event ends the cart, in
    whatever session.  ``price`` is the highest price among the cart events at
    that latest time.  One aggregation; each pair keeps a single row per task.
    """
    t = F.col("event_type")
    carted = F.when(t == "cart", F.struct("event_time", "price"))
    ended = F.when(t.isin("purchase", "remove_from_cart"), F.col("event_time"))
    pairs = (shop_events(spark, base_dir)
             .where(F.col("user_id").isNotNull() & t.isin("cart", "purchase", "remove_from_cart"))
             .groupBy("user_id", "product_id").agg(F.max(carted).alias("_cart"), F.max(ended).alias("_end")))
    open_carts = F.col("_cart").isNotNull() & (F.col("_end").isNull() | (F.col("_end") < F.col("_cart.event_time")))
    return pairs.where(open_carts).select(
        "user_id", "product_id", F.col("_cart.event_time").alias("last_cart_time"),
        F.col("_cart.price").alias("price"))


ABANDONED_CARTS_SQL = """
WITH carts AS (SELECT user_id, product_id, max(event_time) AS last_cart_time FROM shop_events
               WHERE user_id IS NOT NULL AND event_type = 'cart' GROUP BY ALL)
SELECT c.user_id, c.product_id, c.last_cart_time,
       (SELECT max(price) FROM shop_events e
        WHERE e.user_id = c.user_id AND e.product_id IS NOT DISTINCT FROM c.product_id
          AND e.event_type = 'cart' AND e.event_time = c.last_cart_time) AS price
FROM carts c
WHERE NOT EXISTS (SELECT 1 FROM shop_events e
                  WHERE e.user_id = c.user_id AND e.product_id IS NOT DISTINCT FROM c.product_id
                    AND e.event_type IN ('purchase', 'remove_from_cart') AND e.event_time >= c.last_cart_time)
"""


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users of each first day are active again on each later day.

    Users with the same first UTC date form a cohort; ``retention`` is the
    share of it that is active ``day_number`` days later.
    """
    days = (shop_events(spark, base_dir).where("user_id IS NOT NULL AND event_time IS NOT NULL")
            .select("user_id", utc_date("event_time").alias("_day")).distinct())
    # A user has at most one row per day here, so a user's group stays small.
    first = Window.partitionBy("user_id")
    active = (days.withColumn("first_date", F.min("_day").over(first))
              .groupBy("first_date", F.date_diff("_day", "first_date").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Day 0 holds the whole cohort; a cohort has one row per day.
    cohort = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("first_date"))
    return active.withColumn("cohort_users", cohort).select(
        "first_date", "day_number", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


USER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM shop_events
              WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
firsts AS (SELECT user_id, min(d) AS first_date FROM days GROUP BY user_id),
cohorts AS (SELECT first_date, count(*) AS cohort_users FROM firsts GROUP BY first_date)
SELECT first_date, CAST(d - first_date AS INTEGER) AS day_number, CAST(any_value(cohort_users) AS BIGINT)
           AS cohort_users, CAST(count(*) AS BIGINT) AS active_users,
       count(*) / any_value(cohort_users) AS retention
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_date) GROUP BY first_date, d
"""


# Report functions of this module, by name.
REPORTS = [
    "user_behaviour_features",
    "brand_frequency_ranking",
    "brands_ranked_after_top",
    "user_event_type_counts",
    "distinct_brands",
    "distinct_value_counts",
    "brand_event_rows",
    "brand_reach",
    "approx_brand_distinct_users",
    "approx_category_price_quantiles",
    "approx_top_products",
    "approx_daily_sessions",
    "event_sequences",
    "sequence_shape",
    "sequence_flatten",
    "category_funnel",
    "session_activity",
    "abandoned_carts",
    "user_retention",
]
