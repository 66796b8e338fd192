"""Shop event reports against plain SQL, on the regular and the odd table sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larkspur.plans import shop
from tests.conftest import assert_same_rows, duck

EXACT = [
    (shop.user_behaviour_features, shop.USER_BEHAVIOUR_FEATURES_SQL),
    (shop.brand_frequency_ranking, shop.BRAND_FREQUENCY_RANKING_SQL),
    (shop.brands_ranked_after_top, shop.BRANDS_RANKED_AFTER_TOP_SQL),
    (shop.user_event_type_counts, shop.USER_EVENT_TYPE_COUNTS_SQL),
    (shop.distinct_brands, shop.DISTINCT_BRANDS_SQL),
    (shop.distinct_value_counts, shop.DISTINCT_VALUE_COUNTS_SQL),
    (shop.brand_event_rows, shop.BRAND_EVENT_ROWS_SQL),
    (shop.brand_reach, shop.BRAND_REACH_SQL),
    (shop.approx_top_products, shop.APPROX_TOP_PRODUCTS_SQL),
    (shop.category_funnel, shop.CATEGORY_FUNNEL_SQL),
    (shop.session_activity, shop.SESSION_ACTIVITY_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


def test_feature_laws(spark, odd_dir):
    feats = shop.user_behaviour_features(spark, odd_dir)
    con = duck(odd_dir)
    users, views = con.execute(
        "SELECT count(DISTINCT user_id), count(*) FILTER (WHERE event_type='view' "
        "AND user_id IS NOT NULL) FROM shop_events").fetchall()[0]
    row = feats.agg(F.count("*"), F.sum("view_count")).collect()[0]
    assert row[0] == users and row[1] == views


def test_approximate_distinct_users_within_error(spark, sf_small):
    est = {r.brand: r.users_estimate for r in shop.approx_brand_distinct_users(spark, sf_small).collect()}
    exact = dict(duck(sf_small).execute(
        "SELECT brand, count(DISTINCT user_id) FROM shop_events WHERE brand IS NOT NULL "
        "GROUP BY brand").fetchall())
    assert set(est) == set(exact)
    errors = [abs(est[b] - exact[b]) / max(exact[b], 1) for b in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_quantiles_rank_error(spark, sf_small):
    got = shop.approx_category_price_quantiles(spark, sf_small).collect()
    con = duck(sf_small)
    prices = {}
    for cat, price in con.execute(
            "SELECT category_id, price FROM shop_events WHERE price IS NOT NULL").fetchall():
        prices.setdefault(cat, []).append(price)
    for row in got:
        values = sorted(prices.get(row.category_id, []))
        n = len(values)
        assert row.price_count == n
        if n == 0:
            assert row.p50 is None
            continue
        assert row.p25 <= row.p50 <= row.p75 <= row.p99
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)]:
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(r - q * n) for r in positions) <= 0.01 * n + 1


def test_daily_sessions(spark, sf_small):
    got = {r.event_date: (r.event_count, r.sessions_estimate)
           for r in shop.approx_daily_sessions(spark, sf_small).collect()}
    exact = duck(sf_small).execute(
        "SELECT CAST(event_time AS DATE), count(*), count(DISTINCT user_session) "
        "FROM shop_events GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, n, sessions in exact:
        assert got[day][0] == n
        assert abs(got[day][1] - sessions) <= 0.15 * sessions


def test_brand_event_rows_for_a_given_brand(spark, odd_dir):
    con = duck(odd_dir)
    brand, n = con.execute(
        "SELECT brand, count(*) FROM shop_events WHERE brand IS NOT NULL "
        "GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1 OFFSET 3").fetchall()[0]
    rows = shop.brand_event_rows(spark, odd_dir, brand=brand)
    assert rows.count() == n
    assert rows.where(F.col("brand") != brand).count() == 0
    assert shop.brand_event_rows(spark, odd_dir, brand=brand.upper() + "?").count() == 0
