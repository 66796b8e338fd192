"""Prices, baskets, paths, buyers and recommendations on event logs made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.operators import paths
from larkspur.operators.cooccurrence import pair_counts
from larkspur.operators.paths import frequent_paths
from larkspur.operators.timelines import carry_forward, running_total
from larkspur.plans import buyers, prices, shop
from larkspur.session import  written
from larkspur.sources.tables import SHOP_EVENTS

START = dt.datetime(2019, 11, 1)


@pytest.fixture
def small_partitions(spark):
    """Keep the shuffle partitions of small tables apart, so keys span several of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def write_log(spark, folder, rows) -> str:
    """A log of (seconds, type, product, user, session, price) rows."""
    events = [(START + dt.timedelta(seconds=s), kind, product, 1, None, None, price, user, session)
              for s, kind, product, user, session, price in rows]
    spark.createDataFrame(events, SHOP_EVENTS).write.parquet(f"{folder}/shop_events.parquet")
    return str(folder)


def test_carry_forward_over_a_hot_key(spark, small_partitions):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), i, rng.choice([None, None, i])) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(5)
    got = {r.t: r.v for r in carry_forward(df, ["k"], ["t"], ["v"]).collect()}
    last: dict = {}
    for k, t, v in rows:
        assert got[t] == last.get(k)
        last[k] = v if v is not None else last.get(k)
    assert len(got) == len(rows)


def test_running_total(spark, small_partitions):
    df = spark.createDataFrame([(i, i % 7 - 3) for i in range(300)], "t int, v int").repartition(5)
    got = {r.t: r.total for r in running_total(df, ["t"], "v", "total").collect()}
    assert [got[i] for i in range(300)] == list(itertools.accumulate(i % 7 - 3 for i in range(300)))


def test_price_periods_rebuild_every_price(spark, tmp_path, small_partitions):
    rng = random.Random(2)
    rows = [(rng.randrange(300), "view", rng.choice([1, 1, 1, 2]), 1, "s",
             rng.choice([1.0, 2.0, None, float("nan"), float("inf")])) for _ in range(800)]
    periods = prices.product_price_history(spark, write_log(spark, tmp_path, rows)).collect()
    highest: dict = {}
    for s, _, product, _, _, price in rows:
        if price in (1.0, 2.0):
            at = product, START + dt.timedelta(seconds=s)
            highest[at] = max(price, highest.get(at, 0))
    for (product, at), price in highest.items():
        own = [p for p in periods if p.product_id == product and p.valid_from <= at
               and (p.valid_to is None or at < p.valid_to)]
        assert [p.price for p in own] == [price]
    for product in (1, 2):
        own = sorted((p for p in periods if p.product_id == product), key=lambda p: p.valid_from)
        assert [p.valid_to for p in own] == [p.valid_from for p in own[1:]] + [None]
        assert all(a.price != b.price for a, b in zip(own, own[1:]))


def test_pairs_of_a_huge_basket(spark):
    rows = [("huge", i) for i in range(3000)] + [("small", 5), ("small", 2999), ("lone", 5)]
    pairs = pair_counts(spark.createDataFrame(rows, "s string, p int"), "s", "p")
    by_count = dict(pairs.groupBy("together").count().collect())
    assert by_count == {1: 3000 * 2999 // 2 - 1, 2: 1}
    assert pairs.where("together = 2").first()[:2] == (5, 2999)
    assert pairs.where("a >= b").isEmpty()


def _paths_by_brute_force(rows, least):
    times: dict = {}
    for seq, at, step in set(rows):
        times.setdefault(seq, {}).setdefault(at, []).append(step)
    held = Counter()
    for by_time in times.values():
        taken = {()}
        for at in sorted(by_time):
            taken |= {path + (step,) for path in taken for step in by_time[at]}
        held.update(taken)
    return {path: n for path, n in held.items() if n >= least and len(path) > 1}


def test_frequent_paths_equal_brute_force(spark, small_partitions):
    rng = random.Random(4)
    rows = [(seq, rng.randrange(9), rng.choice("aabcd")) for seq in range(40) for _ in range(8)]
    df = spark.createDataFrame(rows + rows[:50], "seq int, at int, step string").withColumn(
        "at", F.timestamp_seconds("at"))
    found = frequent_paths(df, "seq", "at", "step", least_count=6, least_share=(1, 50)).collect()
    assert {tuple(r.path): r.sequences for r in found} == _paths_by_brute_force(rows, 6)
    assert {r.all_sequences for r in found} == {40}


@pytest.mark.parametrize("longest_row", [0, 8, 10])
def test_frequent_paths_of_sequences_too_long_for_one_row(spark, small_partitions, longest_row):
    rng = random.Random(5)
    rows = [(seq, rng.randrange(9), rng.choice("aabcd")) for seq in range(40) for _ in range(5 + seq % 7)]
    df = spark.createDataFrame(rows, "seq int, at int, step string").withColumn("at", F.timestamp_seconds("at"))
    found = frequent_paths(df, "seq", "at", "step", 6, (1, 50), longest_row=longest_row).collect()
    assert {tuple(r.path): r.sequences for r in found} == _paths_by_brute_force(rows, 6)
    assert {r.all_sequences for r in found} == {40}


def test_frequent_paths_write_no_row_for_each_path_of_a_sequence(spark, monkeypatch):
    rows_written = []

    def counted(*args):
        table = written(*args)
        rows_written.append(table.count())
        return table

    monkeypatch.setattr(paths, "written", counted)
    df = spark.range(30).selectExpr("id AS seq", "posexplode(split('a b c d e f g', ' ')) AS (at, step)").withColumn(
        "at", F.timestamp_seconds("at"))
    assert frequent_paths(df, "seq", "at", "step", 10, (1, 50)).count() == 2**7 - 8
    assert sum(rows_written) <= df.count()


def test_no_frequent_paths(spark):
    df = spark.createDataFrame([(1, 1, "a")], "seq int, at int, step string").withColumn(
        "at", F.timestamp_seconds("at"))
    assert frequent_paths(df, "seq", "at", "step", 10, (1, 50)).isEmpty()
    assert frequent_paths(df.limit(0), "seq", "at", "step", 10, (1, 50)).isEmpty()


def _purchase_log(extra=()):
    rng = random.Random(6)
    rows = [(29 * 86400, "view", 1, None, None, 1.0)]
    for user in range(400):
        views = rng.randrange(1, 9)
        rows += [(rng.randrange(20 * 86400), "view", rng.randrange(9), user, "s", rng.random() * 10)
                 for _ in range(views)]
        if rng.random() < views / 12:
            rows.append((25 * 86400, "purchase", 1, user, "s", 5.0))
    return rows + list(extra)


def test_purchase_propensity_is_the_likelihood_maximum(spark, tmp_path):
    log = write_log(spark, tmp_path / "a", _purchase_log())
    got = {r.user_id: r for r in buyers.purchase_propensity(spark, log).collect()}
    before = write_log(spark, tmp_path / "b", [r for r in _purchase_log() if r[0] < 23 * 86400])
    features = {r.user_id: r[1:] for r in shop.user_behaviour_features(spark, before).collect()}
    assert set(got) == set(features)
    train = [u for u in got if got[u].split == "train"]
    x = np.array([features[u] for u in train], float)
    x = np.column_stack([np.ones(len(x)), x[:, x.std(axis=0) > 0]])
    y, beta = np.array([got[u].purchased for u in train]), np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p), rcond=None)[0]
    p = 1 / (1 + np.exp(-x @ beta))
    assert np.abs(p - [got[u].purchase_probability for u in train]).max() < 0.001

    test_users = [u for u in got if got[u].split == "test"]
    bought = write_log(spark, tmp_path / "c", _purchase_log(
        (26 * 86400, "purchase", 2, u, "s", 9.0) for u in test_users))
    for r in buyers.purchase_propensity(spark, bought).collect():
        assert r.purchase_probability == pytest.approx(got[r.user_id].purchase_probability, abs=1e-6)
        assert r.purchased == 1 or r.split == "train"


def test_propensity_without_any_purchase(spark, tmp_path):
    log = write_log(spark, tmp_path, [(0, "view", 1, u, "s", 1.0) for u in range(9)]
                    + [(20 * 86400, "view", 1, 99, "s", 1.0)])
    assert {r.purchase_probability for r in buyers.purchase_propensity(spark, log).collect()} == {0.0}
