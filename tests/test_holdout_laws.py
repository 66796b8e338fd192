"""Holdout and classifier laws on the sf0.1 tables, where every size threshold applies."""

from __future__ import annotations

import os

import pytest
from larkspur.plans import ads, messages, passengers
from larkspur.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf_large() -> str:
    return os.path.join(data_root(), "sf0.1")


def _accuracy(cells):
    total = sum(c.row_count for c in cells)
    right = sum(c.row_count for c in cells if c.actual == c.predicted)
    majority = max(sum(c.row_count for c in cells if c.actual == k) for k in (0, 1))
    return total, right / total, majority / total


def test_passenger_holdout(spark, sf_large):
    total, acc, majority = _accuracy(passengers.passenger_survival_classifier(spark, sf_large).collect())
    n = passengers.complete_passenger_rows(spark, sf_large).count()
    assert n < 1000 or 0.28 <= total / n <= 0.32
    assert total < 200 or acc >= majority + 0.05


def test_spam_holdout(spark, sf_large):
    r = messages.spam_classifier(spark, sf_large).first()
    n = messages.valid_corpus(spark, sf_large).count()
    assert n < 1000 or 0.18 <= r.test_rows / n <= 0.22
    spam = r.true_spam + r.missed_spam
    m = max(spam, r.test_rows - spam) / r.test_rows
    assert r.test_rows < 200 or r.accuracy >= m + (1 - m) / 2


def test_ad_holdout(spark, sf_large):
    r = ads.ad_text_classifier(spark, sf_large).first()
    n = read_table(spark, sf_large, "ad_texts").where("text IS NOT NULL").count()
    assert n < 1000 or 0.38 <= r.test_rows / n <= 0.42
    pos = r.true_pos + r.false_neg
    m = max(pos, r.test_rows - pos) / r.test_rows
    assert r.test_rows < 200 or r.accuracy >= m + 0.05
