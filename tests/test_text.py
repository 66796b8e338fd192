"""Tokens, vocabulary, TF-IDF and classifiers against brute-force Python."""

from __future__ import annotations

import math
import re

import pytest
from larkspur.plans import ads, messages
from tests.conftest import duck

_WS = re.compile(r"[ \t\n\x0b\x0c\r]")


def split_like_tokenizer(text: str) -> list[str]:
    """Lower-case and split at each ASCII whitespace; trailing empties dropped."""
    parts = _WS.split(text.lower())
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_feature_entries_and_sparsity(spark, sf_small):
    entries = messages.message_feature_entries(spark, sf_small)
    assert entries.where("value = 0").count() == 0
    lengths = {r.msg_id: r.value for r in entries.where("feature = '__length__'").collect()}
    texts = dict(duck(sf_small).execute(
        "SELECT msg_id, text FROM sms_messages WHERE text IS NOT NULL").fetchall())
    assert lengths == {k: float(len(v)) for k, v in texts.items() if len(v) > 0}
    s = messages.tfidf_sparsity(spark, sf_small).first()
    assert s.row_count == len(texts)
    assert s.width == messages.corpus_vocabulary(spark, sf_small).count() + 1
    assert s.nonzeros == entries.count()
    assert s.sparsity == pytest.approx(1 - s.nonzeros / (s.row_count * s.width))


def test_split_share_and_stability(spark, sf_small):
    assign = messages.train_test_assignment(spark, sf_small)
    n = assign.count()
    test_share = assign.where("split = 'test'").count() / n
    assert abs(test_share - 0.2) <= 3 * math.sqrt(0.16 / n) + 0.001
    again = messages.train_test_assignment(spark, sf_small).repartition(7)
    assert assign.exceptAll(again).count() == 0
    other = messages.train_test_assignment(spark, sf_small, seed=99)
    assert assign.exceptAll(other).count() > 0


def test_spam_classifier_report(spark, sf_small):
    r = messages.spam_classifier(spark, sf_small).first()
    assert r.true_spam + r.false_spam + r.missed_spam + r.true_ham == r.test_rows
    spam = r.true_spam + r.missed_spam
    m = max(spam, r.test_rows - spam) / r.test_rows
    assert r.accuracy >= m + (1 - m) / 2


def test_ad_classifier_report(spark, sf_small):
    r = ads.ad_text_classifier(spark, sf_small).first()
    assert r.true_pos + r.false_pos + r.false_neg + r.true_neg == r.test_rows
    assert r.accuracy == pytest.approx((r.true_pos + r.true_neg) / r.test_rows)


def test_tsv_round_trip(spark, sf_small):
    back = messages.tsv_corpus_read(spark, sf_small)
    src = messages.messages(spark, sf_small).select("label", "text")
    assert back.count() == src.count()
    non_null = src.where("text IS NOT NULL AND text <> ''")
    assert non_null.exceptAll(back).count() == 0


_ALPHABET = "aB zZ\t\n\x0b\x0c\r.!é1Ü"
