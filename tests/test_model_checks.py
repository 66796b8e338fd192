"""Outliers of grouped sessions and the choice of a penalty, on rows made up for the tests."""

from __future__ import annotations

import glob
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from larkspur.plans import intrusion, messages
from larkspur.session import checkpoint_root
from larkspur.sources.tables import NET_SESSIONS, SMS_MESSAGES

SESSION = "session_id long, " + ", ".join(f"{m} double" for m in intrusion.MEASURES)


def _sessions(n: int = 2000, factor: float = 1.0) -> list[tuple]:
    """Two groups with different habits; every hundredth session is far from both in one measure."""
    rng, rows = random.Random(5), []
    for i in range(n):
        a = i % 2
        row = [rng.gauss(20 + 30 * a, 2), rng.gauss(500 + 400 * a, 30), float(rng.random() < 0.5),
               rng.gauss(3 + 4 * a, 0.4), 7.0, rng.gauss(60, 8)]
        if i % 100 == 0:
            k = rng.choice([0, 1, 3, 4, 5])
            row[k] += rng.choice([1, 1e3, 1e9]) * [90.0, 1500.0, 0.0, 15.0, 5.0, 120.0][k]
        rows.append((i, *[v * factor if k == 1 else v for k, v in enumerate(row)]))
    return rows


def _unusual(spark, tmp_path, rows) -> dict:
    spark.createDataFrame([(*r, None) for r in rows], SESSION + ", location string").selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in NET_SESSIONS.fields]
    ).write.parquet(str(tmp_path / "net_sessions.parquet"))
    return {r.session_id: r for r in intrusion.intrusion_outliers(spark, str(tmp_path)).collect()}


def test_sessions_far_from_both_groups_are_unusual(spark, tmp_path):
    found = _unusual(spark, tmp_path / "a", _sessions())
    assert {i for i, r in found.items() if r.is_unusual} == set(range(0, 2000, 100))
    least = min(r.anomaly_score for r in found.values() if r.is_unusual)
    assert all(r.anomaly_score < least for r in found.values() if not r.is_unusual)
    assert all(math.isfinite(r.anomaly_score) for r in found.values())
    scaled = _unusual(spark, tmp_path / "b", _sessions(factor=1000.0))
    assert all(scaled[i].is_unusual == r.is_unusual for i, r in found.items())


@pytest.mark.parametrize("rows", [[], [(1, 1.0, 2.0, 0.0, 3.0, 4.0, 5.0)] * 3, [(1, 1.0, None, 0.0, 3.0, 4.0, 5.0)]])
def test_few_or_equal_sessions_are_not_unusual(spark, tmp_path, rows):
    found = _unusual(spark, tmp_path, rows)
    assert len(found) == len({r[0] for r in rows if None not in r})
    assert not any(r.is_unusual for r in found.values())


def test_tuning_chooses_a_penalty_and_writes_its_model(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for i in range(150):
        spam = i % 3 == 0
        words = rng.choices(["win", "cash", "prize"] if spam else ["lunch", "home", "later"], k=4) + [f"n{i % 40}"]
        rows.append((i, " SPAM" if spam else "ham", " ".join(words)))
    rows += [(900, None, "no label"), (901, "ham", None), (902, "ham", "")]
    spark.createDataFrame(rows, SMS_MESSAGES).write.parquet(str(tmp_path / "sms_messages.parquet"))
    found = messages.spam_model_tuning(spark, str(tmp_path)).collect()
    assert sorted(r.penalty for r in found) == messages.PENALTIES
    assert {r.scored_messages for r in found} == {151}
    best = min(found, key=lambda r: (r.log_loss, -r.penalty))
    assert [r.penalty for r in found if r.chosen] == [best.penalty]
    assert best.accuracy > 0.95
    folder, = glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/larkspur/*/spam_model_tuning/*/*/model")
    assert PipelineModel.load(folder).stages[-1].getRegParam() == best.penalty
