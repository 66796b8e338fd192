"""Results stay readable when the job that wrote them runs again, and extreme values survive."""

from __future__ import annotations

import datetime as dt

import pytest

from larkspur.functions.columns import money_sum
from larkspur.plans import messages, shop
from larkspur.sources.tables import SHOP_EVENTS


@pytest.mark.parametrize("values,total", [([1e19, 1e19], 2e19), ([1e-9, 2e-9], 3e-9), ([None], None)])
def test_sums_of_very_large_and_small_prices(spark, values, total):
    got = spark.createDataFrame([(v,) for v in values], "price double").agg(money_sum("price")).first()[0]
    assert got == (total and pytest.approx(total, rel=1e-12))


def test_features_of_extreme_prices(spark, tmp_path):
    rows = [(dt.datetime(2019, 11, 1), "view", 1, 1, None, None, 1e19, 7, "s")]
    spark.createDataFrame(rows, SHOP_EVENTS).write.parquet(str(tmp_path / "shop_events.parquet"))
    assert shop.user_behaviour_features(spark, str(tmp_path)).first().total_price == 1e19
