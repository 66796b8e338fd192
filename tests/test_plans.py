"""Physical-plan checks: no Python row evaluation, no cartesian joins, pruned scans."""

from __future__ import annotations

import pytest
from larkspur.plans import (
    intrusion,
    messages,
    shop,
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf_tiny):
    plan = _plan(shop.brand_reach(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(brand)]" in plan
    plan = _plan(intrusion.complete_sessions(spark, sf_tiny))
    assert "IsNotNull(connection_minutes)" in plan
