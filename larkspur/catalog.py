"""Catalogue of the reports by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larkspur.plans import (
    ads,
    baskets,
    buyers,
    intrusion,
    messages,
    passengers,
    prices,
    recommendations,
    regressions,
    segments,
    ships,
    shop,
    survey,
    traffic,
)
from larkspur.sources import ingest
from larkspur.streaming import events as streams
from larkspur.streaming import scoring

Report = Callable[[SparkSession, str], DataFrame]

_MODULES = [shop, prices, traffic, buyers, baskets, recommendations, segments, intrusion, regressions,
            ships, ads, messages, passengers, survey, ingest, streams, scoring]


def reports() -> dict[str, Report]:
    """Every public report function ``(spark, base_dir) -> DataFrame`` by name."""
    found: dict[str, Report] = {}
    for module in _MODULES:
        for name in getattr(module, "REPORTS", ()):
            found[name] = getattr(module, name)
    return found
