"""Rows that fit none of a few groups of similar rows.

Groups are found on measures clipped to the range of almost all rows, so that
extreme values neither draw a group to them nor stretch the scale.  Each
group's mean and spread leave out values far from its bulk.  A row's score is
its distance from the group that it fits best, with each measure in standard
deviations of that group, so rows that mix the habits of two groups stand out
as well as extreme ones.  Only ranges, means and spreads of k groups reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.models.clustering import fit_kmeans, nearest_center, prepare_points

# Score of a value that differs where all others of its group are equal.
NO_SPREAD_SCORE = 1e9
# Percentiles are exact up to half as many rows, and off by one part in it beyond.
PERCENTILE_ACCURACY = 100_000


def _range(column: Column, tail: float) -> Column:
    return F.percentile_approx(column, [tail, 1 - tail], PERCENTILE_ACCURACY)


def _clipped(points: DataFrame, features: Sequence[str], tail: float) -> dict[str, Column]:
    """Each measure clipped to the range of almost all rows, in units of its standard deviation there.

    Measures that are equal in almost all rows tell no groups apart and are left out.
    """
    ranges = points.agg(*[_range(F.col(f), tail).alias(f) for f in features]).first()
    inside = {f"_clipped_{f}": F.least(F.greatest(F.col(f), F.lit(lo)), F.lit(hi))
              for f, (lo, hi) in zip(features, ranges) if hi > lo}
    if not inside:
        return {}
    stds = points.agg(*[F.stddev_pop(c).alias(name) for name, c in inside.items()]).first()
    return {name: c / F.lit(stds[name]) for name, c in inside.items()}


def _habits(rows: DataFrame, features: Sequence[str], tail: float, rare: float) -> list[list[tuple[float, float]]]:
    """(mean, standard deviation) of each measure for each group, without values far from the group's bulk.

    Values shared by more than the share ``rare`` of all rows always count.
    """
    bulk = {r["_group"]: r for r in rows.groupBy("_group").agg(
        *[_range(F.col(f), tail).alias(f) for f in features]).collect()}
    sums = []
    for i, f in enumerate(features):
        near = F.lit(False)
        for group, r in bulk.items():
            lo, hi = r[f]
            room = 1.5 * (hi - lo)
            near |= (F.col("_group") == group) & F.col(f).between(lo - room, hi + room)
        inside = F.when(near, F.col(f))
        sums += [F.count(inside).alias(f"n{i}"), F.avg(inside).alias(f"mean{i}"), F.stddev_pop(inside).alias(f"std{i}"),
                 F.avg(f).alias(f"all_mean{i}"), F.stddev_pop(f).alias(f"all_std{i}")]
    groups = rows.groupBy("_group").agg(F.count("*").alias("n"), *sums).orderBy("_group").collect()
    n = sum(g.n for g in groups)
    return [[(g[f"all_mean{i}"], g[f"all_std{i}"]) if g.n - g[f"n{i}"] > rare * n else (g[f"mean{i}"], g[f"std{i}"])
             for i in range(len(features))] for g in groups]


def _deviation(features: Sequence[str], habits: Sequence[tuple[float, float]]) -> Column:
    """Distance from a group's mean, each measure in standard deviations of the group."""
    parts = []
    for f, (mean, std) in zip(features, habits):
        off = F.abs(F.col(f) - F.lit(mean))
        # Below this, a spread is only rounding.
        std = max(std, 1e-9 * abs(mean))
        parts.append(F.least(off / F.lit(std), F.lit(NO_SPREAD_SCORE)) if std > 0
                     else F.when(off > 0, NO_SPREAD_SCORE).otherwise(0.0))
    return F.sqrt(sum((part * part for part in parts), F.lit(0.0)))


def group_deviations(points: DataFrame, keys: Sequence[str], features: Sequence[str], groups: int = 2, seed: int = 1,
                     tail: float = 0.03, rare: float = 0.015, rounds: int = 3,
                     starts: int = 3) -> DataFrame:
    """Keys and ``score``: how far each row is from the habits of the group that it fits best.

    Measures are numbers without nulls.  ``tail`` is the share at each end of
    a group that may be unusual.  Rows with equal measures get equal scores,
    and multiplying a measure by a constant changes none.  If all rows are
    equal, all score 0; an empty table gives no rows.
    """
    data = prepare_points(points, keys, features)
    if data.isEmpty():
        return data.select(*keys, F.lit(0.0).alias("score"))
    clipped = _clipped(data, features, tail / 2)
    group = F.lit(0)
    if clipped:
        shown = data.select(*keys, *[c.alias(name) for name, c in clipped.items()])
        # The best of a few starts, since k-means can stop at a worse split.
        found = min((fit_kmeans(shown, keys, list(clipped), groups, seed=seed + i, laid_out=True)
                     for i in range(starts)), key=lambda fit: fit.cost)
        group = nearest_center(list(clipped), found.centers)[0]
    rows = data.withColumns(clipped).select(*data.columns, group.alias("_group"))
    for _ in range(rounds):
        deviations = [_deviation(features, habits) for habits in _habits(rows, features, tail, rare)]
        score = F.array_min(F.array(*deviations))
        scored = data.withColumn("_all", F.array(*deviations)).withColumn("score", F.array_min("_all"))
        rows = scored.select(*data.columns, (F.array_position("_all", F.col("score")) - 1).alias("_group"))
    return data.select(*keys, score.alias("score"))
