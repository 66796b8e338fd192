"""Load of the shop over time: open sessions and unusual hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import utc_hour_start
from larkspur.operators.timelines import hours_between, running_total
from larkspur.plans.shop import shop_events
from larkspur.session import written


def peak_concurrent_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every UTC hour the most sessions open at one instant, and when that was first so.

    A session is open from its first to its last event, both included.  Starts
    and ends become steps of +1 and -1 whose running total is the number of
    open sessions.  Each hour begins with a step of 0, so sessions that stay
    open count in hours without a start or end too.
    """
    events = shop_events(spark, base_dir).where(F.col("user_session").isNotNull())
    sessions = written(spark, events.groupBy("user_session").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")), "session-spans")
    after = F.timestamp_micros(F.unix_micros("last") + 1)
    steps = sessions.select(F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("step")),
        F.struct(after.alias("at"), F.lit(-1).alias("step")))))
    hours = hours_between(sessions, F.col("first"), F.col("last"), "at").select("at", F.lit(0).alias("step"))
    instants = steps.unionByName(hours).groupBy("at").agg(F.sum("step").alias("step"))
    peak = F.max(F.struct("open", (-F.unix_micros("at")).alias("_earliest")))
    return (running_total(instants, ["at"], "step", "open")
            .groupBy(utc_hour_start("at").alias("hour_start"))
            .agg(peak.alias("_peak"))
            # The last session may close just after the last hour.
            .join(hours.select(F.col("at").alias("hour_start")), "hour_start", "left_semi")
            .select("hour_start", F.col("_peak.open").alias("peak_sessions"),
                    F.timestamp_micros(-F.col("_peak._earliest")).alias("peak_time")))


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH sessions AS (
  SELECT min(event_time) AS a, max(event_time) AS b FROM shop_events
  WHERE user_session IS NOT NULL GROUP BY user_session),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(a)), date_trunc('hour', max(b)), INTERVAL 1 HOUR)) AS hour_start
  FROM sessions),
instants AS (
  SELECT hour_start, hour_start AS instant FROM hours UNION SELECT date_trunc('hour', a), a FROM sessions),
open AS (
  SELECT hour_start, instant, count(a) AS n
  FROM instants LEFT JOIN sessions ON instant BETWEEN a AND b GROUP BY ALL)
SELECT hour_start, CAST(max(n) AS BIGINT) AS peak_sessions,
       arg_max(instant, (n, -epoch_us(instant))) AS peak_time
FROM open GROUP BY hour_start
"""


def unusual_hours(spark: SparkSession, base_dir: str, hours_before: int = 168,
                  deviations: float = 5.0) -> DataFrame:
    """Events per UTC hour against the median of the ``hours_before`` hours before it.

    An hour is unusual when it differs from that median by more than
    ``deviations`` times the median deviation (at least 1) of those hours.  Hours without
    events count 0.  The first ``hours_before`` hours have no verdict.  The events are
    counted first; the series itself has one row for each hour of the calendar.
    """
    events = shop_events(spark, base_dir)
    counts = written(spark, events.groupBy(utc_hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("event_count")), "hourly-counts")
    hours = hours_between(counts, F.col("hour_start"), F.col("hour_start"))
    series = hours.join(counts, "hour_start", "left").fillna(0, ["event_count"])
    recent = F.array_sort(F.collect_list("event_count").over(
        Window.orderBy("hour_start").rowsBetween(-hours_before, -1)))

    def median(ordered):
        low, high = (hours_before - 1) // 2, hours_before // 2
        return (F.get(ordered, F.lit(low)) + F.get(ordered, F.lit(high))) / F.lit(2.0)

    known = series.withColumn("_recent", recent).withColumn(
        "_recent", F.when(F.size("_recent") == hours_before, F.col("_recent")))
    typical = known.withColumn("typical_count", median(F.col("_recent")))
    away = F.array_sort(F.transform("_recent", lambda n: F.abs(n - F.col("typical_count"))))
    bound = F.lit(deviations) * F.greatest("typical_deviation", F.lit(1.0))
    return typical.withColumn("typical_deviation", median(away)).select(
        "hour_start", "event_count", "typical_count", "typical_deviation",
        (F.abs(F.col("event_count") - F.col("typical_count")) > bound).alias("is_unusual"))


UNUSUAL_HOURS_SQL = """
WITH counts AS (SELECT date_trunc('hour', event_time) AS h, count(*) AS n FROM shop_events GROUP BY h),
hours AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_start FROM counts),
series AS (SELECT hour_start, coalesce(n, 0) AS event_count FROM hours LEFT JOIN counts ON h = hour_start),
pairs AS (
  SELECT a.hour_start, b.event_count AS n, median(b.event_count) OVER (PARTITION BY a.hour_start) AS typical
  FROM series a JOIN series b
    ON b.hour_start < a.hour_start AND b.hour_start >= a.hour_start - INTERVAL 168 HOUR),
usual AS (
  SELECT hour_start, any_value(typical) AS typical_count, median(abs(n - typical)) AS typical_deviation
  FROM pairs GROUP BY hour_start HAVING count(*) = 168)
SELECT hour_start, CAST(event_count AS BIGINT) AS event_count, typical_count, typical_deviation,
       abs(event_count - typical_count) > 5 * greatest(typical_deviation, 1) AS is_unusual
FROM series LEFT JOIN usual USING (hour_start)
"""


# Report functions of this module, by name.
REPORTS = ["peak_concurrent_sessions", "unusual_hours"]
