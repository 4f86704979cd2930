"""Nearest-event matching: an as-of join with a window and a tie order.

Spark has no as-of join, so each is an equi-join on the entity key, a range
filter, and a ``min_by`` over a struct of (distance, tie breakers) per anchor.
The aggregate is partial, so an entity with many events stays cheap after the
join; a hot key on the join itself is split by adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.functions.dates import add_months_keep_time

MICROS_PER_DAY = 86_400_000_000


def nearest_in_window(anchors: DataFrame, events: DataFrame, key: str, anchor_col: str, event_col: str,
                      distance: Column, in_window: Column, tie: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per anchor row, the event with the smallest ``distance`` among those ``in_window``.

    Returns the anchor rows joined with a ``_best`` struct of ``values`` (null when nothing matched).
    """
    matched = anchors.join(events, key).filter(in_window)
    best = matched.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(distance, *[F.col(c) for c in tie]))
        .alias("_best"))
    return anchors.join(best, key, "left")


def milestone_matches(anchors: DataFrame, events: DataFrame, key: str, anchor_col: str, event_col: str,
                      months: int | Sequence[int], cycle: int, half_window_days: int, values: Sequence[str],
                      tie: Sequence[str]) -> DataFrame:
    """Per (key, month, milestone): the event nearest to anchor + (month + cycle*k) months, k >= 0.

    Windows are ``half_window_days`` on each side (exclusive, exact time) and
    are far apart, so for each requested month an event has at most one
    candidate milestone, found from the month distance. Several months are
    matched in one join: each joined row is expanded over the (few) months.
    """
    months = [months] if isinstance(months, int) else list(months)
    df = (anchors.join(events, key)
          .withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
          .withColumn("_mb", F.months_between(F.col(event_col), F.col(anchor_col))))
    df = df.withColumn("_k", F.round((F.col("_mb") - F.col("month")) / F.lit(cycle), 0).cast("int"))
    df = df.filter(F.col("_k") >= 0).withColumn("milestone", F.col("month") + F.lit(cycle) * F.col("_k"))
    df = df.withColumn("_target", add_months_keep_time(F.col(anchor_col), F.col("milestone")))
    df = df.withColumn("_dist", F.abs(F.timestamp_diff("MICROSECOND", F.col("_target"), F.col(event_col))))
    df = df.filter(F.col("_dist") < F.lit(half_window_days * MICROS_PER_DAY))
    return (df.groupBy(key, "month", "milestone")
            .agg(F.min_by(F.struct(*[F.col(v) for v in values]),
                          F.struct("_dist", *[F.col(c) for c in tie])).alias("_best")))
