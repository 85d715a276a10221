"""Rule-based alerts over trip statistics.

A rule is a condition and a message over a one-row table of statistics
(``trips``, ``total_fare``, ``max_fare``). The statistics come from one
global aggregation, either over cleaned trips or over a rollup, so the same
rules serve the batch dashboard and the live stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.operators.anomalies import FARE_THRESHOLD

# A high volume is more trips than the size of the recent subset.
VOLUME_THRESHOLD = 1000


@dataclass(frozen=True)
class AlertRule:
    """``fires`` and ``message`` build columns over the statistics row."""

    name: str
    fires: Callable[[], Column]
    message: Callable[[], Column]


DEFAULT_RULES = (
    AlertRule(
        "high_fare",
        lambda: F.col("max_fare") > FARE_THRESHOLD,
        lambda: F.format_string("Highest fare %d exceeds %d", F.col("max_fare"), F.lit(FARE_THRESHOLD)),
    ),
    AlertRule(
        "high_volume",
        lambda: F.col("trips") > VOLUME_THRESHOLD,
        lambda: F.format_string("%d trips exceed %d", F.col("trips"), F.lit(VOLUME_THRESHOLD)),
    ),
)


def trip_stats(trips: DataFrame) -> DataFrame:
    """One row of statistics over cleaned trips."""
    return trips.agg(
        F.count("*").alias("trips"),
        F.coalesce(F.sum("fare"), F.lit(0)).cast("long").alias("total_fare"),
        F.max("fare").alias("max_fare"),
    )


def rollup_stats(rollup: DataFrame) -> DataFrame:
    """The same statistics from a rollup with ``trips``, ``total_fare`` and ``max_fare``."""
    return rollup.agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.sum("total_fare"), F.lit(0)).cast("long").alias("total_fare"),
        F.max("max_fare").alias("max_fare"),
    )


def alerts_from_stats(stats: DataFrame, rules: tuple[AlertRule, ...] = DEFAULT_RULES) -> DataFrame:
    """One (rule, message) row per rule that fires on the statistics row."""
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                r.message().alias("message"),
                F.coalesce(r.fires(), F.lit(False)).alias("fired"),
            )
            for r in rules
        ]
    )
    return stats.select(F.inline(entries)).where("fired").select("rule", "message")


def trip_alerts(trips: DataFrame, rules: tuple[AlertRule, ...] = DEFAULT_RULES) -> DataFrame:
    """The alert rules evaluated over cleaned trips."""
    return alerts_from_stats(trip_stats(trips), rules)
