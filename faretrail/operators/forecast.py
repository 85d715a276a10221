"""Trips per location and hour, forecast for a week ahead.

The model is seasonal and needs one aggregation of the trips into counts per location and clock hour; all further
steps work on those counts. A location's forecast for an hour of the week is its own mean in that hour of earlier
weeks, drawn towards what its overall rate and the city-wide weekly profile lead one to expect. The fewer trips a
location has, the stronger the pull, as for a Poisson rate with a gamma prior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.functions import epoch_micros_ntz

WEEK = 168
#: How many expected trips the prior weighs.
PRIOR_TRIPS = 20.0

_HOUR_MICROS = 3_600_000_000


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips per non-null location and clock hour; ``hour`` counts hours since 1970."""
    hour = F.floor(epoch_micros_ntz("timestamp") / _HOUR_MICROS)
    return trips.where(F.col("location").isNotNull()).groupBy("location", hour.alias("hour")).agg(F.count("*").alias("trips"))


def _weeks(slot: Column, first: int, start: int) -> Column:
    """How many hours from ``first`` up to ``start`` fall on this hour of the week."""
    upto = lambda hour: F.floor((F.lit(hour - 1) - slot) / WEEK)
    return (upto(start) - upto(first)).cast("double")


def week_ahead(demand: DataFrame, start: int, prior: float = PRIOR_TRIPS) -> DataFrame:
    """``location``, ``hour`` and ``predicted_trips`` for the week from hour ``start``, learned from earlier hours.

    Every location with an earlier trip has 168 rows. Without earlier trips there are none.
    """
    past = demand.where(F.col("hour") < start).withColumn("slot", F.pmod("hour", F.lit(WEEK)))
    first = past.agg(F.min("hour")).first()[0]
    hours = start - first if first is not None else 1
    weeks = _weeks(F.col("slot"), first if first is not None else start, start)

    rates = past.groupBy("location").agg((F.sum("trips") / hours).alias("rate"))
    overall = past.groupBy("slot").agg(F.sum("trips").alias("slot_trips"))
    mean = past.agg(F.sum("trips") / hours).scalar()
    profile = overall.select("slot", (F.col("slot_trips") / weeks / mean).alias("profile"))
    own = past.groupBy("location", "slot").agg(F.sum("trips").alias("own_trips"))

    ahead = rates.select("*", F.explode(F.sequence(F.lit(start), F.lit(start + WEEK - 1))).alias("hour"))
    ahead = ahead.withColumn("slot", F.pmod("hour", F.lit(WEEK))).join(profile, "slot", "left").join(own, ["location", "slot"], "left")
    # An hour of the week that no earlier week covers, or in which nobody rode, has the least possible profile.
    expected = F.col("rate") * F.greatest(F.coalesce("profile", F.when(weeks > 0, 0.0).otherwise(1.0)), F.lit(1e-6))
    predicted = (F.coalesce("own_trips", F.lit(0)) + prior) / (weeks + prior / expected)
    return ahead.select("location", "hour", predicted.alias("predicted_trips"))


def _hour_start(hour: str) -> Column:
    return F.timestamp_add("HOUR", F.col(hour), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def demand_forecast(demand: DataFrame) -> DataFrame:
    """The forecast for the last week of the data, learned from the time before it, beside what really came."""
    last = demand.agg(F.max("hour")).first()[0] or 0
    forecast = week_ahead(demand, last - WEEK + 1)
    return forecast.join(demand, ["location", "hour"], "left").select(
        "location", _hour_start("hour").alias("hour_start"), "predicted_trips",
        F.coalesce("trips", F.lit(0)).cast("long").alias("actual_trips"))


def next_week(demand: DataFrame) -> DataFrame:
    """The forecast for the 168 hours after the data, learned from all of it."""
    last = demand.agg(F.max("hour")).first()[0] or 0
    return week_ahead(demand, last + 1).select("location", _hour_start("hour").alias("hour_start"), "predicted_trips")
