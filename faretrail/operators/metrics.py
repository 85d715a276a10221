"""Headline figures and breakdowns over cleaned trips.

All inputs are cleaned trip tables (one row per trip). Every aggregate here
is a hash aggregation with a partial step before its shuffle, so a location
or vehicle type holding a large share of all trips costs one row per map
task, not one task holding all of its trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions import bucket_start, comma_grouped, dot_grouped, hour_label, hour_of_day

HOUR_SECONDS = 3600


def total_trips(trips: DataFrame) -> DataFrame:
    """One row: the number of trips (0 for an empty table)."""
    return trips.agg(F.count("*").alias("total_trips"))


def total_fare(trips: DataFrame) -> DataFrame:
    """One row: the sum of fares, null fares skipped, 0 when there are none."""
    return trips.agg(F.coalesce(F.sum("fare"), F.lit(0)).cast("long").alias("total_fare"))


def fare_per_location(trips: DataFrame) -> DataFrame:
    """Sum of fares per non-null location (0 for a location whose fares are all null)."""
    return (
        trips.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.coalesce(F.sum("fare"), F.lit(0)).cast("long").alias("total_fare"))
    )


def vehicle_distribution(trips: DataFrame) -> DataFrame:
    """Number of trips per non-null vehicle type, values as cleaned ('car' and 'Car' differ)."""
    return (
        trips.where(F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_type")
        .agg(F.count("*").alias("trips"))
    )


def location_scores(trips: DataFrame, by: str = "fare") -> DataFrame:
    """Per non-null location, ``score`` = fare sum (``by="fare"``) or trip count (``by="trips"``)."""
    if by == "fare":
        score = F.coalesce(F.sum("fare"), F.lit(0)).cast("long")
    elif by == "trips":
        score = F.count("*")
    else:
        raise ValueError(f"unknown ranking measure: {by!r}")
    return trips.where(F.col("location").isNotNull()).groupBy("location").agg(score.alias("score"))


def top_location(trips: DataFrame, by: str = "fare") -> DataFrame:
    """The location with the greatest score; ties go to the smallest name in code-point order."""
    return location_scores(trips, by).orderBy(F.col("score").desc(), F.col("location")).limit(1)


def hourly_trip_profile(trips: DataFrame) -> DataFrame:
    """Trips and fare sum per hour of day (0-23), pooled across dates."""
    return trips.groupBy(hour_of_day("timestamp").alias("hour")).agg(
        F.count("*").alias("trips"),
        F.coalesce(F.sum("fare"), F.lit(0)).cast("long").alias("total_fare"),
    )


def peak_hour(trips: DataFrame) -> DataFrame:
    """The hour of day with the most trips; ties go to the smallest hour."""
    return (
        hourly_trip_profile(trips)
        .select(F.col("hour").alias("peak_hour"), "trips")
        .orderBy(F.col("trips").desc(), F.col("peak_hour"))
        .limit(1)
    )


def location_hour_rollup(trips: DataFrame) -> DataFrame:
    """Trips, fare sum and fare maximum per (location, clock hour); null location is a group.

    This compact table answers the headline figures and the alert rules:
    summing ``trips`` gives the trip count, summing ``total_fare`` the fare,
    and the maximum of ``max_fare`` the greatest fare.
    """
    return trips.groupBy("location", bucket_start("timestamp", HOUR_SECONDS).alias("hour_start")).agg(
        F.count("*").alias("trips"),
        F.coalesce(F.sum("fare"), F.lit(0)).cast("long").alias("total_fare"),
        F.max("fare").alias("max_fare"),
    )


def location_hour_of_day(trips: DataFrame) -> DataFrame:
    """Trips, fare sum and fare maximum per (location, hour of day): bounded by locations x 24."""
    return trips.groupBy("location", hour_of_day("timestamp").alias("hour")).agg(
        F.count("*").alias("trips"),
        F.coalesce(F.sum("fare"), F.lit(0)).cast("long").alias("total_fare"),
        F.max("fare").alias("max_fare"),
    )


def kpi_from_rollup(rollup: DataFrame) -> DataFrame:
    """The headline record from a (location, hour, trips, total_fare) rollup.

    Per-location and per-hour totals come from one grouping-sets aggregation
    of the rollup, so the rollup (and everything under it) is computed once
    rather than once per breakdown. One global aggregation then folds the
    two breakdowns into exactly one row, with no join of single-row tables.
    ``min_by`` over (-score, key) picks the greatest score with the smallest
    key on ties.
    """
    sets = rollup.groupingSets([["location"], ["hour"]], "location", "hour").agg(
        F.sum("trips").alias("trips"),
        F.sum("total_fare").alias("total_fare"),
        F.grouping_id().alias("breakdown"),
    )
    # grouping_id is 1 for the per-location rows (hour rolled up), 2 for the per-hour rows.
    per_location = (F.col("breakdown") == 1) & F.col("location").isNotNull()
    per_hour = (F.col("breakdown") == 2) & F.col("hour").isNotNull()
    location_rank = F.when(per_location, F.struct(-F.col("total_fare"), F.col("location")))
    hour_rank = F.when(per_hour, F.struct(-F.col("trips"), F.col("hour")))
    hour_rows = F.col("breakdown") == 2
    record = sets.agg(
        F.coalesce(F.sum(F.when(hour_rows, F.col("trips"))), F.lit(0)).cast("long").alias("total_trips"),
        F.coalesce(F.sum(F.when(hour_rows, F.col("total_fare"))), F.lit(0)).cast("long").alias("total_fare"),
        F.coalesce(F.min_by("location", location_rank), F.lit("-")).alias("top_location"),
        F.min_by("hour", hour_rank).cast("int").alias("peak_hour"),
    )
    return record.select(
        "*",
        dot_grouped("total_fare").alias("fare_label"),
        hour_label("peak_hour").alias("peak_label"),
    )


def kpi_summary(trips: DataFrame) -> DataFrame:
    """One row, always: total trips, total fare, top location by fare, peak hour and labels.

    Falls back to 0, 0, '-' and a null hour on an empty table; ``fare_label``
    groups digits with '.', ``peak_label`` is like '7:00' or an em dash.
    """
    return kpi_from_rollup(location_hour_of_day(trips))


def revenue_labels(trips: DataFrame) -> DataFrame:
    """Fare per location with its bar label: whole number, half-even rounding, ',' grouping."""
    return fare_per_location(trips).select("location", "total_fare", comma_grouped("total_fare").alias("label"))
