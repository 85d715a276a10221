"""High-fare detection: a fixed cut, a statistical cut and a percentile estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fares above this many currency units are anomalies (a fare equal to it is not).
FARE_THRESHOLD = 80000

# Rank accuracy of the percentile sketch: the estimate's rank is within
# n / PERCENTILE_ACCURACY of the exact rank.
PERCENTILE_ACCURACY = 100_000


def fare_anomalies(trips: DataFrame, threshold: int = FARE_THRESHOLD) -> DataFrame:
    """Trips whose fare is greater than ``threshold``; null fares never qualify. Columns unchanged."""
    return trips.where(F.col("fare") > threshold)


def fare_anomalies_sigma(trips: DataFrame, k: float = 1.0) -> DataFrame:
    """Trips whose fare exceeds mean + ``k`` sample standard deviations of the non-null fares.

    The cut is a scalar subquery: Spark computes it in its own job (one
    partially aggregated pass) and filters the table against the constant,
    with no join. With fewer than two fares the deviation is null and no row
    qualifies.
    """
    cut = trips.select(F.avg("fare") + F.lit(k) * F.stddev_samp("fare")).scalar()
    return trips.where(F.col("fare") > cut)


def fare_threshold_p80(trips: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """One row: an estimate of the 80th-percentile fare (null without fares).

    ``percentile_approx`` merges fixed-size quantile sketches built per task,
    so memory does not grow with the table; the exact percentile would have
    to sort all fares in one place.
    """
    return trips.agg(F.percentile_approx("fare", 0.8, accuracy).cast("double").alias("p80_fare"))


def location_fare_percentiles(
    trips: DataFrame,
    percentiles: tuple[float, ...] = (0.5, 0.9),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Per non-null location: fares counted, and estimates of the median and 90th-percentile fare.

    Gives each city its own anomaly cut. Each task builds one fixed-size
    quantile sketch per location and the sketches are merged after the
    shuffle, so a location holding a large share of all trips never gathers
    its fares in one place. Estimates are null for a location without fares.
    """
    names = [f"p{round(p * 100)}_fare" for p in percentiles]
    q = F.percentile_approx("fare", list(percentiles), accuracy)
    return (
        trips.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count("fare").alias("fares"), q.alias("q"))
        .select("location", "fares", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])
    )


def anomalies_per_location(trips: DataFrame, threshold: int = FARE_THRESHOLD) -> DataFrame:
    """Per non-null location: trips, high-fare trips and their share (0 when none)."""
    return (
        trips.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("fare") > threshold).alias("anomalies"),
        )
        .withColumn("anomaly_share", F.col("anomalies") / F.col("trips"))
    )
