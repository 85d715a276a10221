"""Cleaning and feed-quality operators.

The feed is at-least-once: a trip can be delivered several times, as exact
copies or as later redeliveries. Every operator here reduces deliveries to
trips with one ``groupBy("trip_id")`` hash aggregation. Spark aggregates
partially before the shuffle, so even a trip delivered millions of times
leaves each map task as a single row; no task ever holds all deliveries of
a trip, which a window over ``trip_id`` would.

A trip is valid when at least one delivery carries a valid event time. Its
fields are those of its earliest valid delivery, and its arrival is the
earliest ingest time among all of its deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions import epoch_micros_ntz, event_time, fare_value, strip_text
from faretrail.schemas import TRIP_COLUMNS

FIELDS = [c for c in TRIP_COLUMNS if c != "trip_id"]

# Threshold, in seconds, beyond which a delivery counts as late.
LATE_AFTER_SECONDS = 120


def parse_feed(feed: DataFrame) -> DataFrame:
    """Row-level cleaning: trimmed names, parsed fare and event time; ingest columns kept."""
    return feed.select(
        "trip_id",
        strip_text("vehicle_type").alias("vehicle_type"),
        strip_text("location").alias("location"),
        "distance",
        fare_value("fare").alias("fare"),
        event_time("timestamp").alias("timestamp"),
        "ingest_time",
        "batch_id",
    )


def clean_trips(feed: DataFrame) -> DataFrame:
    """One row per valid trip with the six trip columns.

    Rows without a valid event time are dropped before the shuffle, so only
    valid deliveries cross the network. Each column is an independent
    ``min_by``, which lets Catalyst drop the columns a query does not use.
    """
    valid = parse_feed(feed).where(F.col("timestamp").isNotNull())
    return valid.groupBy("trip_id").agg(*[F.min_by(c, "ingest_time").alias(c) for c in FIELDS])


def trip_fields(feed: DataFrame, *fields: str) -> DataFrame:
    """Every trip id of the feed with ``fields`` of its earliest valid delivery, null where no delivery is valid."""
    parsed = parse_feed(feed)
    valid_at = F.when(F.col("timestamp").isNotNull(), F.col("ingest_time"))
    return parsed.groupBy("trip_id").agg(*[F.min_by(c, valid_at).alias(c) for c in fields])


def clean_trips_with_arrival(feed: DataFrame) -> DataFrame:
    """As ``clean_trips`` plus ``arrival``, the earliest ingest time over all deliveries.

    Arrival counts deliveries whose event time is invalid too, so every row
    takes part in the aggregation.
    """
    parsed = parse_feed(feed)
    valid_at = F.when(F.col("timestamp").isNotNull(), F.col("ingest_time"))
    trips = parsed.groupBy("trip_id").agg(
        *[F.min_by(c, valid_at).alias(c) for c in FIELDS],
        F.min("ingest_time").alias("arrival"),
    )
    return trips.where(F.col("timestamp").isNotNull())


def quarantine_bad_trips(feed: DataFrame) -> DataFrame:
    """Trips no delivery of which has a valid event time, with the raw text and a reason.

    ``reason`` is ``missing_timestamp`` when the text is null or blank and
    ``bad_timestamp`` otherwise. The raw text is that of the earliest delivery.
    Together with ``clean_trips`` this covers every trip id exactly once.
    """
    valid = event_time("timestamp").isNotNull()
    trips = feed.groupBy("trip_id").agg(
        F.max(valid).alias("valid"),
        F.min_by("timestamp", "ingest_time").alias("timestamp"),
    )
    missing = strip_text("timestamp").isNull()
    return trips.where(~F.col("valid")).select(
        "trip_id",
        "timestamp",
        F.when(missing, "missing_timestamp").otherwise("bad_timestamp").alias("reason"),
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Trip ids delivered in more than one row, with the count and first and last ingest time."""
    return (
        feed.groupBy("trip_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("ingest_time").alias("first_ingest"),
            F.max("ingest_time").alias("last_ingest"),
        )
        .where(F.col("deliveries") > 1)
    )


def late_arrivals(feed: DataFrame, after_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Valid trips whose first delivery came more than ``after_seconds`` after the event.

    Event time is the zoneless timestamp read as UTC; the delay keeps
    microsecond precision.
    """
    trips = clean_trips_with_arrival(feed).select("trip_id", "timestamp", "arrival")
    delay = (F.unix_micros("arrival") - epoch_micros_ntz("timestamp")) / F.lit(1_000_000.0)
    return trips.select(
        "trip_id",
        "timestamp",
        F.col("arrival").alias("first_ingest"),
        delay.alias("delay_seconds"),
    ).where(F.col("delay_seconds") > after_seconds)


def feed_batch_stats(feed: DataFrame) -> DataFrame:
    """Per delivery batch: rows, distinct trips, rows with an invalid time, first and last ingest.

    Distinct trips are counted in two aggregation levels, (batch, trip) then
    batch, each partially aggregated before its shuffle, instead of holding a
    set of trip ids per batch.
    """
    bad = event_time("timestamp").isNull().cast("long")
    per_trip = feed.groupBy("batch_id", "trip_id").agg(
        F.count("*").alias("rows"),
        F.sum(bad).alias("bad_rows"),
        F.min("ingest_time").alias("first_ingest"),
        F.max("ingest_time").alias("last_ingest"),
    )
    return per_trip.groupBy("batch_id").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("trips"),
        F.sum("bad_rows").alias("bad_rows"),
        F.min("first_ingest").alias("first_ingest"),
        F.max("last_ingest").alias("last_ingest"),
    )
