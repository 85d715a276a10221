"""The recent subset and the row tables shown on the dashboard.

"Recent" means most recently arrived: trips ordered by arrival (earliest
delivery) and then trip id, both descending. Event time plays no part.

``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task
keeps its own top ``n`` and one final merge picks the overall top ``n``, so
no sort of the full table happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions import event_time
from faretrail.operators.trips import clean_trips, clean_trips_with_arrival
from faretrail.schemas import TRIP_COLUMNS
from faretrail.session import saved

RECENT_ROWS = 1000
LIVE_ROWS = 50
ANOMALY_ROWS = 20
PREVIEW_ROWS = 20

# How many of the latest rows are looked at first, for each trip wanted.
ROWS_PER_TRIP = 2


def latest(trips: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows that arrived last; ``trips`` must carry ``arrival``."""
    return trips.orderBy(F.col("arrival").desc(), F.col("trip_id").desc()).limit(n)


def recent_trips_with_arrival(feed: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The ``n`` most recently arrived valid trips, with ``arrival``.

    No pass shuffles the history. The latest K rows of the feed name the
    candidates, and only the deliveries of those trips are cleaned. Trips that
    arrived after the oldest of the K rows are all among the candidates, so
    once ``n`` of them are valid they are the answer; otherwise K doubles until
    it covers the feed. The result, at most ``n`` rows, is held by the driver.
    """
    rows = ROWS_PER_TRIP * n
    while True:
        tail = feed.select("trip_id", "ingest_time").orderBy(F.col("ingest_time").desc()).limit(rows)
        tail = saved(tail, "recent_trips")
        whole, oldest = tail.count() < rows, tail.agg(F.min("ingest_time")).scalar()
        trips = clean_trips_with_arrival(feed.join(tail.select("trip_id").distinct(), "trip_id", "left_semi"))
        found = latest(trips if whole else trips.where(F.col("arrival") > oldest), n).toArrow()
        if whole or found.num_rows == n:
            return feed.sparkSession.createDataFrame(found, trips.schema)
        rows *= 2


def recent_trips(feed: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The recent subset: the ``n`` most recently arrived trips, six trip columns."""
    return recent_trips_with_arrival(feed, n).select(*TRIP_COLUMNS)


def live_trips(feed: DataFrame, n: int = LIVE_ROWS, recent: int = RECENT_ROWS) -> DataFrame:
    """The ``n`` rows of the recent subset that arrived last."""
    return latest(recent_trips_with_arrival(feed, recent), n).select(*TRIP_COLUMNS)


def latest_anomalies(
    feed: DataFrame,
    n: int = ANOMALY_ROWS,
    recent: int = RECENT_ROWS,
    threshold: int = 80000,
) -> DataFrame:
    """Recent subset first, then its high fares, then the ``n`` of those that arrived last."""
    subset = recent_trips_with_arrival(feed, recent)
    return latest(subset.where(F.col("fare") > threshold), n).select(*TRIP_COLUMNS)


def preview(feed: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` clean trips with the smallest trip id, as a console preview shows them.

    The valid rows with the smallest ids are found without a shuffle; only
    the deliveries of those trips are then cleaned. Where repeated deliveries
    leave fewer than ``n`` trips, twice as many rows are looked at.
    """
    valid, rows = feed.where(event_time("timestamp").isNotNull()).select("trip_id"), ROWS_PER_TRIP * n
    while True:
        head = valid.orderBy("trip_id").limit(rows).toArrow().column("trip_id").to_pylist()
        if len(head) < rows or len(set(head)) >= n:
            break
        rows *= 2
    ids = sorted(set(head))[:n]
    return clean_trips(feed.where(F.col("trip_id").isin(ids))).orderBy("trip_id").limit(n)
