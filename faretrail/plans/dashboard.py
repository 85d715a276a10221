"""One refresh of the live trip dashboard from a single snapshot of the feed.

A refresh reads the feed through one DataFrame, whose file listing is fixed
when it is created, so every panel sees the same files even while new ones
land in the serving folder. The work is split so that nothing trip-sized is
ever written:

- The whole-table panels (headline, alerts, traffic) come from one
  grouping-sets aggregation over the cleaned trips: (location, hour of day)
  and (minute). Its result is bounded by locations x 24 plus the minutes
  covered, and is written to the shared work folder until the process ends.
- The recent-subset panels (breakdowns, trend, anomalies, live rows) come
  from the 1,000 most recently arrived trips, found from the feed's latest rows.

Every panel then reads one of these two small, fixed tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.functions import bucket_start, hour_of_day
from faretrail.operators.alerts import alerts_from_stats, rollup_stats
from faretrail.operators.anomalies import FARE_THRESHOLD, fare_anomalies
from faretrail.operators.metrics import kpi_from_rollup, revenue_labels, vehicle_distribution
from faretrail.operators.recent import ANOMALY_ROWS, LIVE_ROWS, RECENT_ROWS, latest, recent_trips_with_arrival
from faretrail.operators.timeseries import TRAFFIC_SECONDS, fill_gaps, mobility_trend
from faretrail.operators.trips import clean_trips
from faretrail.schemas import TRIP_COLUMNS
from faretrail.session import saved

# grouping_id of the two breakdowns over (location, hour, window_start).
_BY_LOCATION_HOUR = 1
_BY_MINUTE = 6


@dataclass
class DashboardSnapshot:
    """Every panel of one refresh, each a DataFrame over the same snapshot."""

    kpis: DataFrame
    alerts: DataFrame
    traffic: DataFrame
    revenue_by_location: DataFrame
    vehicles: DataFrame
    mobility_trend: DataFrame
    anomalies: DataFrame
    live: DataFrame


def whole_table_figures(trips: DataFrame, seconds: int = TRAFFIC_SECONDS) -> DataFrame:
    """Trips, fare sum and fare maximum per (location, hour of day) and trips per bucket, in one pass.

    Rows carry ``breakdown`` (the grouping id) to tell the two apart. Each
    map task aggregates both breakdowns before the shuffle, so a location or
    minute holding a large share of all trips costs one partial row per task.
    """
    return trips.groupingSets(
        [["location", "hour"], ["window_start"]],
        F.col("location"),
        hour_of_day("timestamp").alias("hour"),
        bucket_start("timestamp", seconds).alias("window_start"),
    ).agg(
        F.count("*").alias("trips"),
        F.coalesce(F.sum("fare"), F.lit(0)).cast("long").alias("total_fare"),
        F.max("fare").alias("max_fare"),
        F.grouping_id().alias("breakdown"),
    )


def dashboard_refresh(
    feed: DataFrame,
    recent_rows: int = RECENT_ROWS,
    live_rows: int = LIVE_ROWS,
    anomaly_rows: int = ANOMALY_ROWS,
    threshold: int = FARE_THRESHOLD,
) -> DashboardSnapshot:
    """Compute the two small snapshot tables, then build all panels from them.

    Headline, alerts and traffic read all trips through the figures table;
    the breakdowns, the trend, the anomaly table and the live table read the
    recent subset.
    """
    figures = saved(whole_table_figures(clean_trips(feed)), "dashboard")
    rollup = figures.where(F.col("breakdown") == _BY_LOCATION_HOUR).select(
        "location", "hour", "trips", "total_fare", "max_fare"
    )
    minutes = figures.where(F.col("breakdown") == _BY_MINUTE).select("window_start", "trips")
    recent = recent_trips_with_arrival(feed, recent_rows)
    six = recent.select(*TRIP_COLUMNS)
    return DashboardSnapshot(
        kpis=kpi_from_rollup(rollup),
        alerts=alerts_from_stats(rollup_stats(rollup)),
        traffic=fill_gaps(minutes, TRAFFIC_SECONDS),
        revenue_by_location=revenue_labels(six),
        vehicles=vehicle_distribution(six),
        mobility_trend=mobility_trend(six),
        anomalies=latest(fare_anomalies(recent, threshold), anomaly_rows).select(*TRIP_COLUMNS),
        live=latest(recent, live_rows).select(*TRIP_COLUMNS),
    )


def _iso_seconds(name: str) -> Column:
    """A zoneless bucket start as text; casting it, unlike formatting, ignores the session's time zone."""
    return F.translate(F.substring(F.col(name).cast("string"), 1, 19), " ", "T")


def _rows(panel: str, df: DataFrame, key: Column, value: Column, label: Column) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        key.cast("string").alias("key"),
        value.cast("double").alias("value"),
        label.cast("string").alias("label"),
    )


def dashboard_panels(snap: DashboardSnapshot) -> DataFrame:
    """All panels of a snapshot as one long table: (panel, key, value, label).

    Headline figures become one row each; series rows are keyed by bucket
    start; trip tables are keyed by trip id with the full row as JSON.
    """
    k = snap.kpis
    headline = k.select(
        F.inline(
            F.array(
                F.struct(F.lit("total_trips").alias("key"), F.col("total_trips").cast("double").alias("value"),
                         F.col("total_trips").cast("string").alias("label")),
                F.struct(F.lit("total_fare").alias("key"), F.col("total_fare").cast("double").alias("value"),
                         F.col("fare_label").alias("label")),
                F.struct(F.lit("top_location").alias("key"), F.lit(None).cast("double").alias("value"),
                         F.col("top_location").alias("label")),
                F.struct(F.lit("peak_hour").alias("key"), F.col("peak_hour").cast("double").alias("value"),
                         F.col("peak_label").alias("label")),
            )
        )
    )
    trip_json = F.to_json(F.struct(*TRIP_COLUMNS))
    parts = [
        _rows("headline", headline, F.col("key"), F.col("value"), F.col("label")),
        _rows("alerts", snap.alerts, F.col("rule"), F.lit(None), F.col("message")),
        _rows("traffic", snap.traffic, _iso_seconds("window_start"), F.col("trips"), F.lit(None)),
        _rows("revenue_by_location", snap.revenue_by_location, F.col("location"), F.col("total_fare"), F.col("label")),
        _rows("vehicles", snap.vehicles, F.col("vehicle_type"), F.col("trips"), F.lit(None)),
        _rows("mobility_trend", snap.mobility_trend, _iso_seconds("window_start"),
              F.col("avg_fare"), F.lit(None)),
        _rows("anomalies", snap.anomalies, F.col("trip_id"), F.col("fare"), trip_json),
        _rows("live", snap.live, F.col("trip_id"), F.col("fare"), trip_json),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
