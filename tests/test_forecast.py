"""The demand forecast: its rows, what it may learn from, and its error on real-looking weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from faretrail import jobs
from faretrail import operators as ops
from faretrail.operators.forecast import WEEK, demand_forecast, hourly_demand, next_week, week_ahead
from faretrail.sources.feed import load_trip_feed

DEMAND = "location string, hour long, trips long"


def test_beats_the_flat_forecast_by_a_tenth(spark, sf001):
    got = jobs.demand_forecast_job(spark, sf001).toPandas()
    trips = ops.clean_trips(load_trip_feed(spark, jobs.feed_path(sf001))).where("location IS NOT NULL")
    times = trips.select("location", F.date_trunc("hour", "timestamp").alias("hour")).toPandas()
    start = times.hour.max() - dt.timedelta(hours=WEEK - 1)
    past = times[times.hour < start]
    hours = (start - past.hour.min()) / dt.timedelta(hours=1)
    flat = got.location.map(past.groupby("location").size() / hours)
    assert len(got) == past.location.nunique() * WEEK == len(got[["location", "hour_start"]].drop_duplicates())
    assert got.actual_trips.sum() == (times.hour.ge(start) & times.location.isin(past.location)).sum()
    assert (got.predicted_trips >= 0).all() and got.predicted_trips.notna().all()
    error = ((got.predicted_trips - got.actual_trips) ** 2).sum()
    assert error <= 0.9 * ((flat - got.actual_trips) ** 2).sum()


def test_learns_only_from_the_time_before(spark):
    past = [("A", hour, 1 + hour % 24) for hour in range(2 * WEEK)] + [("B", 5, 1)]
    test = [("A", hour, 7) for hour in range(2 * WEEK, 3 * WEEK)]
    other = [("A", 3 * WEEK - 1, 1), ("C", 3 * WEEK - 2, 900)]
    one, two = (
        {(r.location, r.hour_start): r.predicted_trips for r in demand_forecast(spark.createDataFrame(past + rows, DEMAND)).collect()}
        for rows in (test, other))
    assert one == two and len(one) == 2 * WEEK


def test_a_known_pattern_comes_back(spark):
    past = [("A", hour, 100 * (1 + hour % 24)) for hour in range(3 * WEEK)]
    got = {r.hour: r.predicted_trips for r in week_ahead(spark.createDataFrame(past, DEMAND), 3 * WEEK).collect()}
    assert all(abs(got[hour] / (100 * (1 + hour % 24)) - 1) < 0.01 for hour in range(3 * WEEK, 4 * WEEK))


def test_next_week_follows_the_data(spark):
    demand = spark.createDataFrame([("A", 10, 3), ("A", 11, 3)], DEMAND)
    hours = sorted(r.hour_start for r in next_week(demand).collect())
    assert len(hours) == WEEK and hours[0] == dt.datetime(1970, 1, 1, 12)


def test_no_earlier_trips_give_no_rows(spark):
    trips = spark.createDataFrame([("A", dt.datetime(2025, 3, 1, 8))], "location string, timestamp timestamp_ntz")
    assert demand_forecast(hourly_demand(trips)).collect() == []
    assert demand_forecast(hourly_demand(trips.limit(0))).collect() == []
