"""Fare quotes: their error on the last week, what they may depend on, and quoting later from what was stored."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from faretrail import operators as ops
from faretrail.jobs import feed_path
from faretrail.operators.quotes import learn_fares, quote_fares, quoted
from faretrail.schemas import TRIPS
from faretrail.sources.feed import load_trip_feed

START = dt.datetime(2025, 3, 3)


def rows(got):
    return {r.trip_id: r.quoted_fare for r in got.collect()}


def test_much_closer_than_the_flat_quote_and_blind_to_the_fares_of_the_week(spark, sf001, tmp_path):
    trips = ops.clean_trips(load_trip_feed(spark, feed_path(sf001))).persist()
    got = quote_fares(trips, str(tmp_path / "one")).toPandas()
    table = trips.toPandas()
    start = table.timestamp.max().floor("h") - dt.timedelta(hours=167)
    assert set(got.trip_id) == set(table.trip_id[table.timestamp >= start]) and len(got) == got.trip_id.nunique()
    assert got.quoted_fare.map(lambda fare: math.isfinite(fare) and fare >= 0).all()
    flat = table.fare[table.timestamp < start].median()
    paid = got.dropna()
    assert (paid.quoted_fare - paid.actual_fare).abs().sum() <= 0.72 * (paid.actual_fare - flat).abs().sum()

    other = trips.withColumn("fare", F.when(F.col("timestamp") < F.lit(start.to_pydatetime()), F.col("fare")).otherwise(7))
    assert rows(quote_fares(other, str(tmp_path / "two"))) == dict(zip(got.trip_id, got.quoted_fare))
    trips.unpersist()


def trip(name, hour, fare, vehicle="Car", location="Sulvane", distance=2.0):
    return name, vehicle, location, distance, fare, START + dt.timedelta(hours=hour)


def test_vehicle_distance_and_place_count(spark, tmp_path):
    past = [trip(f"{i}{v}{p}{d}", i % 700, int(1000 * d * f * g), v, p, d)
            for i in range(500) for v, f in (("Car", 1), ("van", 2)) for d in (2.0, 8.0) for p, g in (("A", 1), ("B", 1), ("C", 1.5))]
    learn_fares(spark.createDataFrame(past, TRIPS), str(tmp_path))
    asked = [trip("car", 900, None, "CAR", "a", 2.0), trip("van", 900, None, "Van", "A", 8.0), trip("dear", 900, None, "Car", "C", 2.0),
             trip("odd", 900, None, None, None, float("nan")), trip("far", 900, None, "Car", "A", float("inf"))]
    fares = rows(quoted(spark.createDataFrame(asked, TRIPS), str(tmp_path)))
    assert abs(fares["car"] / 2000 - 1) < 0.02 and abs(fares["van"] / 16_000 - 1) < 0.02
    assert 1.2 < fares["dear"] / fares["car"] <= 1.52
    assert math.isfinite(fares["odd"]) and math.isfinite(fares["far"])


def test_no_earlier_fare_gives_no_quotes(spark, tmp_path):
    for number, table in enumerate(([], [trip("a", 500, 9)], [trip("a", 0, None), trip("b", 500, 9)])):
        assert quote_fares(spark.createDataFrame(table, TRIPS), str(tmp_path / str(number))).collect() == []
    few = [trip("a", 0, 99), trip("b", 500, None, "Van", None, None)]
    assert abs(rows(quote_fares(spark.createDataFrame(few, TRIPS), str(tmp_path / "few")))["b"] - 99) < 1
