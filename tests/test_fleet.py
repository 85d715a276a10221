"""Fleet utilisation against a count of single seconds in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from faretrail import jobs
from faretrail.operators.fleet import vehicle_utilisation

START = dt.datetime(2025, 3, 8, 22)


def at(second):
    return None if second is None else START + dt.timedelta(seconds=second)


def test_seconds_on_duty_and_on_rides(spark):
    pick = random.Random(6)
    shifts = [(v, pick.randrange(9000), pick.randrange(12_000)) for v in (1, 2, 3) for _ in range(3)] + [(1, 5, None), (2, None, 9), (4, 0, 50), (4, 0, 50)]
    rides = [(f"T{k}", pick.choice([1, 2, 3, None]), pick.choice([None, 0, 40, 700, 5000]), pick.randrange(12_000)) for k in range(40)]
    duty = {v: {s for w, a, b in shifts if w == v and None not in (a, b) for s in range(a, b)} for v in (1, 2, 3, 4)}
    real = [r for r in rides if r[1] and r[2]]
    busy = {v: {s for _, w, n, a in real if w == v for s in range(a, a + n)} & duty[v] for v in duty}
    day = lambda s: at(s).date()
    seconds = {(v, d): n for v in duty for d, n in Counter(map(day, duty[v])).items()}
    ridden = {(v, d): n for v in duty for d, n in Counter(map(day, busy[v])).items()}
    begun = Counter((v, day(a)) for _, v, _, a in real if a in duty[v])

    utc = lambda s: None if s is None else at(s).replace(tzinfo=dt.timezone.utc)
    trips = spark.createDataFrame([(r[0], at(r[3])) for r in rides], "trip_id string, timestamp timestamp_ntz")
    driven = spark.createDataFrame([r[:3] for r in rides] * 2, "trip_id string, vehicle_id long, duration_s int")
    table = spark.createDataFrame([(v, utc(a), utc(b)) for v, a, b in shifts], "vehicle_id long, shift_start timestamp, shift_end timestamp")
    got = {(r.vehicle_id, r.day): r for r in vehicle_utilisation(trips, driven, table).collect()}
    assert {k: r.duty_s for k, r in got.items()} == seconds
    assert {k: r.busy_s for k, r in got.items() if r.busy_s} == ridden
    assert {k: r.trips for k, r in got.items() if r.trips} == begun
    assert all(r.utilisation == pytest.approx(r.busy_s / r.duty_s) for r in got.values())


def test_trips_without_a_fault_are_those_of_the_utilisation(spark, sf001):
    clean = jobs.clean_trips_job(spark, sf001).select("trip_id")
    credited = clean.join(jobs.reconcile_fleet_log_job(spark, sf001), "trip_id", "left_anti").count()
    assert credited == jobs.vehicle_utilisation_job(spark, sf001).selectExpr("sum(trips)").first()[0] > 0
