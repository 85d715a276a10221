"""Feed cleaning and feed-quality reports on small hand-built feeds, checked against plain Python.

Every feed row below is made up for the test. The rows exercise the odd
cases: exact copies, redeliveries, blank and malformed times, impossible
dates, fare text that is not a number, padded and empty names, NaN distance.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

import pytest

from faretrail import operators as ops
from faretrail.functions.columns import WHITESPACE
from faretrail.sources.rows import from_rows
from faretrail.schemas import TRIP_COLUMNS, TRIP_FEED
from tests.helpers import diff, same_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, 12, 0, 0, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def instant(value: dt.datetime) -> dt.datetime:
    """A collected TIMESTAMP (naive, in the local zone) as an aware UTC datetime."""
    return value.astimezone(UTC)


# (trip_id, vehicle_type, location, distance, fare, timestamp, ingest_time, batch_id)
FEED = [
    ("t01", "Car", "Downtown", 3.5, "12000", "2025-03-01T11:59:00", at(0), 1),
    ("t01", "Car", "Downtown", 3.5, "12000", "2025-03-01T11:59:00", at(0), 1),
    ("t02", " Bike ", "\tAirport \n", 1.0, " 12.9 ", "2025-03-01T11:58:30.5", at(1), 1),
    ("t02", " Bike ", "\tAirport \n", 1.0, " 12.9 ", "2025-03-01T11:58:30.5", at(400), 3),
    ("t03", "car", "Airport", float("nan"), "-3.7", "2025-03-01T11:50:00.123456", at(2), 1),
    ("t04", "Taxi", "Harbour", 2.0, "+7", "2024-02-29T23:59:59", at(3), 1),
    ("t05", "Taxi", "Harbour", 2.0, "NaN", "2024-02-30T10:00:00", at(4), 1),
    ("t06", "Taxi", "Harbour", 2.0, "n/a", None, at(5), 1),
    ("t07", "Taxi", "   ", 2.0, "", "   ", at(6), 2),
    ("t08", "   ", "Harbour", 2.0, None, "2025-03-01 11:00:00", at(7), 2),
    ("t09", "Scooter", "Harbour", 0.5, "1e5", "2025-03-01T11:00:00.1234567", at(8), 2),
    ("t10", "Scooter", "Café Row", 0.5, "12.", "2025-03-01T24:00:00", at(9), 2),
    ("t11", "Scooter", "Café Row", 0.5, "99000", "2025-03-01T11:30:00", at(10), 2),
    ("t12", None, None, None, "80001", "2023-02-29T00:00:00", at(11), 2),
    ("t13", None, None, None, "80001", "2025-03-01T11:30:00 ", at(12), 2),
    ("t14", "Car", "Downtown", 4.0, "5", "2025-03-01T11:57:00", at(13), 2),
    ("t15", "Car", "Downtown", 4.0, "-0.9", "2025-03-01T11:57:00", at(13), 2),
    ("t16", "Car", "Downtown", 4.0, "5", "", at(14), 2),
]

TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
FARE_RE = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def py_time(text):
    if text is None or not TIME_RE.fullmatch(text):
        return None
    fmt = "%Y-%m-%dT%H:%M:%S.%f" if "." in text else "%Y-%m-%dT%H:%M:%S"
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


def py_fare(text):
    if text is None:
        return None
    t = text.strip(WHITESPACE)
    return int(Decimal(t)) if FARE_RE.fullmatch(t) else None


def py_name(text):
    if text is None:
        return None
    t = text.strip(WHITESPACE)
    return t or None


def py_clean(rows):
    """Earliest valid delivery of each trip, with the trip's earliest ingest time."""
    trips = {}
    for r in sorted(rows, key=lambda r: r[6]):
        tid, vt, loc, dist, fare, ts, ingest, _ = r
        first = trips.setdefault(tid, {"arrival": ingest, "row": None})
        if first["row"] is None and py_time(ts) is not None:
            first["row"] = (tid, py_name(vt), py_name(loc), dist, py_fare(fare), py_time(ts))
    return {tid: t for tid, t in trips.items() if t["row"] is not None}


@pytest.fixture(scope="module")
def feed(spark):
    return from_rows(spark, FEED, TRIP_FEED)


def test_clean_trips_follows_the_rules(feed):
    got = ops.clean_trips(feed).collect()
    expected = [t["row"] for t in py_clean(FEED).values()]
    assert same_rows(got, expected), diff(got, expected)
    assert {r.trip_id for r in got} == {"t01", "t02", "t03", "t04", "t11", "t14", "t15"}


def test_parsed_values(feed):
    rows = {r.trip_id: r for r in ops.clean_trips(feed).collect()}
    assert rows["t02"].fare == 12 and rows["t02"].location == "Airport" and rows["t02"].vehicle_type == "Bike"
    assert rows["t03"].fare == -3 and math.isnan(rows["t03"].distance)
    assert rows["t03"].timestamp == dt.datetime(2025, 3, 1, 11, 50, 0, 123456)
    assert rows["t04"].fare == 7 and rows["t04"].timestamp == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert rows["t15"].fare == 0
    assert rows["t11"].location == "Café Row"


def test_clean_keeps_columns_and_types(feed):
    out = ops.clean_trips(feed)
    assert out.columns == TRIP_COLUMNS
    assert out.schema["fare"].dataType.simpleString() == "bigint"
    assert out.schema["timestamp"].dataType.simpleString() == "timestamp_ntz"


def test_quarantine_covers_the_other_trips(feed):
    got = {(r.trip_id, r.reason) for r in ops.quarantine_bad_trips(feed).collect()}
    expected = {
        ("t05", "bad_timestamp"),
        ("t06", "missing_timestamp"),
        ("t07", "missing_timestamp"),
        ("t08", "bad_timestamp"),
        ("t09", "bad_timestamp"),
        ("t10", "bad_timestamp"),
        ("t12", "bad_timestamp"),
        ("t13", "bad_timestamp"),
        ("t16", "missing_timestamp"),
    }
    assert got == expected
    clean = {r.trip_id for r in ops.clean_trips(feed).collect()}
    assert clean.isdisjoint({t for t, _ in got})
    assert clean | {t for t, _ in got} == {r[0] for r in FEED}


def test_duplicate_deliveries(feed):
    got = {
        (r.trip_id, r.deliveries, instant(r.first_ingest), instant(r.last_ingest))
        for r in ops.duplicate_deliveries(feed).collect()
    }
    assert got == {("t01", 2, at(0), at(0)), ("t02", 2, at(1), at(400))}


def test_late_arrivals_uses_first_delivery(feed):
    got = {r.trip_id: r.delay_seconds for r in ops.late_arrivals(feed).collect()}
    expected = {}
    for tid, t in py_clean(FEED).items():
        event = t["row"][5].replace(tzinfo=UTC)
        delay = (t["arrival"] - event).total_seconds()
        if delay > 120:
            expected[tid] = delay
    assert got.keys() == expected.keys()
    for tid, delay in expected.items():
        assert math.isclose(got[tid], delay, abs_tol=1e-6)
    assert "t02" not in got


def test_feed_batch_stats(feed):
    got = {r.batch_id: (r.rows, r.trips, r.bad_rows) for r in ops.feed_batch_stats(feed).collect()}
    expected = {}
    for b in {r[7] for r in FEED}:
        rows = [r for r in FEED if r[7] == b]
        expected[b] = (len(rows), len({r[0] for r in rows}), sum(py_time(r[5]) is None for r in rows))
    assert got == expected


def test_recent_subset_orders_by_arrival_then_trip_id(feed):
    # t14 and t15 arrive at the same instant; the greater id counts as later.
    got = [r.trip_id for r in ops.recent_trips(feed, n=3).collect()]
    assert sorted(got) == ["t11", "t14", "t15"]
    live = [r.trip_id for r in ops.live_trips(feed, n=1, recent=3).collect()]
    assert live == ["t15"]


def test_recent_subset_matches_brute_force(feed):
    clean = py_clean(FEED)
    order = sorted(clean, key=lambda tid: (clean[tid]["arrival"], tid), reverse=True)
    for n in (1, 2, 5, 100):
        got = ops.recent_trips(feed, n=n).collect()
        expected = [clean[tid]["row"] for tid in order[:n]]
        assert same_rows(got, expected), (n, diff(got, expected))


def test_latest_anomalies_filters_inside_the_recent_subset(feed):
    # Of the three most recent trips only t11 is above the cut; t01 is not recent.
    got = [r.trip_id for r in ops.latest_anomalies(feed, n=20, recent=3, threshold=10000).collect()]
    assert got == ["t11"]


def test_preview_takes_smallest_ids(feed):
    got = [r.trip_id for r in ops.preview(feed, n=3).collect()]
    assert got == ["t01", "t02", "t03"]


def test_empty_feed_gives_empty_tables(spark):
    empty = from_rows(spark, [], TRIP_FEED)
    assert ops.clean_trips(empty).count() == 0
    assert ops.recent_trips(empty).count() == 0
    k = ops.kpi_summary(ops.clean_trips(empty)).collect()
    assert len(k) == 1 and k[0].total_trips == 0 and k[0].total_fare == 0
