"""Fare percentile estimates, checked against exact ranks computed in plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from faretrail import jobs
from faretrail import operators as ops
from faretrail.schemas import TRIPS
from faretrail.sources.rows import from_rows


def exact(values, p):
    """Smallest value v such that at least p * n values are at most v."""
    ordered = sorted(values)
    return float(ordered[max(math.ceil(p * len(ordered)) - 1, 0)])


def test_small_table_is_exact(spark):
    # Made-up trips: one location with most rows, one with all fares null, one without a location.
    rng = random.Random(7)
    rows = [(f"h{i}", "Car", "Hub", 1.0, rng.randint(1, 100_000), None) for i in range(3000)]
    rows += [(f"q{i}", "Car", "Quay", 1.0, v, None) for i, v in enumerate([5, 1, 3, 3, 9, None])]
    rows += [("n1", "Car", "Nowhere", 1.0, None, None), ("x1", "Car", None, 1.0, 10, None)]
    got = {r.location: r for r in ops.location_fare_percentiles(from_rows(spark, rows, TRIPS)).collect()}
    assert set(got) == {"Hub", "Quay", "Nowhere"}
    fares = defaultdict(list)
    for r in rows:
        if r[2] is not None and r[4] is not None:
            fares[r[2]].append(r[4])
    for loc in ("Hub", "Quay"):
        assert got[loc].fares == len(fares[loc])
        assert got[loc].p50_fare == exact(fares[loc], 0.5)
        assert got[loc].p90_fare == exact(fares[loc], 0.9)
    assert got["Nowhere"].fares == 0 and got["Nowhere"].p50_fare is None


def test_whole_table_within_two_percent(spark, sf001):
    got = {r.location: r for r in jobs.location_fare_percentiles_job(spark, sf001).collect()}
    fares = defaultdict(list)
    for r in jobs.clean_trips_job(spark, sf001).select("location", "fare").collect():
        if r.location is not None and r.fare is not None:
            fares[r.location].append(r.fare)
    assert set(fares) <= set(got)
    for loc, values in fares.items():
        for p, name in ((0.5, "p50_fare"), (0.9, "p90_fare")):
            want = exact(values, p)
            assert abs(getattr(got[loc], name) - want) <= 0.02 * abs(want), (loc, name)
