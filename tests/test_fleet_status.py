"""The fleet's present state: any order of arrival, corrections and restarts give the state of the whole tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from faretrail.schemas import TRIP_FEED, TRIP_VEHICLES
from faretrail.streaming.fleet import read_fleet_status, stream_fleet_status
from faretrail.streaming.state import VersionedTables

DAY = dt.datetime(2025, 3, 8)
SENT = DAY.replace(tzinfo=dt.timezone.utc)


def expected(feed, log):
    """The state by a plain loop over all rows."""
    first = {}
    for row in feed:
        if row[5] and (row[0] not in first or row[6] < first[row[0]][6]):
            first[row[0]] = row
    state = {}
    for trip, vehicle, seconds in set(log):
        if trip in first and vehicle and seconds and seconds > 0:
            start = dt.datetime.fromisoformat(first[trip][5])
            rides, last, free = state.get(vehicle, (0, (dt.datetime.min, "", None), dt.datetime.min))
            state[vehicle] = (rides + 1, max(last, (start, trip, first[trip][2]), key=lambda r: r[:2]),
                              max(free, start + dt.timedelta(seconds=seconds)))
    return {(v, n, last[1], last[2], last[0], free) for v, (n, last, free) in state.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_both_streams_and_a_restart(spark, tmp_path, seed):
    pick = random.Random(seed)
    trips = [f"T{k:02}" for k in range(40)]
    # Deliveries of a trip differ in time and place, so a late early one must replace what was used before.
    feed = [
        (trip, "Car", pick.choice(["Ardenmoor", "Sulvane", None]), 1.0, "5",
         pick.choice([None, *[(DAY + dt.timedelta(minutes=pick.randrange(90))).isoformat()] * 5]),
         SENT + dt.timedelta(seconds=second), 1)
        for second, trip in enumerate(pick.choices(trips, k=90))]
    log = [(trip, pick.choice([1, 2, 3, None]), pick.choice([None, 0, 60, 4000])) for trip in trips[3:]] + [("T99", 1, 60)]
    files = [("feed", part, TRIP_FEED) for part in (feed[60:], feed[:30], feed[30:60])]
    files += [("log", part, TRIP_VEHICLES) for part in (log[:20], log[10:])]
    pick.shuffle(files)

    def run():
        streams = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / name))
                   for name, schema in (("feed", TRIP_FEED), ("log", TRIP_VEHICLES)))
        stream_fleet_status(*streams, str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
        return {tuple(row) for row in read_fleet_status(VersionedTables(spark, str(tmp_path / "out"))).collect()}

    (tmp_path / "feed").mkdir()
    (tmp_path / "log").mkdir()
    seen = {"feed": [], "log": []}
    for name, part, schema in files:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        seen[name] += part
        assert run() == expected(seen["feed"], seen["log"])
