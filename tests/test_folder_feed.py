"""Live streams over a feed stored as a folder of part files, over several micro-batches."""

from __future__ import annotations

import datetime as dt

import pytest

from faretrail import jobs
from faretrail.schemas import TRIP_FEED
from faretrail.sources import load_trip_feed, read_feed_stream
from faretrail.streaming.live import RECENT_SCHEMA, stream_recent_trips
from faretrail.streaming.state import KEPT_VERSIONS, VersionedTables
from tests.helpers import diff, same_rows

STREAMS = {
    "ingest_trip_stream": "clean_trips",
    "stream_recent_trips": "recent_trips",
    "stream_location_hour_rollup": "location_hour_rollup",
    "stream_trip_kpis": "kpi_summary",
}


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory) -> str:
    out = tmp_path_factory.mktemp("parts")
    feed = load_trip_feed(spark, f"{data_root}/sf0.001/trip_feed.parquet")
    feed.repartitionByRange(3, "batch_id").write.parquet(str(out / "trip_feed.parquet"))
    return str(out)


@pytest.mark.parametrize("stream", sorted(STREAMS))
def test_stream_equals_batch_over_part_files(spark, folder, monkeypatch, stream):
    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    got = getattr(jobs, f"{stream}_job")(spark, folder).collect()
    expected = getattr(jobs, f"{STREAMS[stream]}_job")(spark, folder).collect()
    assert got and same_rows(got, expected), diff(got, expected)


def test_late_file_refills_the_recent_table(spark, tmp_path):
    """A late delivery shows that y came first of all, so z takes its place among the two latest."""
    noon = dt.datetime(2025, 3, 3, 12, tzinfo=dt.timezone.utc)
    files = [[("z", 1), ("x", 3), ("y", 2)], [("y", 0)]]
    feed, out, state = (str(tmp_path / name) for name in ("feed", "out", "state"))
    for trips in files:
        rows = [(t, "Car", "A", 1.0, "5", "2025-03-03T11:00:00", noon + dt.timedelta(minutes=m), m) for t, m in trips]
        spark.createDataFrame(rows, TRIP_FEED).coalesce(1).write.mode("append").parquet(feed)
        stream = stream_recent_trips(read_feed_stream(spark, feed), out, state, n=2, available_now=True)
        stream.awaitTermination()
    tables = VersionedTables(spark, out)
    recent = tables.read(tables.latest(), "recent", RECENT_SCHEMA)
    assert {r.trip_id for r in recent.collect()} == {"x", "z"}


def test_a_writer_keeps_a_fixed_number_of_versions(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    for version in range(KEPT_VERSIONS + 3):
        tables.write(version, {"n": spark.range(version)})
    assert list(tables.versions()) == list(range(KEPT_VERSIONS + 2, 2, -1))
    assert tables.latest(before=KEPT_VERSIONS + 2) == KEPT_VERSIONS + 1
