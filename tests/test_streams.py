"""Streaming ingestion on hand-built feed files: restarts, redeliveries across batches, file formats.

Every feed row below is made up for the test. Files are added to the feed
folder between runs of the same query, which restarts from its checkpoint
each time, as after a stop or a lost driver.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faretrail import operators as ops
from faretrail import streaming
from faretrail.schemas import TRIP_FEED, TRIPS
from faretrail.session import STATE_CONF
from faretrail.sources.feed import load_table, read_feed_stream
from faretrail.sources.rows import from_rows
from faretrail.streaming.ingest import trip_state_stream
from faretrail.streaming.live import RECENT_SCHEMA, TRAFFIC_SCHEMA, read_panels
from faretrail.streaming.schemas import KPI_SCHEMA, ROLLUP_SCHEMA
from tests.helpers import diff, same_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, 8, 0, 0, tzinfo=UTC)

ARROW_FEED = pa.schema(
    [
        ("trip_id", pa.string()),
        ("vehicle_type", pa.string()),
        ("location", pa.string()),
        ("distance", pa.float64()),
        ("fare", pa.string()),
        ("timestamp", pa.string()),
        ("ingest_time", pa.timestamp("us", tz="UTC")),
        ("batch_id", pa.int64()),
    ]
)


def row(tid, fare, ts, seconds, batch, location="Harbour", vehicle="Taxi", distance=1.5):
    return (tid, vehicle, location, distance, fare, ts, T0 + dt.timedelta(seconds=seconds), batch)


FIRST = [
    row("a1", "90000", "2025-03-01T07:59:00", 0, 1),
    row("a1", "90000", "2025-03-01T07:59:00", 0, 1),
    row("a2", " 120 ", "2025-03-01T07:59:10", 1, 1, location=" Airport "),
    row("a3", "n/a", "2025-03-01T07:59:20", 2, 1, location="   "),
    row("a4", "500", "not a time", 3, 1),
]
SECOND = [
    row("a1", "90000", "2025-03-01T07:59:00", 60, 2),
    row("a2", " 120 ", "2025-03-01T07:59:10", 61, 2, location=" Airport "),
    row("b1", "85000.9", "2025-03-01T08:00:30", 62, 2),
    row("b2", "70", "2025-02-30T08:00:30", 63, 2),
    row("b3", "81000", "2025-03-01T08:00:40", 64, 2, vehicle=None),
]
THIRD = [
    row("a1", "90000", "2025-03-01T07:59:00", 120, 3),
    row("b1", "85000.9", "2025-03-01T08:00:30", 121, 3),
    row("c1", "-5", "2025-03-01T08:01:00.25", 122, 3),
]


def write_feed_file(folder, name, rows):
    columns = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(col), f.type) for f, col in zip(ARROW_FEED, columns)}, ARROW_FEED)
    pq.write_table(table, f"{folder}/{name}.parquet")


def run_to_end(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def folders(tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    return str(feed), str(tmp_path / "out"), str(tmp_path / "checkpoint")


def test_ingest_survives_restarts_without_loss_or_repeats(spark, folders):
    feed, out, ckpt = folders
    seen = []
    for i, part in enumerate((FIRST, SECOND, THIRD, [])):
        if part:
            write_feed_file(feed, f"part-{i}", part)
            seen += part
        run_to_end(streaming.ingest_trip_stream(read_feed_stream(spark, feed), out, ckpt, available_now=True))
        got = streaming.read_trip_table(spark, out).collect()
        expected = ops.clean_trips(from_rows(spark, seen, TRIP_FEED)).collect()
        assert same_rows(got, expected), (i, diff(got, expected))
        assert len({r.trip_id for r in got}) == len(got)
    assert {r.trip_id for r in got} == {"a1", "a2", "a3", "b1", "b3", "c1"}


def test_trip_state_is_on_disk_unless_the_session_says_otherwise(spark, tmp_path):
    session = spark.newSession()
    for option in STATE_CONF:
        session.conf.unset(option)
    own = next(option for option in STATE_CONF if option.endswith("trackTotalNumberOfRows"))
    session.conf.set(own, "true")
    trip_state_stream(read_feed_stream(session, str(tmp_path)))
    assert {option: session.conf.get(option) for option in STATE_CONF} == {**STATE_CONF, own: "true"}


def test_anomaly_stream_appends_each_trip_once(spark, folders):
    feed, out, ckpt = folders
    for i, part in enumerate((FIRST, SECOND, THIRD)):
        write_feed_file(feed, f"part-{i}", part)
        run_to_end(streaming.stream_fare_anomalies(read_feed_stream(spark, feed), out, ckpt, available_now=True))
    got = sorted((r.trip_id, r.fare) for r in streaming.read_fare_anomalies(spark, out).collect())
    assert got == [("a1", 90000), ("b1", 85000), ("b3", 81000)]


def test_one_file_per_micro_batch_gives_the_same_table(spark, folders):
    feed, out, ckpt = folders
    for i, part in enumerate((FIRST, SECOND, THIRD)):
        write_feed_file(feed, f"part-{i}", part)
    stream = read_feed_stream(spark, feed, max_files_per_trigger=1)
    run_to_end(streaming.ingest_trip_stream(stream, out, ckpt, available_now=True))
    got = streaming.read_trip_table(spark, out).collect()
    expected = ops.clean_trips(from_rows(spark, FIRST + SECOND + THIRD, TRIP_FEED)).collect()
    assert same_rows(got, expected), diff(got, expected)


# Redeliveries that disagree: within one file the later-written row is the
# earlier delivery; d2 is first delivered with an unreadable time; d1 and d3
# are redelivered with other fields in a later file.
CONFLICTING_FIRST = [
    row("d1", "300", "2025-03-01T08:02:00", 20, 4, location="Late Copy"),
    row("d1", "100", "2025-03-01T08:02:00", 10, 4, location="Quay"),
    row("d2", "200", "garbled", 11, 4, location="Dock"),
    row("d3", "90500", "2025-03-01T08:03:00", 12, 4, vehicle="Bike"),
]
CONFLICTING_SECOND = [
    row("d1", "999", "2025-03-01T08:02:00", 30, 5, location="Elsewhere"),
    row("d2", "250", "2025-03-01T08:02:30", 31, 5, location="Dock"),
    row("d3", "10", "2025-03-01T08:03:00", 32, 5, vehicle="Car"),
]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_conflicting_redeliveries_keep_the_earliest_valid_one(spark, folders, files_per_batch):
    feed, out, ckpt = folders
    write_feed_file(feed, "part-0", CONFLICTING_FIRST)
    write_feed_file(feed, "part-1", CONFLICTING_SECOND)
    stream = read_feed_stream(spark, feed, max_files_per_trigger=files_per_batch)
    run_to_end(streaming.ingest_trip_stream(stream, out, ckpt, available_now=True))
    got = streaming.read_trip_table(spark, out).collect()
    expected = ops.clean_trips(from_rows(spark, CONFLICTING_FIRST + CONFLICTING_SECOND, TRIP_FEED)).collect()
    assert same_rows(got, expected), diff(got, expected)
    rows = {r.trip_id: (r.location, r.fare, r.vehicle_type) for r in got}
    assert rows == {"d1": ("Quay", 100, "Taxi"), "d2": ("Dock", 250, "Taxi"), "d3": ("Harbour", 90500, "Bike")}


@pytest.mark.parametrize("corrections", [0, 1])
def test_trips_are_read_without_a_shuffle_where_corrections_are_few(spark, folders, corrections):
    feed, out, ckpt = folders
    trips = [row(f"e{i}", str(i), "2025-03-01T08:02:00", 20, 4, location=f"Quay {i * i}") for i in range(20_000)]
    earlier = [row(f"e{i}", "7", "2025-03-01T08:02:00", 10, 5) for i in range(corrections)]
    for i, part in enumerate((trips, earlier)):
        if part:
            write_feed_file(feed, f"part-{i}", part)
    run_to_end(streaming.ingest_trip_stream(read_feed_stream(spark, feed, max_files_per_trigger=1), out, ckpt, available_now=True))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20k")  # over the size of the corrections, and under that of the trips
    try:
        table = streaming.read_trip_table(spark, out)
        assert "SortMergeJoin" not in table._jdf.queryExecution().executedPlan().toString()
        got = table.collect()
    finally:
        spark.conf.set(limit, before)
    expected = ops.clean_trips(from_rows(spark, trips + earlier, TRIP_FEED)).collect()
    assert same_rows(got, expected), diff(got, expected)


def test_anomaly_stream_judges_the_earliest_valid_delivery(spark, folders):
    feed, out, ckpt = folders
    write_feed_file(feed, "part-0", CONFLICTING_FIRST)
    write_feed_file(feed, "part-1", CONFLICTING_SECOND)
    run_to_end(streaming.stream_fare_anomalies(read_feed_stream(spark, feed), out, ckpt, available_now=True))
    assert [(r.trip_id, r.fare) for r in streaming.read_fare_anomalies(spark, out).collect()] == [("d3", 90500)]


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_text_feed_formats_match_parquet(spark, tmp_path, fmt):
    rows = FIRST + SECOND + THIRD
    frame = from_rows(spark, rows, TRIP_FEED)
    feed = str(tmp_path / fmt)
    writer = frame.coalesce(1).write
    if fmt == "csv":
        writer.option("header", "true").csv(feed)
    else:
        writer.json(feed)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    run_to_end(streaming.ingest_trip_stream(read_feed_stream(spark, feed, fmt=fmt), out, ckpt, available_now=True))
    got = streaming.read_trip_table(spark, out).collect()
    expected = ops.clean_trips(frame).collect()
    assert same_rows(got, expected), diff(got, expected)


def test_raw_copy_keeps_every_row(spark, folders):
    feed, out, ckpt = folders
    write_feed_file(feed, "part-0", FIRST)
    query = streaming.stream_to_parquet(read_feed_stream(spark, feed), out, ckpt, trigger="1 second")
    try:
        query.processAllAvailable()
        write_feed_file(feed, "part-1", SECOND)
        query.processAllAvailable()
    finally:
        query.stop()
    got = load_table(spark, out, TRIP_FEED).collect()
    expected = from_rows(spark, FIRST + SECOND, TRIP_FEED).collect()
    assert same_rows(got, expected), diff(got, expected)


def test_unknown_feed_format_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        read_feed_stream(spark, str(tmp_path), fmt="avro")


# Files out of order: the later file holds the earlier deliveries. e1 was in fact cheap and elsewhere, e2 an hour
# earlier, e3 had been unreadable before it was delivered again; e4 comes only once.
LATE_FIRST = [
    row("e1", "95000", "2025-03-01T08:10:00", 100, 6),
    row("e2", "88000", "2025-03-01T09:10:00", 101, 6),
    row("e3", "300", "2025-03-01T08:12:00", 102, 6),
    row("e4", "400", "2025-03-01T08:13:00", 103, 6),
]
LATE_SECOND = [
    row("e1", "50", "2025-03-01T08:11:00", 40, 5, location="Quay"),
    row("e2", "90000", "2025-03-01T08:10:30", 41, 5),
    row("e3", "garbled", "garbled", 42, 5),
]
LATE_THIRD = [row("e1", "99000", "2025-03-01T08:09:00", 10, 4, location="Dock"), row("e5", "60", "2025-03-01T08:13:30", 104, 7)]


def totals_of(spark, root, name, schema):
    tables = streaming.VersionedTables(spark, root)
    return tables.read(tables.latest(), name, schema)


LIVE = {
    "trips": (streaming.ingest_trip_stream, streaming.read_trip_table, ops.clean_trips),
    "anomalies": (streaming.stream_fare_anomalies, streaming.read_fare_anomalies,
                  lambda feed: ops.fare_anomalies(ops.clean_trips(feed))),
    "minutes": (streaming.stream_traffic_per_window, lambda s, out: totals_of(s, out, "minutes", TRAFFIC_SCHEMA),
                lambda feed: ops.traffic_per_window(ops.clean_trips(feed), fill=False)),
    "rollup": (streaming.stream_location_hour_rollup, lambda s, out: totals_of(s, out, "rollup", ROLLUP_SCHEMA),
               lambda feed: ops.location_hour_rollup(ops.clean_trips(feed))),
    "headline": (streaming.stream_headline, lambda s, out: totals_of(s, out, "kpis", KPI_SCHEMA),
                 lambda feed: ops.kpi_summary(ops.clean_trips(feed))),
    "recent": (partial(streaming.stream_recent_trips, n=3),
               lambda s, out: totals_of(s, out, "recent", RECENT_SCHEMA).select(*TRIPS.names),
               lambda feed: ops.recent_trips(feed, n=3)),
}


@pytest.mark.parametrize("name", sorted(LIVE))
def test_live_tables_take_corrections_from_late_files(spark, folders, name):
    start, read, batch = LIVE[name]
    feed, out, ckpt = folders
    seen = []
    for i, part in enumerate((LATE_FIRST, LATE_SECOND, LATE_THIRD)):
        write_feed_file(feed, f"part-{i}", part)
        seen += part
        run_to_end(start(read_feed_stream(spark, feed), out, ckpt, available_now=True))
        got, expected = read(spark, out).collect(), batch(from_rows(spark, seen, TRIP_FEED)).collect()
        assert same_rows(got, expected), (i, diff(got, expected))


def test_a_micro_batch_that_runs_again_changes_nothing(spark, folders):
    """The last commit is taken from the checkpoint's log, as if the run had broken off before it."""
    feed, out, ckpt = folders
    for i, part in enumerate((LATE_FIRST, LATE_SECOND)):
        write_feed_file(feed, f"part-{i}", part)
        run_to_end(streaming.stream_trip_panels(read_feed_stream(spark, feed), out, ckpt, available_now=True))
    before = {name: frame.collect() for name, frame in read_panels(streaming.VersionedTables(spark, out)).items()}
    for name in ("1", ".1.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    run_to_end(streaming.stream_trip_panels(read_feed_stream(spark, feed), out, ckpt, available_now=True))
    for name, frame in read_panels(streaming.VersionedTables(spark, out)).items():
        assert same_rows(frame.collect(), before[name]), name
    trips = ops.clean_trips(from_rows(spark, LATE_FIRST + LATE_SECOND, TRIP_FEED))
    assert same_rows(before["kpis"], ops.kpi_summary(trips).collect())


def test_minutes_closed_by_the_watermark_ignore_repeats(spark, folders):
    """A trip of a closed minute is delivered again with a newer time; files read singly or together agree."""
    feed, out, ckpt = folders
    parts = [
        [row("w1", "10", "2025-03-01T08:00:10", 0, 1)],
        [row("w2", "10", "2025-03-01T08:10:10", 600, 2)],
        [row("w1", "10", "2025-03-01T08:10:20", 610, 3)],
        [row("w3", "10", "2025-03-01T08:20:10", 1200, 4)],
    ]
    for i, part in enumerate(parts):
        write_feed_file(feed, f"part-{i}", part)
    for files in (1, 4):
        stream = read_feed_stream(spark, feed, max_files_per_trigger=files)
        run_to_end(streaming.stream_traffic_watermarked(stream, f"{out}{files}", f"{ckpt}{files}", available_now=True))
        got = {r.window_start.strftime("%H:%M"): r.trips for r in streaming.read_emitted(spark, f"{out}{files}").collect()}
        assert got == {"08:00": 1, "08:10": 1}
