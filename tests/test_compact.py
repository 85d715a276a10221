"""Compaction of the trip table over hand-built feed files; all rows are made up for the test."""

from __future__ import annotations

import glob
import os

import pytest

from faretrail import operators as ops
from faretrail import streaming
from faretrail.plans import compact
from faretrail.schemas import TRIP_FEED
from faretrail.sources.feed import read_feed_stream
from faretrail.sources.rows import from_rows
from tests.helpers import diff, same_rows
from tests.test_streams import row, run_to_end, write_feed_file

FIRST = [row(f"a{i}", "10", f"2025-03-0{1 + i % 3}T08:00:00", i, 1) for i in range(9)]
#: One trip more on 2 March, and an earlier delivery of a trip of 3 March that puts it on 1 March.
SECOND = [row("b1", "20", "2025-03-02T09:00:00", 50, 2), row("a2", "30", "2025-03-01T10:00:00", -5, 2)]


@pytest.fixture()
def table(spark, tmp_path):
    feed, trips, path = (str(tmp_path / name) for name in ("feed", "trips", "compacted"))
    os.mkdir(feed)

    def arrive(name, rows):
        write_feed_file(feed, name, rows)
        stream = read_feed_stream(spark, feed, max_files_per_trigger=1)
        run_to_end(streaming.ingest_trip_stream(stream, trips, str(tmp_path / "checkpoint"), available_now=True))

    return arrive, trips, path


def check(spark, path, rows):
    got = compact.read_compacted_trips(spark, path)
    expected = ops.clean_trips(from_rows(spark, rows, TRIP_FEED)).selectExpr("*", "to_date(timestamp) AS trip_date")
    assert same_rows(got.collect(), expected.collect()), diff(got.collect(), expected.collect())


def files(path):
    return set(glob.glob(f"{path}/days/*/*/*.parquet"))


def test_only_days_with_changes_are_written(spark, table):
    arrive, trips, path = table
    for i in range(0, 9, 3):
        arrive(f"part-{i}", FIRST[i : i + 3])
    assert compact.compact_trip_table(spark, trips, path) == 3
    check(spark, path, FIRST)
    first = files(path)
    assert len(first) == 3
    assert compact.compact_trip_table(spark, trips, path) == 0 and files(path) == first
    arrive("part-9", SECOND[:1])
    assert compact.compact_trip_table(spark, trips, path) == 1
    check(spark, path, FIRST + SECOND[:1])
    assert [name.split("/")[-2] for name in files(path) - first] == ["trip_date=2025-03-02"]
    arrive("part-a", SECOND[1:])
    assert compact.compact_trip_table(spark, trips, path) == 2 + 1  # the day between may have held it too
    check(spark, path, FIRST + SECOND)


def test_large_days_have_more_files(spark, table):
    arrive, trips, path = table
    arrive("part-0", [row(f"c{i}", "10", "2025-03-01T08:00:00", i, 1) for i in range(400)])
    compact.compact_trip_table(spark, trips, path, rows_per_file=100)
    assert 2 <= len(files(path)) <= 4


def test_a_broken_run_leaves_readers_and_later_runs_unharmed(spark, table, monkeypatch):
    arrive, trips, path = table
    arrive("part-0", FIRST)
    compact.compact_trip_table(spark, trips, path)
    arrive("part-1", SECOND)

    def stop(*_):
        raise RuntimeError("stopped before the list is published")

    with monkeypatch.context() as patch:
        patch.setattr(compact.VersionedTables, "write", stop)
        with pytest.raises(RuntimeError):
            compact.compact_trip_table(spark, trips, path)
    check(spark, path, FIRST)
    compact.compact_trip_table(spark, trips, path)
    check(spark, path, FIRST + SECOND)


def test_no_trips_give_an_empty_table(spark, tmp_path):
    assert compact.compact_trip_table(spark, str(tmp_path / "none"), str(tmp_path / "out")) == 0
    assert compact.read_compacted_trips(spark, str(tmp_path / "out")).collect() == []
