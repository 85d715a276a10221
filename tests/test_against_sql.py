"""Every job whose result SQL can state is checked against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from faretrail import jobs
from faretrail.operators.sql import ORACLE_SQL
from tests.helpers import diff, same_rows

SLOW_STREAMS = {name for name in ORACLE_SQL if name.startswith("stream_") or name == "ingest_trip_stream"}
BATCH = sorted(set(ORACLE_SQL) - SLOW_STREAMS)


def job(name: str):
    return getattr(jobs, f"{name}_job")


@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_sql(spark, sf001, duck, name):
    got = job(name)(spark, sf001).collect()
    expected = duck.execute(ORACLE_SQL[name]).fetchall()
    assert same_rows(got, expected), diff(got, expected)


@pytest.mark.parametrize("name", sorted(SLOW_STREAMS))
def test_stream_job_matches_sql(spark, sf001, duck, name):
    got = job(name)(spark, sf001).collect()
    expected = duck.execute(ORACLE_SQL[name]).fetchall()
    assert same_rows(got, expected), diff(got, expected)


def test_odd_tables_batch(spark, data_root):
    """The dirty copy of the tables (nulls, repeats, conflicting redeliveries) agrees too."""
    from tests.conftest import duck_over

    folder = f"{data_root}/odd"
    con = duck_over(folder)
    for name in ("clean_trips", "quarantine_bad_trips", "kpi_summary", "recent_trips",
                 "reconcile_fleet_log", "vehicle_moves", "sales_cube",
                 "publish_category_revenue", "orphan_order_lines", "traffic_per_window"):
        got = job(name)(spark, folder).collect()
        expected = con.execute(ORACLE_SQL[name]).fetchall()
        assert same_rows(got, expected), (name, diff(got, expected))


@pytest.mark.parametrize("name", sorted(SLOW_STREAMS))
def test_odd_tables_stream(spark, data_root, name):
    """Streams over the dirty tables, whose redeliveries of one trip may disagree, equal the batch rules."""
    from tests.conftest import duck_over

    con = duck_over(f"{data_root}/odd")
    got = job(name)(spark, f"{data_root}/odd").collect()
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    assert same_rows(got, expected), (name, diff(got, expected))
