"""The one-snapshot dashboard refresh agrees with the separate jobs, and the live stream with both."""

from __future__ import annotations

import pytest

from faretrail import jobs
from faretrail.plans import dashboard as dash
from tests.helpers import diff, same_rows


def panels_from_separate_jobs(spark, folder):
    snap = dash.DashboardSnapshot(
        kpis=jobs.kpi_summary_job(spark, folder),
        alerts=jobs.trip_alerts_job(spark, folder),
        traffic=jobs.traffic_per_window_job(spark, folder),
        revenue_by_location=jobs.revenue_labels_job(spark, folder),
        vehicles=jobs.vehicle_distribution_job(spark, folder),
        mobility_trend=jobs.mobility_trend_job(spark, folder),
        anomalies=jobs.latest_anomalies_job(spark, folder),
        live=jobs.live_trips_job(spark, folder),
    )
    return dash.dashboard_panels(snap).collect()


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_refresh_equals_separate_jobs(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    got = jobs.dashboard_refresh_job(spark, folder).collect()
    expected = panels_from_separate_jobs(spark, folder)
    assert same_rows(got, expected), diff(got, expected)
    panels = {r.panel for r in got}
    assert {"headline", "traffic", "revenue_by_location", "vehicles", "mobility_trend", "live"} <= panels


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_stream_panels_equal_batch_refresh(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    got = jobs.stream_trip_panels_job(spark, folder).collect()
    expected = jobs.dashboard_refresh_job(spark, folder).collect()
    assert same_rows(got, expected), diff(got, expected)


def test_headline_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {r.key: r for r in jobs.dashboard_refresh_job(spark, folder).collect() if r.panel == "headline"}
    kpi = jobs.kpi_summary_job(spark, folder).first()
    assert rows["total_trips"].value == kpi.total_trips
    assert rows["total_fare"].label == kpi.fare_label
    assert rows["top_location"].label == kpi.top_location
    assert rows["peak_hour"].label == kpi.peak_label
