"""Named jobs: each takes a session and the folder holding the input tables.

The folder holds ``trip_feed.parquet``, ``order_lines.parquet``,
``products.parquet``, ``category_values.parquet``, ``trip_vehicles.parquet`` and
``vehicle_shifts.parquet``. Every job reads whole
tables and returns a lazy DataFrame, except that jobs which publish or
stream write their output under the shared checkpoint folder first and
return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretrail import operators as ops
from faretrail import streaming
from faretrail.operators.fleet import reconcile_fleet_log, vehicle_moves, vehicle_utilisation
from faretrail.operators.forecast import demand_forecast, hourly_demand, next_week
from faretrail.operators.labels import label_dictionary
from faretrail.operators.quotes import quote_fares
from faretrail.operators.sales import bought_together
from faretrail.plans import dashboard as dash
from faretrail.plans import publish
from faretrail.session import run_folder, saved
from faretrail.sources import (
    export_trips_csv,
    load_category_values,
    load_order_lines,
    load_products,
    load_trip_feed,
    read_serving_csv,
)
from faretrail.schemas import TRIP_FEED, TRIP_VEHICLES, TRIPS, VEHICLE_SHIFTS
from faretrail.sources.feed import load_table, read_feed_stream
from faretrail.sources.serving import EXPORT_SCHEMA
from faretrail.streaming.fleet import read_fleet_status, stream_fleet_status
from faretrail.streaming.live import RECENT_SCHEMA, TRAFFIC_SCHEMA, read_panels
from faretrail.streaming.state import VersionedTables
from faretrail.streaming.schemas import ALERT_SCHEMA, KPI_SCHEMA, ROLLUP_SCHEMA


def feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/trip_feed.parquet"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_trip_feed(spark, feed_path(data_dir))


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_trips(_feed(spark, data_dir))


def _recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.recent_trips(_feed(spark, data_dir))


def _shop(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    root = data_dir.rstrip("/")
    return (
        load_order_lines(spark, f"{root}/order_lines.parquet"),
        load_products(spark, f"{root}/products.parquet"),
    )


# Feed and cleaning


def load_trip_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir)


def clean_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trips(spark, data_dir)


def quarantine_bad_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quarantine_bad_trips(_feed(spark, data_dir))


def duplicate_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_deliveries(_feed(spark, data_dir))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_arrivals(_feed(spark, data_dir))


def feed_batch_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.feed_batch_stats(_feed(spark, data_dir))


def export_trips_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'export_trips_csv')}/trips"
    export_trips_csv(_trips(spark, data_dir), path)
    return read_serving_csv(spark, path, EXPORT_SCHEMA)


def preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.preview(_feed(spark, data_dir))


# Headline figures over all trips


def total_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.total_trips(_trips(spark, data_dir))


def total_fare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.total_fare(_trips(spark, data_dir))


def top_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_location(_trips(spark, data_dir), by="fare")


def top_location_by_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_location(_trips(spark, data_dir), by="trips")


def peak_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.peak_hour(_trips(spark, data_dir))


def hourly_trip_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_trip_profile(_trips(spark, data_dir))


def kpi_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.kpi_summary(_trips(spark, data_dir))


def trip_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trip_alerts(_trips(spark, data_dir))


def location_hour_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.location_hour_rollup(_trips(spark, data_dir))


def fare_per_location_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fare_per_location(_trips(spark, data_dir))


def vehicle_distribution_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vehicle_distribution(_trips(spark, data_dir))


def traffic_per_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.traffic_per_window(_trips(spark, data_dir), fill=True)


def traffic_per_window_sparse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.traffic_per_window(_trips(spark, data_dir), fill=False)


def mobility_trend_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mobility_trend(_trips(spark, data_dir))


# Anomalies over all trips


def fare_anomalies_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fare_anomalies(_trips(spark, data_dir))


def fare_anomalies_sigma_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fare_anomalies_sigma(_trips(spark, data_dir))


def fare_threshold_p80_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fare_threshold_p80(_trips(spark, data_dir))


def anomalies_per_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.anomalies_per_location(_trips(spark, data_dir))


def location_fare_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.location_fare_percentiles(_trips(spark, data_dir))


# Panels over the recent subset


def recent_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recent(spark, data_dir)


def live_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.live_trips(_feed(spark, data_dir))


def fare_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fare_anomalies(_recent(spark, data_dir))


def latest_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_anomalies(_feed(spark, data_dir))


def fare_per_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fare_per_location(_recent(spark, data_dir))


def revenue_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_labels(_recent(spark, data_dir))


def vehicle_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vehicle_distribution(_recent(spark, data_dir))


def mobility_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mobility_trend(_recent(spark, data_dir))


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.dashboard_panels(dash.dashboard_refresh(_feed(spark, data_dir)))


# Sales


def publish_category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, products = _shop(spark, data_dir)
    path = f"{run_folder(spark, 'publish_category_revenue')}/category_revenue"
    publish.publish_category_revenue(lines, products, path)
    return publish.read_category_revenue(spark, path)


def publish_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, products = _shop(spark, data_dir)
    path = f"{run_folder(spark, 'publish_top_products')}/top_products"
    publish.publish_top_products(lines, products, path)
    return publish.read_top_products(spark, path)


def top_products_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_products_by_revenue(*_shop(spark, data_dir))


def quantity_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quantity_per_category(*_shop(spark, data_dir))


def category_revenue_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_revenue_daily(*_shop(spark, data_dir))


def orphan_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orphan_order_lines(*_shop(spark, data_dir))


def category_value_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_value_totals(
        load_category_values(spark, f"{data_dir.rstrip('/')}/category_values.parquet")
    )


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together(*_shop(spark, data_dir))


def ingest_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "ingest_sales")
    publish.ingest_sales(*_shop(spark, data_dir), f"{run}/sales", f"{run}/quarantine")
    return publish.read_sales(spark, f"{run}/sales")


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the forecast for the week after the data; returns that for its last week, beside what came."""
    demand = saved(hourly_demand(_trips(spark, data_dir)), "hourly_demand")
    next_week(demand).write.parquet(f"{run_folder(spark, 'demand_forecast')}/next_week")
    return demand_forecast(demand)


def label_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_dictionary(_trips(spark, data_dir), _shop(spark, data_dir)[1])


def quote_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = saved(_trips(spark, data_dir), "trips")
    return quote_fares(trips, f"{run_folder(spark, 'quote_fares')}/fares")


def sales_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the dated sales table up to date, then publishes its subtotals."""
    lines, products = _shop(spark, data_dir)
    run = run_folder(spark, "sales_cube")
    publish.ingest_sales(lines, products, f"{run}/sales", f"{run}/quarantine")
    publish.publish_sales_cube(publish.read_sales(spark, f"{run}/sales"), products, f"{run}/cube")
    return publish.read_sales_cube(spark, f"{run}/cube")


# The fleet


def _fleet(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    root = data_dir.rstrip("/")
    return (
        spark.read.schema(TRIP_VEHICLES).parquet(f"{root}/trip_vehicles.parquet"),
        spark.read.schema(VEHICLE_SHIFTS).parquet(f"{root}/vehicle_shifts.parquet"),
    )


def vehicle_utilisation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_utilisation(_trips(spark, data_dir), *_fleet(spark, data_dir))


def vehicle_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_moves(_trips(spark, data_dir), *_fleet(spark, data_dir))


def reconcile_fleet_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_fleet_log(_feed(spark, data_dir), *_fleet(spark, data_dir))


# Streaming: each job runs the stream over the whole feed folder until all
# available files are processed, then returns the table the stream maintains.

FEED_FILE = "trip_feed.parquet"
FILES_PER_TRIGGER = 256


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # The pattern makes a single file and a folder of part files one stream source alike.
    path = f"{data_dir.rstrip('/')}/{FEED_FILE[:-1]}[{FEED_FILE[-1]}]"
    return read_feed_stream(spark, path, max_files_per_trigger=FILES_PER_TRIGGER)


def _run_stream(spark: SparkSession, job: str, start) -> str:
    run = run_folder(spark, job)
    query = start(f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return f"{run}/out"


def _newest(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    tables = VersionedTables(spark, root)
    return tables.read(tables.latest(), name, schema)


def ingest_trip_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, "ingest_trip_stream",
        lambda path, ckpt: streaming.ingest_trip_stream(_feed_stream(spark, data_dir), path, ckpt,
                                                        available_now=True),
    )
    return streaming.read_trip_table(spark, out)


def stream_to_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_to_parquet")
    query = streaming.stream_to_parquet(_feed_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    query.processAllAvailable()
    query.stop()
    return load_table(spark, f"{run}/out", TRIP_FEED)


def stream_fare_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, "stream_fare_anomalies",
        lambda path, ckpt: streaming.stream_fare_anomalies(_feed_stream(spark, data_dir), path, ckpt,
                                                           available_now=True),
    )
    return streaming.read_fare_anomalies(spark, out)


def stream_traffic_per_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, "stream_traffic_per_window",
        lambda path, ckpt: streaming.stream_traffic_per_window(_feed_stream(spark, data_dir), path, ckpt,
                                                               available_now=True),
    )
    return _newest(spark, out, "minutes", TRAFFIC_SCHEMA)


def stream_location_hour_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, "stream_location_hour_rollup",
        lambda path, ckpt: streaming.stream_location_hour_rollup(_feed_stream(spark, data_dir), path, ckpt,
                                                                 available_now=True),
    )
    return _newest(spark, out, "rollup", ROLLUP_SCHEMA)


def _headline(spark: SparkSession, data_dir: str, job: str) -> str:
    return _run_stream(
        spark, job,
        lambda path, ckpt: streaming.stream_headline(_feed_stream(spark, data_dir), path, ckpt,
                                                     available_now=True),
    )


def stream_trip_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _newest(spark, _headline(spark, data_dir, "stream_trip_kpis"), "kpis", KPI_SCHEMA)


def stream_trip_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _newest(spark, _headline(spark, data_dir, "stream_trip_alerts"), "alerts", ALERT_SCHEMA)


def stream_recent_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, "stream_recent_trips",
        lambda path, ckpt: streaming.stream_recent_trips(_feed_stream(spark, data_dir), path, ckpt,
                                                         available_now=True),
    )
    return _newest(spark, out, "recent", RECENT_SCHEMA).select(*TRIPS.names)


def stream_traffic_watermarked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, "stream_traffic_watermarked",
        lambda path, ckpt: streaming.stream_traffic_watermarked(_feed_stream(spark, data_dir), path, ckpt,
                                                                available_now=True),
    )
    return streaming.read_emitted(spark, out)


def stream_fleet_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = spark.readStream.schema(TRIP_VEHICLES).option("maxFilesPerTrigger", FILES_PER_TRIGGER).parquet(
        f"{data_dir.rstrip('/')}/trip_vehicles.parque[t]")
    out = _run_stream(
        spark, "stream_fleet_status",
        lambda path, ckpt: stream_fleet_status(_feed_stream(spark, data_dir), log, path, ckpt, available_now=True),
    )
    return read_fleet_status(VersionedTables(spark, out))


def stream_trip_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, "stream_trip_panels",
        lambda path, ckpt: streaming.stream_trip_panels(_feed_stream(spark, data_dir), path, ckpt,
                                                        available_now=True),
    )
    return dash.dashboard_panels(dash.DashboardSnapshot(**read_panels(VersionedTables(spark, out))))
