"""Lazy DataFrame operators for trips and sales."""

from faretrail.operators.alerts import AlertRule, alerts_from_stats, rollup_stats, trip_alerts, trip_stats
from faretrail.operators.anomalies import (
    anomalies_per_location,
    fare_anomalies,
    fare_anomalies_sigma,
    fare_threshold_p80,
    location_fare_percentiles,
)
from faretrail.operators.metrics import (
    fare_per_location,
    hourly_trip_profile,
    kpi_from_rollup,
    kpi_summary,
    location_hour_of_day,
    location_hour_rollup,
    location_scores,
    peak_hour,
    revenue_labels,
    top_location,
    total_fare,
    total_trips,
    vehicle_distribution,
)
from faretrail.operators.recent import (
    latest,
    latest_anomalies,
    live_trips,
    preview,
    recent_trips,
    recent_trips_with_arrival,
)
from faretrail.operators.sales import (
    category_revenue,
    category_revenue_daily,
    category_value_totals,
    group_sum,
    orphan_order_lines,
    quantity_per_category,
    top_products,
    top_products_by_revenue,
)
from faretrail.operators.timeseries import fill_gaps, mobility_trend, traffic_per_window, traffic_sparse
from faretrail.operators.trips import (
    clean_trips,
    clean_trips_with_arrival,
    duplicate_deliveries,
    feed_batch_stats,
    late_arrivals,
    parse_feed,
    quarantine_bad_trips,
)

__all__ = [name for name in dir() if not name.startswith("_")]
