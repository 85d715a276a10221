"""Structured Streaming jobs: ingestion into serving tables and live dashboard state."""

from faretrail.streaming.ingest import (
    ingest_trip_stream,
    read_fare_anomalies,
    read_trip_table,
    stream_fare_anomalies,
    stream_to_parquet,
    trip_state_stream,
)
from faretrail.streaming.ledger import TripLedger
from faretrail.streaming.live import (
    stream_headline,
    stream_location_hour_rollup,
    stream_recent_trips,
    stream_traffic_per_window,
    stream_trip_panels,
)
from faretrail.streaming.state import VersionedTables
from faretrail.streaming.watermark import read_emitted, stream_traffic_watermarked, watermark_step

__all__ = [name for name in dir() if not name.startswith("_")]
