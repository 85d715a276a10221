"""Readers and writers: the trip feed, the shop tables and CSV serving tables."""

from faretrail.sources.feed import load_table, load_trip_feed, read_feed_stream
from faretrail.sources.rows import from_rows
from faretrail.sources.serving import export_trips_csv, read_serving_csv, write_serving_csv
from faretrail.sources.shop import load_category_values, load_order_lines, load_products

__all__ = [
    "load_table",
    "load_trip_feed",
    "read_feed_stream",
    "from_rows",
    "export_trips_csv",
    "read_serving_csv",
    "write_serving_csv",
    "load_category_values",
    "load_order_lines",
    "load_products",
]
