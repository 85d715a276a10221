"""Column expressions shared by the operators: parsing, trimming, time buckets and labels."""

from faretrail.functions.columns import (
    bucket_start,
    epoch_micros_ntz,
    event_time,
    fare_value,
    hour_of_day,
    is_valid_event_time,
    strip_text,
    utc_instant,
)
from faretrail.functions.labels import comma_grouped, dot_grouped, hour_label

__all__ = [
    "bucket_start",
    "epoch_micros_ntz",
    "event_time",
    "fare_value",
    "hour_of_day",
    "is_valid_event_time",
    "strip_text",
    "utc_instant",
    "comma_grouped",
    "dot_grouped",
    "hour_label",
]
