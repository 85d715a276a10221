"""Schemas of the tables the live streams maintain."""

from pyspark.sql import types as T

KPI_SCHEMA = T.StructType(
    [
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_fare", T.LongType()),
        T.StructField("top_location", T.StringType()),
        T.StructField("peak_hour", T.IntegerType()),
        T.StructField("fare_label", T.StringType()),
        T.StructField("peak_label", T.StringType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [T.StructField("rule", T.StringType()), T.StructField("message", T.StringType())]
)

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("trips", T.LongType()),
        T.StructField("total_fare", T.LongType()),
        T.StructField("max_fare", T.LongType()),
    ]
)
