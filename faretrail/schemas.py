"""Schemas of the raw feed, the cleaned trip table and the shop tables.

Explicit schemas keep reads free of inference (no extra pass over the data)
and let an empty or not yet written folder still produce a typed table.
"""

from pyspark.sql import types as T

TRIP_FEED = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("fare", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("fare", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIPS.fields]

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("order_time", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

CATEGORY_VALUES = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)

TRIP_VEHICLES = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("duration_s", T.IntegerType()),
    ]
)

VEHICLE_SHIFTS = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("shift_start", T.TimestampType()),
        T.StructField("shift_end", T.TimestampType()),
    ]
)
