"""CSV serving tables for reporting tools.

Two kinds of output:

- summary tables (category revenue, top products) are small by construction,
  so they are written as one headed part file in result order;
- trip exports can be as large as the trip table, so they are written in
  parallel, one part file per partition, and read back as a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.schemas import TRIP_COLUMNS

# Zoneless timestamps written to millisecond precision, e.g. 2025-03-03T07:15:00.120.
MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Options that make text read back exactly as written: RFC 4180 quote
# doubling, no trimming, null as an empty unquoted field and an empty
# string as a quoted one.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("fare", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)


def write_serving_csv(df: DataFrame, path: str, order: list[Column]) -> None:
    """Replace the table at ``path`` with ``df`` as one headed CSV file sorted by ``order``.

    Only for results whose size is bounded by construction (a few rows per
    category or a top-k): the final write runs in one task.
    """
    (
        df.coalesce(1)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def read_serving_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV serving folder with an explicit schema."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def export_trips_csv(trips: DataFrame, path: str) -> None:
    """Write trips to a headed CSV folder, timestamps as zoneless millisecond text.

    Columns are written in the fixed order trip_id, vehicle_type, location,
    distance, fare, timestamp, with no index column. The timestamp's text does
    not depend on writer defaults or on the session's time zone.
    """
    out = trips.select(*[c for c in TRIP_COLUMNS if c != "timestamp"], "timestamp")
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("timestampNTZFormat", MILLIS_FORMAT).csv(path)
