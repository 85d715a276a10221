"""Compaction of the trip table: from one small file per micro-batch to a few files per day.

The compacted table is divided by ``trip_date``, the day a trip happened. Each run writes the days with new or
corrected trips whole, into a folder of its own, and then publishes a list that says in which folder each day lies.
Readers follow the newest complete list, so they see a day as it was before a run or after it, never in between, and
a run that broke off leaves nothing that is read. The trip table itself is only read, so ingestion can go on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.schemas import TRIP_COLUMNS, TRIPS
from faretrail.sources.files import ROWS_PER_FILE, sized_files
from faretrail.streaming.ledger import TripLedger, current
from faretrail.streaming.state import VersionedTables

DAYS_SCHEMA = T.StructType([T.StructField("trip_date", T.DateType()), T.StructField("run", T.StringType())])
DATED_TRIPS = T.StructType([*TRIPS.fields, T.StructField("trip_date", T.DateType())])


def _read_days(spark: SparkSession, path: str, days: DataFrame) -> DataFrame:
    """The trips of the listed days; only their folders are opened."""
    folders = [f"{path}/days/run={day.run}/trip_date={day.trip_date}" for day in days.collect()]
    if not folders:
        return spark.createDataFrame([], DATED_TRIPS)
    schema = T.StructType([*DATED_TRIPS.fields, T.StructField("run", T.StringType())])
    return spark.read.schema(schema).option("basePath", f"{path}/days").parquet(*folders).drop("run")


def compact_trip_table(spark: SparkSession, table_path: str, path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Bring the compacted table at ``path`` up to date with the trip table; returns the number of days written.

    Only micro-batches since the last run are read, and of the compacted table only the days that they concern.
    """
    path, ledger = path.rstrip("/"), TripLedger(spark, table_path)
    lists = VersionedTables(spark, f"{path}/lists")
    before, newest = lists.latest(), ledger.last_complete()
    if newest is None or (before is not None and before >= newest):
        return 0
    unread = F.col("epoch").between(-1 if before is None else before + 1, newest)
    fresh = current(*(changes.where(unread) for changes in ledger.added_and_corrected())).withColumn(
        "trip_date", F.to_date("timestamp"))

    # A corrected trip may leave a day: any between the least and the greatest time that its deliveries named.
    days = lists.read(before, "days", DAYS_SCHEMA)
    left = fresh.where("change = 'corrected'").select(
        F.explode(F.sequence(F.to_date("first_time"), F.to_date("last_time"))).alias("trip_date")).distinct()
    concerned = fresh.select("trip_date").union(days.select("trip_date").intersect(left)).distinct().collect()
    if not concerned:
        return 0
    written = F.col("trip_date").isin([day.trip_date for day in concerned])
    kept = _read_days(spark, path, days.where(written)).join(fresh.select("trip_id"), "trip_id", "left_anti")
    rows = kept.select(*DATED_TRIPS.names).unionByName(fresh.select(*DATED_TRIPS.names))

    run = uuid.uuid4().hex
    folder = f"{path}/days/run={run}"
    sized_files(rows, ["trip_date"], rows_per_file).write.partitionBy("trip_date").parquet(folder)
    new = spark.read.schema(DATED_TRIPS).parquet(folder).select("trip_date").distinct().withColumn("run", F.lit(run))
    lists.write(newest, {"days": days.where(~written).unionByName(new).coalesce(1)})
    return len(concerned)


def read_compacted_trips(spark: SparkSession, path: str) -> DataFrame:
    """The compacted table: the six trip columns and ``trip_date``, one row per trip."""
    path = path.rstrip("/")
    lists = VersionedTables(spark, f"{path}/lists")
    return _read_days(spark, path, lists.read(lists.latest(), "days", DAYS_SCHEMA)).select(*TRIP_COLUMNS, "trip_date")
