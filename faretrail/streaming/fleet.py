"""The fleet's present state, kept current from two streams: the trip feed and the fleet's log.

Both streams meet in one aggregation by trip, whose state holds what is known of each trip. So either side may come
first, and the other any time later. Each micro-batch appends the rides that it completed or corrected to a table of
rides and folds them into one row for each vehicle. A correction can take back what made a row, so vehicles with a
corrected ride are folded again from their rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faretrail.operators.trips import parse_feed
from faretrail.sources.feed import load_table
from faretrail.streaming.live import start_batches
from faretrail.streaming.state import VersionedTables

RIDE = T.StructType([
    T.StructField("start", T.TimestampNTZType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("location", T.StringType()),
])
STATUS_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("rides", T.LongType()),
    T.StructField("last", RIDE),
    T.StructField("free_at", T.TimestampNTZType()),
])
RIDES_SCHEMA = T.StructType(STATUS_SCHEMA.fields + [
    T.StructField("corrected", T.BooleanType()),
    T.StructField("epoch", T.LongType()),
])


def ride_stream(feed_stream: DataFrame, log_stream: DataFrame) -> DataFrame:
    """The rides that a micro-batch completes or corrects, each as the status of a vehicle that had no other.

    A ride is completed by the micro-batch that brings all valid deliveries of its trip, or all its rows of the log.
    It is ``corrected`` when an earlier delivery than the known ones comes later. ``current_timestamp()`` names the
    micro-batch: it is fixed within it, restored on replay and only compared for equality.
    """
    fed = parse_feed(feed_stream).where("timestamp IS NOT NULL").select("trip_id", "location", "timestamp", "ingest_time")
    fed = fed.withColumn("fed_in", F.current_timestamp())
    logged = log_stream.where("vehicle_id IS NOT NULL AND duration_s > 0").withColumn("logged_in", F.current_timestamp())
    trips = fed.unionByName(logged, allowMissingColumns=True).groupBy("trip_id").agg(
        F.min_by("location", "ingest_time").alias("location"),
        F.min_by("timestamp", "ingest_time").alias("start"),
        F.min_by("fed_in", "ingest_time").alias("start_from"),
        F.max("vehicle_id").alias("vehicle_id"),
        F.max("duration_s").alias("duration_s"),
        *[f(c).alias(f"{name}_{c}") for c in ("fed_in", "logged_in") for name, f in (("first", F.min), ("last", F.max))],
    )
    now = F.current_timestamp()
    completed = F.greatest(*[(F.col(f"first_{c}") == now) & (F.col(f"last_{c}") == now) for c in ("fed_in", "logged_in")])
    return trips.where("start IS NOT NULL AND vehicle_id IS NOT NULL").where(completed | (F.col("start_from") == now)).select(
        "vehicle_id", F.lit(1).cast("long").alias("rides"), F.struct("start", "trip_id", "location").alias("last"),
        F.timestamp_add("SECOND", "duration_s", "start").alias("free_at"), (~completed).alias("corrected"))


def folded(statuses: DataFrame) -> DataFrame:
    """One status for each vehicle from several: rides add up, the last ride and the latest end count."""
    return statuses.groupBy("vehicle_id").agg(
        F.sum("rides").alias("rides"), F.max("last").alias("last"), F.max("free_at").alias("free_at"))


def stream_fleet_status(
    feed_stream: DataFrame, log_stream: DataFrame, root: str, checkpoint: str,
    trigger: str | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Keep table ``status`` under ``root`` current, a version for each micro-batch of either stream."""
    spark = feed_stream.sparkSession
    tables, history = VersionedTables(spark, root), f"{root}/rides"

    def sink(changed: DataFrame, epoch: int) -> None:
        # Rows in order of vehicle let a later search for a few vehicles skip most of each file.
        changed.sortWithinPartitions("vehicle_id").write.mode("overwrite").parquet(f"{history}/epoch={epoch}")
        changed = load_table(spark, history, RIDES_SCHEMA).where(F.col("epoch") == epoch)
        status = tables.read(tables.latest(before=epoch), "status", STATUS_SCHEMA)
        again = changed.where("corrected").select("vehicle_id").distinct()
        if again.isEmpty():
            tables.write(epoch, {"status": folded(status.unionByName(changed.select(*STATUS_SCHEMA.names)))})
            return
        kept = status.unionByName(changed.select(*STATUS_SCHEMA.names)).join(again, "vehicle_id", "left_anti")
        rides = load_table(spark, history, RIDES_SCHEMA).where(F.col("epoch") <= epoch).join(again, "vehicle_id", "left_semi")
        newest = rides.groupBy("vehicle_id", "last.trip_id").agg(
            F.max_by(F.struct("rides", "last", "free_at"), "epoch").alias("ride")).select("vehicle_id", "ride.*")
        tables.write(epoch, {"status": folded(kept.unionByName(newest))})

    return start_batches(ride_stream(feed_stream, log_stream), "update", sink, checkpoint, trigger, available_now)


def read_fleet_status(tables: VersionedTables) -> DataFrame:
    """The newest status of each vehicle with a ride; typed and empty before the first micro-batch."""
    status = tables.read(tables.latest(), "status", STATUS_SCHEMA)
    return status.select("vehicle_id", "rides", F.col("last.trip_id").alias("last_trip_id"), "last.location",
                         F.col("last.start").alias("last_start"), "free_at")
