"""Stream ingestion into Parquet serving tables.

The raw copy uses Spark's file sink: each micro-batch is committed to the
sink's own log together with the query checkpoint, so a restart from the
checkpoint neither loses nor repeats rows, and batch readers of the folder
see only committed files.

The clean trip table and the anomaly table must hold each trip's earliest
valid delivery, in whatever order the deliveries come. They are fed by a
per-trip streaming aggregation (``trip_state_stream``), whose state in the
state store keeps the fields of that delivery. Each micro-batch appends the
trips that it made valid and those that it corrects; see ``ledger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faretrail.operators.trips import FIELDS, parse_feed
from faretrail.schemas import TRIP_COLUMNS
from faretrail.session import set_state_store
from faretrail.streaming.ledger import TripLedger

RAW_TRIGGER = "5 seconds"


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def trip_state_stream(feed_stream: DataFrame) -> DataFrame:
    """The trips that a micro-batch adds or alters, with their fields as of that batch.

    A trip has the fields of its earliest valid delivery, the ``batch_id`` of that delivery, its ``arrival``,
    and ``first_time`` and ``last_time``, the least and greatest event time that any delivery named. ``change``
    is ``new`` when all valid deliveries came in this micro-batch, and ``corrected`` when an earlier delivery
    than the known ones came in it. Other repeats are left out.

    ``current_timestamp()`` is the time of the micro-batch, fixed within it and restored on replay. It serves as
    the batch's name and is only compared for equality, so a clock that steps back does no harm.
    """
    set_state_store(feed_stream.sparkSession)
    # Dealing the rows by trip first means that they are sorted once, and that rows cross the network rather than the
    # wider intermediate results.
    parsed = parse_feed(feed_stream).withColumn("batch_time", F.current_timestamp()).repartition("trip_id")
    valid = F.col("timestamp").isNotNull()
    valid_at, valid_in = F.when(valid, F.col("ingest_time")), F.when(valid, F.col("batch_time"))
    trips = parsed.groupBy("trip_id").agg(
        F.min_by(F.struct(*FIELDS, "batch_id", F.col("batch_time").alias("fields_from")), valid_at).alias("first"),
        F.min("ingest_time").alias("arrival"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.min(valid_in).alias("valid_first"),
        F.max(valid_in).alias("valid_last"),
        F.min_by("batch_time", "ingest_time").alias("arrival_from"),
    ).select("*", "first.*")
    now = F.current_timestamp()
    change = (
        F.when((F.col("valid_first") == now) & (F.col("valid_last") == now), "new")
        .when((F.col("fields_from") == now) | (F.col("arrival_from") == now), "corrected")
    )
    return (
        trips.withColumn("change", change).where(valid & F.col("change").isNotNull())
        .select("trip_id", *FIELDS, "batch_id", "arrival", "first_time", "last_time", "change")
    )


def _start_trip_sink(feed_stream, table_path, keep, checkpoint, trigger, available_now) -> StreamingQuery:
    table = TripLedger(feed_stream.sparkSession, table_path)

    def sink(changed: DataFrame, epoch: int) -> None:
        table.add(changed.where(keep), epoch)

    writer = (
        trip_state_stream(feed_stream)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger, available_now).start()


def ingest_trip_stream(
    feed_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start appending each valid trip, with its earliest valid delivery, to ``table_path``.

    Read the table with ``read_trip_table``, which gives every trip once.
    """
    return _start_trip_sink(feed_stream, table_path, F.lit(True), checkpoint, trigger, available_now)


def stream_to_parquet(
    feed_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: str = RAW_TRIGGER,
) -> StreamingQuery:
    """Start copying every raw row, unchanged, to an append-only Parquet table on a fixed trigger."""
    return (
        feed_stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
        .trigger(processingTime=trigger)
        .start()
    )


def stream_fare_anomalies(
    feed_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    threshold: int = 80000,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start appending each high-fare trip to an append-only anomaly table.

    A trip is judged by the fare of its earliest valid delivery, as in the batch cleaning. Corrected trips are
    appended whatever their fare, as they may replace a high one; ``read_fare_anomalies`` settles that.
    """
    keep = (F.col("fare") > threshold) | (F.col("change") == "corrected")
    return _start_trip_sink(feed_stream, table_path, keep, checkpoint, trigger, available_now)


def read_trip_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The six trip columns of a table written by ``ingest_trip_stream``, one row per trip."""
    return TripLedger(spark, table_path).trips().select(*TRIP_COLUMNS)


def read_fare_anomalies(spark: SparkSession, table_path: str, threshold: int = 80000) -> DataFrame:
    """The trips above ``threshold`` of a table written by ``stream_fare_anomalies``, one row per trip."""
    return read_trip_table(spark, table_path).where(F.col("fare") > threshold)
