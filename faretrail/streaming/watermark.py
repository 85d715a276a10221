"""Per-minute trip counts under a watermark, emitting each minute once when it closes.

The feed arrives in delivery batches (``batch_id``, ascending). The
watermark starts before all data; after each delivery batch it becomes the
greatest event time seen so far minus the delay, and it never falls. A trip
is dropped when its minute ends at or before the watermark in force when
its delivery batch starts. Only the first valid delivery of a trip counts;
the state store remembers every trip, so a repeat is ignored however late
it comes. A minute is emitted, once, as soon as it ends at or before the
watermark.

A live feed brings one delivery batch per micro-batch, but a micro-batch
may also hold many delivery batches (after a pause, or when a backlog is
replayed). The step below applies the rule per delivery batch inside a
micro-batch: the watermark in force for each delivery batch is a running
maximum over the delivery batches before it, computed without a
single-task window (see ``operators.scan``). State carried between
micro-batches, as versioned tables:

- ``clock``: the watermark after the last micro-batch;
- ``open``: counts of minutes that have not closed yet.

Emitted minutes are appended as one folder per micro-batch, rewritten if the
batch id is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faretrail.functions import epoch_micros_ntz
from faretrail.operators.scan import exclusive_running_max
from faretrail.sources.feed import load_table
from faretrail.streaming.ingest import trip_state_stream
from faretrail.streaming.state import VersionedTables

DELAY_SECONDS = 120
WINDOW_SECONDS = 60

CLOCK_SCHEMA = T.StructType([T.StructField("watermark", T.LongType())])
OPEN_SCHEMA = T.StructType(
    [T.StructField("window_us", T.LongType()), T.StructField("trips", T.LongType())]
)
EMITTED_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampNTZType()), T.StructField("trips", T.LongType())]
)


def _to_ntz(micros: str) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.col(micros), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def event_rows(changed: DataFrame) -> DataFrame:
    """The new trips of a micro-batch, with event times as microseconds of UTC."""
    return changed.where("change = 'new'").select("trip_id", "batch_id", epoch_micros_ntz("timestamp").alias("event_us"))


def watermark_step(
    rows: DataFrame,
    clock: DataFrame,
    open_counts: DataFrame,
    delay_seconds: int = DELAY_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> dict[str, DataFrame]:
    """Apply one micro-batch of ``event_rows``; returns ``emitted`` and the new state tables."""
    delay = delay_seconds * 1_000_000
    width = window_seconds * 1_000_000
    # Watermarks are scalar subqueries: one value, computed once per plan, no join.
    w0 = clock.agg(F.max("watermark")).scalar()

    # Watermark in force at the start of each delivery batch of this micro-batch.
    per_batch = rows.groupBy("batch_id").agg(F.max("event_us").alias("batch_max"))
    in_force = (
        exclusive_running_max(per_batch, "batch_id", "batch_max")
        .select("batch_id", F.greatest(F.col("prior_max") - delay, w0).alias("mark"))
    )

    window_us = F.col("event_us") - F.pmod(F.col("event_us"), F.lit(width))
    kept = (
        rows.join(in_force, "batch_id")
        .withColumn("window_us", window_us)
        .where(F.col("mark").isNull() | (F.col("window_us") + width > F.col("mark")))
        .select("trip_id", "window_us")
    )

    counts = (
        open_counts.unionByName(kept.groupBy("window_us").agg(F.count("*").alias("trips")))
        .groupBy("window_us")
        .agg(F.sum("trips").cast("long").alias("trips"))
    )
    end_row = rows.agg(F.max("event_us").alias("m")).select(
        F.greatest(F.col("m") - delay, w0).alias("watermark")
    )
    w1 = end_row.scalar()
    closed = F.coalesce(F.col("window_us") + width <= w1, F.lit(False))
    emitted = counts.where(closed).select(_to_ntz("window_us").alias("window_start"), "trips")
    still_open = counts.where(~closed)
    return {"emitted": emitted, "clock": end_row, "open": still_open}


def stream_traffic_watermarked(
    feed_stream: DataFrame,
    root: str,
    checkpoint: str,
    delay_seconds: int = DELAY_SECONDS,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the watermarked per-minute counter; emitted minutes go to ``root``/emitted."""
    spark = feed_stream.sparkSession
    state = VersionedTables(spark, f"{root}/state")

    def sink(batch: DataFrame, epoch: int) -> None:
        before = state.latest(before=epoch)
        rows = event_rows(batch).persist()
        out = watermark_step(
            rows,
            state.read(before, "clock", CLOCK_SCHEMA),
            state.read(before, "open", OPEN_SCHEMA),
            delay_seconds,
        )
        out["emitted"].write.mode("overwrite").parquet(f"{root}/emitted/epoch={epoch:012d}")
        state.write(epoch, {k: v for k, v in out.items() if k != "emitted"})
        rows.unpersist()

    writer = trip_state_stream(feed_stream).writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_emitted(spark, root: str) -> DataFrame:
    """All minutes emitted so far by the watermarked counter at ``root``."""
    return load_table(spark, f"{root}/emitted", EMITTED_SCHEMA).select("window_start", "trips")
