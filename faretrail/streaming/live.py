"""Live panels kept current from the trip stream, late corrections included.

Every panel starts from the per-trip streaming aggregation (``trip_state_stream``), whose ``foreachBatch`` sinks
see only the trips that a micro-batch adds or corrects:

- totals per minute, and per location and clock hour, add the new trips to the previous totals. Where a late file
  corrects trips, the buckets between their old and new times are counted again from the trip table;
- the recent subset merges the changed trips into the previous rows, and reads the newest days of the trip table
  only when a late file shows that one of its trips arrived earlier.

The trip table (``ledger``) lies beside the panels. Each sink writes its tables as one version per micro-batch (see
``state``); a replayed batch id rewrites the same version from the same inputs, and readers take the newest complete
version.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faretrail.functions import bucket_start, hour_of_day
from faretrail.operators.alerts import alerts_from_stats, rollup_stats
from faretrail.operators.anomalies import FARE_THRESHOLD, fare_anomalies
from faretrail.operators.metrics import (
    HOUR_SECONDS,
    kpi_from_rollup,
    revenue_labels,
    vehicle_distribution,
)
from faretrail.operators.recent import ANOMALY_ROWS, LIVE_ROWS, RECENT_ROWS, latest
from faretrail.operators.sales import utc_day
from faretrail.operators.timeseries import TRAFFIC_SECONDS, fill_gaps, mobility_trend
from faretrail.schemas import TRIP_COLUMNS, TRIPS
from faretrail.streaming.ingest import trip_state_stream
from faretrail.streaming.ledger import TripLedger
from faretrail.streaming.schemas import ROLLUP_SCHEMA
from faretrail.streaming.state import VersionedTables

RECENT_SCHEMA = T.StructType(TRIPS.fields + [T.StructField("arrival", T.TimestampType())])
TRAFFIC_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampNTZType()), T.StructField("trips", T.LongType())]
)
#: Days of arrival read to fill the recent subset again, before all are.
DAYS_BACK = (1, 7, 49)


def start_batches(df: DataFrame, mode: str, sink: Callable, checkpoint: str, trigger: str | None,
                  available_now: bool) -> StreamingQuery:
    """Start handing each micro-batch of ``df`` to ``sink``."""
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _rollup_aggs() -> list:
    return [
        F.count("*").alias("trips"),
        F.coalesce(F.sum("fare"), F.lit(0)).cast("long").alias("total_fare"),
        F.max("fare").alias("max_fare"),
    ]


# Totals per time bucket


@dataclass(frozen=True)
class Totals:
    """A table of totals per time bucket of ``seconds``, named ``start``, and per further ``keys``."""

    name: str
    schema: T.StructType
    start: str
    seconds: int
    keys: tuple[str, ...] = ()

    def count(self, trips: DataFrame) -> DataFrame:
        aggs = _rollup_aggs() if "total_fare" in self.schema.names else [F.count("*").alias("trips")]
        start = bucket_start("timestamp", self.seconds).alias(self.start)
        return trips.groupBy(*self.keys, start).agg(*aggs).select(*self.schema.names)

    def next(self, tables: VersionedTables, ledger: TripLedger, changed: DataFrame, epoch: int) -> DataFrame:
        """The totals after a micro-batch, whose changes are in the ledger already."""
        previous = tables.read(tables.latest(before=epoch), self.name, self.schema)
        merged = _merge_sums(previous, self.count(changed.where("change = 'new'")), [*self.keys, self.start])
        low, high = changed.where("change = 'corrected'").agg(
            F.min(bucket_start("first_time", self.seconds)), F.max(bucket_start("last_time", self.seconds))).first()
        if low is None:
            return merged
        end = high + datetime.timedelta(seconds=self.seconds)
        again = ledger.trips(upto=epoch).where((F.col("timestamp") >= F.lit(low)) & (F.col("timestamp") < F.lit(end)))
        return merged.where(~F.col(self.start).between(F.lit(low), F.lit(high))).unionByName(self.count(again))


MINUTES = Totals("minutes", TRAFFIC_SCHEMA, "window_start", TRAFFIC_SECONDS)
ROLLUP = Totals("rollup", ROLLUP_SCHEMA, "hour_start", HOUR_SECONDS, ("location",))


def by_hour_of_day(rollup: DataFrame) -> DataFrame:
    """The rollup with the ``hour`` of day of each clock hour, from which the headline is folded."""
    return rollup.withColumn("hour", hour_of_day("hour_start"))


def _keep_totals(
    feed_stream: DataFrame, root: str, checkpoint: str, totals: Totals, trigger: str | None, available_now: bool,
    derive: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
) -> StreamingQuery:
    """Keep one table of totals; ``derive`` builds further tables of the same version from it."""
    spark = feed_stream.sparkSession
    tables, ledger = VersionedTables(spark, root), TripLedger(spark, f"{root}/trips")

    def sink(changed: DataFrame, epoch: int) -> None:
        changed = ledger.add(changed, epoch)
        path = tables.path(epoch, totals.name)
        totals.next(tables, ledger, changed, epoch).write.mode("overwrite").parquet(path)
        tables.write(epoch, derive(spark.read.schema(totals.schema).parquet(path)) if derive else {})

    return start_batches(trip_state_stream(feed_stream), "update", sink, checkpoint, trigger, available_now)


def stream_traffic_per_window(
    feed_stream: DataFrame, root: str, checkpoint: str, seconds: int = TRAFFIC_SECONDS,
    trigger: str | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Per-bucket trip counts over deduplicated trips, late trips included, as table ``minutes``."""
    totals = replace(MINUTES, seconds=seconds)
    return _keep_totals(feed_stream, root, checkpoint, totals, trigger, available_now)


def stream_location_hour_rollup(
    feed_stream: DataFrame, root: str, checkpoint: str,
    trigger: str | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Trips, fare sum and maximum per (location, clock hour), as table ``rollup``."""
    return _keep_totals(feed_stream, root, checkpoint, ROLLUP, trigger, available_now)


def stream_headline(
    feed_stream: DataFrame, root: str, checkpoint: str,
    trigger: str | None = None, available_now: bool = False,
) -> StreamingQuery:
    """The headline record (table ``kpis``) and the firing alert rules (table ``alerts``), from the rollup."""

    def derive(rollup: DataFrame) -> dict[str, DataFrame]:
        return {"kpis": kpi_from_rollup(by_hour_of_day(rollup)), "alerts": alerts_from_stats(rollup_stats(rollup))}

    return _keep_totals(feed_stream, root, checkpoint, ROLLUP, trigger, available_now, derive)


# The recent subset


def next_recent(
    tables: VersionedTables, ledger: TripLedger, changed: DataFrame, epoch: int, n: int = RECENT_ROWS
) -> DataFrame:
    """The ``n`` latest arrivals after a micro-batch, whose changes are in the ledger already.

    Only the changed trips' own top ``n`` can enter, so the merge handles at most 2n rows whatever the batch size.
    A late file can show that a trip of the table arrived earlier than was known. It may then have to leave for a
    trip that was left out before; to find that one, the newest days of arrival are read from the ledger.
    """
    previous = tables.read(tables.latest(before=epoch), "recent", RECENT_SCHEMA)
    now = changed.select(*RECENT_SCHEMA.names)
    moved = previous.select("trip_id", F.col("arrival").alias("known")).join(now, "trip_id").where("arrival < known")
    if moved.isEmpty():
        return latest(previous.join(now.select("trip_id"), "trip_id", "left_anti").unionByName(latest(now, n)), n)
    newest = previous.unionByName(now).agg(F.max(utc_day("arrival"))).first()[0]
    for days in DAYS_BACK:
        found = latest(ledger.trips(newest - datetime.timedelta(days=days - 1), epoch).select(*RECENT_SCHEMA.names), n)
        if found.count() == n:
            return found
    return latest(ledger.trips(upto=epoch).select(*RECENT_SCHEMA.names), n)


def stream_recent_trips(
    feed_stream: DataFrame, root: str, checkpoint: str, n: int = RECENT_ROWS,
    trigger: str | None = None, available_now: bool = False,
) -> StreamingQuery:
    """The ``n`` most recently arrived trips as table ``recent``, one version per micro-batch."""
    spark = feed_stream.sparkSession
    tables, ledger = VersionedTables(spark, root), TripLedger(spark, f"{root}/trips")

    def sink(changed: DataFrame, epoch: int) -> None:
        changed = ledger.add(changed, epoch)
        tables.write(epoch, {"recent": next_recent(tables, ledger, changed, epoch, n)})

    return start_batches(trip_state_stream(feed_stream), "update", sink, checkpoint, trigger, available_now)


# Every panel from one batch


def _merge_sums(previous: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    both = previous.unionByName(delta)
    aggs = [F.sum("trips").cast("long").alias("trips")]
    if "total_fare" in previous.columns:
        aggs += [F.sum("total_fare").cast("long").alias("total_fare"), F.max("max_fare").alias("max_fare")]
    return both.groupBy(*keys).agg(*aggs)


def panels_step(
    tables: VersionedTables, ledger: TripLedger, changed: DataFrame, epoch: int, recent_rows: int = RECENT_ROWS
) -> None:
    """Merge one micro-batch of changed trips into the panel state and write version ``epoch``.

    State tables: ``rollup`` (trips, fare sum and maximum by location and clock hour), ``minutes`` (trips per
    minute) and ``recent``.
    """
    changed = ledger.add(changed, epoch)
    tables.write(epoch, {
        **{totals.name: totals.next(tables, ledger, changed, epoch) for totals in (ROLLUP, MINUTES)},
        "recent": next_recent(tables, ledger, changed, epoch, recent_rows),
    })


def read_panels(
    tables: VersionedTables, live_rows: int = LIVE_ROWS, anomaly_rows: int = ANOMALY_ROWS,
    threshold: int = FARE_THRESHOLD,
) -> dict[str, DataFrame]:
    """Every panel from the newest version of the three state tables; typed and empty before the first one."""
    version = tables.latest()
    rollup = tables.read(version, "rollup", ROLLUP_SCHEMA)
    recent = tables.read(version, "recent", RECENT_SCHEMA)
    six = recent.select(*TRIP_COLUMNS)
    return {
        "kpis": kpi_from_rollup(by_hour_of_day(rollup)),
        "alerts": alerts_from_stats(rollup_stats(rollup)),
        "traffic": fill_gaps(tables.read(version, "minutes", TRAFFIC_SCHEMA), TRAFFIC_SECONDS),
        "revenue_by_location": revenue_labels(six),
        "vehicles": vehicle_distribution(six),
        "mobility_trend": mobility_trend(six),
        "anomalies": latest(fare_anomalies(recent, threshold), anomaly_rows).select(*TRIP_COLUMNS),
        "live": latest(recent, live_rows).select(*TRIP_COLUMNS),
    }


def stream_trip_panels(
    feed_stream: DataFrame, root: str, checkpoint: str,
    trigger: str | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Keep the state behind every dashboard panel current; ``read_panels`` derives the panels from it."""
    spark = feed_stream.sparkSession
    tables, ledger = VersionedTables(spark, root), TripLedger(spark, f"{root}/trips")
    return start_batches(
        trip_state_stream(feed_stream),
        "update",
        lambda df, epoch: panels_step(tables, ledger, df, epoch),
        checkpoint,
        trigger,
        available_now,
    )
