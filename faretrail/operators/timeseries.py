"""Time-bucketed series: trips per minute and mean fare per 10 seconds.

Buckets are half-open, aligned to the epoch (so to :00 of every minute) and
labelled by their start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions import bucket_start

TRAFFIC_SECONDS = 60
TREND_SECONDS = 10

# Gap filling builds its spine one day at a time, so no single row ever
# holds more than a day of buckets.
SPINE_CHUNK_SECONDS = 86_400


def traffic_sparse(trips: DataFrame, seconds: int = TRAFFIC_SECONDS) -> DataFrame:
    """Trips per bucket, non-empty buckets only."""
    return trips.groupBy(bucket_start("timestamp", seconds).alias("window_start")).agg(
        F.count("*").alias("trips")
    )


def bucket_spine(series: DataFrame, seconds: int, chunk_seconds: int = SPINE_CHUNK_SECONDS) -> DataFrame:
    """Every bucket start from the first to the last ``window_start`` of ``series``.

    The range is cut into chunks first (one row per chunk), the chunks are
    spread over the cluster, and each chunk is then expanded into its own
    buckets, so the spine is generated in parallel.
    """
    step = F.expr(f"make_dt_interval(0, 0, 0, {seconds})")
    chunk = F.expr(f"make_dt_interval(0, 0, 0, {chunk_seconds})")
    bounds = series.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    chunks = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), chunk)).alias("chunk_start"), "hi"
    )
    last_in_chunk = F.least(F.col("chunk_start") + chunk - step, F.col("hi"))
    return chunks.repartition("chunk_start").select(
        F.explode(F.sequence(F.col("chunk_start"), last_in_chunk, step)).alias("window_start")
    )


def fill_gaps(series: DataFrame, seconds: int, value: str = "trips") -> DataFrame:
    """Add the missing buckets between the first and last one, with ``value`` = 0.

    The spine and the series are stacked and summed per bucket, one
    aggregation instead of a join.
    """
    spine = bucket_spine(series, seconds).withColumn(value, F.lit(0).cast("long"))
    return (
        series.select("window_start", value)
        .unionByName(spine)
        .groupBy("window_start")
        .agg(F.sum(value).alias(value))
    )


def traffic_per_window(trips: DataFrame, seconds: int = TRAFFIC_SECONDS, fill: bool = True) -> DataFrame:
    """Trips per bucket from the first to the last bucket, idle buckets 0 when ``fill``."""
    sparse = traffic_sparse(trips, seconds)
    return fill_gaps(sparse, seconds) if fill else sparse


def mobility_trend(trips: DataFrame, seconds: int = TREND_SECONDS) -> DataFrame:
    """Mean of the non-null fares per bucket; null when all of a bucket's fares are null."""
    return trips.groupBy(bucket_start("timestamp", seconds).alias("window_start")).agg(
        F.avg("fare").alias("avg_fare")
    )
