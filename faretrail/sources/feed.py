"""Scans of the trip feed and its serving folders, batch and streaming."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faretrail.schemas import TRIP_FEED
from faretrail.sources.serving import CSV_OPTIONS

# File formats a feed producer may write.
FEED_FORMATS = ("parquet", "json", "csv")


def load_table(spark: SparkSession, path: str, schema: StructType, base: str | None = None) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema.

    A folder written by a streaming file sink is read through its commit log,
    so files of unfinished batches are never seen. A path that does not exist
    yet gives an empty table with the schema instead of an error, so callers
    can treat "no data yet" like "no rows". ``base`` is the table's folder where
    ``path`` is one of its parts.
    """
    reader = spark.read.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema).limit(0)  # the limit tells Spark that there is nothing to join
        raise


def load_trip_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed with its eight columns, values exactly as stored."""
    return load_table(spark, path, TRIP_FEED)


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The feed folder as a stream of files with the fixed feed schema.

    ``fmt`` is the file format the producer writes: ``parquet``, ``json``
    (one object per line) or ``csv`` (with a header). ``file_glob`` restricts
    which file names belong to the feed, for folders shared with other
    tables; ``max_files_per_trigger`` bounds each micro-batch.
    """
    if fmt not in FEED_FORMATS:
        raise ValueError(f"unsupported feed format {fmt!r}; expected one of {FEED_FORMATS}")
    reader = spark.readStream.schema(TRIP_FEED).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS).option("multiLine", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
