"""Tables built from Python rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """A DataFrame from a small list of tuples with an explicit schema (no type inference)."""
    return spark.createDataFrame(list(rows), schema)
