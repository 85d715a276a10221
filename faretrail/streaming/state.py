"""Versioned tables written by ``foreachBatch`` sinks.

Micro-batch ``N`` writes its tables as version ``N`` under one folder per
version, and marks the version complete only after every table of it is
written. A batch builds version ``N`` from the newest complete version
older than ``N``, so running the same batch id again (after a failure, or
on purpose) rewrites version ``N`` from the same inputs and leaves the same
result: replays are harmless. Readers always pick the newest complete
version, so they never see a half-written refresh.

A writer removes its own versions once enough newer ones are complete, so a
stream that runs for months keeps a fixed number of them.

Folders live under the shared checkpoint folder (or any folder every
executor can reach); listing uses the Hadoop file system of the path, so
the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faretrail.session import remove_folder

_COMPLETE = "_complete"

# Complete versions kept: the newest, the one a replay of it starts from, and
# some for readers that are still on an older one.
KEPT_VERSIONS = 5


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, the path as its type, and the gateway to further ones."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


class VersionedTables:
    """A set of named tables, versioned by micro-batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def _version_dir(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def path(self, version: int, name: str) -> str:
        return f"{self._version_dir(version)}/{name}"

    def versions(self) -> Iterator[int]:
        """Complete versions, newest first; each is checked only when it is asked for."""
        fs, root, jvm = file_system(self.spark, self.root)
        if not fs.exists(root):
            return
        names = (status.getPath().getName() for status in fs.listStatus(root))
        for version in sorted((int(name[2:]) for name in names if name.startswith("v=")), reverse=True):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self._version_dir(version)}/{_COMPLETE}/_SUCCESS")):
                yield version

    def latest(self, before: int | None = None) -> int | None:
        """The newest complete version, or the newest one older than ``before``."""
        return next((v for v in self.versions() if before is None or v < before), None)

    def read(self, version: int | None, name: str, schema: StructType) -> DataFrame:
        """Table ``name`` of ``version``; an empty table when there is no version yet."""
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(version, name))

    def write(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write every table of ``version``, mark it complete, and remove what this writer no longer needs."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.path(version, name))
        marker = self.spark.createDataFrame([(version,)], "version long")
        marker.write.mode("overwrite").parquet(self.path(version, _COMPLETE))
        self._written = sorted({*self._written, version})
        for old in self._written[:-KEPT_VERSIONS]:
            remove_folder(self.spark, self._version_dir(old))
        self._written = self._written[-KEPT_VERSIONS:]
