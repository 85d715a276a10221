"""A trip table that takes corrections.

Streams append to it what each micro-batch changed. A trip is written when its first valid delivery comes. If a
later file brings an earlier delivery, the trip is appended again as a correction, which replaces all earlier rows
of the trip when the table is read. Corrections are few, so reading costs one join with a small table, and nothing
where there are none.

Rows are divided by ``change``, by the UTC day of arrival and by ``epoch``, the id of the micro-batch. A micro-batch
that runs again replaces exactly the folders that it wrote before.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.operators.sales import utc_day
from faretrail.schemas import TRIPS
from faretrail.sources.feed import load_table
from faretrail.sources.files import sized_files
from faretrail.streaming.state import file_system

PARTS = ["change", "arrived", "epoch"]
STORED = T.StructType(TRIPS.fields + [
    T.StructField("arrival", T.TimestampType()),
    T.StructField("first_time", T.TimestampNTZType()),
    T.StructField("last_time", T.TimestampNTZType()),
    T.StructField("change", T.StringType()),
    T.StructField("arrived", T.DateType()),
    T.StructField("epoch", T.LongType()),
])


def current(added: DataFrame, corrected: DataFrame) -> DataFrame:
    """One row per trip: its newest correction, or else the row that it was added with."""
    others = [c for c in corrected.columns if c != "trip_id"]
    newest = corrected.groupBy("trip_id").agg(F.max_by(F.struct(*others), "epoch").alias("row")).select("trip_id", "row.*")
    return added.join(newest.select("trip_id"), "trip_id", "left_anti").unionByName(newest)


class TripLedger:
    """The trip table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, changed: DataFrame, epoch: int) -> DataFrame:
        """Append the changes of micro-batch ``epoch``, as ``trip_state_stream`` gives them, and read them back."""
        # Rows are kept for moments only; looking for the best compression of each column would take longer than all else.
        changed.sparkSession.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
        rows = changed.where(F.col("change").isin("new", "corrected")).withColumns(
            {"arrived": utc_day("arrival"), "epoch": F.lit(epoch).cast("long")}).select(*STORED.names).persist()
        writer = sized_files(rows, PARTS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*PARTS).parquet(self.path)
        rows.unpersist()
        fs, done, _ = file_system(self.spark, f"{self.path}/_complete/{epoch}")
        fs.create(done).close()
        return self.changes().where(F.col("epoch") == epoch)

    def last_complete(self) -> int | None:
        """The newest micro-batch that is wholly written; one that is still being written is not."""
        fs, folder, _ = file_system(self.spark, f"{self.path}/_complete")
        if not fs.exists(folder):
            return None
        return max((int(name) for status in fs.listStatus(folder) if (name := status.getPath().getName()).isdigit()), default=None)

    def changes(self) -> DataFrame:
        """Everything appended so far."""
        return load_table(self.spark, self.path, STORED)

    def added_and_corrected(self) -> tuple[DataFrame, DataFrame]:
        """The two kinds of changes, for ``current``.

        Each is read from its own folder. Spark then knows how few the corrections are and sends them to the added
        trips; of a filtered table it knows only the whole size, and would shuffle all trips to join them.
        """
        added, corrected = (load_table(self.spark, f"{self.path}/change={kind}", STORED, self.path)
                            for kind in ("new", "corrected"))
        return added, corrected

    def trips(self, since: datetime.date | None = None, upto: int | None = None) -> DataFrame:
        """One row per trip, with its arrival; ``upto`` leaves out later micro-batches.

        ``since`` keeps trips that arrived on that UTC day or later. Of those added earlier nothing is read.
        """
        added, corrected = self.added_and_corrected()
        if upto is not None:
            added, corrected = (changes.where(F.col("epoch") <= upto) for changes in (added, corrected))
        trips = current(added, corrected)
        return trips if since is None else trips.where(F.col("arrived") >= F.lit(since))
