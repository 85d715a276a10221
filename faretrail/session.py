"""Session settings and the shared work folder.

``build_session`` gives the settings the jobs are tuned for: adaptive query
execution (runtime coalescing of shuffle partitions, skew-join splitting,
broadcast conversion from measured sizes), UTC session time and no web UI.

Jobs that write intermediate tables, serving folders or streaming
checkpoints put them under the folder named by ``spark.checkpoint.dir``, the
shared location the cluster provides for reliable checkpoints. Where it is unset,
they use a folder in the warehouse, which executors share as well.
"""

from __future__ import annotations

import atexit
import uuid

from py4j.protocol import Py4JError, Py4JNetworkError
from pyspark.sql import DataFrame, SparkSession

#: State of streams: on disk, since it has a row for every trip; saved as changes; without a look-up for each row that
#: only serves to count them.
_STATE = "spark.sql.streaming.stateStore"
STATE_CONF = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **STATE_CONF,
}


def build_session(master: str | None = None, app_name: str = "faretrail", **conf: str) -> SparkSession:
    """Create or reuse a session with the package's recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def set_state_store(spark: SparkSession) -> None:
    """Gives streams of this session the settings of ``STATE_CONF``, but for those that it has set itself."""
    for option, value in STATE_CONF.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``, else one in the warehouse."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work").rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/faretrail/{job}/{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process wrote, in whatever file system it is."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    try:
        if spark.sparkContext._jsc is not None:
            remove_folder(spark, path)
    except (Py4JError, Py4JNetworkError, ConnectionError):
        pass  # the session ended first; the shared folder is then the cluster's to clear


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so later steps don't compute it again.

    It survives the loss of executors, and is removed when the process ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    atexit.register(_remove_at_exit, spark, path)
    return spark.read.schema(df.schema).parquet(path)
