"""Running (prefix) aggregates over an ordered key without a single-partition window.

A window ordered over the whole table runs in one task. Here the keys are
cut into blocks of consecutive values: a window per block gives the running
value inside it (each block is one bounded task), and a window over the
per-block totals, one row per block, carries the value across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def exclusive_running_max(
    df: DataFrame, order: str, value: str, name: str = "prior_max", block: int = BLOCK
) -> DataFrame:
    """Add ``name``: the greatest ``value`` over rows with a smaller ``order`` (null for the first).

    ``order`` must be an integer key, unique per row.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    inner = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_within", F.max(value).over(inner))
    totals = blocked.groupBy("_block").agg(F.max(value).alias("_block_max"))
    across = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_block", F.max("_block_max").over(across).alias("_carried"))
    return (
        within.join(carried, "_block")
        .withColumn(name, F.greatest("_within", "_carried"))
        .drop("_block", "_within", "_carried")
    )
