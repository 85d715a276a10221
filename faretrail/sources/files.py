"""How many files a table's parts get."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_FILE = 2_000_000


def sized_files(df: DataFrame, parts: list[str], rows: int = ROWS_PER_FILE) -> DataFrame:
    """``df`` dealt so that each combination of ``parts`` is written as files of about ``rows`` rows.

    A small part becomes one file however many tasks made its rows, and a large one is spread over as many tasks
    as it has files. The files are numbered, and each number is a task of its own, so no task writes several files
    while others have none. ``df`` is read twice; the sizes, one row for each part, pass through the driver.
    """
    names = [f"_part_{i}" for i in range(len(parts))]
    sizes = df.groupBy(*(F.col(part).alias(name) for part, name in zip(parts, names))).agg(
        F.ceil(F.count("*") / rows).cast("int").alias("_files"))
    found = sizes.toArrow()
    *first, tasks = accumulate(found.column("_files").to_pylist(), initial=0)
    found = found.append_column("_first", pa.array(first, pa.int32()))
    sizes = df.sparkSession.createDataFrame(found, sizes.schema.add("_first", "integer"))
    same = [F.col(part).eqNullSafe(F.col(name)) for part, name in zip(parts, names)]
    file = F.col("_first") + F.pmod(F.xxhash64(*df.columns), F.col("_files")).cast("int")
    return df.join(sizes, same).withColumn("_file", file).repartitionById(max(tasks, 1), "_file").select(df.columns)
