"""Small DataFrame helpers of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows measured together; what is derived from a text can take several times its memory.
ROWS_AT_ONCE = 2000

#: Bytes that Spark hands to Python at a time. Its own limit counts rows only, and a batch of many texts is so large that
#: its memory is taken from the system and given back each time, which can cost more than the work on the texts.
BATCH_BYTES = 4 << 20

Columns = dict[str, "np.ndarray | pa.Array"]


def limit_batches(spark: SparkSession) -> None:
    """Limits the session's Arrow batches to ``BATCH_BYTES``, unless it has a limit of its own."""
    option = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(option, None) is None:
        spark.conf.set(option, str(BATCH_BYTES))


def packed(columns: list[str]) -> Column:
    """The given columns as one, ``_others``, so that none has the name of a column that is computed beside them."""
    return (F.struct(*(f"`{c}`" for c in columns)) if columns else F.lit(0)).alias("_others")


def unpacked(columns: list[str], *beside: str) -> list[Column]:
    """The given columns out of ``_others``, but for those that were left ``beside`` it."""
    return [F.col(f"`{c}`" if c in beside else f"_others.`{c}`").alias(c) for c in columns]


def with_measures(df: DataFrame, column: str, ddl: str, measure: Callable[[pa.Array], Columns]) -> DataFrame:
    """``df`` with the columns of ``ddl`` that ``measure`` derives from each batch of one column.

    An input column whose name is among the new ones is replaced.
    """
    new = StructType.fromDDL(ddl)
    kept = df.drop(*(name for name in new.names if name != column))
    schema = StructType(kept.schema.fields + new.fields)
    arrow = to_arrow_schema(new)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            found = measure(batch.column(column))
            added = [pa.array(found[f.name], f.type) if not isinstance(found[f.name], pa.Array) else found[f.name]
                     for f in arrow]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.names)

    return kept.mapInArrow(run, schema)


def strings(texts: pa.Array, at_once: int = 256) -> Iterator[str]:
    """The texts one after the other, of which only a few are Python strings at a time; null as empty."""
    for first in range(0, len(texts), at_once):
        for text in texts.slice(first, at_once).to_pylist():
            yield text or ""


def joined(parts: list[Columns]) -> Columns:
    """The columns of consecutive slices, put together."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The consecutive rows with the same whole-number keys, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(key).to_numpy() for key in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if held and tuple(values[:, low]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = tuple(values[:, low])
    if held:
        yield pa.Table.from_batches(held)
