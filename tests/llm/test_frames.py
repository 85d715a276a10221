"""How texts reach Python."""

from __future__ import annotations

import pyarrow as pa

from faretrail.llm.frames import BATCH_BYTES, limit_batches

OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_batches_are_limited_by_bytes_and_lose_no_row(spark):
    before = spark.conf.get(OPTION, None)
    try:
        spark.conf.unset(OPTION)
        limit_batches(spark)
        texts = spark.range(0, 300, 1, 1).selectExpr("id", "repeat('x', 100000) AS text")
        sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows], "size": [b.nbytes]}) for b in batches)
        found = texts.mapInArrow(sizes, "n long, size long").collect()
        assert sum(row.n for row in found) == 300 and max(row.size for row in found) < 2 * BATCH_BYTES

        spark.conf.set(OPTION, "12345")
        limit_batches(spark)
        assert spark.conf.get(OPTION) == "12345"
    finally:
        spark.conf.unset(OPTION) if before is None else spark.conf.set(OPTION, before)
