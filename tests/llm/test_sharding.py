"""Shards: equal sizes, gapless slots, and hot keys divided."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import faretrail.llm.sharding as sharding


@pytest.mark.parametrize("n, hot", [(0, 0), (3, 0), (6000, 0), (6000, 3000)])
def test_shards(spark, n, hot):
    pick = random.Random(n + hot)
    rows = [(i, 5 if i < hot else pick.randrange(n // 2), pick.randint(8, 4000)) for i in range(n)] + ([(None, None, None)] * 2 if n > 3 else [])
    table = spark.createDataFrame(rows, "id long, key long, size long").withColumns({"slot": F.lit("clash"), "_key": F.lit("own")})
    got = sharding.in_shards(table, 7, F.col("key"), F.col("id"), F.col("size")).collect()
    assert {r._key for r in got} <= {"own"}
    assert Counter((r.id, r.key, r["size"]) for r in got) == Counter(rows)
    slots, sums, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sums[r.shard] += r["size"] or 0
        homes[r.key].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if n > 3:
        mean = sum(sums.values()) / 7
        assert len(sums) == 7 and max(abs(s - mean) for s in sums.values()) < 0.02 * mean
        assert all(len(home) == 1 for key, home in homes.items() if key != 5) and len(homes[5]) <= max(1, 7 * (hot > 0))


def test_written_shards(spark, tmp_path):
    table = spark.range(1000).withColumn("size", F.lit(8))
    sharding.write_shards(sharding.in_shards(table, 4, F.xxhash64("id"), F.col("id"), F.col("size")), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().where("count = 250").count() == 4
