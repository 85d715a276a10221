"""Shards of near-equal size by sampled splitters.

Keys are drawn with a chance in proportion to their record's size, so their quantiles part the records
into ranges of like size. Each range is then summed exactly, which places every record on one line of
bytes, and the shards are equal pieces of that line. A range never depends on how often a key occurs: a key
with too many records is divided further by the records' ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.llm.frames import packed, unpacked
from faretrail.session import saved

#: Ranges that a shard is made of, at least, and the most bytes of a range on average.
RANGES_PER_SHARD, RANGE_BYTES = 8, 1 << 32
SAMPLES_PER_RANGE = 40
#: Records with equal keys stay in one shard up to this share of a shard's size.
WHOLE_GROUP = 0.01
_LOWEST = -(2**63)

Bound = tuple[int, int]


def _drawn(rows: DataFrame, bytes_per_sample: float) -> DataFrame:
    """Rows drawn by a hash of key and id, each with a chance in proportion to its size."""
    chance = F.pmod(F.xxhash64("_key", "_id", F.lit("draw")), F.lit(1 << 32)) / float(1 << 32)
    return rows.where(chance < F.col("_size") / bytes_per_sample)


def _splitters(samples: list[Bound], ranges: int) -> list[Bound]:
    """Quantiles of the samples. A key is divided by id only where it spans more than one range."""
    samples = sorted(samples)
    chosen = sorted({samples[len(samples) * k // ranges] for k in range(1, ranges)} if samples else ())
    return [b if k and chosen[k - 1][0] == b[0] else (b[0], _LOWEST) for k, b in enumerate(chosen)]


def _range_of(bounds: list[Bound]) -> Column:
    """How many bounds are not above a row's (key, id), found in two steps of like length."""
    step = max(1, int(len(bounds) ** 0.5))
    kind = "array<struct<k: bigint, i: bigint>>"
    literal = lambda part: F.array(*(F.struct(F.lit(k).alias("k"), F.lit(i).alias("i")) for k, i in part)).cast(kind)
    mine = F.struct(F.col("_key").alias("k"), F.col("_id").alias("i"))
    below = lambda among: F.size(F.filter(among, lambda b: b <= mine))
    group = below(literal(bounds[step - 1 :: step]))
    parts = F.array(*(literal(bounds[k : k + step - 1]) for k in range(0, len(bounds) + 1, step)))
    return group * step + below(F.get(parts, group))


def in_shards(rows: DataFrame, shards: int, key: Column, id: Column, size: Column) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (the place in it, gapless from 0).

    Shards have equal sums of ``size``, but for the record or the small group of equal keys at their edge.
    A null key or id sorts lowest, a null size counts as 0, and rows that are equal in all three are ranked
    in any order. Fewer records than shards leave some shards empty. Existing columns of the new names
    are replaced.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    lowest = lambda c: F.coalesce(c.cast("long"), F.lit(_LOWEST))
    rows = rows.select(lowest(key).alias("_key"), lowest(id).alias("_id"), F.coalesce(size.cast("long"), F.lit(0)).alias("_size"), packed(columns))
    total = rows.agg(F.sum("_size")).first()[0] or 1
    ranges = max(shards * RANGES_PER_SHARD, total // RANGE_BYTES)
    bytes_per_sample = total / (ranges * SAMPLES_PER_RANGE)
    draw = lambda among, each: [(r._key, r._id) for r in _drawn(among, each).select("_key", "_id").toLocalIterator()]
    bounds = _splitters(draw(rows, bytes_per_sample), ranges)
    while True:
        placed = rows.withColumn("_range", _range_of(bounds))
        sums = placed.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("n"),
                                            F.min(F.struct("_key", "_id")).alias("low"), F.max(F.struct("_key", "_id")).alias("high"))
        sums = saved(sums, "ranges")
        overfull = [r._range for r in sums.where((F.col("bytes") > 3 * total / ranges) & (F.col("low") < F.col("high"))).collect()]
        more = draw(placed.where(F.col("_range").isin(overfull)), bytes_per_sample * SAMPLES_PER_RANGE / 2) if overfull else []
        divided = sorted({*bounds, *more})
        if len(divided) == len(bounds):
            break
        bounds = divided

    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in ("bytes", "n")))
    order = Window.partitionBy("_range").orderBy("_key", "_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = placed.withColumns({
        "_end": F.sum("_size").over(upto),
        "_place": F.row_number().over(order),
        "_group": F.sum("_size").over(Window.partitionBy("_range", "_key")),
        "_group_end": F.sum("_size").over(Window.partitionBy("_range").orderBy("_key")),
    }).join(offsets, "_range")
    whole = F.col("_group") <= WHOLE_GROUP * total / shards
    middle = F.col("_bytes") + F.when(whole, F.col("_group_end") - F.col("_group") / 2).otherwise(F.col("_end") - F.col("_size") / 2)
    line = saved(line.select("_others", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
                             (F.col("_n") + F.col("_place") - 1).alias("_place")), "shards")
    first = line.groupBy("shard").agg(F.min("_place").alias("_first"))
    return line.join(F.broadcast(first), "shard").select(*unpacked(columns), "shard", (F.col("_place") - F.col("_first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder for each shard, its records in the order of their slots."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
