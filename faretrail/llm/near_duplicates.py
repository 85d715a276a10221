"""Near-duplicate documents: set sketches find the candidates, full shingle sets confirm every link.

Texts with the same shingle set are one class from the start. Bands of the sketches put similar classes
into candidate groups; the texts of a group then meet in one task, or in one task for each pair of blocks
where the group is large, and are compared in full. Only a spanning star of the confirmed links leaves a
task, so neither links nor candidates are ever listed pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.llm.components import connected_components
from faretrail.llm.frames import Columns, groups, joined, with_measures
from faretrail.llm.sketch import band_keys, sketches
from faretrail.llm.text import FOLDED, SPACED_WORD, RangeHash, TextSlice, mixed, text_slices, windows, words
from faretrail.session import saved

SHINGLE_WORDS = 5
#: Coordinates of a sketch, and the greatest probability that its bands miss a pair that is just similar enough.
BINS, MISSED = 288, 2e-5
#: Texts of a block, and their shingles, on average at most; two blocks are compared at a time.
BLOCK, BLOCK_SHINGLES = 1000, 1 << 20


def shingle_sets(part: TextSlice, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (row, hash) pairs in row order.

    A text of fewer words than a shingle has its whole sequence of words as its only one.
    """
    found = words(part, SPACED_WORD, FOLDED)
    keys, at = windows(found, size)
    rows = found.rows[at]
    counts = np.bincount(found.rows, minlength=part.rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        ends = np.cumsum(counts)[short]
        whole = RangeHash(found.hashes)(ends - counts[short], ends)
        rows, keys = np.concatenate([rows, short]), np.concatenate([keys, whole])
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], keys[new]


def bands_for(percent: int) -> int:
    """The fewest bands that find pairs of this similarity: 36 of 8 coordinates for 85, 48 of 6 for 80."""
    for width in range(BINS, 1, -1):
        if (1 - (percent / 100) ** width) ** (BINS // width) <= MISSED:
            return BINS // width
    return BINS


def set_measures(texts: pa.Array, n_bands: int) -> Columns:
    """Each text's set size, a 128-bit key of its set, and the band keys of its sketch."""
    parts = []
    for part in text_slices(texts):
        rows, keys = shingle_sets(part)
        first = np.searchsorted(rows, np.arange(part.rows + 1))
        total = lambda x: np.diff(np.concatenate([[np.uint64(0)], np.cumsum(x)])[first])
        parts.append({
            "n_shingles": np.diff(first),
            "set_a": total(mixed(keys, 21)).view(np.int64),
            "set_b": total(mixed(keys, 22)).view(np.int64),
            "bands": band_keys(sketches(rows, keys, part.rows, BINS), n_bands).view(np.int64),
        })
    found = joined(parts)
    bands = found["bands"]
    offsets = np.arange(len(bands) + 1, dtype=np.int32) * n_bands
    return found | {"bands": pa.ListArray.from_arrays(offsets, bands.ravel())}


def similar(rows: np.ndarray, keys: np.ndarray, n_rows: int, percent: int) -> np.ndarray:
    """For each set the first one that it is linked to, directly or through others."""
    sizes = np.bincount(rows, minlength=n_rows).astype(np.float32)
    _, shingle, count = np.unique(keys, return_inverse=True, return_counts=True)
    rank = np.cumsum(count > 1) - 1
    shared = count[shingle] > 1
    rows, columns = rows[shared], rank[shingle[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    both = np.zeros((n_rows, n_rows), np.float32)
    width = 2048
    for low in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [low, low + width])
        has, at = np.unique(rows[a:b], return_inverse=True)
        block = np.zeros((len(has), width), np.float32)
        block[at, columns[a:b] - low] = 1
        both[np.ix_(has, has)] += block @ block.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    linked[np.diag_indices(n_rows)] = True
    label = np.arange(n_rows)
    while True:
        least = np.where(linked, label[None, :], n_rows).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the similar texts of each cell; members has cell, id and text."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "cell"):
            ids = group.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            sets = [(rows + part.first, keys) for part in text_slices(group.column("text"))
                    for rows, keys in [shingle_sets(part)]]
            rows, keys = (np.concatenate(x) for x in zip(*sets))
            first = ids[order][similar(place[rows], keys, len(ids), percent)]
            far = first != ids[order]
            yield pa.RecordBatch.from_arrays([pa.array(ids[order][far]), pa.array(first[far])], names=["a", "b"])

    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of 5-word shingles (A to Z folded, words parted by white
    space) share at least ``percent`` of their union. ``component_id`` is the least id reachable over
    links, and ``kept`` marks the document that has it. Null, empty and blank texts are linked with
    nothing. A row with a null id never names a component: it is kept only if nothing else has its text.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sets = saved(with_measures(docs, "text", "n_shingles long, set_a long, set_b long, bands array<long>",
                               partial(set_measures, n_bands=bands_for(percent))).drop("text"), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    classes = saved(sets.where("n_shingles > 0").groupBy(*key).agg(
        F.min("id").alias("first"), F.min_by("bands", "id").alias("bands")).where("first IS NOT NULL"), "classes")

    banded = classes.select("first", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first").alias("a"), F.max("first").alias("last")).where("a < last")
    candidates = banded.join(shared.select("band", "a"), "band").select("a", F.col("first").alias("b"))
    alike = connected_components(candidates)

    sizes = alike.join(classes.select(F.col("first").alias("id"), "n_shingles"), "id")
    blocks = sizes.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = alike.join(blocks, "component").withColumn("block", block).select(
        "id", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
            "component", F.least("block", other), F.greatest("block", other)))).alias("cell"))
    links = confirmed_links(docs.join(members.hint("merge"), "id"), percent)
    found = connected_components(links).withColumnRenamed("id", "first")

    reached = classes.drop("bands").join(found, "first", "left")
    component = F.coalesce("component", "first", "id")
    return sets.drop("bands").join(reached, key, "left").select(
        F.col("id").alias(id), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))
