"""Removal of long strings that repeat across or within documents, byte for byte.

Every string of 100 bytes has an anchor: the place in it whose next 32 bytes hash lowest. Equal strings have
equal anchors, so strings part by anchor into groups that share nothing, and the strings with one anchor in
one place lie in one short stretch of text. A stretch that equals an earlier one is a repeat as a whole. Only
where stretches with the same anchor differ, at the edges of copied passages, do their suffixes have to be
sorted: by difference cover, group by group, after which equal strings are neighbours. Where a passage is in so
many documents that its edges are too many to sort in one task, their strings part further, by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.llm.suffixes import suffix_array
from faretrail.llm.text import EXACT, RangeHash, covered, text_slices
from faretrail.session import saved

LENGTH, ANCHOR = 100, 32
#: Bytes of stretches whose suffixes are sorted together.
SORTED_AT_ONCE = 1 << 19
#: Different stretches of one anchor, each under 170 bytes, that are still sorted together.
SORTED_KINDS = 2000
#: Anchors taken as frequent, after a look at one document in ``LOOK``, and the parts that each of their stretches is dealt in.
FREQUENT, LOOK, PARTS = 1000, 64, 64

STRETCH = "anchor long, stretch long, doc long, low int, high int, repeat boolean"
_NAMES = ["anchor", "stretch", "doc", "low", "high", "repeat"]
EDGE = "anchor long, string long, doc long, low int, high int, repeat boolean, bytes binary"
_EDGE_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary())
_EDGE_NAMES = ["anchor", "string", "doc", "low", "high", "repeat", "bytes"]


def _anchors(ranges: RangeHash, n: int) -> np.ndarray:
    """For the string that begins at each place, where its anchor is; of equal hashes the first."""
    place = np.arange(n - ANCHOR + 1, dtype=np.int32)
    least = (ranges(place, place + ANCHOR) >> np.uint64(32)).astype(np.uint32)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        right = least[step:] < least[:-step]
        least = np.where(right, least[step:], least[:-step])
        place = np.where(right, place[step:], place[:-step])
        width += step
    return place


def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each text. Those that equal an earlier one of the same slice are settled at once."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for part in text_slices(batch.column(1)):
            n = len(part.data)
            if n < LENGTH:
                continue
            ranges = RangeHash(EXACT[part.data])
            anchor = _anchors(ranges, n)
            end = np.repeat(part.bounds[1:], np.diff(part.bounds))[: len(anchor)]
            start = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= end)
            if not len(start):
                continue
            at = anchor[start]
            new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1)]))
            low, high, at = start[new], start[np.append(new[1:], len(start)) - 1] + LENGTH, at[new].astype(np.int64)
            row = np.searchsorted(part.bounds, low, "right") - 1
            doc, text = ids[row + part.first], ranges(low, high)
            order = np.lexsort((low, doc, text))
            again = np.zeros(len(low), bool)
            again[order[1:]] = text[order[1:]] == text[order[:-1]]
            base = part.bounds[row]
            yield pa.RecordBatch.from_arrays([
                pa.array(ranges(at, at + ANCHOR).view(np.int64)), pa.array(text.view(np.int64)), pa.array(doc),
                pa.array((low - base).astype(np.int32)), pa.array((high - base).astype(np.int32)), pa.array(again)], names=_NAMES)


def settled(frequent: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds repeats, and the first of each kind of stretch whose anchor has several kinds (``repeat`` is false).

    Rows come sorted by anchor, stretch and place, so one row has to be remembered, however many there are. An
    anchor of ``frequent`` may have more kinds in other tasks, so the first of each of its kinds is always given.
    """
    return lambda batches: _settled(batches, frequent)


def _settled(batches: Iterable[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    last: pa.RecordBatch | None = None  # the first stretch of its kind, whose anchor may go on
    pending = False  # whether that anchor had another kind before
    for batch in batches:
        if not batch.num_rows:
            continue
        joined = pa.Table.from_batches([last, batch] if last is not None else [batch]).combine_chunks().to_batches()[0]
        anchor, kind, known = (joined.column(k).to_numpy(zero_copy_only=False) for k in (0, 1, 5))
        same_anchor = np.concatenate([[False], anchor[1:] == anchor[:-1]])
        first = ~(same_anchor & np.concatenate([[False], kind[1:] == kind[:-1]]))
        firsts = np.flatnonzero(first)
        follows = anchor[firsts[1:]] == anchor[firsts[:-1]]
        several = np.concatenate([[pending], follows]) | np.concatenate([follows, [False]]) | np.isin(anchor[firsts], frequent)
        keep = ~first
        keep[firsts[:-1]] = several[:-1]
        keep |= known
        repeat = ~first | known
        held = int(firsts[-1])
        keep[held] = False
        yield _chosen(joined, np.flatnonzero(keep), repeat)
        last, pending = joined.slice(held, 1), bool(several[-1])
    if last is not None and pending:
        yield _chosen(last, np.zeros(1, np.int64), np.zeros(1, bool))


def _chosen(rows: pa.RecordBatch, at: np.ndarray, repeat: np.ndarray) -> pa.RecordBatch:
    taken = rows.take(pa.array(at))
    return pa.RecordBatch.from_arrays([*taken.columns[:5], pa.array(repeat[at])], names=_NAMES)


def repeated_strings(pieces: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """The strings of (document, offset, bytes) pieces that also begin earlier, as (document, start, end)."""
    data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    sizes = np.array([len(p[2]) for p in pieces])
    first = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(len(data)) - first[piece]
    doc, start = np.array([p[0] for p in pieces])[piece], np.array([p[1] for p in pieces])[piece] + inside
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[inside[order] + LENGTH <= sizes[piece[order]]]
    prefix = RangeHash(EXACT[data])(order, order + LENGTH)
    group = np.cumsum(np.concatenate([[True], prefix[1:] != prefix[:-1]])) if len(order) else order
    by_place = np.lexsort((start[order], doc[order], group))
    order, group = order[by_place], group[by_place]
    later = order[1:][group[1:] == group[:-1]]
    later = later[np.lexsort((start[later], doc[later]))]
    cut = np.flatnonzero(np.concatenate([[True], (doc[later][1:] != doc[later][:-1]) | (start[later][1:] > start[later][:-1] + LENGTH)])) if len(later) else later
    ends = np.append(cut[1:], len(later)) - 1 if len(later) else later
    yield from zip(doc[later[cut]].tolist(), start[later[cut]].tolist(), (start[later[ends]] + LENGTH).tolist())


def _edge_rows(*columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _EDGE_TYPES)], names=_EDGE_NAMES)


def single_strings(pieces: list[tuple[int, int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    """The strings of (anchor, document, offset, bytes) pieces by their hashes.

    Those that equal an earlier one of these pieces are settled at once, as runs that are dealt by document.
    """
    sizes = np.array([len(p[3]) for p in pieces])
    counts = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[piece] + inside
    string = RangeHash(EXACT[np.frombuffer(b"".join(p[3] for p in pieces), np.uint8)])(at, at + LENGTH).view(np.int64)
    anchor, doc, low = (np.array([p[k] for p in pieces], np.int64)[piece] for k in range(3))
    low += inside
    order = np.lexsort((low, doc, string, anchor))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (string[order[1:]] == string[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
    new = np.flatnonzero(~again)
    yield _edge_rows(anchor[new], string[new], doc[new], low[new], low[new] + LENGTH, np.zeros(len(new), bool), pa.nulls(len(new)))
    on = again[1:] & again[:-1] & (piece[1:] == piece[:-1])  # the run goes on
    first, last = np.flatnonzero(again & ~np.append(False, on)), np.flatnonzero(again & ~np.append(on, False))
    yield _edge_rows(doc[first], low[first], doc[first], low[first], low[last] + LENGTH, np.ones(len(first), bool), pa.nulls(len(first)))


def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each text with their bytes; of anchors with too many kinds to sort, the single strings."""
    held, size = [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            out = []
            for row in batch.slice(k, 256).to_pylist():
                raw = row["text"].encode()
                for s in row["parts"]:
                    part = raw[s["low"] : s["high"]]
                    if s["many"]:
                        held.append((s["anchor"], row["doc"], s["low"], part))
                        size += len(part)
                    else:
                        out.append((s["anchor"], None, row["doc"], s["low"], s["high"], False, part))
                if size >= SORTED_AT_ONCE:
                    yield from single_strings(held)
                    held, size = [], 0
            if out:
                yield _edge_rows(*zip(*out))
    if held:
        yield from single_strings(held)


def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeats among the rows of ``edges``, which come sorted by anchor, string and place.

    Of single strings only the last has to be remembered; stretches are held until there are enough to sort.
    """
    names, kinds = ["doc", "low", "high"], (pa.int64(), pa.int32(), pa.int32())

    def result() -> pa.RecordBatch:
        found = list(zip(*repeated_strings(held))) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, kinds)], names=names)

    held, size, last = [], 0, None
    before = np.zeros((2, 0), np.int64)
    for batch in batches:
        single = batch.filter(pc.is_null(batch.column("bytes")))
        if single.num_rows:
            keys = np.stack([single.column(k).to_numpy() for k in ("anchor", "string")])
            known = np.concatenate([before, keys], axis=1)
            same = (known[:, 1:] == known[:, :-1]).all(axis=0)
            again = np.concatenate([np.zeros(len(keys[0]) - len(same), bool), same])
            again |= single.column("repeat").to_numpy(zero_copy_only=False)
            yield single.select(names).filter(pa.array(again))
            before = keys[:, -1:]
        whole = batch.filter(pc.is_valid(batch.column("bytes")))
        for anchor, doc, low, part in zip(*(whole.column(k).to_pylist() for k in ("anchor", "doc", "low", "bytes"))):
            if size >= SORTED_AT_ONCE and anchor != last:
                yield result()
                held, size = [], 0
            held.append((doc, low, part))
            size += len(part)
            last = anchor
    if held:
        yield result()


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            out = []
            some = batch.slice(k, 256)
            for doc, text, parts in zip(some.column("doc").to_pylist(), some.column("text").to_pylist(), some.column("parts")):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                low, high = (parts.values.field(c).to_numpy() if parts.is_valid else np.zeros(0, int) for c in (0, 1))
                gone = covered(len(raw), low, high)
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
                kept = raw[~gone].tobytes()
                out.append((doc, len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)


def _frequent_anchors(docs: DataFrame) -> list[int]:
    """The most frequent anchors in some of the documents; all that hold a notable share of all stretches are there."""
    some = docs.where(F.pmod(F.xxhash64("doc"), F.lit(LOOK)) == 0).mapInArrow(stretches, STRETCH)
    counts = some.groupBy("anchor").count().where("count > 1").orderBy(F.col("count").desc(), "anchor").limit(FREQUENT)
    return [row.anchor for row in counts.collect()]


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``place``, which tells rows with the same id apart and rises with the id; null where that is null."""
    rows = docs.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("doc", "row").sortWithinPartitions("doc", "row")
    place = F.monotonically_increasing_id()
    return saved(rows.withColumn("place", F.when(F.col("doc").isNotNull(), place)).drop("row"), "numbered_texts")


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the bytes that stay when every repeated string of ``LENGTH`` bytes is removed.

    A string repeats if it also begins earlier: in a document with a smaller id, or further left in the
    same one. Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and
    ``kept``, which may end within a character. A null text has no bytes. Of rows with the same id one
    counts as earlier than the next, so of equal rows one keeps its text. Rows with a null id are left as
    they are and don't count as earlier.
    """
    docs = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    if docs.where("doc IS NOT NULL").groupBy("doc").count().where("count > 1").isEmpty():
        return _without_repeats(docs).withColumnRenamed("doc", id)
    docs = _numbered(docs)
    known = docs.where("place IS NOT NULL").select("place", F.col("doc").alias(id))
    found = _without_repeats(docs.select(F.col("place").alias("doc"), "text")).withColumnRenamed("doc", "place")
    return found.join(known, "place", "left").select(id, *(c for c in found.columns if c != "place"))


def _without_repeats(docs: DataFrame) -> DataFrame:
    """The same for (doc, text), whose ids are distinct or null.

    Stretches meet by anchor; those of frequent anchors first meet in parts by what they say, so that no task gets
    all rows of an anchor or of one stretch.
    """
    frequent = _frequent_anchors(docs.where("doc IS NOT NULL"))
    settle, often = settled(np.array(frequent, np.int64)), F.col("anchor").isin(frequent)
    order = ("anchor", "stretch", "doc", "low")
    part = F.xxhash64("anchor", "stretch", F.pmod(F.xxhash64("doc"), F.lit(PARTS)))
    found = docs.where("doc IS NOT NULL").mapInArrow(stretches, STRETCH)
    found = saved(found.repartition(F.when(often, part).otherwise(F.col("anchor"))).sortWithinPartitions(*order).mapInArrow(settle, STRETCH), "stretches")
    firsts = found.where(often & ~F.col("repeat")).repartition("anchor", "stretch").sortWithinPartitions(*order)
    found = found.where(~often | F.col("repeat")).unionAll(saved(firsts.mapInArrow(settle, STRETCH), "frequent_stretches"))

    mixed = found.where("NOT repeat").select("anchor", "doc", "low", "high")
    many = mixed.groupBy("anchor").count().where(F.col("count") > SORTED_KINDS).select("anchor", F.lit(True).alias("many"))
    parts = mixed.join(saved(many, "crowded_anchors"), "anchor", "left").groupBy("doc").agg(
        F.collect_list(F.struct("anchor", "low", "high", "many")).alias("parts"))
    left = docs.join(parts.hint("merge"), "doc").select("doc", "text", "parts").mapInArrow(edges, EDGE)
    more = left.repartition("anchor", "string").sortWithinPartitions("anchor", "string", "doc", "low").mapInArrow(
        compared, "doc long, low int, high int")

    spans = found.where("repeat").select("doc", "low", "high").unionAll(more)
    gone = spans.groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("parts"))
    return docs.join(gone.hint("merge"), "doc", "left").mapInArrow(
        _without, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
