"""Benchmark decontamination: which documents contain passages of benchmark items, word for word.

An item is cut into windows of consecutive words. Any text that contains a window contains its rarest
word, so only that word is looked up in the documents; the place it has in the window gives the one place
where the window could begin, the ends of the document bound it, and the full run of words is compared
there. Word frequencies come from all documents. Items go to the executors in blocks of bounded size, so a
benchmark of any size works with the same memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faretrail.llm.text import FOLDED, LETTER_WORD, RangeHash, Words, covered, text_slices, words
from faretrail.session import saved

WINDOW_WORDS = 10
#: UTF-8 bytes of item text in a block.
BLOCK_BYTES = 16 << 20
FOUND = "n_words long, hits array<long>, items array<string>"


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


class Windows(NamedTuple):
    """The windows of a block of items, ready to be looked up by their rarest word."""

    names: np.ndarray  # of the items
    lead: np.ndarray  # rarest words, sorted
    first: np.ndarray  # where the forms of each begin, and the end of the last
    offset: np.ndarray  # of each form: how far into the window the rarest word is
    length: np.ndarray  # and how many words the window has
    window: np.ndarray  # hashes of windows, sorted
    item: np.ndarray  # where each window is from


def item_words(texts: list[str]) -> Words:
    """The words of all items of a block, with the item each is from."""
    parts = [w._replace(rows=w.rows + p.first) for p in text_slices(pa.array(texts, pa.string()))
             for w in [words(p, LETTER_WORD, FOLDED)]]
    return Words(*(np.concatenate(x) for x in zip(*parts))) if parts else words(
        next(text_slices(pa.array([""]))), LETTER_WORD, FOLDED)


def item_windows(names: list[str], found: Words, frequency: dict[int, int], size: int) -> Windows:
    """All windows of a block of items. An item shorter than a window is one window."""
    counts = np.bincount(found.rows, minlength=len(names))
    length = np.minimum(counts, size)
    n = np.where(counts > 0, counts - length + 1, 0)
    item = np.repeat(np.arange(len(names)), n)
    start, length = _ranges(np.cumsum(counts) - counts, n), length[item]
    rarity = np.array([frequency.get(word, 0) for word in found.hashes.tolist()], np.float64)
    offset, least = np.zeros(len(start), np.int64), np.full(len(start), np.inf)
    for k in range(size):
        inside = k < length
        value = np.where(inside, rarity[np.where(inside, start + k, 0)] if len(rarity) else np.inf, np.inf)
        offset[value < least], least = k, np.minimum(value, least)
    lead = found.hashes[start + offset]
    forms = np.unique(np.rec.fromarrays([lead, offset, length], names="lead,offset,length"))
    distinct, first = np.unique(forms.lead, return_index=True)
    window = RangeHash(found.hashes)(start, start + length)
    order = np.argsort(window, kind="stable")
    return Windows(np.array(names, object), distinct, np.append(first, len(forms)), np.array(forms.offset),
                   np.array(forms.length), window[order], item[order])


def occurrences(found: Words, index: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of the index occur among words: first word, end, and the index's range of entries."""
    nothing = np.zeros(0, np.int64)
    if not len(index.lead) or not len(found.hashes):
        return nothing, nothing, nothing, nothing
    bits = np.zeros(1 << 22, bool)
    bits[index.lead >> np.uint64(42)] = True
    at = np.flatnonzero(bits[found.hashes >> np.uint64(42)])
    place = np.minimum(np.searchsorted(index.lead, found.hashes[at]), len(index.lead) - 1)
    same = index.lead[place] == found.hashes[at]
    at, place = at[same], place[same]
    n = index.first[place + 1] - index.first[place]
    form = _ranges(index.first[place], n)
    start = np.repeat(at, n) - index.offset[form]
    end = start + index.length[form]
    row = np.repeat(found.rows[at], n)
    fits = (start >= 0) & (end <= len(found.rows))
    fits[fits] = (found.rows[start[fits]] == row[fits]) & (found.rows[end[fits] - 1] == row[fits])
    start, end = start[fits], end[fits]
    window = RangeHash(found.hashes)(start, end)
    low, high = (np.searchsorted(index.window, window, side) for side in ("left", "right"))
    there = high > low
    return start[there], end[there], low[there], high[there]


def word_frequency(docs: DataFrame, text: str, vocabulary: np.ndarray) -> dict[int, int]:
    """How often all documents together use each word of a block of items."""
    shared = docs.sparkSession.sparkContext.broadcast(np.unique(vocabulary))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known), np.int64)
        bits = np.zeros(1 << 22, bool)
        bits[known >> np.uint64(42)] = True
        for batch in batches:
            for part in text_slices(batch.column(0)):
                hashes = words(part, LETTER_WORD, FOLDED).hashes
                hashes = hashes[bits[hashes >> np.uint64(42)]]
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                total += np.bincount(place[known[place] == hashes], minlength=len(known))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known[used].view(np.int64)), pa.array(total[used])], names=["word", "n"])

    if not len(vocabulary):
        return {}
    counted = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word & (2**64 - 1): row.n for row in counted.toLocalIterator()}


def _with_block(docs: DataFrame, text: str, index: Windows, known: bool) -> DataFrame:
    """``docs`` with the hits and items of one block added to those already there."""
    schema = docs.schema if known else StructType(docs.schema.fields + StructType.fromDDL(FOUND).fields)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            n = batch.num_rows
            hits = batch.column("hits").to_pylist() if known else [[] for _ in range(n)]
            items = batch.column("items").to_pylist() if known else [[] for _ in range(n)]
            totals = np.zeros(n, np.int64)
            for part in text_slices(batch.column(text)):
                found = words(part, LETTER_WORD, FOLDED)
                counts = np.bincount(found.rows, minlength=part.rows)
                totals[part.first : part.first + part.rows] = counts
                first = np.cumsum(counts) - counts
                start, end, low, high = occurrences(found, index)
                hit = np.flatnonzero(covered(len(found.rows), start, end))
                rows = found.rows[hit]
                for row in np.unique(rows).tolist():
                    inside = hit[np.searchsorted(rows, row) : np.searchsorted(rows, row, "right")] - first[row]
                    hits[part.first + row] = np.union1d(hits[part.first + row], inside).astype(np.int64)
                pairs = np.unique(np.stack([np.repeat(found.rows[start], high - low), index.item[_ranges(low, high - low)]]), axis=1)
                for row, item in pairs.T.tolist():
                    if index.names[item] is not None:
                        items[part.first + row].append(index.names[item])
            kept = [c for name, c in zip(batch.schema.names, batch.columns) if name not in ("n_words", "hits", "items")]
            added = [pa.array(totals), pa.array(hits, pa.list_(pa.int64())), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*kept, *added], names=schema.names)

    return docs.mapInArrow(look, schema)


def benchmark_overlap(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, with A to Z folded.
    ``hits`` lists the positions of the words that lie in an occurrence of any window of ``size`` words of
    an item (of the whole item where that is shorter), and ``items`` the ids of those items in order. A
    null or empty text has no words; an item without words has no windows; an item with a null id marks
    words but is not listed. Input columns named like the new ones are replaced.
    """
    docs = docs.drop("n_words", "hits", "items")
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        found = item_words([row.text for row in part])
        frequency = word_frequency(docs, text, found.hashes)
        index = item_windows([row.id for row in part], found, frequency, size)
        docs = _with_block(docs, text, index, known=block > 0)
        if block < blocks - 1:
            docs = saved(docs, "overlap")
    return docs
