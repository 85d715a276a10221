"""Ranked lexical search: the best documents for each item of a query table, by the terms that they share.

Documents are first reduced to the terms that some item has. Each task then orders its documents by their terms, the
most frequent first, so that documents with the same beginning share a path of a tree. A node knows the greatest
frequency of each term and the least length measure below it, which together bound all scores there. For each item
the tree is searched depth first, the most promising branch first, and branches that can't reach the best scores found
so far are left out. Only a task's best documents for each item go on to the final ranking.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.llm.frames import Columns, strings, with_measures
from faretrail.llm.tokens import TERMS, folded, word_parts
from faretrail.session import saved

BEST = 20
#: Items are searched in blocks of at most so many distinct terms; every block reads the documents once.
BLOCK_TERMS = 16_384
#: Documents of a leaf, and bytes of the table of frequencies behind one tree.
LEAF, TREE_BYTES = 64, 64 << 20


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in a text, of which only A to Z are folded."""
    counts: Counter[bytes] = Counter()
    for part in word_parts(folded(text), TERMS):
        counts.update(part)
    return counts


class Item(NamedTuple):
    """An item's terms as places in order of document frequency, and the weight of each times its repeats."""

    places: np.ndarray
    weights: np.ndarray


def parts_of_score(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a score; grows with its count and falls with the length measure."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


class TermTree:
    """Documents as a tree of shared beginnings; ``counts`` has a row for each document and a column for each term.

    Columns are in order of document frequency, so that frequent terms lie near the root. Children with few
    documents beside each other are held as one leaf, and steps without a branch are skipped.
    """

    def __init__(self, counts: np.ndarray, length: np.ndarray):
        packed = np.packbits(counts > 0, axis=1)
        # Documents that have a term come before those that lack it.
        self.order = np.argsort((~packed).view(f"V{packed.shape[1]}").ravel(), kind="stable") if len(packed) else np.arange(0)
        self.counts, self.length = counts[self.order], length[self.order]
        document, self._terms = np.nonzero(self.counts)
        self._first = np.searchsorted(document, np.arange(len(counts) + 1))
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow(0, len(counts))
        self.most = np.zeros((len(self.ranges), counts.shape[1]), counts.dtype)
        self.least = np.zeros(len(self.ranges), np.int64)
        for node in reversed(range(len(self.ranges))):
            if self.children[node]:
                self.most[node] = self.most[self.children[node]].max(axis=0)
                self.least[node] = self.least[self.children[node]].min()
            else:
                low, high = self.ranges[node]
                self.most[node], self.least[node] = self.counts[low:high].max(axis=0), self.length[low:high].min()

    def _path(self, document: int) -> np.ndarray:
        return self._terms[self._first[document] : self._first[document + 1]]

    def _grow(self, low: int, high: int) -> None:
        """Nodes from the root down; a parent always has a smaller number than its children."""
        waiting = [(low, high, -1)]
        while waiting:
            low, high, parent = waiting.pop()
            node = len(self.ranges)
            self.ranges.append((low, high))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if high - low > LEAF:
                waiting += [(a, b, node) for a, b in self._branches(low, high)]

    def _branches(self, low: int, high: int) -> list[tuple[int, int]]:
        """The ranges of a node's children; copies without any branch are cut into leaves."""
        one, two = self._path(low), self._path(high - 1)
        both = min(len(one), len(two))
        differ = np.flatnonzero(one[:both] != two[:both])
        depth = int(differ[0]) if len(differ) else both
        at = self._first[low:high] + depth
        follows = np.where(at < self._first[low + 1 : high + 1], self._terms[np.minimum(at, len(self._terms) - 1)], -1)
        cuts = [0, *(np.flatnonzero(np.diff(follows)) + 1).tolist(), high - low]
        if len(cuts) == 2:
            cuts = [*range(0, high - low, LEAF), high - low]
        found = [(low + cuts[0], low + cuts[1])]
        for a, b in zip(cuts[1:], cuts[2:]):
            if low + b - found[-1][0] <= LEAF:
                found[-1] = (found[-1][0], low + b)
            else:
                found.append((low + a, low + b))
        return found

    def search(self, item: Item, ids: np.ndarray, best: np.ndarray, size: int) -> np.ndarray:
        """``best``, rows of (score, id) from the highest score on, with the documents of this tree."""
        bounds = parts_of_score(self.most[:, item.places].astype(np.int64), self.least[:, None]) @ item.weights
        waiting = [0] if len(ids) else []
        while waiting:
            node = waiting.pop()
            bar = best[-1, 0] if len(best) == size else 1
            if bounds[node] < bar:
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=bounds.__getitem__)
                continue
            low, high = self.ranges[node]
            counts = self.counts[low:high, item.places].astype(np.int64)
            scores = parts_of_score(counts, self.length[low:high, None]) @ item.weights
            good = np.flatnonzero(scores >= bar)
            if len(good):
                best = np.concatenate([best, np.stack([scores[good], ids[self.order[low + good]]], axis=1)])
                best = best[np.lexsort((best[:, 1], -best[:, 0]))[:size]]
        return best


def _restricted(places: dict[bytes, int]):
    """Measures each text's number of terms, and the counts of those that have a place."""

    def measure(texts: pa.Array) -> Columns:
        totals, sizes, terms, counts = [], [0], [], []
        for text in strings(texts):
            found = term_counts(text)
            totals.append(found.total())
            for term in found.keys() & places.keys():
                terms.append(places[term])
                counts.append(found[term])
            sizes.append(len(terms))
        lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values, pa.int32())) for values in (terms, counts)]
        return {"n_terms": np.array(totals, np.int64), "terms": lists[0], "counts": lists[1]}

    return measure


def _blocks(items: Iterable[Counter[bytes]]) -> Iterator[tuple[list[tuple[int, Counter[bytes]]], set[bytes]]]:
    """Numbered items in blocks, with the distinct terms of each block."""
    held, terms = [], set()
    for number, item in enumerate(items):
        if held and len(terms | item.keys()) > BLOCK_TERMS:
            yield held, terms
            held, terms = [], set()
        held.append((number, item))
        terms |= item.keys()
    if held:
        yield held, terms


def _best_of_block(docs: DataFrame, items: list[tuple[int, Counter[bytes]]], terms: set[bytes], size: int) -> DataFrame:
    """(number, id, score) with at least the ``size`` best documents for each item."""
    names = sorted(terms)
    vectors = saved(with_measures(docs, "text", "n_terms long, terms array<int>, counts array<int>",
                                  _restricted({name: k for k, name in enumerate(names)})).drop("text"), "term_vectors")
    n, total = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = np.zeros(len(names), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = df
    place = np.empty(len(names), np.int64)
    place[np.argsort(-held_by, kind="stable")] = np.arange(len(names))
    weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held_by.tolist()]
    number_of = {name: k for k, name in enumerate(names)}
    queries = []
    for number, item in items:
        own = np.array([number_of[term] for term in item], np.int64)
        queries.append((number, Item(place[own], np.array([weight[number_of[term]] * times for term, times in item.items()], np.int64))))
    at_once = max(LEAF, TREE_BYTES // (4 * max(len(names), 1)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: np.zeros((0, 2), np.int64) for number, _ in queries}
        for batch in (b.slice(k, at_once) for b in batches for k in range(0, b.num_rows, at_once)):
            lists = batch.column("terms")
            counts = np.zeros((batch.num_rows, len(names)), np.int32)
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            counts[row, place[lists.flatten().to_numpy()]] = batch.column("counts").flatten().to_numpy()
            length = 75 + 25 * batch.column("n_terms").to_numpy() * n // total
            tree, ids = TermTree(counts, length), batch.column("id").to_numpy()
            for number, item in queries:
                best[number] = tree.search(item, ids, best[number], size)
        for number, rows in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), number)), pa.array(rows[:, 1]), pa.array(rows[:, 0])], names=["number", "id", "score"])

    found = vectors.where((F.size("terms") > 0) & F.col("id").isNotNull()).select("id", "n_terms", "terms", "counts")
    return found.mapInArrow(search, "number long, id long, score long")


def ranked(docs: DataFrame, items: DataFrame, size: int = BEST, id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``size`` best documents of each item: the item's id, ``rank`` from 1, the document's id and ``score``.

    Both tables have their texts in the column ``text``. Documents with a score of 0 are left out, equal scores are
    ranked by ascending id, and ids that occur twice are documents of their own. Null texts have no terms, documents
    with a null id are counted but never listed, and equal rows of ``items`` count once. The items are the query set:
    their terms are held by the driver and sent to every task, in blocks of ``BLOCK_TERMS`` terms.
    """
    queries = items.select(F.col(item_id).alias("item"), F.col(text).alias("text")).distinct().toLocalIterator()
    names, counted = [], []
    for query in queries:
        if counts := term_counts(query.text):
            names.append((len(names), query.item))
            counted.append(counts)
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    spark, kind = docs.sparkSession, items.schema[item_id].dataType.simpleString()
    found = spark.createDataFrame([], "number long, id long, score long")
    for block, terms in _blocks(counted):
        found = found.unionByName(_best_of_block(docs, block, terms, size))
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return best.join(spark.createDataFrame(names, f"number long, item {kind}"), "number").select(
        F.col("item").alias(item_id), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id), "score")
