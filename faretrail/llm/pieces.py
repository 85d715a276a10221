"""Texts as the pieces of a public SentencePiece vocabulary: the n best segmentations, and back.

A text is a lattice of pieces; each piece costs the logarithm of its rank in the vocabulary, a byte of an
unknown character a fixed price. No piece goes on after a space that follows another character, so the
lattice falls apart where words begin, and each distinct word is segmented once for many texts: a forward
Viterbi pass scores all its nodes, and these scores are the exact heuristic of an A* search from its end,
which thus yields segmentations from the best on without visiting others. The n best of a text differ from
its best one in the few words whose second choice costs least.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from faretrail.llm.frames import Columns, with_measures
from faretrail.llm.text import EXACT, RangeHash, text_slices
from faretrail.llm.vocabulary import PIECES, load_vocabulary, vocabulary_file

N_BEST = 4
KEPT_IDS, KEPT_CHOICES = 1 << 20, 20_000
ALTERNATIVES = "array<struct<cost: double, edits: array<struct<at: int, dropped: int, ids: array<int>>>>>"
_EDIT = pa.struct([("at", pa.int32()), ("dropped", pa.int32()), ("ids", pa.list_(pa.int32()))])
_ALTERNATIVES = pa.list_(pa.struct([("cost", pa.float64()), ("edits", pa.list_(_EDIT))]))


class Pieces(NamedTuple):
    """The vocabulary for look-ups by hash. A space stands for the mark that its pieces have for one."""

    raw: list[bytes]  # what each id stands for
    longest: int  # in bytes
    beginnings: np.ndarray  # flags of the hashes of all that a piece begins with
    hashes: np.ndarray  # sorted
    ids: np.ndarray
    costs: np.ndarray
    bits: np.ndarray
    byte_ids: np.ndarray
    byte_cost: float


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    model = load_vocabulary(path).model
    size = model.vocab_size()
    raw, byte_ids = [b""] * size, np.zeros(256, np.int32)
    plain = []
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            raw[i] = bytes([int(piece[1:-1], 16)])
            byte_ids[raw[i][0]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            raw[i] = piece.replace("▁", " ").encode()
            plain.append(i)
    if any(b" " in raw[i].lstrip(b" ") for i in plain):
        raise ValueError("the vocabulary has pieces that span words")
    data = np.frombuffer(b"".join(raw[i] for i in plain), np.uint8)
    ends = np.cumsum([len(raw[i]) for i in plain])
    hashes = RangeHash(EXACT[data])(np.concatenate([[0], ends[:-1]]), ends)
    order = np.argsort(hashes)
    costs = np.log(2 - np.array([min(model.get_score(i), 0) for i in plain]))
    bits, beginnings = np.zeros(1 << 22, bool), np.zeros(1 << 22, bool)
    bits[hashes >> np.uint64(42)] = True
    start = np.repeat(ends - np.diff(ends, prepend=0), np.diff(ends, prepend=0))
    beginnings[RangeHash(EXACT[data])(start, np.arange(1, len(data) + 1)) >> np.uint64(42)] = True
    return Pieces(raw, max(len(raw[i]) for i in plain), beginnings, hashes[order], np.array(plain, np.int32)[order],
                  costs[order], bits, byte_ids, float(np.log(2 + size)) + 1)


class Lattice(NamedTuple):
    """The pieces that fit into distinct words. Word w has the nodes ``first[w]`` to ``first[w + 1] - 1``."""

    data: np.ndarray
    first: np.ndarray
    arcs: np.ndarray  # where each word's arcs begin, and the end of the last
    word: np.ndarray  # of each arc, sorted by source
    source: np.ndarray
    target: np.ndarray
    cost: np.ndarray
    piece: np.ndarray  # -1 for a character that is spelt in bytes
    forward: np.ndarray  # the least cost from a word's start to each node


def lattice(data: np.ndarray, bounds: np.ndarray, vocabulary: Pieces) -> Lattice:
    """All arcs of the words that lie end to end in ``data``, and the forward costs."""
    sizes = np.diff(bounds)
    word = np.repeat(np.arange(len(sizes)), sizes)
    end = bounds[1:][word]
    place = np.arange(len(data))
    ranges = RangeHash(EXACT[data])
    is_start = (data & 0xC0) != 0x80
    width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
    found = []
    known = np.zeros(len(data), bool)
    going = place[is_start]
    for length in range(1, vocabulary.longest + 1):
        going = going[going + length <= end[going]]
        hashes = ranges(going, going + length)
        short = hashes >> np.uint64(42)
        maybe = np.flatnonzero(vocabulary.bits[short])
        at = np.minimum(np.searchsorted(vocabulary.hashes, hashes[maybe]), len(vocabulary.hashes) - 1)
        same = vocabulary.hashes[at] == hashes[maybe]
        start, at = going[maybe[same]], at[same]
        found.append((start, np.full(len(start), length), vocabulary.costs[at], vocabulary.ids[at]))
        known[start[width[start] == length]] = True
        going = going[vocabulary.beginnings[short]]
    spelt = place[is_start & ~known]
    found.append((spelt, width[spelt], width[spelt] * vocabulary.byte_cost, np.full(len(spelt), -1, np.int32)))
    start, length, cost, piece = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(start * 256 + length)
    start, length, cost, piece = start[order], length[order], cost[order], piece[order]
    of = word[start]
    source = start + of
    target = source + length

    forward = np.full(len(data) + len(sizes), np.inf)
    first = np.append(bounds[:-1] + np.arange(len(sizes)), len(forward))
    forward[first[:-1]] = 0
    for now in _in_steps(start - bounds[of]):
        np.minimum.at(forward, target[now], forward[source[now]] + cost[now])
    return Lattice(data, first, np.searchsorted(source, first), of, source, target, cost, piece, forward)


def _in_steps(distance: np.ndarray) -> Iterator[np.ndarray]:
    """The arcs at each distance from where a pass begins, nearest first."""
    if len(distance) and distance.max() < 1 << 16:
        distance = distance.astype(np.uint16)  # which is sorted in linear time
    order = np.argsort(distance, kind="stable")
    edges = np.flatnonzero(np.diff(distance[order].astype(np.int64), prepend=-1))
    for low, high in zip(edges, np.append(edges[1:], len(order))):
        yield order[low:high]


def best_paths(words: Lattice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arcs of each word's best path, word after word; their number; the extra cost of its next path."""
    n_nodes, n_words = len(words.forward), len(words.first) - 1
    on_best = words.forward[words.source] + words.cost == words.forward[words.target]
    into = np.full(n_nodes, -1)
    candidates = np.flatnonzero(on_best)[::-1]
    into[words.target[candidates]] = candidates  # of equally good arcs, the first one
    node, alive = words.first[1:] - 1, np.arange(n_words)
    steps = []
    while len(alive):
        arc = into[node]
        going = arc >= 0
        alive, arc = alive[going], arc[going]
        steps.append((alive, arc))
        node = words.source[arc]
    word, arcs = (np.concatenate(x[::-1]) for x in zip(*steps)) if steps else (np.zeros(0, int), np.zeros(0, int))
    arcs = arcs[np.argsort(word, kind="stable")]

    backward = np.full(n_nodes, np.inf)
    backward[words.first[1:] - 1] = 0
    for now in _in_steps(words.first[words.word + 1] - 1 - words.target):
        np.minimum.at(backward, words.source[now], backward[words.target[now]] + words.cost[now])
    through = words.forward[words.source] + words.cost + backward[words.target]
    through[arcs] = np.inf
    second = np.full(n_words, np.inf)
    np.minimum.at(second, words.word, through)
    return arcs, np.bincount(word, minlength=n_words), np.maximum(second - words.forward[words.first[1:] - 1], 0)


def n_best(words: Lattice, word: int, n: int, best: list[int]) -> list[tuple[float, list[int]]]:
    """The n best paths of a word as (cost beyond the best one, arcs), ``best`` first.

    The search goes from the end to the start; cost so far plus forward cost is the exact cost of the best
    way to complete a path, so paths come out in order. Costs count to six decimals, and of equal ones the
    newest goes on first, so a run of equal letters with many equal ways is not searched in breadth.
    """
    start, end = int(words.first[word]), int(words.first[word + 1]) - 1
    least = float(words.forward[end])
    low, high = int(words.arcs[word]), int(words.arcs[word + 1])
    into: dict[int, list[tuple[int, int, float]]] = {}
    for arc, (source, target, cost) in enumerate(zip(*(x[low:high].tolist() for x in (words.source, words.target, words.cost))), low):
        into.setdefault(target, []).append((arc, source, cost))
    forward = words.forward[start : end + 1].tolist()
    queue: list[tuple[float, int, int, float, tuple]] = [(least, 0, end, 0.0, ())]
    found, count = [(0.0, best)], 0
    while queue and len(found) < n:
        total, _, node, behind, path = heapq.heappop(queue)
        if node == start:
            arcs = []
            while path:
                arcs.append(path[0])
                path = path[1]
            if arcs != best:
                found.append((max(total - least, 0.0), arcs))
            continue
        for arc, source, cost in into.get(node, ()):
            count -= 1
            total = round(behind + cost + forward[source - start], 6)
            heapq.heappush(queue, (total, count, source, behind + cost, (arc, path)))
    return found


def _spelt(words: Lattice, arcs: np.ndarray, vocabulary: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of arcs, and how many each has: a character that no piece covers has one for each byte."""
    piece = words.piece[arcs]
    counts = np.where(piece < 0, words.target[arcs] - words.source[arcs], 1)
    ids = np.repeat(piece, counts)
    at = np.repeat(words.source[arcs] - words.word[arcs] - (np.cumsum(counts) - counts), counts) + np.arange(len(ids))
    bytes_ = ids < 0
    ids[bytes_] = vocabulary.byte_ids[words.data[at[bytes_]]]
    return ids, counts


class WordStore:
    """Segmentations of the words met so far, at most about ``KEPT_IDS`` ids and ``KEPT_CHOICES`` lists of next best ones."""

    def __init__(self, vocabulary: Pieces, n: int) -> None:
        self.vocabulary, self.n = vocabulary, n
        self._clear()

    def _clear(self) -> None:
        self._hashes, self._place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.cost, self.gap = np.zeros(0), np.zeros(0)
        self.choices: dict[int, list[tuple[float, list[int]]]] = {}

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the store holds each of the given words; words that it lacks are segmented and added."""
        if len(self.ids) > KEPT_IDS:
            self._clear()
        if len(self.choices) > KEPT_CHOICES:
            self.choices = {}
        hashes, first, word = np.unique(RangeHash(EXACT[data])(starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, hashes)
        new = np.append(self._hashes, np.uint64(0))[at] != hashes
        new |= at == len(self._hashes)
        if new.any():
            words = self._lattice(data, starts[first[new]], ends[first[new]])
            arcs, n_arcs, gap = best_paths(words)
            ids, per_arc = _spelt(words, arcs, self.vocabulary)
            self._hashes = np.insert(self._hashes, at[new], hashes[new])
            self._place = np.insert(self._place, at[new], len(self.cost) + np.arange(new.sum()))
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(per_arc)[np.cumsum(n_arcs) - 1]])
            self.ids = np.concatenate([self.ids, ids])
            self.cost = np.concatenate([self.cost, words.forward[words.first[1:] - 1]])
            self.gap = np.concatenate([self.gap, gap])
        return self._place[np.searchsorted(self._hashes, hashes)][word]

    def _lattice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Lattice:
        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        return lattice(data[np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])], bounds, self.vocabulary)

    def find_choices(self, places: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Adds to ``choices`` the n best segmentations, as (extra cost, ids), of words that the store holds."""
        places, first = np.unique(places, return_index=True)
        lacking = np.array([place not in self.choices for place in places.tolist()], bool)
        if not lacking.any():
            return
        words = self._lattice(data, starts[first[lacking]], ends[first[lacking]])
        arcs, n_arcs, _ = best_paths(words)
        arc_ends = np.cumsum(n_arcs)
        found = [n_best(words, w, self.n, arcs[end - size : end].tolist())
                 for w, (end, size) in enumerate(zip(arc_ends.tolist(), n_arcs.tolist()))]
        ids, counts = _spelt(words, np.array([arc for paths in found for _, path in paths for arc in path]), self.vocabulary)
        ends = iter(np.cumsum(counts)[np.cumsum([len(path) for paths in found for _, path in paths]) - 1].tolist())
        ids, low = ids.tolist(), 0
        for place, paths in zip(places[lacking].tolist(), found):
            self.choices[place] = []
            for (extra, _), high in zip(paths, ends):
                self.choices[place].append((extra, ids[low:high]))
                low = high


@lru_cache(maxsize=1)
def word_store(path: str, n: int) -> WordStore:
    return WordStore(load_pieces(path), n)


def segmented(texts: pa.Array, path: str, n: int) -> Columns:
    """The ids of each text's best segmentation, its cost, and the next best ones as edits of it."""
    store = word_store(path, n)
    large = lambda s: pa.scalar(s, pa.large_string())
    spaced = pc.binary_join_element_wise(large(""), pc.fill_null(texts.cast(pa.large_string()), ""), large(" "))
    all_ids, lengths, all_costs, others = [], [], [], []
    for part in text_slices(spaced):
        space = part.data == 0x20
        begins = space & np.concatenate([[True], ~space[:-1]])
        begins[part.bounds[:-1]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(part.data))
        rows = np.searchsorted(part.bounds, starts, "right") - 1
        word = store.places(part.data, starts, ends)

        count = np.diff(store.first)[word]
        place = np.cumsum(count) - count
        all_ids.append(store.ids[np.repeat(store.first[word] - place, count) + np.arange(count.sum())])
        lengths.append(np.bincount(rows, count, part.rows).astype(np.int64))
        costs = np.bincount(rows, store.cost[word], part.rows)
        all_costs.append(costs)

        # The n best of a text differ only in the n - 1 words whose second choice costs least.
        gaps = store.gap[word]
        edges = np.searchsorted(rows, np.arange(part.rows + 1)).tolist()
        close = [np.sort(low + (np.argpartition(gaps[low:high], n - 2)[: n - 1] if high - low >= n else np.arange(high - low)))
                 if n > 1 else np.arange(0) for low, high in zip(edges, edges[1:])]
        chosen = np.concatenate(close)
        store.find_choices(word[chosen], part.data, starts[chosen], ends[chosen])
        for low, near, base in zip(edges, close, costs.tolist()):
            ranked: list[tuple[float, list[dict]]] = [(0.0, [])]
            for w, at, dropped in zip(word[near].tolist(), (place[near] - place[low]).tolist(), count[near].tolist()):
                ranked = sorted((
                    (total + extra, edits if not c else [*edits, {"at": at, "dropped": dropped, "ids": new}])
                    for total, edits in ranked for c, (extra, new) in enumerate(store.choices[w])), key=lambda x: x[0])[:n]
            others.append([{"cost": base + extra, "edits": edits} for extra, edits in ranked if edits])
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
    return {"ids": pa.ListArray.from_arrays(offsets, np.concatenate(all_ids)), "cost": np.concatenate(all_costs),
            "alternatives": pa.array(others, _ALTERNATIVES)}


def texts_of(ids: pa.Array, vocabulary: Pieces) -> pa.Array:
    """The texts that lists of ids spell; null or no ids make an empty one."""
    data = np.frombuffer(b"".join(vocabulary.raw), np.uint8)
    sizes = np.array([len(x) for x in vocabulary.raw])
    starts = np.cumsum(sizes) - sizes
    texts = []
    for first in range(0, len(ids), 64):  # bounds the memory for a batch of long texts
        some = ids.slice(first, 64)
        tokens = some.flatten().to_numpy()
        n = sizes[tokens]
        letters = data[np.repeat(starts[tokens] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        length = pc.fill_null(pc.list_value_length(some), 0).to_numpy()
        ends = np.concatenate([[0], np.cumsum(n)])[np.cumsum(length)]
        inside = np.ones(len(letters), bool)
        inside[np.concatenate([[0], ends[:-1]])[length > 0]] = False  # the space before each text
        offsets = np.concatenate([[0], np.cumsum(inside)])[np.concatenate([[0], ends])].astype(np.int32)
        texts.append(pa.StringArray.from_buffers(len(some), pa.py_buffer(offsets), pa.py_buffer(letters[inside])))
    return pa.concat_arrays(texts) if texts else pa.array([], pa.string())


def encoded(docs: DataFrame, n: int = N_BEST, text: str = "text", vocabularies: str | None = None, verify: bool = False) -> DataFrame:
    """``docs`` with ``ids``, ``cost`` and ``alternatives``.

    ``ids`` is the cheapest segmentation; ``alternatives`` are the ``n - 1`` next ones in order of cost, each
    as edits: at position ``at`` of ``ids``, ``dropped`` ids give way to others. A text begins with a space
    of its own, as the vocabulary expects, so an empty or null text has the id of a single space. With ``verify``
    there is also ``exact``, whether the ids decode to the text. Columns of these names are replaced.
    """
    path = vocabulary_file(vocabularies, PIECES)

    def measure(texts: pa.Array) -> Columns:
        found = segmented(texts, path, n)
        if verify:
            found["exact"] = pc.equal(texts_of(found["ids"], load_pieces(path)), pc.fill_null(texts, ""))
        return found

    return with_measures(docs, text, f"ids array<int>, cost double, alternatives {ALTERNATIVES}{', exact boolean' * verify}", measure)


def decoded(rows: DataFrame, ids: str = "ids", vocabularies: str | None = None) -> DataFrame:
    """``rows`` with ``decoded``, exactly the text that ``ids`` came from; null or no ids make an empty one."""
    path = vocabulary_file(vocabularies, PIECES)
    return with_measures(rows, ids, "decoded string", lambda column: {"decoded": texts_of(column, load_pieces(path))})
