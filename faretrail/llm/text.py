"""Vectorised word handling over Arrow text columns, shared by the text operators.

Texts stay in Arrow's UTF-8 buffer. Prefix sums of randomised byte values, each times a power of a random
base, give the hash of any byte range in constant time, so words, lines and windows of words are hashed
without creating Python strings. Memory is bounded by ``SLICE_BYTES`` of text, or by
one document where that is longer.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 256 << 10

#: Hashes are polynomials over the whole numbers modulo this prime, one for each half of a value. Two unlike ranges
#: have equal ones only by chance, which no pattern in a text can raise as it can modulo a power of two.
_PRIME = (1 << 31) - 1
_HALF = np.uint64(_PRIME)
_BASES = (1_203_517_969, 851_740_213)


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


EXACT, FOLDED = _byte_values(False), _byte_values(True)


def byte_class(members: bytes, *, complement: bool = False) -> np.ndarray:
    """A table of 256 flags: true for the given bytes, or for all others."""
    table = np.full(256, complement)
    table[list(members)] = not complement
    return table


#: Words as runs of anything but a space or a control white space.
SPACED_WORD = byte_class(b" \t\n\x0b\x0c\r", complement=True)
#: Words as runs of ASCII letters and digits and of any character beyond ASCII.
LETTER_WORD = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()), complement=True)


def _less(x: np.ndarray) -> np.ndarray:
    """A smaller number with the same remainder: below 2^34 for any, below 2^31 + 2^k for one below 2^(31 + k)."""
    return (x & _HALF) + (x >> np.uint64(31))


class _Powers:
    """Powers of a base and of its inverse, extended as longer ranges come."""

    def __init__(self, base: int) -> None:
        self._steps = [base, pow(base, -1, _PRIME)]
        self._tables = [np.ones(1, np.uint64) for _ in self._steps]

    def upto(self, n: int) -> list[np.ndarray]:
        while len(self._tables[0]) <= n:
            size = len(self._tables[0])
            self._tables = [np.concatenate([table, table * np.uint64(pow(step, size, _PRIME)) % _HALF])
                            for step, table in zip(self._steps, self._tables)]
        return self._tables


_POWERS = [_Powers(base) for base in _BASES]


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values, another one for each seed."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class RangeHash:
    """Hashes of ranges of a sequence of 64-bit values; equal ranges have equal hashes."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums, self._down = [], []
        for shift, powers in zip((0, 33), _POWERS):
            up, down = powers.upto(len(values))
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(_less((values >> np.uint64(shift) & _HALF) * up[: len(values)]), out=sums[1:])
            self._sums.append(sums)
            self._down.append(down)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        low, high = (_less(_less(sums[ends] - sums[starts])) * down[starts] % _HALF for sums, down in zip(self._sums, self._down))
        return mixed(low | high << np.uint64(31))


class TextSlice(NamedTuple):
    """Consecutive texts of a batch: rows ``first`` to ``first + len(bounds) - 1``, as bytes."""

    first: int
    data: np.ndarray
    bounds: np.ndarray  # where each text starts, and the end of the last

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


@lru_cache(maxsize=1)
def _keep_freed_memory() -> None:
    """Lets this process use the memory of one slice again for the next, where the C library can.

    By default it returns large blocks to the system at once, and fresh pages for every array cost far more
    than the work on them.
    """
    option = getattr(ctypes.CDLL(None), "mallopt", None)
    if option:
        for threshold in (-3, -1):  # from where on blocks are mapped singly, and unused memory is returned
            option(threshold, 1 << 30)


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts in slices of at most ``limit`` bytes or one text; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _keep_freed_memory()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


class Words(NamedTuple):
    """The words of a slice in order: their byte ranges, the text each is in, and their hashes."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def spans(part: TextSlice, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of flagged bytes that stay within one text: starts, ends, rows."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[part.bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(part.bounds, starts, "right") - 1


def words(part: TextSlice, kind: np.ndarray = SPACED_WORD, values: np.ndarray = EXACT) -> Words:
    """The words of a slice. ``values`` is ``FOLDED`` to ignore the case of A to Z."""
    starts, ends, rows = spans(part, kind[part.data])
    return Words(starts, ends, rows, RangeHash(values[part.data])(starts, ends))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of each run's first word."""
    n = len(found.rows) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(found.rows[:n] == found.rows[size - 1 :])
    return RangeHash(found.hashes)(at, at + size), at


def repeated(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: whether its key occurs earlier in its row, and whether it occurs elsewhere in it."""
    both = mixed(keys ^ mixed(rows.astype(np.uint64), 7), 3)
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    earlier, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return earlier, twice


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags of the places that lie in any of the ranges."""
    depth = np.zeros(length + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth)[:-1] > 0
