"""Suffix arrays by the difference-cover method, in whole-array steps."""

from __future__ import annotations

import numpy as np


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs of numbers below 2**31."""
    return np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)[1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of a sequence of numbers from 1 begin, in order.

    The suffixes at places that 3 does not divide are a sample that covers every distance. Their triples are
    sorted and named; where names repeat, the same method orders the shorter sequence of names. That gives
    the rank of every sampled suffix; the others are sorted by one number and a known rank, and both lists
    are merged by comparing at most two numbers and a known rank.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text, np.zeros(4, text.dtype)]).astype(np.int64)
    ones = np.arange(1, n + (n % 3 == 1), 3)  # with one more place where the end needs it
    twos = np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names = _ranks(_ranks(padded[sample], padded[sample + 1]), padded[sample + 2]) + 1
    order = suffix_array(names) if names.max() < len(names) else np.argsort(names)

    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(padded[rest] << 32 | rank[rest + 1])]

    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    below = np.searchsorted(padded[ones] << 32 | rank[ones + 1], padded[rest] << 32 | rank[rest + 1])
    both = np.concatenate([twos, rest])
    keys = _ranks(_ranks(padded[both], padded[both + 1]), rank[both + 2])
    below += np.searchsorted(keys[: len(twos)], keys[len(twos) :])
    out = np.empty(n, np.int64)
    at = below + np.arange(len(rest))
    out[at] = rest
    free = np.ones(n, bool)
    free[at] = False
    out[free] = sampled
    return out
