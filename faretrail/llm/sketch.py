"""Fast similarity sketches of sets: as many coordinates as wanted at little more than one pass.

Every element is thrown into one of the sketch's bins, and a bin keeps the least hash it gets. Bins that
stay empty are filled by further rounds with new hash functions; after as many random rounds as there are
bins, round after round puts all elements into the next bin, so every coordinate fills. Two sets agree in
each coordinate with a probability equal to their Jaccard similarity, and the share of agreeing
coordinates is as concentrated around it as with independent hash functions.
"""

from __future__ import annotations

import numpy as np

from faretrail.llm.text import RangeHash, mixed


def sketches(rows: np.ndarray, elements: np.ndarray, n_rows: int, bins: int) -> np.ndarray:
    """A matrix of ``n_rows`` by ``bins`` coordinates from (row, element) pairs in row order.

    Rows without elements keep the largest value in every coordinate.
    """
    empty = np.uint64(2**64 - 1)
    table = np.full(n_rows * bins, empty)
    for step in range(2 * bins):
        if not len(rows):
            break
        hashes = mixed(elements, 101 + step)
        if step < bins:
            at = rows * bins + ((hashes >> np.uint64(40)) % np.uint64(bins)).astype(np.int64)
        else:
            at = rows * bins + (step - bins)
        vacant = table[at] == empty
        at, values = at[vacant], mixed(hashes[vacant], 5) >> np.uint64(1)
        np.minimum.at(table, at, values)
        unfilled = (table.reshape(n_rows, bins) == empty).any(axis=1)
        going = unfilled[rows]
        if not going.all():
            rows, elements = rows[going], elements[going]
    return table.reshape(n_rows, bins)


def band_keys(table: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of a sketch; equal only for equal coordinates of the same band."""
    n_rows, bins = table.shape
    width = bins // bands
    starts = np.arange(n_rows * bands) * width
    keys = RangeHash(mixed(table[:, : width * bands].ravel()))(starts, starts + width)
    return mixed(keys.reshape(n_rows, bands) ^ mixed(np.arange(bands, dtype=np.uint64), 11))
