"""Row normalisation for comparing Spark results with DuckDB results or hand-built expectations."""

from __future__ import annotations

import datetime
import decimal
import math


def norm_value(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(x) for x in r) for r in rows]


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(got, expected) -> bool:
    """Multiset equality, with a relative tolerance on floats."""
    g = sorted(norm_rows(got), key=_sort_key)
    e = sorted(norm_rows(expected), key=_sort_key)
    if len(g) != len(e):
        return False
    return all(len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, e))


def diff(got, expected, n: int = 5) -> str:
    g, e = set(norm_rows(got)), set(norm_rows(expected))
    return f"only got: {sorted(g - e, key=_sort_key)[:n]}\nonly expected: {sorted(e - g, key=_sort_key)[:n]}"
