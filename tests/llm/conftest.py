"""Helpers for tests of the text operators."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ka lo mi ren tu sha vel dor pin esk".split()


def made_words(seed: int, n: int) -> list[str]:
    """Words invented for the tests, the same for the same seed."""
    pick = random.Random(seed)
    return ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n)]


def twins() -> list[str]:
    """Two unlike words of 1,024 letters, made up so that hashes modulo a power of two can't tell them apart."""
    one, other = "a", "b"
    while len(one) < 1024:
        one, other = one + other, other + one
    return [one, other]


@pytest.fixture
def documents(spark):
    def make(texts, **extra):
        """A documents table of the given texts (or (id, text) pairs)."""
        rows = [(x if isinstance(x, tuple) else (i, x)) for i, x in enumerate(texts)]
        rows = [(i, t, "en", "src1", len(t or ""), *extra.values()) for i, t in rows]
        ddl = "doc_id long, text string, lang string, source string, n_chars long"
        return spark.createDataFrame(rows, ", ".join([ddl, *(f"{name} string" for name in extra)]))

    return make
