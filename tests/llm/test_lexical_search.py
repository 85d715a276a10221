"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from faretrail.llm import lexical_search
from faretrail.llm.lexical_search import ranked


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, size):
    counts = [(n, Counter(terms(text))) for n, text in docs]
    total = sum(c.total() for _, c in counts)
    n_docs = sum(bool(c) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    rows = set()
    for item, text in items:
        scores = []
        for n, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text))
            if score > 0:
                scores.append((-score, n))
        rows |= {(item, rank, n, -score) for rank, (score, n) in enumerate(sorted(scores)[:size], 1)}
    return rows


def corpus():
    """Made-up texts over a skewed vocabulary, with many copies, ties and odd texts."""
    draw = random.Random(8)
    words = ["the", "of", "Straße", "naïve", "x1"] + [f"term{i}" for i in range(120)]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.06)), len(words) - 1)] for _ in range(n))
    rows = [text(draw.choice([3, 20, 200])) for _ in range(300)]
    rows += [rows[5]] * 150 + [None, "", "...", "THE the The", "the " * 50_000]
    docs = list(enumerate(rows, 10))
    items = [(f"i{k}", text(draw.choice([1, 5, 40]))) for k in range(30)]
    return docs, [*items, ("none", None), ("blank", "!"), ("unknown", "zzz"), ("copy", rows[5])]


@pytest.mark.parametrize("small", [False, True])
def test_equals_scoring_every_document(spark, monkeypatch, small):
    """Also with trees of few documents and items in several blocks."""
    if small:
        monkeypatch.setattr(lexical_search, "TREE_BYTES", 1)
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 60)
        monkeypatch.setattr(lexical_search, "LEAF", 3)
    docs, items = corpus()
    got = ranked(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                 spark.createDataFrame(items, "item_id string, text string"))
    assert {tuple(r) for r in got.collect()} == plain_ranking(docs, items, 20)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (4, "a b", 1), (4, "a b", 1), (2, "b", 1), (1, "c", 1), (9, None, 1)],
                                 "doc_id long, text string, score int")
    items = spark.createDataFrame([("q", "a", 1), ("q", "a", 1), (None, "b", 2)], "item_id string, text string, rank int")
    got = {(r.item_id, r.rank, r.doc_id) for r in ranked(docs, items).collect()}
    assert got == {("q", 1, 4), ("q", 2, 4), (None, 1, 2), (None, 2, 4), (None, 3, 4)}
    assert ranked(docs.limit(0), items).collect() == [] == ranked(docs, items.limit(0)).collect()
