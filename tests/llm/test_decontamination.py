"""Benchmark passages in documents, against a search for every window in plain Python."""

from __future__ import annotations

import random
import re

import pytest

import faretrail.llm.decontamination as deco
from tests.llm.conftest import made_words, twins

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokens(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(texts, items):
    out = []
    for text in texts:
        doc, hits, names = tokens(text), set(), set()
        for name, item in items:
            words = tokens(item)
            size = min(10, len(words))
            for k in range(len(words) - size + 1 if words else 0):
                for at in range(len(doc) - size + 1):
                    if doc[at : at + size] == words[k : k + size]:
                        hits.update(range(at, at + size))
                        names |= {str(name)} if name is not None else set()
        out.append((len(doc), sorted(hits), sorted(names)))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_hits_equal_a_full_search(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(deco, "BLOCK_BYTES", block_bytes)
    items = [(k, " ".join(made_words(k, 25))) for k in range(12)]
    items += [(12, "Só três palavras"), (13, ""), (14, None), (None, "no name here"), (15, items[3][1]), (15, items[3][1]), (16, "ka " * 30), (17, twins()[0])]
    pick = random.Random(5)
    texts = [None, "", "...", "ka", "SÓ-TRÊS, palavras! NO name, here", "ka " * 12]
    for k in range(40):
        words = made_words(100 + k, 60)
        source = tokens(pick.choice(items[:12])[1])
        low = pick.randrange(16)
        words[20:20] = source[low : low + pick.randint(7, 14)]
        texts.append(" ".join(words).title())
    texts += [" ".join(items[5][1].split()[:9]), items[5][1] + "\n" + items[6][1], *twins(), "ka " * 4_000]
    got = deco.benchmark_overlap(documents(texts, items="clash"), spark.createDataFrame(items, "item_id long, text string"))
    rows = [(r.n_words, r.hits, r["items"]) for r in got.orderBy("doc_id").collect()]
    assert rows == brute(texts, items)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.hits for r in deco.benchmark_overlap(documents(["a b"]), none).collect()] == [[]]
    assert deco.benchmark_overlap(documents([]), none).count() == 0
