"""Repeated strings against a search of every string in plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark import cloudpickle

import faretrail.llm.repeats as repeats
from faretrail.llm.suffixes import suffix_array
from tests.llm.conftest import made_words


def brute(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(raw[k : k + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[doc] = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_suffix_array():
    pick = random.Random(4)
    for _ in range(500):
        text = [pick.randint(1, 3) for _ in range(pick.randrange(40))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_removed_bytes_equal_a_full_search(documents):
    pick = random.Random(8)
    base = " ".join(made_words(1, 400))
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "a" * 350, "ab" * 170, "é" * 120, base, base, base[:150] * 2]
    for k in range(60):
        text = " ".join(made_words(10 + k, 80))
        for _ in range(pick.randrange(4)):
            low, at = pick.randrange(len(base) - 200), pick.randrange(len(text))
            text = text[:at] + base[low : low + pick.randint(90, 200)] + text[at:]
        texts.append(text)
    places = pick.sample(range(1000), len(texts))
    rows = list(zip(places, texts))
    got = repeats.without_repeats(documents(rows, kept="clash"))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.collect()} == brute(rows)


def test_a_phrase_of_many_documents_is_not_sorted_in_one_task(documents, monkeypatch):
    phrase, sort = " ".join(made_words(3, 20)), repeats.repeated_strings

    def few(pieces):
        assert sum(len(p[2]) for p in pieces) < 2 * repeats.SORTED_AT_ONCE
        return sort(pieces)

    monkeypatch.setattr(repeats, "repeated_strings", few)
    rows = [(k, f"{' '.join(made_words(k, 8))} {phrase} {' '.join(made_words(-k - 1, 8))}") for k in range(9000)]
    cloudpickle.register_pickle_by_value(repeats)  # so that workers use the function above
    try:
        got = repeats.without_repeats(documents(rows)).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(repeats)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == brute(rows)


def test_single_strings_equal_a_full_search(documents, monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_KINDS", 1)
    test_removed_bytes_equal_a_full_search(documents)


def test_of_equal_rows_one_keeps_its_text(documents):
    text, other = " ".join(made_words(5, 60)), " ".join(made_words(6, 60))
    rows = [(4, text), (4, text), (2, other), (None, text), (None, None), (9, text), (4, other)]
    got = sorted((str(r.doc_id), r.n_removed) for r in repeats.without_repeats(documents(rows)).collect())
    size, more = len(text), len(other)
    assert got == sorted([("4", 0), ("4", size), ("2", 0), ("None", 0), ("None", 0), ("9", size), ("4", more)])


def test_empty_table(documents):
    assert repeats.without_repeats(documents([])).count() == 0
