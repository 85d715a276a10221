"""SimHash components against comparing every two fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from faretrail.llm import simhash
from faretrail.llm.simhash import simhash_components

SCHEMA = "doc_id long, text string, bits long, fingerprint string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints):
    """(id, fingerprint) pairs to the least id of each component, by comparing all pairs."""
    least = [number for number, _ in prints]
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(prints):
            for j, (_, b) in enumerate(prints):
                if (a ^ b).bit_count() <= 3 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return {number: component for (number, _), component in zip(prints, least)}


def texts():
    """Made-up prose with near copies, and odd texts: none, blank, very short, very long, other alphabets."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Ünder", "ÀB", "naïve x"]
    rows = []
    for _ in range(25):
        base = [draw.choice(words) for _ in range(draw.choice([40, 400]))]
        for _ in range(3):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(draw.choice([" ", "\n", " \t "]).join(copy))
    return rows + [None, "", "  \n", "one", "One two", "one two", "A B C", "long words " * 200_000, rows[0], rows[0].upper()]


def test_equals_comparing_every_two_documents(spark, monkeypatch):
    monkeypatch.setattr("faretrail.llm.tokens.PART_BYTES", 100)
    rows = list(enumerate(texts(), 100))
    got = {r.doc_id: r for r in simhash_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = [(number, plain_fingerprint(text)) for number, text in rows]
    assert {n: r.fingerprint for n, r in got.items()} == {n: f"{bits:016x}" for n, bits in prints}
    assert {n: r.component_id for n, r in got.items()} == least_reachable(prints)


@pytest.mark.parametrize("part", [simhash.PART, 7])
def test_links_of_large_groups_are_all_found(spark, monkeypatch, part):
    """Many fingerprints around few centres, compared as one group or in parts."""
    monkeypatch.setattr(simhash, "PART", part)
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(3)]
    prints = sorted({bits for c in centres for _ in range(40)
                     for bits in [c ^ sum({1 << draw.randrange(64) for _ in range(draw.randrange(6))})]})
    prints = list(enumerate(prints))
    classes = spark.createDataFrame([(n, bits - (bits >> 63 << 64)) for n, bits in prints], "id long, bits long")
    found = simhash.connected_components(simhash.linked_fingerprints(classes)).collect()
    expected = {n: c for n, c in least_reachable(prints).items()}
    assert {n: n for n, _ in prints} | {r.id: r.component for r in found} == expected


def test_few_pairs_at_a_time_give_the_same_links(monkeypatch):
    draw = np.random.default_rng(2)
    keys = np.unique(draw.integers(0, 1 << 9, 200, dtype=np.uint64) << np.uint64(3))
    whole = simhash.trie_links(keys, 16)
    monkeypatch.setattr(simhash, "PAIRS", 5)
    assert (simhash.trie_links(keys, 16) == whole).all()


def test_odd_rows(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (3, None), (5, ""), (None, "alone and apart from all")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = sorted(((r.doc_id or -1), r.component_id or -1) for r in simhash_components(docs).collect())
    assert got == [(-1, -1), (-1, 7), (3, 3), (5, 3), (7, 7), (7, 7)]
    assert simhash_components(docs.limit(0)).collect() == []
