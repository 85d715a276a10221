"""Near duplicates against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import faretrail.llm.near_duplicates as nd
from tests.llm.conftest import made_words, twins


def brute(rows, percent=85):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and label[b] < label[a] and (
                    100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                ):
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited(words, seed, edits):
    pick, out = random.Random(seed), list(words)
    for _ in range(edits):
        out[pick.randrange(len(out))] = f"new{pick.randrange(10**6)}"
    return " ".join(out)


ODD = [None, "", "  \n ", "one", "One", "two three four", "a b c d e", "A  B\tc d\ne", "é É à", "é é à", *twins()]


def test_components_equal_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 20)  # the large group meets in several pairs of blocks
    base, long = made_words(1, 150), made_words(2, 3000)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 5000)
    texts = [*ODD, *(edited(base, k, k % 6) for k in range(60)), " ".join(base), " ".join(base)]
    texts += [edited(long, k, 60 * k) for k in range(4)] + [" ".join(made_words(k, 40)) for k in range(10, 20)]
    rows = [((7 * i) % 1009, text) for i, text in enumerate(texts)]
    assert result(nd.near_duplicates(documents(rows, id="x", component="y"))) == brute(rows)


def test_bands():
    assert [nd.bands_for(percent) for percent in (85, 80)] == [36, 48]


def test_empty_table_and_null_ids(documents):
    assert result(nd.near_duplicates(documents([]))) == {}
    rows = documents([(None, "a b c"), (3, "a b c"), (None, "d"), (4, None)])
    got = sorted(map(str, ((r.doc_id, r.component_id, r.kept) for r in nd.near_duplicates(rows).collect())))
    assert got == ["(3, 3, True)", "(4, 4, True)", "(None, 3, False)", "(None, None, True)"]
