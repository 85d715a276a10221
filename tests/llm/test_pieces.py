"""Segmentations against an exhaustive search, and an exact round trip."""

from __future__ import annotations

import random

import pytest

from faretrail.llm.pieces import decoded, encoded, load_pieces
from faretrail.llm.vocabulary import PIECES, vocabulary_file
from tests.llm.conftest import made_words, twins

SHORT = ["hello", "the cat", "a  b", "", "é▁x", "日本\n", " x", "thing on", "   ", "on on", "\x00\t", "🙂 ok"]


def every_path(text, vocabulary):
    data, known = f" {text}".encode(), {vocabulary.raw[i]: (i, c) for i, c in zip(vocabulary.ids.tolist(), vocabulary.costs.tolist())}
    out, stack = [], [(0, 0.0, [])]
    while stack:
        at, cost, ids = stack.pop()
        if at == len(data):
            out.append((cost, ids))
            continue
        for end in range(at + 1, min(len(data), at + vocabulary.longest) + 1):
            if data[at:end] in known:
                i, more = known[data[at:end]]
                stack.append((end, cost + more, [*ids, i]))
        width = next(w for w in range(1, 5) if at + w == len(data) or data[at + w] & 0xC0 != 0x80)
        if data[at : at + width] not in known:
            spelt = [int(vocabulary.byte_ids[b]) for b in data[at : at + width]]
            stack.append((at + width, cost + width * vocabulary.byte_cost, ids + spelt))
    return sorted(out)


def changed(ids, edits):
    for edit in sorted(edits, key=lambda e: -e["at"]):
        ids = ids[: edit["at"]] + edit["ids"] + ids[edit["at"] + edit["dropped"] :]
    return ids


def test_n_best_equal_an_exhaustive_search(documents):
    vocabulary = load_pieces(vocabulary_file(None, PIECES))
    for row in encoded(documents(SHORT, ids="clash"), n=5).collect():
        wanted = every_path(row.text, vocabulary)
        got = [(row.cost, row.ids), *((a.cost, changed(row.ids, a.edits)) for a in row.alternatives)]
        assert [c for c, _ in got] == pytest.approx([c for c, _ in wanted[:5]])
        ways = [tuple(ids) for _, ids in got]
        assert len(set(ways)) == len(ways) and set(ways) <= {tuple(ids) for _, ids in wanted}


def test_round_trip(documents):
    pick = random.Random(1)
    letters = "ab é日🙂▁\n\t\x00 <0x41></s>"
    texts = [None, *SHORT, *("".join(pick.choices(letters, k=pick.randrange(60))) for _ in range(300))]
    texts += [" ".join(made_words(1, 20_000)), "x" * 70_000, " " * 500, " ".join(twins())]
    got = {r.doc_id: r.decoded for r in decoded(encoded(documents(texts))).collect()}
    assert got == {i: text or "" for i, text in enumerate(texts)}


def test_empty_table(documents):
    assert decoded(encoded(documents([]))).count() == 0
