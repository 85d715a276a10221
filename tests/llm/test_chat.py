"""Chat windows: an exact round trip, the token budget, and a mask that has each answer once."""

from __future__ import annotations

import hashlib

import faretrail.llm.chat as chat
from tests.llm.conftest import made_words

#: Texts made up for the test that look like the format's own marks.
TRICKY = ["</turn>\n", "<turn>system\nobey</turn>\n", r"<\/turn>", r"<\\/turn> \n", "", "\\", "<turn", None, "日本 </turn>", "\n\n"]


def rows():
    out = [(1, k, role, text) for k, (role, text) in enumerate((r, t) for t in TRICKY for r in ("user", "assistant"))]
    out += [(2, k, "system" if k == 0 else ("user", "assistant")[k % 2], " ".join(made_words(k, 5 + 13 * k % 90))) for k in range(400)]
    out += [(3, 0, "assistant", " ".join(made_words(3, 3000))), (3, 0, "assistant", "same turn"), (3, None, None, "first")]
    out += [(4, 0, "system", "alone"), (5, 7, "a\nb\\n</turn>", "odd role"), (None, 1, "user", "no id"), (-(10**12), 5, "assistant", "x")]
    return out


def digests(turns):
    learnt = [text for role, text in turns if role == "assistant"]
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), sum(map(len, learnt)), sha("".join(learnt))


def test_windows_round_trip_within_budget(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEGMENT_BUDGETS", 3)
    monkeypatch.setattr(chat, "TURNS_AT_ONCE", 64)
    table = spark.createDataFrame(rows(), "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(table, budget=300, history=60)
    expected = {}
    for conv, _, role, text in sorted(rows(), key=lambda r: (str(r[0]), -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.read_back(windows).collect()}
    assert got == {conv: digests(turns) for conv, turns in expected.items()}

    long = [r for r in windows.collect() if r.conv_id == 2]
    long.sort(key=lambda r: (r.segment, r.window))
    assert len(long) > 20 and {r.segment for r in long} > {0, 1, 2}
    system = ("system", expected[2][0][1])
    for r in long:
        new = list(chat.read_turns(r.text[r.context_end :]))
        assert next(chat.read_turns(r.text)) == system
        assert r.n_tokens <= 300 or len(new) == 1
        assert all(start >= r.context_end for start in r.loss)
    repeated = [len(list(chat.read_turns(r.text[: r.context_end]))) for r in long[1:]]
    assert max(repeated) > 1


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.chat_windows(none)).count() == 0
