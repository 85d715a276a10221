"""Quality measures against plain Python, and the verdict on prose and on junk."""

from __future__ import annotations

import re
from collections import Counter
from statistics import median

from faretrail.llm.quality import MEASURES, judged, measured
from tests.llm.conftest import made_words, twins

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines, repeated = [line for line in text.split("\n") if re.search(WORD, line)], set()
    grams = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    for k in range(len(words) - 7):
        if grams[tuple(words[k : k + 8])] > 1:
            repeated.update(range(k, k + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


TEXTS = [
    None, "", " \n\t", "é", "a b\n\na b\na b \n c|d", "x " * 50, "line one\r\nline one\r\n", "日本語 の 文\n日本語 の 文",
    " ".join(made_words(1, 30) * 2), "\n".join(made_words(2, 5000)), "## ** <b> " * 9, "\n".join(twins()), "one word   two",
]


def test_counts_equal_plain_python(documents):
    rows = measured(documents(TEXTS, n_words="clash")).orderBy("doc_id").collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert got == [counts(text) for text in TEXTS]
    assert rows[0].n_tokens == 0 and rows[0].token_entropy == 0


def test_verdict_keeps_prose_and_rejects_junk(documents):
    prose = [" ".join(made_words(k, 120)) for k in range(40)]
    shouted = "".join(f"{word}$$#%&*~^ " for word in made_words(99, 120))
    got = {r.doc_id: r.kept for r in judged(measured(documents([*prose, shouted, "too short", None]))).collect()}
    assert got == {**dict.fromkeys(range(40), True), 40: False, 41: False, 42: False}


def test_bands_lie_around_the_exact_medians_of_each_language(spark):
    made = [(k, "ab"[k % 2], 100, 500, 0, 0, 0, 150, 3 + (k * 7919 % 5003) / 2500 + k % 2, (k * 31 % 97) / 400, 5 + (k * 613 % 4001) / 2000)
            for k in range(6000)]
    table = spark.createDataFrame(made, f"doc_id long, lang string, {MEASURES}")
    middle = {(lang, at): median(round(row[at], 3) for row in made if row[1] == lang) for lang in "ab" for at in (8, 9, 10)}
    slack = 0.5 / 150**0.5
    expected = {
        row[0] for row in made
        if middle[row[1], 8] * (0.88 - slack) <= row[8] <= middle[row[1], 8] * 1.6
        and row[9] <= middle[row[1], 9] + 0.1 and row[10] >= middle[row[1], 10] - 0.65}
    assert 0 < len(expected) < 6000
    for parts in (1, 7):
        assert {r.doc_id for r in judged(table.repartition(parts)).where("kept").collect()} == expected


def test_empty_table(documents):
    assert judged(measured(documents([]))).count() == 0
