"""Toxicity on invented texts: accuracy on documents that were held out, and odd rows."""

from __future__ import annotations

import random

import numpy as np

import faretrail.llm.toxicity as toxicity
from faretrail.llm.toxicity import fitted, label_model, scored
from tests.llm.conftest import made_words


def made(n, seed):
    """Texts invented for the test; the toxic ones have a listed insult or a word that begins with "grux"."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        words, toxic = made_words(seed * 10_000 + i, 60), int(pick.random() < 0.2)
        for _ in range(3 * toxic):
            words[pick.randrange(60)] = pick.choice(["Idiot", "scum"]) if i % 2 else f"grux{pick.choice(made_words(i, 3))}"
        rows.append((" ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark, documents):
    rows = made(900, 1)
    labels = spark.createDataFrame([*((i, t) for i, (_, t) in enumerate(rows[:600])), (5000, None)], "doc_id long, toxic int")
    long = " ".join(made_words(7, 20) * 5000)
    docs = documents([*(text for text, _ in rows), None, "", long, f"{long} Idiot scum", (3, rows[3][0]), (None, rows[4][0])], score="clash")
    got = {r.doc_id: r.score for r in scored(docs, fitted(docs.drop("score"), labels)).collect()}
    right = [(got[i] >= 0.5) == bool(rows[i][1]) for i in range(600, 900)]
    assert np.mean(right) > 0.97
    assert got[900] == got[901] < 0.5 and got[902] < got[903]


def test_all_labels_count_in_the_label_model(spark, documents, monkeypatch):
    rows, seen = made(300, 2), []
    monkeypatch.setattr(toxicity, "label_model", lambda votes, counts: seen.append(counts) or label_model(votes, counts))
    labels = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows[:200])], "doc_id long, toxic int")
    fitted(documents([text for text, _ in rows]), labels, sample=50)
    toxic = sum(t for _, t in rows[:200])
    assert seen[0].sum(axis=0).tolist() == [100, 200 - toxic, toxic]


def test_no_documents_or_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert scored(documents(["a b", None]), fitted(documents([]), none)).count() == 2
    assert scored(documents([]), fitted(documents(["some text"]), none)).count() == 0


def test_label_model_needs_few_labels():
    draw = np.random.default_rng(2)
    truth = draw.random(20_000) < 0.2
    votes = np.column_stack([draw.random(20_000) < np.where(truth, a, b) for a, b in ((0.8, 0.02), (0.7, 0.01), (0.3, 0.3))])
    patterns, place = np.unique(votes, axis=0, return_inverse=True)
    counts = np.zeros((len(patterns), 3))
    known = np.arange(20_000) < 500
    np.add.at(counts, (place, np.where(known, 1 + truth, 0)), 1)
    chance = label_model(patterns, counts)[:, 0]
    assert np.mean((chance[place] > 0.5) == truth) > 0.95
