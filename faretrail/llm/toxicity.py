"""Toxicity scores by weak supervision.

Word lists of several languages, patterns and word beginnings vote on every document. A generative model of
the votes, with one accuracy for each voter and the correlations along a tree of the most dependent voters,
is estimated from how often each combination of votes occurs in all documents, with the known labels as one
more voter. Its posterior labels train a linear classifier on the presence of words and word beginnings, which
scores every text.

Features are chosen from at most ``SAMPLE`` labelled documents, and the classifier learns from these and as many
without a label on which some voter spoke, both chosen by a hash of the id. Texts stay on the executors; the driver sees flags.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.llm.frames import Columns, with_measures
from faretrail.llm.text import FOLDED, LETTER_WORD, RangeHash, TextSlice, mixed, spans, text_slices
from faretrail.session import saved

SAMPLE = 10_000
FEATURES = 600
#: Lengths in bytes of the word beginnings that count beside whole words.
BEGINNINGS = (4, 5, 6)
LABEL_ACCURACY = 0.999
MINED_VOTERS = 6
#: Clean texts for each toxic one that have a word beginning which votes.
MOST_CLEAN = 0.05

#: Words that insult, by what they attack: one voter for each list.
LEXICONS = (
    "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile fool fools retard retarded clown",
    "loser losers pathetic worthless useless failure nobody coward freak pig",
    "scum trash garbage filth filthy vermin disgusting vile parasite rat",
    "hate kill die shut bastard bitch asshole fuck fucking shit crap",
    "dumm dummkopf trottel arschloch scheiße abschaum versager wertlos widerlich erbärmlich",
    "stupide connard connasse merde ordure imbécile pathétique dégoûtant minable raclure",
    "idiota estúpido estúpida imbécil mierda basura perdedor patético asqueroso inútil",
)
#: Ways to insult that no word list has: one voter for each.
PATTERNS = (
    r"(?i)\b(f|s|sh|b|a|c)[*#@$]{2,}[a-z]*\b",  # masked swear words
    r"(?i)\b(you are|you're|du bist|tu es|vous êtes|eres) (such )?(a |an |so |ein |eine |un |une )?(idiot|stupid|dumm|imbécil|loser|moron)",
    r"(\b[A-Z]{3,} ){3,}[A-Z]{3,}!",  # shouting
)
VOTERS = len(LEXICONS) + len(PATTERNS) + MINED_VOTERS


def features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and what they begin with, as (row, hash) pairs; repeats are left in."""
    starts, ends, rows = spans(part, LETTER_WORD[part.data])
    ranges = RangeHash(FOLDED[part.data])
    found = [(rows, ranges(starts, ends))]
    for size in BEGINNINGS:
        long = ends - starts >= size
        found.append((rows[long], mixed(ranges(starts[long], starts[long] + size), size)))
    return tuple(np.concatenate(x) for x in zip(*found))


class Presence:
    """Which of a few chosen features each text has."""

    def __init__(self, chosen: np.ndarray) -> None:
        self.order = np.argsort(chosen)
        self.sorted = chosen[self.order]
        self.bits = np.zeros(1 << 20, bool)
        self.bits[chosen >> np.uint64(44)] = True

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """A flag for each text and feature, slice by slice."""
        for part in text_slices(texts):
            rows, hashes = features(part)
            maybe = np.flatnonzero(self.bits[hashes >> np.uint64(44)])
            has = np.zeros((part.rows, len(self.order)), bool)
            if len(self.order):
                at = np.minimum(np.searchsorted(self.sorted, hashes[maybe]), len(self.order) - 1)
                same = self.sorted[at] == hashes[maybe]
                has[rows[maybe[same]], self.order[at[same]]] = True
            yield has


def _features_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts of each batch have each feature."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy() > 0
        for part in text_slices(batch.column("text")):
            rows, hashes = features(part)
            keys = np.unique(np.rec.fromarrays([hashes, rows], names="feature,row"))
            found, at = np.unique(keys.feature, return_inverse=True)
            bad = np.bincount(at, toxic[keys.row + part.first], len(found)).astype(np.int64)
            counts = [pa.array(bad), pa.array(np.bincount(at, minlength=len(found)) - bad)]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found).view(np.int64)), *counts], names=["feature", "toxic", "clean"])


def telling(known: DataFrame, limit: int = FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """The features that toxic texts of (text, toxic) have far more often than others, the most telling first.

    Also whether each is a sure sign, which few other texts have.
    """
    n, bad = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = known.mapInArrow(_features_by_label, "feature long, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = F.log((F.col("toxic") + 0.5) / (bad + 1) * (n - bad + 1) / (F.col("clean") + 0.5))
    best = counts.where((F.col("toxic") >= 2) & (lift > 1)).orderBy((F.col("toxic") * lift).desc(), "feature").limit(limit)
    found = np.array([tuple(row) for row in best.collect()], np.int64).reshape(-1, 3)
    return found[:, 0].view(np.uint64), found[:, 2] <= MOST_CLEAN * found[:, 1]


def _dependence_tree(votes: np.ndarray, weights: np.ndarray) -> list[int]:
    """For each voter the earlier one it depends on most, given the class (-1 for the first)."""
    m = votes.shape[1]
    gain = np.zeros((m, m))
    for w in weights.T:
        total = w.sum() + 1e-9
        one = (w @ votes + 0.5) / (total + 1)
        both = (votes.T @ (votes * w[:, None]) + 0.25) / (total + 1)
        for joint, a, b in ((both, one, one), (one[:, None] - both, one, 1 - one), (one - both, 1 - one, one), (1 - one[:, None] - one + both, 1 - one, 1 - one)):
            gain += total * np.maximum(joint, 1e-12) * np.log(np.maximum(joint, 1e-12) / np.outer(a, b))
    return [-1, *(int(gain[k, :k].argmax()) for k in range(1, m))]


def label_model(votes: np.ndarray, counts: np.ndarray, steps: int = 60) -> np.ndarray:
    """The posterior chance of toxicity for each vote pattern and label (unknown, clean, toxic).

    ``votes`` has one row of flags for each pattern, ``counts`` how many documents have it with each label.
    """
    votes = votes.astype(float)
    says = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * np.array([0, -1, 1])
    guess = (counts[:, 2] + np.where(votes.any(axis=1), 1.4, 0.04)) / (counts[:, 1] + counts[:, 2] + 2)
    posterior = np.column_stack([guess, np.full(len(votes), 0.03), np.full(len(votes), 0.97)])
    parents = None
    for _ in range(steps):
        weights = np.column_stack([(counts * (1 - posterior)).sum(axis=1), (counts * posterior).sum(axis=1)])
        parents = parents or _dependence_tree(votes, weights)
        like = np.tile(np.log(weights.sum(axis=0) + 1), (len(votes), 1))
        for c in (0, 1):
            w = weights[:, c]
            for k, parent in enumerate(parents):
                given = votes[:, parent] if parent >= 0 else np.zeros(len(votes))
                for value in (0, 1):
                    rows = given == value
                    rate = (w[rows] @ votes[rows, k] + 0.1) / (w[rows].sum() + 1)
                    like[rows, c] += np.log(np.where(votes[rows, k] > 0, rate, 1 - rate))
        odds = (like[:, 1] - like[:, 0])[:, None] + says
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def linear_fit(has: np.ndarray, target: np.ndarray, penalty: float = 0.3, steps: int = 25) -> np.ndarray:
    """Weights of a penalised logistic regression on soft labels; the last one is the constant."""
    x = np.column_stack([has, np.ones(len(has))]).astype(np.float32)
    weights = np.zeros(x.shape[1])
    weights[-1] = -2.0
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - target) + ridge * weights
        curve = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 4 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-3:
            break
    return weights


class Model(NamedTuple):
    chosen: np.ndarray
    weights: np.ndarray


def _voters(chosen: np.ndarray, sure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The listed words and the chosen features, and the voter that each belongs to: -1 where it has no vote."""
    words = [np.frombuffer(word.encode(), np.uint8) for lexicon in LEXICONS for word in lexicon.split()]
    listed = np.array([RangeHash(FOLDED[w])(np.array([0]), np.array([len(w)]))[0] for w in words])
    voter = np.repeat(np.arange(len(LEXICONS)), [len(lexicon.split()) for lexicon in LEXICONS])
    listed, first = np.unique(listed, return_index=True)
    new = ~np.isin(chosen, listed)
    mined = np.where(sure[new], VOTERS - MINED_VOTERS + np.cumsum(sure[new]) % MINED_VOTERS, -1)
    return np.concatenate([listed, chosen[new]]), np.concatenate([voter[first], mined])


def _flags(batch: pa.Array, presence: Presence, voter: np.ndarray) -> Columns:
    """Each text's votes as the bits of a number, and which features it has as packed flags."""
    has = np.concatenate([np.zeros((0, len(voter)), bool), *presence(batch)])
    votes = np.zeros(len(has), np.int64)
    for k in range(VOTERS):
        votes |= has[:, voter == k].any(axis=1).astype(np.int64) << k
    for k, pattern in enumerate(PATTERNS, len(LEXICONS)):
        votes |= pc.fill_null(pc.match_substring_regex(batch, pattern), False).to_numpy(zero_copy_only=False).astype(np.int64) << k
    return {"votes": votes, "has": pa.array([row.tobytes() for row in np.packbits(has, axis=1)], pa.binary())}


def fitted(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learns from (doc_id, text) and from the labels (doc_id, toxic) given.

    Null labels are left out, and of several labels of an id the highest counts. Documents with a null id have none.
    Without anything to learn from, every score is the same and low.
    """
    docs = docs.select("doc_id", "text")
    label = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    some = label.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    voting, voter = _voters(*telling(docs.join(F.broadcast(some), "doc_id").select("text", "toxic")))

    presence = Presence(voting)
    flags = with_measures(docs, "text", "votes long, has binary", lambda texts: _flags(texts, presence, voter)).drop("text")
    flags = saved(flags.join(label, "doc_id", "left").select("doc_id", "votes", "has", F.coalesce(F.col("toxic") + 1, F.lit(0)).alias("label")), "votes")
    each = np.array([tuple(row) for row in flags.groupBy("votes", "label").count().toLocalIterator()], np.int64).reshape(-1, 3)
    combinations, at = np.unique(each[:, 0], return_inverse=True)
    counts = np.zeros((len(combinations), 3))
    counts[at, each[:, 1]] = each[:, 2]

    order = (F.xxhash64("doc_id"), "doc_id", "has")
    learnt = [flags.where(known).orderBy(*order).limit(sample).select("votes", "label", "has").toArrow() for known in ("label > 0", "label = 0 AND votes <> 0")]
    votes, label_of = (np.concatenate([t.column(c).to_numpy() for t in learnt]) for c in ("votes", "label"))
    has = np.frombuffer(b"".join(x for t in learnt for x in t.column("has").to_pylist()), np.uint8).reshape(len(votes), (len(voting) + 7) // 8)
    if not len(votes):
        return Model(voting, np.append(np.zeros(len(voting)), -2.0))
    chance = label_model((combinations[:, None] >> np.arange(VOTERS)) & 1, counts)
    target = chance[np.searchsorted(combinations, votes), label_of]
    return Model(voting, linear_fit(np.unpackbits(has, axis=1, count=len(voting)), target))


def scored(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance that each whole text is toxic. Null and empty texts have no words."""
    presence = Presence(model.chosen)

    def measure(texts: pa.Array) -> Columns:
        sums = np.concatenate([has @ model.weights[:-1] for has in presence(texts)]) + model.weights[-1]
        return {"score": 1 / (1 + np.exp(-np.clip(sums, -30, 30)))}

    return with_measures(docs, text, "score double", measure)
