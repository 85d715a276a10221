"""Near-duplicate documents by SimHash: fingerprints of 64 bits, linked where few bits differ.

Equal fingerprints are one class from the start. Fingerprints that differ in at most ``BUDGET`` bits agree in at least
one of ``BUDGET + 1`` blocks, so each is turned until every block has led once, and those that agree in the leading
block meet in one task. There they form binary tries, which are joined with themselves: pairs of nodes go down
together, add up the bits in which their branches differ, and are dropped as soon as that exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.llm.components import connected_components
from faretrail.llm.frames import Columns, with_measures, strings
from faretrail.llm.tokens import SPACED, folded, word_parts
from faretrail.session import saved

SHINGLE_WORDS, SEED = 3, 42
BITS, BUDGET = 64, 3
BLOCK_BITS = BITS // (BUDGET + 1)
#: Fingerprints of a group that meet in one task; a larger group is compared in pairs of such parts.
PART = 20_000
#: Node pairs that go down at a time.
PAIRS = 1 << 18


def fingerprint(text: str | None) -> int:
    """The majority, bit by bit, of the hashes of all 3-word shingles, repeats included; 0 without words."""
    ones, total, held = np.zeros(BITS, np.int64), 0, []
    for part in word_parts(folded(text), SPACED):
        held += part
        hashes = [xxhash.xxh64_intdigest(b" ".join(three), SEED) for three in zip(held, held[1:], held[2:])]
        ones += _bit_counts(hashes)
        total += len(hashes)
        held = held[-(SHINGLE_WORDS - 1) :]
    if not total and held:
        total, ones = 1, _bit_counts([xxhash.xxh64_intdigest(b" ".join(held), SEED)])
    return int(np.packbits(2 * ones > total).view(">u8")[0])


def _bit_counts(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit, the highest first."""
    table = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(table, axis=1).sum(axis=0, dtype=np.int64)


def _measure(texts: pa.Array) -> Columns:
    return {"bits": np.array([fingerprint(text) for text in strings(texts)], np.uint64).view(np.int64)}


def _united(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of ``a`` and ``b``, pair by pair; a set's label is its least member."""
    while True:
        one, two = label[a], label[b]
        apart = one != two
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while (label[label] != label).any():
            label = label[label]


def trie_links(keys: np.ndarray, shared: int, budget: int = BUDGET) -> np.ndarray:
    """For sorted, distinct keys: the least key (by place) that each is linked to, directly or through others.

    Only keys that agree in their first ``shared`` bits are compared. A node of the trie is a range of places whose
    keys agree in the bits above its depth. A pair of nodes is (low, high, low, high, differing bits); all pairs on
    the stack's top have the same depth.
    """
    label = np.arange(len(keys))
    heads = np.flatnonzero(np.diff(keys >> np.uint64(BITS - shared), prepend=~keys[:1] >> np.uint64(BITS - shared)) != 0)
    ends = np.append(heads[1:], len(keys))
    several = ends - heads > 1
    heads, ends = heads[several], ends[several]
    stack = [(shared, np.stack([heads, ends, heads, ends, np.zeros_like(heads)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS:
            stack += [(depth, pairs[:, PAIRS:])]
            pairs = pairs[:, :PAIRS]
        a, a_end, b, b_end, errors = pairs
        # Two single keys need no further steps: their bits below this depth are compared at once.
        single = (a_end - a == 1) & (b_end - b == 1)
        one, two, far = a[single], b[single], errors[single]
        rest = np.uint64((1 << (BITS - depth)) - 1)
        near = far + np.bitwise_count((keys[one] ^ keys[two]) & rest) <= budget
        label = _united(label, one[near], two[near])
        a, a_end, b, b_end, errors = pairs[:, ~single]
        if not len(a):
            continue
        bit = np.uint64(1 << (BITS - 1 - depth))
        above = ~np.uint64((1 << (BITS - depth)) - 1)
        a_mid = np.clip(np.searchsorted(keys, (keys[a] & above) | bit), a, a_end)
        b_mid = np.clip(np.searchsorted(keys, (keys[b] & above) | bit), b, b_end)
        itself = a == b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, errors]),
            np.stack([a_mid, a_end, b_mid, b_end, errors]),
            np.stack([a, a_mid, b_mid, b_end, errors + 1]),
            np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, ~itself],
        ], axis=1)
        a, a_end, b, b_end, errors = children
        alone = (a == b) & (a_end - a == 1)
        children = children[:, (a < a_end) & (b < b_end) & (errors <= budget) & ~alone]
        if children.shape[1]:
            stack.append((depth + 1, children))
    return label


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the classes of each cell; rows come in order of cell and key."""
    for cell, keys, ids in _cells(batches):
        label = trie_links(keys, BLOCK_BITS)
        far = label != np.arange(len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[label[far]])], names=["a", "b"])


def _cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows of the same ``part`` up to the size of a part, cut only where the leading block changes."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([batch.column(name).to_numpy() for name in ("part", "key", "id")])
        held.append(rows)
        if sum(part.shape[1] for part in held) < PART:
            continue
        rows = np.concatenate(held, axis=1)
        group = np.stack([rows[0], rows[1] >> (BITS - BLOCK_BITS)])
        cut = int(np.flatnonzero((group != group[:, -1:]).any(axis=0))[-1]) + 1 if (group != group[:, -1:]).any() else 0
        held = [rows[:, cut:]]
        yield from _by_part(rows[:, :cut])
    if held:
        yield from _by_part(np.concatenate(held, axis=1))


def _by_part(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    parts = np.flatnonzero(np.diff(rows[0])) + 1
    for low, high in zip([0, *parts], [*parts, rows.shape[1]]):
        if high > low:
            keys = rows[1, low:high].view(np.uint64)
            order = np.argsort(keys, kind="stable")
            yield int(rows[0, low]), keys[order], rows[2, low:high][order]


def linked_fingerprints(classes: DataFrame) -> DataFrame:
    """Links (a, b) that join all classes (id, bits) whose fingerprints differ in few enough bits.

    Of each group, its links are reduced to one for every fingerprint. A group larger than ``PART`` is dealt in
    parts, and each two of them are joined in a task of their own.
    """
    turned = [
        F.shiftleft("bits", k * BLOCK_BITS).bitwiseOR(F.shiftrightunsigned("bits", BITS - k * BLOCK_BITS)) if k else F.col("bits")
        for k in range(BUDGET + 1)
    ]
    keys = classes.select("id", F.posexplode(F.array(*turned)).alias("turn", "key"))
    block = F.shiftrightunsigned("key", BITS - BLOCK_BITS)
    keys = keys.withColumn("block", block)
    large = keys.groupBy("turn", "block").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    cells = keys.join(large, ["turn", "block"]).select("id", "key", "turn", "block", F.explode(pairs).alias("pair"))
    part = F.col("pair").cast("long") * (BUDGET + 1) + F.col("turn")
    cells = cells.select("id", "key", "block", part.alias("part"))
    return cells.repartition("part", "block").sortWithinPartitions("part", "block", "key").select("part", "key", "id").mapInArrow(
        _links, "a long, b long")


def simhash_components(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its ``id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most three bits; ``component_id`` is the least id
    reachable over links. Texts without words, null ones included, have the fingerprint zero and are linked like any
    other. A row with a null id has a component only if a document with an id is in it. Repeated ids are documents
    of their own with the same name.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    prints = saved(with_measures(docs, "text", "bits long", _measure).drop("text"), "fingerprints")
    classes = saved(prints.groupBy("bits").agg(F.min("id").alias("id")).where("id IS NOT NULL"), "classes")
    found = connected_components(linked_fingerprints(classes))
    reached = classes.join(found, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(reached, "bits", "left").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
