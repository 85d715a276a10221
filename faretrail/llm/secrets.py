"""Secrets in documents, told apart by who else has them.

A credential that one owner's texts contain may be live; one that many owners have copied is an example
from some manual. Candidates are hashed, and the hashes are counted over all documents by distinct owners
and repositories. Spans of the plain patterns are always reported; opaque strings without a telling name
beside them are reported only where they belong to few owners.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.llm.frames import Columns, packed, strings, unpacked, with_measures
from faretrail.session import saved

#: In the order in which spans that start at the same place are listed.
KINDS = ("assign", "access", "hex", "opaque")

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+")
MIN_VALUE = 6
#: Bits per character; words and counters have fewer.
MIN_ENTROPY = 3.2

#: A value that more owners or repositories than these have is an example.
MAX_OWNERS, MAX_REPOSITORIES = 2, 4

SPAN = "struct<start: int, kind: int, end: int, value: int, hash: string>"


def _opaque(value: str) -> bool:
    """Letters and digits in no order that a word or a number has."""
    if not re.search(r"\d", value) or not re.search(r"[A-Za-z]", value):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= MIN_ENTROPY


def candidates(text: str) -> list[tuple[int, int, int, int, str]]:
    """Spans (start, kind, end, start of the value, hash of the value) in code points, end exclusive."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), kind, m.end(), m.start()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    known = sorted((start, end) for start, _, end, _ in found)
    for m in OPAQUE.finditer(text):
        if _opaque(m[0]) and not any(start < m.end() and m.start() < end for start, end in known):
            found.append((m.start(), 3, m.end(), m.start()))
    return [(*span, hashlib.sha256(text[span[3] : span[2]].encode()).hexdigest()) for span in sorted(found)]


def secret_spans(docs: DataFrame, owner: Column, repository: Column, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind, end, value, hash, live) in order of start and kind.

    ``kind`` is an index of ``KINDS``; ``value`` is where the secret itself begins. ``live`` is false for
    values that more than ``MAX_OWNERS`` owners or ``MAX_REPOSITORIES`` repositories have; a null owner or
    repository counts as none. Opaque strings that are not live are left out. Null and empty texts have no
    spans, and an input column of the new name is replaced.
    """
    def measure(texts: pa.Array) -> Columns:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                                   ("value", pa.int32()), ("hash", pa.string())]))
        names = ("start", "kind", "end", "value", "hash")
        return {"secrets": pa.array([[dict(zip(names, x)) for x in candidates(t)] for t in strings(texts)], kind)}

    columns = [c for c in docs.columns if c.lower() != "secrets" and (keep_text or c != text)]
    docs = docs.select(text, owner.alias("_owner"), repository.alias("_repository"), packed([c for c in columns if c != text]))
    scanned = with_measures(docs, text, f"secrets array<{SPAN}>", measure).withColumn("_row", F.monotonically_increasing_id())
    scanned = saved(scanned if keep_text else scanned.drop(text), "secrets")
    columns = unpacked(columns, text)
    each = scanned.select("_row", "_owner", "_repository", F.explode("secrets").alias("span"))
    spread = each.groupBy(F.col("span.hash").alias("hash")).agg(
        F.countDistinct("_owner").alias("owners"), F.countDistinct("_repository").alias("repositories"))
    live = (F.col("owners") <= MAX_OWNERS) & (F.col("repositories") <= MAX_REPOSITORIES)
    decided = (
        each.select("_row", "span", "span.hash").join(spread, "hash")
        .select("_row", F.col("span").withField("live", live).alias("span"))
        .where("span.live OR span.kind < 3")
        .groupBy("_row").agg(F.array_sort(F.collect_list("span")).alias("secrets"))
    )
    # Most texts have no candidate; they need no join, so they are not shuffled.
    none = F.array().cast(decided.schema["secrets"].dataType)
    clean = scanned.where(F.size("secrets") == 0).select(*columns, none.alias("secrets"))
    suspect = scanned.where(F.size("secrets") > 0).drop("secrets").join(decided, "_row", "left")
    return clean.unionAll(suspect.select(*columns, F.coalesce("secrets", none).alias("secrets")))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, parted by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``secrets``, and with ``[SECRET]`` in place of each live value in the text."""
    def cut(texts: Column, spans: Column) -> Column:
        # The text is rebuilt from left to right: what lies between values, then the mark.
        start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
        step = lambda state, s: F.when(s["value"] >= state["at"], F.struct(
            F.concat(state["done"], F.substring(texts, state["at"] + 1, s["value"] - state["at"]), F.lit("[SECRET]")).alias("done"),
            s["end"].alias("at"))).otherwise(F.struct(state["done"].alias("done"), F.greatest(state["at"], s["end"]).alias("at")))
        return F.aggregate(spans, start, step, lambda state: F.concat(
            state["done"], F.substring(texts, state["at"] + 1, F.length(texts))))

    live = F.filter("secrets", lambda s: s["live"])
    return docs.withColumn(text, F.when(F.size(live) > 0, cut(F.col(text), live)).otherwise(F.col(text))).drop("secrets")
