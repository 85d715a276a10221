"""Conversations as training windows: marked turns, a token budget, and a mask of what to learn.

A long conversation becomes several windows that end at turn ends. Each window repeats the system turn and
a limited history before its new turns; only new assistant turns are under the loss mask, so every one is
learnt exactly once.

A turn reads ``<turn>role``, a line break, the text and ``</turn>``. Where a role or a text has such a mark
itself, a backslash goes after its ``<``, one more than it already has, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.llm.frames import Columns, groups, strings, with_measures
from faretrail.llm.vocabulary import BYTE_RANKS, load_vocabulary, vocabulary_file
from faretrail.session import saved

OPEN, CLOSE = "<turn>", "</turn>\n"
BUDGET, HISTORY = 2048, 256
#: Tokens that the marks and the role of a turn take.
MARK_TOKENS = 8
#: A conversation is worked on in segments of this many budgets, each in any task.
SEGMENT_BUDGETS = 64
TURNS_AT_ONCE = 4096
_NO_ID = -(2**63)

WINDOWS = "conv long, segment long, window int, text string, context_end int, loss array<int>, n_tokens long"


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escaped(text: str) -> str:
    return re.sub(r"<(\\*/?turn>)", r"<\\\1", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*/?turn>)", r"<\1", text)


def written(turns: list[Turn], new_from: int) -> tuple[str, int, list[int]]:
    """The turns as text; where the new ones begin; starts and ends of the new assistant texts."""
    out, at, context_end, loss = [], 0, 0, []
    for k, turn in enumerate(turns):
        if k == new_from:
            context_end = at
        head = f"{OPEN}{escaped(turn.role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
        body = escaped(turn.text)
        if k >= new_from and turn.role == "assistant":
            loss += [at + len(head), at + len(head) + len(body)]
        out += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(out), context_end, loss


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The roles and texts that ``written`` was given."""
    at = 0
    while at < len(text):
        end = text.index(CLOSE, at)
        role, _, body = text[at + len(OPEN) : end].partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
        yield role, unescaped(body)
        at = end + len(CLOSE)


def planned(system: Turn | None, before: list[Turn], new: list[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Windows over the new turns, as (turns, how many of them are repeated).

    Prefix sums of the tokens give the longest run of new turns that fits after the system turn and the
    history. A turn that is longer than the budget has a window of its own and is not cut.
    """
    turns = before + new
    sums = np.concatenate([[0], np.cumsum([t.tokens for t in turns])])
    at = len(before)
    while at < len(turns):
        room = budget - (system.tokens if system else 0)
        past = min(history, room - turns[at].tokens)
        low = int(np.searchsorted(sums[: at + 1], sums[at] - max(past, 0)))
        end = max(int(np.searchsorted(sums, sums[low] + room, "right")) - 1, at + 1)
        repeated = ([system] if system else []) + turns[low:at]
        yield repeated + turns[at:end], len(repeated)
        at = end


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, vocabularies: str | None = None) -> DataFrame:
    """Windows of all conversations (conv_id, turn, role, text), in order of ``segment`` and ``window``.

    ``text`` is the formatted window, ``context_end`` the code point where its new turns begin, and ``loss``
    the starts and ends of the texts to learn. Turns go by number, then role and text; repeated rows are
    turns of their own. A null role or text is empty; a null turn number comes first; rows with a null
    conv_id are one conversation, which is returned with that null.
    """
    ranks = vocabulary_file(vocabularies, BYTE_RANKS)

    def measure(texts: pa.Array) -> Columns:
        one = load_vocabulary(ranks).model.encode_ordinary
        return {"tokens": np.fromiter((len(one(t)) + MARK_TOKENS for t in strings(texts)), np.int64, len(texts))}

    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_measures(rows, "text", "tokens long", measure).withColumn("part", F.floor(F.coalesce("turn", F.lit(_NO_ID)) / TURNS_AT_ONCE))
    rows = saved(rows, "turns")

    # Prefix sums in two steps, so that a long conversation is not summed in one task.
    sums = rows.groupBy("conv", "part").agg(F.sum("tokens").alias("all"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("conv", "part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("all", "n")))
    order = Window.partitionBy("conv", "part").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = SEGMENT_BUDGETS * budget
    begin = F.col("all_before") + F.col("sum") - F.col("tokens")
    placed = rows.withColumns({"sum": F.sum("tokens").over(upto), "place": F.row_number().over(order)}).join(starts, ["conv", "part"])
    placed = placed.select("conv", "role", "text", "tokens", begin.alias("begin"), (F.col("n_before") + F.col("place")).alias("place"))
    placed = saved(placed.withColumn("segment", F.floor(F.col("begin") / length)), "turns")

    columns = ["conv", "segment", "kind", "place", "role", "text", "tokens"]
    new = placed.withColumn("kind", F.lit(2))
    past = placed.where(F.col("begin") >= (F.col("segment") + 1) * length - history).withColumns(
        {"segment": F.col("segment") + 1, "kind": F.lit(1)})
    last = placed.groupBy("conv").agg(F.max("segment").alias("last")).where("last > 0")
    system = placed.where("place = 1 AND role = 'system'").join(last, "conv").withColumns(
        {"segment": F.explode(F.sequence(F.lit(1).cast("long"), "last")), "kind": F.lit(0)})

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "conv", "segment"):
            kinds = group.column("kind").to_pylist()
            found = list(map(Turn, *(group.column(c).to_pylist() for c in ("role", "text", "tokens"))))
            by_kind = [[t for t, k in zip(found, kinds) if k == kind] for kind in range(3)]
            head, before, fresh = by_kind
            conv, segment = group.column("conv")[0].as_py(), group.column("segment")[0].as_py()
            first = group.column("place")[kinds.index(2)].as_py() == 1 if fresh else False
            opening = fresh[0] if first and fresh[0].role == "system" else None
            out = []
            for n, (turns, repeated) in enumerate(planned(head[0] if head else None, before, fresh, budget, history) if not opening
                                                  else _opened(opening, fresh[1:], budget, history)):
                out.append((conv, segment, n, *written(turns, repeated), sum(t.tokens for t in turns)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds_of_columns)], names=names)

    names = [c.split()[0] for c in WINDOWS.split(", ")]
    kinds_of_columns = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.list_(pa.int32()), pa.int64()]
    every = new.select(columns).unionAll(past.select(columns)).unionAll(system.select(columns))
    windows = every.repartition("conv", "segment").sortWithinPartitions("conv", "segment", "kind", "place").mapInArrow(write, WINDOWS)
    return windows.select(F.nullif("conv", F.lit(_NO_ID)).alias("conv_id"), *names[1:])


def _opened(system: Turn, rest: list[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Windows of a conversation's first segment: the system turn is new in the first of them only."""
    if not rest:
        yield [system], 0
    for n, (turns, repeated) in enumerate(planned(system, [], rest, budget, history)):
        yield turns, repeated if n else 0


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation what its windows say: counts and digests of all turns and of the text to learn.

    The digests run through a conversation's windows in order with constant memory.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            values = (current, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names=names)

        current = None
        for batch in batches:
            for row in (r for k in range(0, batch.num_rows, 64) for r in batch.slice(k, 64).to_pylist()):
                if row["conv"] != current:
                    if current is not None:
                        yield result()
                    current, n_turns, loss_chars, chars = row["conv"], 0, 0, 0
                    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
                text, loss = row["text"], row["loss"]
                chars += len(text)
                for role, body in read_turns(text[row["context_end"] :]):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{body}\n".encode())
                for start, end in zip(loss[::2], loss[1::2]):
                    learnt = unescaped(text[start:end])
                    loss_chars += len(learnt)
                    loss_hash.update(learnt.encode())
        if current is not None:
            yield result()

    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    ddl = "conv long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = windows.withColumn("conv", F.coalesce("conv_id", F.lit(_NO_ID))).repartition("conv").sortWithinPartitions(
        "conv", "segment", "window").select("conv", "text", "context_end", "loss")
    return ordered.mapInArrow(read, ddl).select(F.nullif("conv", F.lit(_NO_ID)).alias("conv_id"), *names[1:])
