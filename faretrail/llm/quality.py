"""Document quality rules: repetition counts, and how well public tokenizers know a text's words.

Prose in a language costs a tokenizer a known number of tokens per character. Shouted, encoded or
garbled text costs far more; a text of a few repeated pieces has a low token entropy; characters that
no piece covers fall back to bytes. Each measure has an accepted band per language or script.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faretrail.llm.frames import Columns, joined, packed, unpacked, with_measures
from faretrail.llm.text import (
    EXACT, RangeHash, TextSlice, Words, byte_class, covered, repeated, spans, text_slices, windows, words,
)
from faretrail.llm.vocabulary import BYTE_RANKS, PIECES, load_vocabulary, vocabulary_file
from faretrail.session import saved

SYMBOLS = byte_class(b"#*$%&|<>")
NOT_NEWLINE = byte_class(b"\n", complement=True)
REPEAT_WORDS = 8

#: The accepted bands, against the medians of texts of the same language.
LEAST_CHARS_PER_TOKEN = 0.88
MOST_CHARS_PER_TOKEN = 1.6
MOST_EXTRA_BYTE_SHARE = 0.1
MOST_LACKING_ENTROPY = 0.65

#: Medians are exact, but of rounded measures, so a group has few different values however many texts it has.
MEDIAN_DIGITS = 3

MOST_SENT_ROWS = 100_000

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MEASURES = f"{COUNTS}, n_tokens long, chars_per_token double, byte_share double, token_entropy double"


def repetition(part: TextSlice, found: Words) -> Columns:
    """Counts of words, symbols, repeated lines and repeated windows of each text."""
    word_byte = covered(len(part.data), found.starts, found.ends)
    line_start, line_end, line_row = spans(part, NOT_NEWLINE[part.data])
    has_word = np.searchsorted(found.starts, line_end) > np.searchsorted(found.starts, line_start)
    line_start, line_end, line_row = line_start[has_word], line_end[has_word], line_row[has_word]
    again, _ = repeated(line_row, RangeHash(EXACT[part.data])(line_start, line_end))
    keys, at = windows(found, REPEAT_WORDS)
    _, twice = repeated(found.rows[at], keys)
    in_repeat = covered(len(found.rows), at[twice], at[twice] + REPEAT_WORDS)
    return {
        "n_words": np.bincount(found.rows, minlength=part.rows),
        "word_chars": part.counts(word_byte & ((part.data & 0xC0) != 0x80)),
        "n_symbols": part.counts(SYMBOLS[part.data]),
        "n_dup_lines": np.bincount(line_row[again], minlength=part.rows),
        "n_repeat_words": np.bincount(found.rows[in_repeat], minlength=part.rows),
    }


def token_entropy(rows: np.ndarray, tokens: np.ndarray, n_rows: int) -> np.ndarray:
    """The entropy in bits of each text's distribution of token ids."""
    keys = np.sort(rows << 20 | tokens)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, int)
    counts, at = np.diff(edges), keys[edges[:-1]] >> 20
    total = np.maximum(np.bincount(rows, minlength=n_rows), 1)
    return np.maximum(np.log2(total) - np.bincount(at, counts * np.log2(counts), n_rows) / total, 0.0)


def fertility(part: TextSlice, found: Words, pieces: str, ranks: str) -> Columns:
    """How two vocabularies encode the words of each text. Each distinct word is encoded once."""
    _, first, word = np.unique(found.hashes, return_index=True, return_inverse=True)
    raw = part.data.tobytes()
    distinct = [raw[a:b].decode() for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())]
    vocabulary = load_vocabulary(pieces)
    encoded = vocabulary.encode(distinct)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    flat = np.fromiter((token for tokens in encoded for token in tokens), np.int64, sizes.sum())
    in_ranks = np.fromiter(map(len, load_vocabulary(ranks).encode(distinct)), np.int64, len(encoded))

    n = sizes[word]
    at = np.repeat((np.cumsum(sizes) - sizes)[word] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    rows, tokens = np.repeat(found.rows, n), flat[at]
    total = np.bincount(rows, minlength=part.rows)
    return {
        "n_tokens": total,
        "rank_tokens": np.bincount(found.rows, in_ranks[word], part.rows),
        "byte_share": np.bincount(rows, vocabulary.is_byte[tokens], part.rows) / np.maximum(total, 1),
        "token_entropy": token_entropy(rows, tokens, part.rows),
    }


def measured(docs: DataFrame, text: str = "text", vocabularies: str | None = None) -> DataFrame:
    """``docs`` with the repetition counts and tokenizer measures of each text.

    Words are what white space parts. ``vocabularies`` is the folder of the tokenizer files. A null or
    blank text has zeros throughout; columns of these names are replaced.
    """
    pieces, ranks = vocabulary_file(vocabularies, PIECES), vocabulary_file(vocabularies, BYTE_RANKS)

    def measure(texts: pa.Array) -> Columns:
        parts = []
        for part in text_slices(texts):
            found = words(part)
            both = repetition(part, found) | fertility(part, found, pieces, ranks)
            both["chars_per_token"] = both["word_chars"] / np.maximum(both.pop("rank_tokens"), 1)
            parts.append(both)
        return joined(parts)

    return with_measures(docs, text, MEASURES, measure)


def sent_if_small(table: DataFrame) -> DataFrame:
    """A table to join documents with: one of at most ``MOST_SENT_ROWS`` rows goes to every task as it is.

    There are few languages, and without this all documents of one would meet in one task.
    """
    table = saved(table, "medians")
    return F.broadcast(table) if table.count() <= MOST_SENT_ROWS else table


def judged(measures: DataFrame, language: str = "lang") -> DataFrame:
    """Adds ``base_failed``, ``kept`` and ``in_band`` to measured documents, in place of columns of these names.

    ``base_failed``: under 20 words, or over 30% of the words in repeated windows. ``in_band``: the
    tokenizer measures lie in the bands around the median of all texts of that language; entropy grows
    with length, so its median is that of texts whose number of tokens has the same power of two. Few
    tokens measure less exactly, so the least characters per token are lower for them.
    Rows without a language form a group of their own.
    """
    columns = [c for c in measures.columns if c.lower() not in ("base_failed", "kept", "in_band")]
    own = [language, *StructType.fromDDL(MEASURES).names]
    table = saved(
        measures.select(*own, packed([c for c in columns if c not in own])).withColumns({
            "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
            "_length": F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))),
            "_group": F.coalesce(language, F.lit("")),
        }),
        "quality",
    )
    prose = table.where(~F.col("base_failed"))
    middle = lambda name: F.percentile(F.round(name, MEDIAN_DIGITS), 0.5).alias(f"_{name}")
    rates = sent_if_small(prose.groupBy("_group").agg(middle("chars_per_token"), middle("byte_share")))
    entropy = sent_if_small(prose.groupBy("_group", "_length").agg(middle("token_entropy")))
    slack = 0.5 / F.sqrt(F.greatest("n_tokens", F.lit(1)))
    in_band = (
        (F.col("chars_per_token") >= F.col("_chars_per_token") * (LEAST_CHARS_PER_TOKEN - slack))
        & (F.col("chars_per_token") <= F.col("_chars_per_token") * MOST_CHARS_PER_TOKEN)
        & (F.col("byte_share") <= F.col("_byte_share") + MOST_EXTRA_BYTE_SHARE)
        & (F.col("token_entropy") >= F.col("_token_entropy") - MOST_LACKING_ENTROPY)
    )
    return (
        table.join(rates, "_group", "left")
        .join(entropy, ["_group", "_length"], "left")
        .withColumn("in_band", F.coalesce(in_band, F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & F.col("in_band"))
        .select(*unpacked(columns, *own), "base_failed", "kept", "in_band")
    )
