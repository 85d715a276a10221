"""Public tokenizer vocabularies as functions from words to token ids."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

PIECES, BYTE_RANKS = "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"

#: How the byte-rank vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_file(folder: str | None, name: str) -> str:
    """The path of a vocabulary; without a folder, it is the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceVocabulary:
    """A SentencePiece model; ``is_byte`` flags the ids that stand for single bytes of unknown characters."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


class ByteVocabulary:
    """A byte-level BPE vocabulary from a file of ranks; it needs no fallback."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.model = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.is_byte = np.zeros(max(ranks.values()) + 1, bool)

    def encode(self, words: list[str]) -> list[list[int]]:
        one = self.model.encode_ordinary
        return [one(f" {word}") for word in words]


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> PieceVocabulary | ByteVocabulary:
    """The vocabulary in a file, read once in each process."""
    return (PieceVocabulary if path.endswith(".model") else ByteVocabulary)(path)
