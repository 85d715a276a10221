"""Words of one text as bytes, a bounded number at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Runs of anything but a space or a control white space.
SPACED = re.compile(rb"[^\x20\x09-\x0D]+")
#: Runs of digits, of the letters a to z and of all characters beyond ASCII, in text whose A to Z are folded.
TERMS = re.compile(rb"[0-9a-z\x80-\xff]+")

PART_BYTES = 1 << 20


def folded(text: str | None) -> bytes:
    """UTF-8 with only A to Z in lower case; a null is empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def word_parts(data: bytes, words: re.Pattern[bytes]) -> Iterator[list[bytes]]:
    """The words in order, in lists from about ``PART_BYTES`` of text each; no word is cut."""
    start = 0
    while start < len(data):
        end = start + PART_BYTES
        if end < len(data) and (last := words.match(data, end)):
            end = last.end()
        yield words.findall(data, start, end)
        start = end
