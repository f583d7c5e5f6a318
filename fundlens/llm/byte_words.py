"""Words of a text as bytes, counted without ever listing a very long text's words at once."""

from __future__ import annotations

from collections import Counter

# Bytes of a text that are split into words at a time.
PIECE = 1 << 22


def counted_words(text: bytes) -> Counter:
    """How often each word occurs; words are what stands between white space."""
    found: Counter = Counter()
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + PIECE)
        stop = len(text) if stop < 0 else stop
        found.update(text[start:stop].split())
        start = stop
    return found
