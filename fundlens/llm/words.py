"""Words and their hashes, computed for a whole batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# Texts are worked on in slices of about this many bytes to bound memory.
SLICE_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def slices(batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds few texts' bytes, one text at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0)
                         .to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets of each text (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Word boundaries and hashes of a batch of texts.

    ``separators`` are the byte values between words. ``first`` holds, for each
    text, the number of its first word, and at the end the number of all words.
    """

    def __init__(self, texts: pa.Array, separators=WHITE_SPACE, lower: bool = False):
        self.data, offsets = text_bytes(texts)
        between = np.zeros(256, bool)
        between[list(separators)] = True
        letters = np.arange(256)
        if lower:
            letters[65:91] += 32
        between = between[letters]
        self.codes = mix(letters.astype(np.uint64) + np.uint64(1))
        inside = ~between[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        # Words never run on from one text into the next.
        edges = np.unique(offsets[(offsets > 0) & (offsets < len(inside))])
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, the same for equal words anywhere."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(self.codes[self.data] * powers(BASE, len(self.data)), out=sums[1:])
        values = (sums[self.ends] - sums[self.starts]) * powers(
            INVERSE, len(self.data) + 1)[self.starts]
        return mix(values + (self.ends - self.starts).astype(np.uint64))


def spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of values from ``starts`` up to, but without, ``ends``."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes)), out=sums[1:])
    values = (sums[ends] - sums[starts]) * powers(INVERSE, len(hashes) + 1)[starts]
    return mix(values + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return spans(hashes, starts, starts + length)
