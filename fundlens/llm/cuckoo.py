"""Cuckoo filters: compact sets that answer membership and support deletion."""

from __future__ import annotations

import numpy as np

from fundlens.llm.words import mix

SLOTS = 4
LOAD = 0.8


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """First bucket and 16-bit tag (never 0) of each key."""
    h = mix(keys.astype(np.uint64))
    tags = (h >> np.uint64(48)).astype(np.uint16)
    tags[tags == 0] = 1
    return (h & np.uint64(buckets - 1)).astype(np.int64), tags


def _other(bucket: np.ndarray, tags: np.ndarray, buckets: int) -> np.ndarray:
    """The second bucket of a tag; applied twice it gives the first again."""
    return bucket ^ (mix(tags.astype(np.uint64)) & np.uint64(buckets - 1)).astype(np.int64)


def build(keys: np.ndarray) -> np.ndarray:
    """A filter holding ``keys``: an array of buckets with four tags each."""
    buckets = 1 << max(2, int(np.ceil(np.log2(max(1, len(keys)) / (SLOTS * LOAD)))))
    while (table := _filled(keys, buckets)) is None:
        buckets *= 2
    return table


def _filled(keys: np.ndarray, buckets: int) -> np.ndarray | None:
    table = np.zeros((buckets, SLOTS), np.uint16)
    bucket, tags = _places(keys, buckets)
    for turn in range(500):
        for slot in range(SLOTS):
            free = np.flatnonzero(table[bucket, slot] == 0)
            at, one = np.unique(bucket[free], return_index=True)
            table[at, slot] = tags[free[one]]
            left = np.ones(len(tags), bool)
            left[free[one]] = False
            bucket, tags = bucket[left], tags[left]
        if not len(tags):
            return table
        if turn % 2:
            # Both buckets are full: one key per bucket takes the place of another.
            at, one = np.unique(bucket, return_index=True)
            slot = turn // 2 % SLOTS
            tags[one], table[at, slot] = table[at, slot], tags[one].copy()
        bucket = _other(bucket, tags, buckets)
    return None


def contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key that was put in, and rarely for another."""
    bucket, tags = _places(keys, len(table))
    other = _other(bucket, tags, len(table))
    return ((table[bucket] == tags[:, None]) | (table[other] == tags[:, None])).any(axis=1)


def remove(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The filter without ``keys``, each of which must have been put in once."""
    table = table.copy()
    for bucket, tag in zip(*_places(keys, len(table)), strict=True):
        for at in (bucket, int(_other(np.array([bucket]), np.array([tag]), len(table))[0])):
            slot = np.flatnonzero(table[at] == tag)
            if len(slot):
                table[at, slot[0]] = 0
                break
    return table


def to_bytes(table: np.ndarray) -> bytes:
    return table.tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint16).reshape(-1, SLOTS)
