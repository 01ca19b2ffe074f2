"""Words of many texts at once, as 64-bit hashes.

A word is a maximal run of bytes other than ASCII white space (space, tab to
carriage return). The functions here run inside Spark tasks on Arrow string
columns: they read the column's byte buffer directly, so the cost per text is
a few vectorised passes and memory stays bounded for texts of any length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_PRIME = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit permutation of each value (the SplitMix64 finaliser)."""
    h = h + np.uint64((salt + 1) * _PRIME & 0xFFFFFFFFFFFFFFFF)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE = mix(np.arange(256, dtype=np.uint64))
_BYTE[_WHITE] = 0


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up = _powers(_PRIME, n)
            cls.down = _powers(pow(_PRIME, -1, 1 << 64), n)
        return cls.up, cls.down


class Words(NamedTuple):
    """Words of all texts in order: hashes and places of their first bytes; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw, at


def hash_words(column: pa.Array) -> Words:
    """Hashes of all words of a string column."""
    raw, at = text_bytes(column)
    hashes, starts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    lo, end = int(at[0]), int(at[-1])
    while lo < end:
        hi = _cut(raw, at, lo, end)
        part = raw[lo:hi]
        solid = ~_WHITE[part]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        inner = at[np.searchsorted(at, lo, "left") : np.searchsorted(at, hi, "left")] - lo
        begins[inner] = solid[inner]
        where = np.flatnonzero(begins)
        if len(where):
            up, down = _Powers.to(len(part))
            sums = np.add.reduceat(_BYTE[part] * up[: len(part)], where)
            hashes.append(mix(sums * down[where]))
            starts.append(where + lo)
        lo = hi
    places = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(places, at, "left"), places)


def _cut(raw: np.ndarray, at: np.ndarray, lo: int, end: int) -> int:
    """The end of a block that starts at lo: about BLOCK bytes, never inside a word."""
    hi = lo + BLOCK
    if hi >= end:
        return end
    border = int(at[np.searchsorted(at, hi, "right") - 1])
    if border > lo:
        return border
    border = int(at[np.searchsorted(at, hi, "left")])
    while hi < border:
        white = np.flatnonzero(_WHITE[raw[hi : min(hi + BLOCK, border)]])
        if len(white):
            return hi + int(white[0])
        hi += BLOCK
    return border


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `length` consecutive words within one text, and the index of its first word."""
    n = len(words.hashes)
    if n < length:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    whole, done, power, size, base = None, 0, words.hashes, 1, _PRIME
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            if whole is None:
                whole, done = power, size
            else:
                keep = n - done - size + 1
                whole = whole[:keep] * np.uint64(pow(_PRIME, size, 1 << 64)) + power[done : done + keep]
                done += size
        if length >> (bit + 1):
            keep = n - 2 * size + 1
            power = power[:keep] * np.uint64(pow(base, size, 1 << 64)) + power[size : size + keep]
            size *= 2
    start = np.flatnonzero(inside(words.first, n, length))
    return mix(whole[start], length), start


def inside(first: np.ndarray, n: int, length: int) -> np.ndarray:
    """Whether a run of `length` words that starts at each word ends within its text."""
    ok = np.zeros(n + 1, dtype=np.int32)
    last = first[1:] - length + 1
    some = last > first[:-1]
    np.add.at(ok, first[:-1][some], 1)
    np.add.at(ok, last[some], -1)
    return np.cumsum(ok[:-1]) > 0


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    if not len(keys):
        return keys, np.zeros(0, dtype=np.int64)
    edge = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[edge], np.diff(np.append(edge, len(keys)))


def lookup(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: its index in the sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return at, table[at] == keys
