"""Words of whole texts as 64-bit hashes, for Arrow batches and without a Python step per word.

A word is a longest run of characters other than the space and the ASCII controls tab to carriage
return. Texts are hashed where they lie in the Arrow buffer: a running polynomial over the bytes
gives the hash of any range as a difference, so the cost is a few array operations per byte.
Equal words have equal hashes; unequal ones collide with a probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SOLID = np.ones(256, bool)
_SOLID[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the base and of its inverse modulo 2^64, kept and extended as longer texts come."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def __reduce__(self):
        return Powers, ()  # every process builds its own tables

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)])
                                  for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]


_POWERS = Powers()


def prefix_hashes(text: np.ndarray) -> np.ndarray:
    """Running polynomial of the bytes; `range_hashes` takes differences of it."""
    out = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _POWERS.first(len(text))[0], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end)."""
    return mix((prefix[ends] - prefix[starts]) * _POWERS.first(len(prefix))[1][starts])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and its row offsets; a null is an empty text."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


@dataclass
class Words:
    """The words of some consecutive rows: `rows` holds where each row's words begin."""

    first: int
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `limit` bytes each; a longer row comes alone."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        to = min(max(to, at + 1), n)
        yield at, to
        at = to


def words(column: pa.Array) -> Iterator[Words]:
    """Hashed words of all rows, a slice of rows at a time so that memory stays bounded."""
    data, offsets = utf8(column)
    for a, b in slices(offsets):
        text, off = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        n = len(text)
        if not n:
            none = np.zeros(0, np.int64)
            yield Words(a, text, none, none, np.zeros(0, np.uint64), np.zeros(b - a + 1, np.int64))
            continue
        solid, edge = _SOLID[text], np.zeros(n + 1, bool)
        edge[off] = True
        gap = edge.copy()
        gap[1:n] |= ~solid[:-1]
        starts = np.flatnonzero(solid & gap[:-1])
        gap = edge
        gap[1:n] |= ~solid[1:]
        ends = np.flatnonzero(solid & gap[1:]) + 1
        yield Words(a, text, starts, ends, range_hashes(prefix_hashes(text), starts, ends),
                    np.searchsorted(starts, off))


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` consecutive words, and where each row's begin.

    A row of fewer words than `size` has one shingle of all its words; one without words has none.
    """
    count = np.diff(rows)
    n = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    offsets = np.r_[0, np.cumsum(n)]
    at = np.repeat(rows[:-1] - offsets[:-1], n) + np.arange(offsets[-1])
    short = bool(((count > 0) & (count < size)).any())
    end = np.repeat(rows[1:], n) if short else None
    padded = np.r_[hashes, np.zeros(size, np.uint64)]
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        word = padded[at + k]
        out = out * np.uint64(_BASE) + (np.where(at + k < end, word, 0) if short else word)
    return mix(out), offsets
