"""Rolling hashes of words and word windows over Arrow text batches.

A batch of texts is cut into slices of a few megabytes, so the NumPy arrays
stay small however long a batch is. Words are runs of bytes other than
ASCII white space (space and code points 9 to 13), which is the same split
``bytes.split()`` makes. All hashes are 64-bit polynomials modulo 2**64 over
random byte values, mixed once per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE[_SPACE] = 0
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_WORD_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD1342543DE82EF95
_MASK = 2**64 - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of a slice of texts: one hash per word, the text each word
    belongs to, and where each text's words begin (one entry more than texts)."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``SLICE_BYTES`` of text; a longer
    text is a slice of its own."""
    sizes = batch.column(column).cast(pa.large_binary())
    offsets = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word of ``texts`` (null: no words); ``fold_case`` treats
    A-Z as a-z."""
    array = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    base, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if not size:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(array) + 1, np.int64))
    data = np.frombuffer(array.buffers()[2], np.uint8)[base : base + size]
    offsets = offsets - base
    inside = ~_SPACE[data]
    fresh = np.ones(size, bool)
    fresh[1:] = ~inside[:-1]
    fresh[offsets[:-1][offsets[:-1] < size]] = True
    starts = np.flatnonzero(inside & fresh)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), first)
    lengths = np.diff(np.append(starts, size))
    place = np.arange(starts[0], size) - np.repeat(starts, lengths)
    powers = np.full(int(place.max()) + 1, _WORD_BASE, np.uint64)
    powers[0] = 1
    values = (_FOLDED if fold_case else _BYTE)[data[starts[0] :]] * np.cumprod(powers)[place]
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    return Words(hashes, np.repeat(np.arange(len(array)), np.diff(first)), first)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` values, by doubling run lengths."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    total, done, run, length = None, 0, hashes, 1
    while True:
        if size & length:
            count = len(hashes) - size + 1
            part = run[done : done + count]
            total = part.copy() if total is None else total + part * np.uint64(pow(_WINDOW_BASE, done, _MASK + 1))
            done += length
        if done == size:
            return mix(total)
        run = run[:-length] + run[length:] * np.uint64(pow(_WINDOW_BASE, length, _MASK + 1))
        length *= 2


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each run of ``size`` values."""
    length = 1
    while length * 2 <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def signed(values: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed long."""
    return np.ascontiguousarray(values).view(np.int64)
