"""Hashes of words and word shingles of many texts at once, with numpy over Arrow's text buffers.

Words are what white space separates. A word's hash is a polynomial of its bytes, taken from one
running sum over the whole buffer, so no Python code runs for single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 18
WINDOW_BYTES = 1 << 22  # of a long text hashed at a time
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of BASE and of its inverse, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        factors = np.full((2, max(n, CHUNK_BYTES)), BASE, np.uint64)
        factors[1] = pow(BASE, -1, 2**64)
        factors[:, 0] = 1
        _powers = np.cumprod(factors, axis=1)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about CHUNK_BYTES; a longer text stands alone."""
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)) if len(texts) else []
    start = size = 0
    for i, n in enumerate(sizes):
        if size and size + n > CHUNK_BYTES:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += int(n)
    if start < len(texts):
        yield texts.slice(start)


def _window_end(data: np.ndarray, start: int) -> int:
    """Where a window from ``start`` can end without cutting a word."""
    end = start + WINDOW_BYTES
    while end < len(data):
        space = np.flatnonzero(data[end:end + CHUNK_BYTES] <= 32)
        if len(space):
            return end + int(space[0])
        end += CHUNK_BYTES
    return len(data)


def _words_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and end byte of every word; words also end at ``bounds``."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = data > 32
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    first = np.flatnonzero(solid[1:-1] & (~solid[:-2] | cut[:-1]))
    end = np.flatnonzero(solid[1:-1] & (~solid[2:] | cut[1:])) + 1
    powers = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0, :len(data)], out=total[1:])
    return mixed((total[end] - total[first]) * powers[1, first]), first, end


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a string array, their first and end byte within their text, and at which word
    each text begins (one entry more than texts). A null text has no words."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    found, start = [], 0
    while start < len(data) or not found:
        stop = _window_end(data, start)
        inside = bounds[slice(*np.searchsorted(bounds, [start, stop + 1]))] - start
        hashes, first, end = _words_of(data[start:stop], inside)
        found.append((hashes, first + start, end + start))
        start = stop
    hashes, first, end = found[0] if len(found) == 1 else map(np.concatenate, zip(*found, strict=True))
    begins = np.searchsorted(first, bounds)
    shift = np.repeat(bounds[:-1], np.diff(begins))
    return hashes, first - shift, end - shift, begins


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's begin. A shorter text has one
    shingle of all its words; one without words has none."""
    hashes, _, _, begins = words(texts)
    counts = np.diff(begins)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(begins[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    last = np.repeat(begins[1:], runs)
    joined = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    short = (counts > 0) & (counts < size)
    for i in range(size):
        word = padded[at + i]
        if short.any():
            word = np.where(at + i < last, word, np.uint64(0))
        joined = joined * np.uint64(BASE) + word
    return mixed(joined), starts
