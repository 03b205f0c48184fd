"""Hashes of words and of runs of words, worked out for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: ASCII white space, which stands between words.
BLANKS = (0x20, *range(0x09, 0x0E))
_seeds = np.random.default_rng(20_240_607)
#: A random number for each byte, the same for both cases of A-Z; 0 for white space.
BYTES = _seeds.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[65:91] = BYTES[97:123]
BYTES[list(BLANKS)] = 0
FACTOR = 0x9E3779B97F4A7C13
INVERSE = pow(FACTOR, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(factor: int, size: int) -> np.ndarray:
    steps = np.full(size, factor, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, A-Z in lower case, and the number of words of each text (0 for null)."""
    texts = texts.cast(pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    values = BYTES[data]
    begins = values != 0
    follows = begins[1:] & begins[:-1]
    begins[1:] &= ~follows
    inner = edges[:-1][edges[:-1] < edges[1:]]
    begins[inner] = values[inner] != 0
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, edges))
    if not len(starts):
        return np.empty(0, dtype=np.uint64), counts
    sums = np.add.reduceat(values * _powers(FACTOR, len(values)), starts)
    return mixed(sums * _powers(INVERSE, len(values))[starts]), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` words of each text, and the number of runs; a shorter text is one run."""
    text = np.repeat(np.arange(len(counts)), counts)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    owner = np.concatenate([text, np.full(size, -1)])
    factors = _powers(FACTOR, size + 1)[1:]
    sums = np.zeros(len(words), dtype=np.uint64)
    for i in range(size):
        sums += np.where(owner[i : i + len(words)] == text, padded[i : i + len(words)] * factors[i], np.uint64(0))
    first = np.zeros(len(words), dtype=bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    kept = (owner[size - 1 : size - 1 + len(words)] == text) | first
    return mixed(sums[kept]), np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct runs of ``size`` words of each text, as sorted hashes."""
    runs, counts = shingle_hashes(*word_hashes(texts), size)
    ends = np.cumsum(counts)
    return [np.unique(runs[end - count : end]) for end, count in zip(ends.tolist(), counts.tolist(), strict=True)]
