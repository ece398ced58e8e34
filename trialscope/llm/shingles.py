"""Hashes of the word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

#: White space: the bytes that end a word.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: A random number for each byte, the same for A-Z as for a-z.
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each shingle of `size` words, and the offsets of each text's shingles.

    Texts are UTF-8 bytes from one offset to the next. Words are runs without
    white space, compared without regard to the case of A-Z. A text with fewer
    words has one shingle, its whole sequence; without words it has none.
    """
    n, texts = len(data), len(offsets) - 1
    if not n:
        return np.empty(0, np.uint64), np.zeros(texts + 1, np.int64)
    inside = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1] | edge[1:-1]))
    ends = np.flatnonzero(inside & np.append(~inside[1:] | edge[1:-1], True)) + 1
    sums = np.append(np.uint64(0), np.cumsum(_VALUES[data] * powers(_ODD, n), dtype=np.uint64))
    words = mix((sums[ends] - sums[starts]) * powers(_INVERSE, n)[starts] + (ends - starts).astype(np.uint64))
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)

    full = np.maximum(counts - size + 1, 0)
    places = np.arange(len(words))
    owner = np.repeat(np.arange(texts), counts)
    last = first[1:][owner]
    head = places == first[:-1][owner]
    kept = places[(places + size <= last) | head]
    hashes = np.zeros(len(kept), np.uint64)
    for i in range(size):
        at = kept + i
        there = at < last[kept]
        hashes = np.where(there, mix(hashes + words[np.minimum(at, len(words) - 1)] + np.uint64(i + 1)), hashes)
    return hashes, np.append(0, np.cumsum(np.where(counts > 0, np.maximum(full, 1), 0)))
