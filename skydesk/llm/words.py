"""Hashes of the words and word shingles of many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Hashes have 64 bits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from skydesk.llm.storage import value_bytes

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20240201)
#: A random odd number for each byte, the same for A-Z as for a-z.
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and of its inverse."""
    out = []
    for base in (_BASE, _INVERSE):
        factors = np.full(n, base, np.uint64)
        factors[:1] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (one to one)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of each word, each text's bounds in these, and the bytes."""
    data, bounds = value_bytes(texts)
    n = len(data)
    inside = ~WHITE[data]
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1] | first[1:n]
    end[:-1] &= ~inside[1:] | first[1:n]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    power, inverse = powers(1 << max(16, n.bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:n], out=total[1:])
    return mixed((total[end] - total[begin]) * inverse[begin]), begin, end, np.searchsorted(begin, bounds), data


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words, and each text's bounds in them.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    word, _, _, bounds, _ = words(texts)
    count = np.diff(bounds)
    number = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out_bounds = np.concatenate([[0], np.cumsum(number)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], number)
    last = np.repeat(bounds[1:], number)
    out = np.zeros(len(at), np.uint64)
    for step in range(size):
        here = at + step < last
        out[here] = mixed(out[here] + word[at[here] + step] + np.uint64(step + 1))
    return out, out_bounds
