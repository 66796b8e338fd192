"""Sets of word n-grams as sorted 64-bit hashes."""

from __future__ import annotations

from array import array

import numpy as np
from xxhash import xxh3_64_intdigest

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalising steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` words, sorted.

    Words are parted by ASCII white space; A-Z count as a-z.  A text with
    fewer words has its whole sequence as one shingle; without words the set
    is empty.
    """
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    h = np.frombuffer(array("Q", map(xxh3_64_intdigest, found)), np.uint64)
    n = min(words, len(h))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out * _FACTORS[0] + h[i:len(h) - n + 1 + i] * _FACTORS[1])
    return np.unique(out)
