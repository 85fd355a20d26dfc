"""Hashes of word runs."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio, odd


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """A 64-bit hash of every run of ``words`` words, in order.

    Words are parted by ASCII white space, and A-Z count as a-z. A text with fewer
    words has its whole sequence as one run; one without words has none.
    """
    split = text.encode("utf-8", "surrogatepass").lower().split()
    size = min(words, len(split))
    if not size:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    runs = len(each) - size + 1
    mixed = np.full(runs, size, np.uint64)
    for start in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + each[start : start + runs]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX
    return mixed ^ (mixed >> np.uint64(29))
