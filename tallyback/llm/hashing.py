"""Hashes of words and of sliding windows, for use inside tasks."""

from collections.abc import Callable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd multiplier of Fibonacci hashing: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Combine each ``width`` consecutive values, by doubling. The last two parts may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def ngram_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A signed 64-bit hash of each ``width`` consecutive unsigned 64-bit codes."""
    return sliding_reduce(codes, width, _combine_hashes).view(np.int64)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MULTIPLIER
    mixed ^= mixed >> _HALF_WORD_BITS
    mixed += right
    return mixed
