"""Suffix sorting for a single shard, using bucket-pointer refinement."""

import numpy as np


def bucket_pointers(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return, for each suffix, the start index of its bucket in the suffix array.

    Two suffixes share a bucket if their first ``depth`` symbols match. If every bucket is a singleton,
    the result is the inverse suffix array.

    Suffixes are first bucketed by q-grams that fit in a machine word. Each bucket with a common prefix
    of ``prefix_len`` symbols is then sorted by the pointers of the suffixes that many positions later.
    Those are already refined to the same depth, so each pass doubles ``prefix_len``. Singleton buckets
    are final and are skipped in later passes.
    """
    size = len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = min(depth, 63 // symbol_bits)
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_len, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    pointers = np.full(size + depth, -1, np.int32)
    suffixes = positions = np.arange(size, dtype=np.int32)
    while len(suffixes):
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        is_bucket_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        buckets = np.maximum.accumulate(positions * is_bucket_start[:-1])
        pointers[suffixes] = buckets
        if prefix_len == depth:
            break
        tied = np.flatnonzero(~(is_bucket_start[:-1] & is_bucket_start[1:]))
        suffixes = suffixes[tied]
        positions = positions[tied]
        offset = min(prefix_len, depth - prefix_len)
        keys = (buckets[tied].astype(np.int64) << 32) + pointers[suffixes + offset]
        prefix_len += offset
    return pointers[:size]
