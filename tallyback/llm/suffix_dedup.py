"""Remove long byte substrings that occur more than once, using sharded suffix arrays."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyback.llm.shards import (
    BYTE_CODEC,
    DuplicateRanges,
    Shard,
    WindowConfig,
    covered_ranges,
    remove_duplicate_ranges,
)
from tallyback.llm.suffix_array import bucket_pointers


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_pieces: int = 2048
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first, even if they overlap or are in the same document.
    Matches never span documents and are found in the original input, not the deduplicated text.

    Returns one row per input row: ``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed`` and the
    merged ``removed`` byte ranges (end exclusive). A range boundary may split a multi-byte character.

    Null text is treated as empty, and long texts are never truncated. Ids do not affect matching and may
    be null or duplicated; a duplicate row counts as another occurrence of its text. Other columns are ignored.

    Args:
        max_pieces: Maximum number of distinct text pieces per anchor before the anchor is split.
            Bounds task memory and does not affect the result.
    """
    config = WindowConfig(
        BYTE_CODEC, min_bytes, max(1, min_bytes * 8 // 25), max_pieces
    )
    deduplicated = remove_duplicate_ranges(
        docs, config, partial(_find_duplicate_substrings, min_bytes)
    )
    return deduplicated.withColumnRenamed("n_symbols", "n_bytes")


def _find_duplicate_substrings(length: int, shard: Shard) -> DuplicateRanges:
    """Bucket the shard's suffixes by their first ``length`` bytes; buckets with multiple occurrences are duplicates."""
    sizes = np.array([len(text) for text in shard.texts])
    piece_ends = np.cumsum(sizes)
    buckets = bucket_pointers(np.frombuffer(b"".join(shard.texts), np.uint8), length)
    within_piece = np.arange(piece_ends[-1]) + length <= np.repeat(piece_ends, sizes)
    occurrences = np.bincount(buckets, within_piece * np.repeat(shard.copies, sizes))
    pieces, starts, ends = covered_ranges(
        within_piece & (occurrences > 1)[buckets], piece_ends - sizes, length
    )
    return DuplicateRanges(pieces, starts, ends, shard.first_ids[pieces])
