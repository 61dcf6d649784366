"""Remove passages that already appear in an earlier document, using FM-index backward search."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyback.llm.fm_index import FMIndex
from tallyback.llm.shards import (
    WORD_CODEC,
    DuplicateRanges,
    Shard,
    WindowConfig,
    covered_ranges,
    remove_duplicate_ranges,
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_pieces: int = 2048
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matching runs against the
    original input, not the deduplicated text, and the first document containing a passage keeps it.

    Returns one row per input row: ``doc_id``, the ``kept`` words joined by single spaces,
    ``n_words``, ``n_removed`` and the merged ``removed`` word ranges (end exclusive).

    Null text is treated as empty, and long texts are never truncated. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Null ids sort last. Other columns
    are ignored.

    Args:
        max_pieces: Maximum number of distinct text pieces per anchor before the anchor is split.
            Bounds task memory and does not affect the result.
    """
    config = WindowConfig(WORD_CODEC, min_words, max(1, min_words // 3), max_pieces)
    deduplicated = remove_duplicate_ranges(
        docs, config, partial(_find_duplicate_passages, min_words)
    )
    return deduplicated.withColumn(
        "kept", col("kept").cast("string")
    ).withColumnRenamed("n_symbols", "n_words")


def _find_duplicate_passages(length: int, shard: Shard) -> DuplicateRanges:
    """Build an FM-index of the shard's pieces, ranked by first document id, and query it with each piece.

    A piece is queried once for its first document, and once more for all later documents together,
    since each of them can match the first document's copy.
    """
    words = pc.split_pattern(pa.array(shard.texts, pa.binary()), b" ")
    offsets = words.offsets.to_numpy()
    symbols = words.values.dictionary_encode().indices.to_numpy() + 1
    _, ranks = np.unique(shard.first_ids, return_inverse=True)
    index = FMIndex(np.insert(symbols, offsets[1:], 0), ranks)

    sizes = np.diff(offsets)
    in_later_docs = shard.last_ids > shard.first_ids
    pieces = np.concatenate([np.arange(len(sizes)), np.flatnonzero(in_later_docs)])
    is_later_copy = np.arange(len(pieces)) >= len(sizes)
    query_symbols = np.concatenate([symbols, symbols[np.repeat(in_later_docs, sizes)]])
    match_lengths = index.matching_statistics(
        query_symbols, sizes[pieces], ranks[pieces] + is_later_copy, length
    )
    query_idx, starts, ends = covered_ranges(
        match_lengths >= length, np.cumsum(sizes[pieces]) - sizes[pieces], length
    )
    return DuplicateRanges(
        pieces[query_idx],
        starts,
        ends,
        shard.first_ids[pieces[query_idx]] + is_later_copy[query_idx],
    )
