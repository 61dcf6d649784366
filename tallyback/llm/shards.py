"""Content-based sharding that co-locates identical text windows in the same small index.

A window's anchor is its minimizer (smallest n-gram hash), so identical windows have the same anchor.
Adjacent windows usually share an anchor, and each such run is shuffled to that anchor's shard as one
piece of text. Pieces whose anchor occurs only once are not shuffled, and identical pieces are deduplicated.

A hot anchor, one with too many distinct pieces (such as at the boundary of a passage shared by many
documents), is split by re-sharding its pieces with the whole window as the n-gram.

Aggregates are materialized before joins, because Spark cannot split skewed partitions otherwise.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallyback.llm.columns import text_or_empty
from tallyback.llm.hashing import ngram_hashes, sliding_reduce, word_hashes
from tallyback.llm.tasks import map_groups, map_rows, store
from tallyback.workspace import release_materialized

_MAX_DOC_ID = 2**63 - 1
_WINDOWS_PER_BATCH = 1 << 18
_SHARD_BYTES = 1 << 20

_TEXT_KEY = ["first_id", "text_hash"]
_PIECE_KEY = ["anchor", "piece_hash"]


class SymbolCodec(NamedTuple):
    """Functions to split text into symbols, join them back, and encode them as integers."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    codes: Callable[[Sequence], np.ndarray]
    separator: bytes


BYTE_CODEC = SymbolCodec(
    bytes, bytes, lambda text: np.frombuffer(text, np.uint8).astype(np.uint64), b""
)
WORD_CODEC = SymbolCodec(bytes.split, b" ".join, word_hashes, b" ")


@dataclass(frozen=True)
class WindowConfig:
    """Window ``length`` and anchor n-gram size (``gram``) in symbols, and the ``max_pieces`` limit per anchor."""

    alphabet: SymbolCodec
    length: int
    gram: int
    max_pieces: int

    def __post_init__(self):
        if not 1 <= self.gram <= self.length:
            raise ValueError(
                "A window needs at least one symbol, and room for its gram."
            )


class Shard(NamedTuple):
    """Distinct pieces, each with its minimum and maximum document id and its occurrence count."""

    texts: Sequence[bytes]
    first_ids: np.ndarray
    last_ids: np.ndarray
    copies: np.ndarray


class DuplicateRanges(NamedTuple):
    """Symbol ranges within a shard's pieces, to remove from documents whose id is at least ``from_ids``."""

    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    from_ids: np.ndarray


def covered_ranges(
    is_duplicate: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the piece index, start and end of each run of duplicate windows. Pieces start at ``offsets``."""
    continues_run = np.concatenate(
        [[False], is_duplicate[1:] & is_duplicate[:-1], [False]]
    )
    continues_run[offsets] = False
    first = np.flatnonzero(is_duplicate & ~continues_run[:-1])
    last = np.flatnonzero(is_duplicate & ~continues_run[1:])
    pieces = np.searchsorted(offsets, first, "right") - 1
    return pieces, first - offsets[pieces], last + length - offsets[pieces]


def remove_duplicate_ranges(
    docs: DataFrame, config: WindowConfig, search: Callable[[Shard], DuplicateRanges]
) -> DataFrame:
    """Remove from each text the duplicate ranges that ``search`` finds in the shards. Null ids sort last.

    Returns one row per input row: ``doc_id``, the ``kept`` bytes, ``n_symbols``, ``n_removed`` and
    the merged ``removed`` ranges.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("first_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    )
    duplicates = _find_duplicate_ranges(
        texts.withColumns({"last_id": col("first_id"), "copies": lit(1)}),
        config,
        search,
    )
    ranges_by_text = store(
        duplicates.groupBy(*_TEXT_KEY).agg(
            collect_set(array("start", "end")).alias("ranges")
        )
    )
    release_materialized(duplicates)
    return map_rows(
        texts.join(ranges_by_text, _TEXT_KEY, "left").select(
            "doc_id", "text", "ranges"
        ),
        partial(_remove_ranges, config.alphabet),
        "doc_id bigint, kept binary, n_symbols bigint, n_removed bigint,"
        " removed array<struct<start: bigint, end: bigint>>",
    )


def _find_duplicate_ranges(
    texts: DataFrame, config: WindowConfig, search: Callable[[Shard], DuplicateRanges]
) -> DataFrame:
    """Materialize the ranges to remove from each text. Each applies to document ids of at least ``from_id``."""
    locations = _locate_shared_anchor_pieces(texts, config)
    pieces = _deduplicate_pieces(texts, locations, config.alphabet)
    hot_anchors = store(
        pieces.groupBy("anchor").count().filter(col("count") > config.max_pieces)
    )
    if config.gram == config.length or hot_anchors.isEmpty():
        piece_ranges = _search_shards(pieces, "anchor", search)
    else:
        non_hot_ranges = _search_shards(
            pieces.join(hot_anchors, "anchor", "anti"), "anchor", search
        )
        piece_ranges = non_hot_ranges.unionByName(
            _search_hot_anchors(
                pieces.join(hot_anchors, "anchor", "semi"), config, search
            )
        )
    text_ranges = store(
        locations.join(piece_ranges, _PIECE_KEY)
        .filter("last_id >= from_id")
        .selectExpr(
            *_TEXT_KEY, "offset + start AS start", "offset + end AS end", "from_id"
        )
    )
    release_materialized(locations, pieces, hot_anchors)
    return text_ranges


def _search_hot_anchors(
    pieces: DataFrame, config: WindowConfig, search: Callable[[Shard], DuplicateRanges]
) -> DataFrame:
    """Shard by piece hash to find exact copies of a piece, and by window to find duplicates across pieces."""
    copy_ranges = _search_shards(pieces.filter("copies > 1"), "piece_hash", search)
    texts = pieces.withColumns(
        {"text_hash": col("piece_hash"), "last_id": col("first_id"), "copies": lit(1)}
    )
    cross_piece_ranges = _find_duplicate_ranges(
        texts, replace(config, gram=config.length), search
    ).join(texts, _TEXT_KEY)
    return copy_ranges.unionByName(cross_piece_ranges.select(*copy_ranges.columns))


def _locate_shared_anchor_pieces(texts: DataFrame, config: WindowConfig) -> DataFrame:
    """Return the locations of pieces whose anchor occurs more than once, without shuffling any text."""

    def split_text(
        first_id: int, text_hash: int, last_id: int, copies: int, text: bytes
    ) -> Iterator[tuple]:
        symbols = config.alphabet.split(text)
        for start in range(0, len(symbols) - config.length + 1, _WINDOWS_PER_BATCH):
            offsets, *rest = _split_into_pieces(
                symbols[start : start + _WINDOWS_PER_BATCH + config.length - 1], config
            )
            yield first_id, text_hash, last_id, copies, start + offsets, *rest

    text_cols = [*_TEXT_KEY, "last_id", "copies"]
    piece_cols = ["offset", "size", *_PIECE_KEY, "sightings"]
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in text_cols),
            *(f"{name} array<bigint>" for name in piece_cols),
        ]
    )
    piece_batches = map_rows(texts.select(*text_cols, "text"), split_text, schema)
    locations = store(piece_batches.select(*text_cols, inline(arrays_zip(*piece_cols))))
    anchor_counts = locations.groupBy("anchor").agg(
        expr("sum(sightings * copies) AS sightings")
    )
    shared_anchors = store(anchor_counts.filter("sightings > 1").select("anchor"))
    result = store(locations.drop("sightings").join(shared_anchors, "anchor", "semi"))
    release_materialized(locations, shared_anchors)
    return result


def _split_into_pieces(
    symbols: Sequence, config: WindowConfig
) -> tuple[np.ndarray, ...]:
    """Return the offset, size, anchor, hash and anchor occurrence count of each piece."""
    ngrams = ngram_hashes(config.alphabet.codes(symbols), config.gram)
    anchors = sliding_reduce(ngrams, config.length - config.gram + 1, np.minimum)
    same_anchor = anchors[1:] == anchors[:-1]
    run_bounds = [0, *(np.flatnonzero(~same_anchor) + 1).tolist(), len(anchors)]
    # A run can exceed the window length only in periodic text.
    starts = [
        start
        for run_start, run_end in zip(run_bounds, run_bounds[1:])
        for start in range(run_start, run_end, config.length)
    ]
    ends = [start + config.length - 1 for start in [*starts[1:], len(anchors)]]
    hashes = [
        xxh3_64_intdigest(config.alphabet.join(symbols[a:b]))
        for a, b in zip(starts, ends)
    ]
    # If the anchor n-gram slides out of the window and the anchor is unchanged, it must occur again.
    anchor_recurs = np.append(
        same_anchor & (ngrams[: len(same_anchor)] == anchors[:-1]), False
    )
    offsets = np.array(starts)
    anchor_counts = 1 + np.add.reduceat(anchor_recurs, offsets, dtype=np.int64)
    return (
        offsets,
        ends - offsets,
        anchors[offsets],
        np.array(hashes, np.uint64).view(np.int64),
        anchor_counts,
    )


def _deduplicate_pieces(
    texts: DataFrame, locations: DataFrame, alphabet: SymbolCodec
) -> DataFrame:
    """Return each distinct piece with its text, extracted from the first document that contains it."""
    pieces = locations.groupBy(*_PIECE_KEY, "size").agg(
        F.min(struct(*_TEXT_KEY, "offset")).alias("first"),
        F.max("last_id").alias("last_id"),
        F.sum("copies").alias("copies"),
    )
    pieces_by_text = pieces.groupBy("first.first_id", "first.text_hash").agg(
        flatten(
            collect_list(
                array("first.offset", "size", *_PIECE_KEY, "last_id", "copies")
            )
        ).alias("wanted")
    )

    def extract_pieces(
        first_id: int, text: bytes, piece_specs: np.ndarray
    ) -> Iterator[tuple]:
        symbols = alphabet.split(text)
        for offset, size, anchor, piece_hash, last_id, copies in piece_specs.reshape(
            -1, 6
        ).tolist():
            yield anchor, piece_hash, alphabet.join(
                symbols[offset : offset + size]
            ), first_id, last_id, copies

    extracted = map_rows(
        texts.join(store(pieces_by_text), _TEXT_KEY).select(
            "first_id", "text", "wanted"
        ),
        extract_pieces,
        "anchor bigint, piece_hash bigint, text binary, first_id bigint, last_id bigint, copies bigint",
    )
    # Duplicate input rows each emit the same piece, so deduplicate again.
    return store(extracted.distinct())


def _search_shards(
    pieces: DataFrame, shard_key: str, search: Callable[[Shard], DuplicateRanges]
) -> DataFrame:
    def search_shard(rows: list[tuple]) -> tuple:
        _, anchors, hashes, texts, *occurrence_stats = zip(*rows)
        duplicates = search(Shard(texts, *map(np.array, occurrence_stats)))
        return (
            np.take(anchors, duplicates.pieces),
            np.take(hashes, duplicates.pieces),
            *duplicates[1:],
        )

    return map_groups(
        pieces.select(
            col(shard_key).alias("shard"),
            *_PIECE_KEY,
            "text",
            "first_id",
            "last_id",
            "copies",
        ),
        search_shard,
        "anchor bigint, piece_hash bigint, start bigint, end bigint, from_id bigint",
        weight=lambda row: len(row[3]),
        limit=_SHARD_BYTES,
    )


def _remove_ranges(
    alphabet: SymbolCodec, doc_id: int | None, text: bytes, ranges: list | None
) -> Iterator[tuple]:
    symbols = alphabet.split(text)
    removed: list[tuple[int, int]] = []
    for start, end in sorted(ranges or ()):
        if removed and start <= removed[-1][1]:
            removed[-1] = removed[-1][0], max(removed[-1][1], end)
        else:
            removed.append((start, end))
    bounds = [0, *(bound for span in removed for bound in span), len(symbols)]
    kept_segments = (
        alphabet.join(symbols[a:b]) for a, b in zip(bounds[::2], bounds[1::2]) if a < b
    )
    yield doc_id, alphabet.separator.join(kept_segments), len(symbols), sum(
        b - a for a, b in removed
    ), removed
