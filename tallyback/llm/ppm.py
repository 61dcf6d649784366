"""Per-byte code lengths under a static prediction by partial matching (PPM) model.

An n-gram is a byte and its preceding context, packed into one big-endian integer. Dropping the high
byte shortens the context; dropping the low byte gives the context itself.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallyback.llm.tasks import batch_by_weight

MAX_ORDER = 6

_CHUNK_BYTES = 1 << 20


def iter_ngram_batches(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in bounded batches. Each text is left-padded with spaces.

    A batch holds the n-grams, each text chunk's start offset among them, and each chunk's text index.
    """
    padded = (b" " * order + text for text in texts)
    chunks = (
        (index, text[start : start + order + _CHUNK_BYTES])
        for index, text in enumerate(padded)
        for start in range(0, len(text) - order, _CHUNK_BYTES)
    )
    for batch in batch_by_weight(chunks, lambda chunk: len(chunk[1]), _CHUNK_BYTES):
        text_indexes, parts = zip(*batch)
        data = np.frombuffer(b"".join(parts), np.uint8)
        ngrams = np.zeros(len(data) - order, np.int64)
        for offset in range(order + 1):
            ngrams <<= 8
            ngrams |= data[offset : offset + len(ngrams)]
        sizes = np.array([len(part) - order for part in parts])
        cross_chunk_idx = np.cumsum(sizes + order)[:-1, None] - np.arange(1, order + 1)
        yield np.delete(ngrams, cross_chunk_idx.ravel()), np.cumsum(
            sizes
        ) - sizes, np.array(text_indexes)


class _Level(NamedTuple):
    """Code lengths, in bits, of the observed bytes and the escapes for all contexts of one length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """PPM model for one language with contexts up to ``order`` bytes, built from its highest-order n-gram counts.

    A context's escape count is its number of distinct bytes (method C). After an escape, those bytes
    are excluded from the lower-order context, so the probabilities of all bytes sum to one.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        lower_counts = lower_totals = None
        for length in range(order + 1):
            level_ngrams, ngram_idx = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            level_counts = np.bincount(ngram_idx, counts)
            contexts, context_idx, n_distinct = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, level_counts) + n_distinct
            if self._levels:
                lower_level = self._levels[-1]
                excluded_counts = lower_counts[
                    np.searchsorted(
                        lower_level.grams, _last_bytes(level_ngrams, length)
                    )
                ]
                backoff_totals = lower_totals[
                    np.searchsorted(
                        lower_level.contexts, _last_bytes(contexts, length - 1)
                    )
                ]
                remaining_mass = (
                    1 - np.bincount(context_idx, excluded_counts) / backoff_totals
                )
            else:
                remaining_mass = np.maximum(256 - n_distinct, 1) / 256
            ngram_bits = -np.log2(level_counts / totals[context_idx])
            self._levels.append(
                _Level(
                    level_ngrams,
                    ngram_bits,
                    contexts,
                    -np.log2(n_distinct / totals / remaining_mass),
                )
            )
            lower_counts, lower_totals = level_counts, totals

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            keys = _last_bytes(ngrams[pending], length + 1)
            positions, found = _search_sorted(level.grams, keys)
            bits[pending[found]] += level.gram_bits[positions[found]]
            pending = pending[~found]
            positions, escapes = _search_sorted(level.contexts, keys[~found] >> 8)
            bits[pending[escapes]] += level.escape_bits[positions[escapes]]
        bits[pending] += 8
        return bits


class TreeRoot(NamedTuple):
    """Counts of the 256 byte values, the only state shared between branches of a ``ContextTree``.

    A branch holds the contexts that end in the same byte. Escapes back off along it to the root.
    """

    byte_counts: np.ndarray
    order: int

    def with_branch(
        self, branch: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> ContextTree:
        """Build a tree from one branch's counts that matches the full tree for bytes following ``branch``."""
        other_counts = self.byte_counts - np.bincount(
            _last_bytes(ngrams, 1), counts, 256
        )
        other_bytes = np.flatnonzero(other_counts)
        # The other branches only affect the root counts, so collapse them into a single dummy branch.
        return ContextTree(
            np.r_[ngrams, (branch ^ 1) << 8 | other_bytes],
            np.r_[counts, other_counts[other_bytes]],
            self.order,
        )


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return positions, sorted_values[positions] == keys
