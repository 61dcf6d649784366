"""FM-index for a single shard. All operations are vectorized to run searches in batches."""

import numpy as np

from tallyback.llm.suffix_array import bucket_pointers

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _BitVector:
    """A packed bit vector with a precomputed count of set bits before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        masked_words = self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        return self._ones_before[word_indices] + np.bitwise_count(masked_words)


class WaveletTree:
    """A compact sequence of small non-negative integers, stored as one bit vector per level.

    Uses the wavelet matrix layout: each level is stably partitioned by the previous level's bit, zeros
    first, so nodes need no pointers. A ``ranges`` argument has a row of starts and a row of exclusive ends.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            is_set = (values & (1 << bit)) != 0
            self._levels.append((1 << bit, _BitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's leaf offset plus its number of occurrences before the given position."""
        for bit, level in self._levels:
            positions = self._child(
                level, positions, level.rank(positions), (values & bit) != 0
            )
        return positions

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty range."""
        min_values = np.zeros(ranges.shape[1], np.int64)
        for bit, level in self._levels:
            ones_before = level.rank(ranges)
            all_ones = ones_before[1] - ones_before[0] == ranges[1] - ranges[0]
            min_values += all_ones * bit
            ranges = self._child(level, ranges, ones_before, all_ones)
        return min_values

    @staticmethod
    def _child(
        level: _BitVector,
        positions: np.ndarray,
        ones_before: np.ndarray,
        is_right: np.ndarray,
    ) -> np.ndarray:
        left_positions = positions - ones_before
        return left_positions + is_right * (level.zeros + ones_before - left_positions)


class FMIndex:
    """An FM-index over ranked texts that can restrict a search to texts below a given rank.

    ``symbols`` holds the concatenated texts as positive integers, each text terminated by a zero.
    Neither the texts nor the suffix array are retained. The index stores wavelet trees of the
    Burrows-Wheeler transform and of each suffix's text rank, plus the LCP array used to shorten matches.
    """

    def __init__(self, symbols: np.ndarray, ranks: np.ndarray):
        self._size = len(symbols)
        text_ends = np.flatnonzero(symbols == 0)
        text_lengths = np.diff(text_ends, prepend=-1)
        # Give each text a unique sentinel so that comparisons never cross a text boundary.
        with_sentinels = symbols + len(text_ends)
        with_sentinels[text_ends] = np.arange(len(text_ends))
        suffix_array = np.empty(self._size, np.int64)
        suffix_array[bucket_pointers(with_sentinels, int(text_lengths.max()))] = (
            np.arange(self._size)
        )

        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._ranks = WaveletTree(
            np.repeat(ranks.astype(np.int32), text_lengths)[suffix_array]
        )
        counts = np.bincount(symbols)
        leaf_offsets = self._transform.descend(
            np.arange(len(counts)), np.zeros(len(counts), np.int64)
        )
        self._leaf_to_row = np.cumsum(counts) - counts - leaf_offsets
        self._common = _build_lcp_array(with_sentinels, suffix_array)
        self._enclosing = np.stack(
            [
                _previous_smaller_indices(self._common),
                self._size - _previous_smaller_indices(self._common[::-1])[::-1],
            ]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        query_lengths: np.ndarray,
        rank_limits: np.ndarray,
        threshold: int = 0,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each symbol.

        ``symbols`` holds concatenated queries in the index's alphabet, with non-zero ``query_lengths``.
        A query only matches texts ranked strictly below its entry in ``rank_limits``.

        Each query is scanned right to left. Backward search extends the match by one symbol while an
        occurrence below the rank limit remains; otherwise the match is trimmed from the right and retried.
        Once no match can reach length ``threshold``, the query's remaining positions are left at 0.
        """
        lengths = np.zeros(len(symbols), np.int32)
        positions = np.cumsum(query_lengths) - 1
        starts = positions + 1 - query_lengths
        match_lengths = np.zeros(len(query_lengths), np.int32)
        ranges = np.repeat([[0], [self._size]], len(query_lengths), axis=1)
        while len(positions):
            symbol = symbols[positions]
            next_ranges = (
                self._transform.descend(symbol, ranges) + self._leaf_to_row[symbol]
            )
            can_extend = next_ranges[0] < next_ranges[1]
            # Only recheck ranks if the range shrank; otherwise the low-rank occurrence is still included.
            narrowed = can_extend & (
                next_ranges[1] - next_ranges[0] < ranges[1] - ranges[0]
            )
            can_extend[narrowed] = (
                self._ranks.minimum(next_ranges.compress(narrowed, axis=1))
                < rank_limits[narrowed]
            )
            needs_retry = ~can_extend & (match_lengths > 0)
            ranges = np.where(can_extend, next_ranges, ranges)
            match_lengths += can_extend
            lengths[positions] = match_lengths * can_extend
            ranges[:, needs_retry], match_lengths[needs_retry] = self._shorten(
                ranges[:, needs_retry]
            )
            positions = positions - ~needs_retry
            if not (
                active := (positions >= starts)
                & (positions - starts + 1 + match_lengths >= threshold)
            ).all():
                positions, starts, match_lengths, rank_limits, ranges = (
                    state.compress(active, axis=-1)
                    for state in (positions, starts, match_lengths, rank_limits, ranges)
                )
        return lengths

    def _shorten(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range and length of each match's longest prefix that has more occurrences."""
        boundary = np.where(
            self._common[ranges[0]] >= self._common[ranges[1]], ranges[0], ranges[1]
        )
        return self._enclosing[:, boundary], self._common[boundary]


def _build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, with 0 at both ends."""
    size = len(symbols)
    prev_suffix = np.empty(size, np.int64)
    prev_suffix[suffix_array] = np.roll(suffix_array, 1)
    # If a suffix and its predecessor both continue the pair one position earlier, their LCP is one less.
    is_reducible = np.concatenate(
        [
            [False],
            (np.diff(prev_suffix) == 1) & (symbols[prev_suffix[:-1]] == symbols[:-1]),
        ]
    )
    match_ends = np.arange(size)
    pending = np.flatnonzero(~is_reducible & (prev_suffix != match_ends))
    while len(pending):
        ends = match_ends[pending]
        pending = pending[
            symbols[ends] == symbols[prev_suffix[pending] + ends - pending]
        ]
        match_ends[pending] += 1
    permuted_lcp = np.maximum.accumulate(match_ends) - np.arange(size)
    return np.append(permuted_lcp[suffix_array], 0).astype(
        np.min_scalar_type(permuted_lcp.max())
    )


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous smaller value, or 0 for zeros. ``values[0]`` must be zero."""
    previous = (np.arange(len(values), dtype=np.int32) - 1) * (values > 0)
    pending = np.flatnonzero(values)
    while len(pending):
        pending = pending[values[previous[pending]] >= values[pending]]
        previous[pending] = previous[previous[pending]]
    return previous
