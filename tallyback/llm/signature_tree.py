"""Set similarity self-join within one bounded tile, using dual-tree traversal of a signature tree."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_WORDS_PER_BATCH = 1 << 17
_MAX_PAIRS_PER_BATCH = 2048


class _Level(NamedTuple):
    """One tree level. Each node holds the OR of its leaf bitmaps and their minimum and maximum set size."""

    bitmaps: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray


class SignatureTree:
    """A binary tree over non-empty sets of distinct tokens, in input order.

    Each token in at least two sets is assigned its own bit. The number of bits two nodes share is thus
    an upper bound on the overlap of any two sets below them, and is exact for two leaves.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._count = len(sets)
        sizes = np.zeros(1 << (len(sets) - 1).bit_length(), np.int64)
        sizes[: len(sets)] = [len(tokens) for tokens in sets]
        _, token_ids, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = (token_counts > 1)[token_ids]
        bits = (np.cumsum(token_counts > 1) - 1)[token_ids[is_shared]]
        bitmaps = np.zeros((len(sizes), bits.max(initial=0) // 64 + 1), np.uint64)
        leaves = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
        np.add.at(
            bitmaps.reshape(-1),
            leaves * bitmaps.shape[1] + (bits >> 6),
            1 << (bits & 63).astype(np.uint64),
        )

        self._levels = [_Level(bitmaps, np.where(sizes > 0, sizes, sizes.max()), sizes)]
        while len((top := self._levels[-1]).bitmaps) > 1:
            merges = zip((np.bitwise_or, np.minimum, np.maximum), top)
            self._levels.append(
                _Level(*(merge(values[::2], values[1::2]) for merge, values in merges))
            )

    def all_links(self, threshold_pct: int) -> Iterator[tuple[int, int]]:
        """Yield every pair of sets with a Jaccard similarity of at least ``threshold_pct`` percent."""
        singleton_groups = np.arange(self._count)
        for height in range(len(self._levels) - 1):
            yield from self._links_between_siblings(
                height, threshold_pct, singleton_groups
            )

    def spanning_links(
        self, threshold_pct: int, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of ``all_links``, treating sets with the same ``groups`` label as connected.

        Subtrees are joined bottom-up, so large clusters of near-duplicates merge early, and node pairs
        that fall within one group are pruned.
        """
        groups = groups.copy()
        for height in range(len(self._levels) - 1):
            for left, right in self._links_between_siblings(
                height, threshold_pct, groups
            ):
                if groups[left] != groups[right]:
                    groups[groups == groups[right]] = groups[left]
                    yield left, right

    def _links_between_siblings(
        self, height: int, threshold_pct: int, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Traverse each sibling pair at ``height`` depth-first. The caller may merge ``groups`` while iterating."""
        batch_size = np.clip(
            _WORDS_PER_BATCH // self._levels[0].bitmaps.shape[1],
            1,
            _MAX_PAIRS_PER_BATCH,
        )
        stack = [(height, np.arange(len(self._levels[height].bitmaps)).reshape(-1, 2))]
        while stack:
            height, pairs = stack.pop()
            if len(pairs) > batch_size:
                stack.append((height, pairs[batch_size:]))
            pairs = self._may_link(
                height, self._apart(height, pairs[:batch_size], groups), threshold_pct
            )
            if height == 0:
                yield from pairs.tolist()
            elif len(pairs):
                stack += [
                    (height - 1, 2 * pairs + child)
                    for child in ((1, 1), (0, 0), (0, 1), (1, 0))
                ]

    def _apart(self, height: int, pairs: np.ndarray, groups: np.ndarray) -> np.ndarray:
        leaf_groups = np.pad(
            groups, (0, len(self._levels[0].bitmaps) - self._count), "edge"
        ).reshape(-1, 1 << height)
        return pairs[
            leaf_groups.min(axis=1)[pairs].min(axis=1)
            < leaf_groups.max(axis=1)[pairs].max(axis=1)
        ]

    def _may_link(
        self, height: int, pairs: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        level, (left, right) = self._levels[height], pairs.T
        shared_bits = np.bitwise_count(level.bitmaps[left] & level.bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(shared_bits, level.max_sizes[pairs].min(axis=1))
        min_sizes = level.min_sizes[pairs]
        min_union = np.maximum(
            min_sizes.sum(axis=1) - max_overlap, min_sizes.max(axis=1)
        )
        return pairs[100 * max_overlap >= threshold_pct * min_union]
