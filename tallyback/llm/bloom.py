"""A blocked Bloom filter as a small table, built and probed with built-in functions."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyback.llm.tasks import store

_WORDS_PER_BLOCK = 8


class BlockedBloomFilter:
    """The rows of ``keys``, each as one bit in every word of one 512-bit block.

    A probe therefore reads a single block. The filter is broadcast, and never has more than
    ``max_blocks`` blocks; more keys than fit only let more false positives through.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: int = 16, max_blocks: int = 1 << 19
    ):
        self._columns = keys.columns
        self._block_count = min(
            max_blocks, keys.count() * bits_per_key // (64 * _WORDS_PER_BLOCK) + 1
        )
        words = array(*map(bit_or, self._masks(keys)))
        self._blocks = store(
            keys.groupBy(self._block(keys).alias("block")).agg(words.alias("words"))
        )

    def possible_hits(self, rows: DataFrame) -> DataFrame:
        """All ``rows`` whose columns of the keys' names and types hold a key, and a few others."""
        words = self._blocks["words"]
        bits_set = (
            words[i].bitwiseAND(mask) != 0 for i, mask in enumerate(self._masks(rows))
        )
        passes = reduce(
            operator.and_, bits_set, self._block(rows) == self._blocks["block"]
        )
        return rows.join(broadcast(self._blocks), passes, "semi")

    def _block(self, rows: DataFrame) -> Column:
        return pmod(self._hash(rows, 0), self._block_count)

    def _masks(self, rows: DataFrame) -> list[Column]:
        distances = (
            shiftright(self._hash(rows, 1), 6 * word).bitwiseAND(63)
            for word in range(_WORDS_PER_BLOCK)
        )
        return [
            call_function("shiftleft", lit(1).cast("bigint"), bits.cast("int"))
            for bits in distances
        ]

    def _hash(self, rows: DataFrame, seed: int) -> Column:
        return xxhash64(lit(seed), *(rows[name] for name in self._columns))
