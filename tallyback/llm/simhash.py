"""SimHash fingerprints of word windows, and blocking keys to find all fingerprints within a Hamming radius."""

from itertools import combinations

from pyspark.sql import DataFrame

MAX_WINDOW = 31

_NUM_BLOCKS = 4
_BLOCK_BITS = 64 // _NUM_BLOCKS


def with_simhash(windows: DataFrame) -> DataFrame:
    """Add the SimHash ``fingerprint`` of the ``width`` word ``hashes`` beginning at ``start``. The width must be odd.

    Each fingerprint bit is the majority vote of that bit across the hashes. A full-adder tree counts
    the votes for all 64 bits in parallel, in generated code. Shorter windows are padded with votes that
    cancel in pairs, so the majority is always the counter's most significant bit.
    """
    input_cols = windows.columns
    votes = {
        f"vote{i}": f"coalesce(get(hashes, if({i} < width, start + {i}, -1)), {-(i % 2)}L)"
        for i in range(MAX_WINDOW)
    }
    df = windows.selectExpr(
        *input_cols, *(f"{vote} AS {name}" for name, vote in votes.items())
    )
    # Columns of equal bit weight. A full adder reduces three to a sum of that weight and a carry of the next.
    bits = list(votes)
    while len(bits) > 1:
        carry_cols = []
        while len(bits) > 1:
            triples, remaining_cols = (
                list(zip(bits[::3], bits[1::3], bits[2::3])),
                bits[len(bits) // 3 * 3 :],
            )
            sum_exprs = {f"{a}s": f"{a} ^ {b} ^ {c}" for a, b, c in triples}
            carry_exprs = {
                f"{a}c": f"({a} & {b}) | ({c} & ({a} | {b}))" for a, b, c in triples
            }
            adder_exprs = (
                f"{expr} AS {name}" for name, expr in (sum_exprs | carry_exprs).items()
            )
            df = df.selectExpr(*input_cols, *carry_cols, *remaining_cols, *adder_exprs)
            bits = [*remaining_cols, *sum_exprs]
            carry_cols = [*carry_cols, *carry_exprs]
        bits = carry_cols
    return df.selectExpr(*input_cols, f"{bits[0]} AS fingerprint")


def block_keys() -> str:
    """Return SQL for an array with one key per ``fingerprint`` block, namespaced by ``width``."""
    keys = (
        f"shiftleft(bigint(width) * {_NUM_BLOCKS} + {block}, {_BLOCK_BITS})"
        f" | (shiftright(fingerprint, {block * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1})"
        for block in range(_NUM_BLOCKS)
    )
    return f"array({', '.join(keys)})"


def block_probe_masks(radius: int) -> list[int]:
    """Return the multi-probe bit masks to apply to each block key to find every fingerprint within ``radius``.

    By the pigeonhole principle, two such fingerprints differ by at most ``radius // _NUM_BLOCKS`` bits in some block.
    """
    bit_flips = (
        bits
        for count in range(radius // _NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_flips]
