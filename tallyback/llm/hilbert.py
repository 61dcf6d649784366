"""Hilbert curve indexing."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, a point on a grid with ``2 ** bits`` cells per axis.

    Points with consecutive keys are adjacent. Implements the transform from Skilling, "Programming the
    Hilbert curve" (2004): undo each level's rotation, then decode the interleaved bits as a Gray code.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("The key must fit a signed 64-bit integer.")
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= swap_mask | low_mask * level_bit
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
