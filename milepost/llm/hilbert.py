"""Hilbert curve indexing. See Skilling, "Programming the Hilbert curve", 2004."""

from __future__ import annotations

import numpy as np


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, using ``bits`` bits per coordinate.

    Cells with consecutive indices are adjacent in the grid.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("A position must fit in 63 bits")
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_upper_half, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved coordinate bits are the Gray code of the index, so decode them.
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | ((axis >> level) ^ index) & 1
    return index
