"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `points`, whose coordinates must be in [0, 2**bits).

    Points with consecutive keys are adjacent on the grid. The axes may total at most 63 bits.
    """
    axes = points.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError(f"{len(axes)} axes of {bits} bits don't fit in a key")

    # From the coarsest level down, invert or swap the lower bits so that sub-cubes connect.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = axis >> level & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)

    # The bits, interleaved level by level, now form the Gray code of the Hilbert index.
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
