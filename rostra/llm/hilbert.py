"""Hilbert curves over random projections of unit vectors."""

from dataclasses import dataclass

import numpy as np

# Number of axes packed into a key, and number of bits per axis.
AXES, BITS = 15, 4


def compute_hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of grid coordinates (Skilling, 2004)."""
    axes = coordinates.astype(np.int64)
    levels = [1 << level for level in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_bit_set = (axis & level) > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_bit_set, level - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_masks = [np.where(axes[-1] & level, level - 1, 0) for level in levels]
    axes ^= np.bitwise_xor.reduce([np.zeros_like(axes[0]), *flip_masks])

    keys = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


@dataclass(frozen=True)
class Curve:
    """A Hilbert curve defined by a random projection, scaled to the data, and a grid ``shift``.

    Nearby vectors can get distant keys when they straddle a coarse grid boundary. Other curves use
    different projections and shifts, so their boundaries fall elsewhere.
    """

    projection: np.ndarray
    centre: np.ndarray
    shift: np.ndarray

    @classmethod
    def draw(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        dimensions = sample.shape[1]
        directions = np.linalg.qr(rng.normal(size=(max(dimensions, AXES), AXES)))[0][
            :dimensions
        ]
        projected = sample @ directions if len(sample) else np.zeros((1, AXES))
        std = projected.std(axis=0) + 1e-12
        return cls(directions / std, projected.mean(axis=0) / std, rng.random(AXES))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        # The logistic function maps roughly normal coordinates to near-uniform values in [0, 1].
        uniform_coords = (
            1 + np.tanh(0.85 * (vectors @ self.projection - self.centre))
        ) / 2
        return compute_hilbert_keys(
            ((uniform_coords + self.shift) * 2 ** (BITS - 1)).T.copy(), BITS
        )
