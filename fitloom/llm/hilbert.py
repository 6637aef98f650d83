"""Compute sort keys along randomly projected and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

KEY_BITS = 63


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row's cell in a grid with `2**bits` cells per axis.

    Implements the transpose algorithm of Skilling (2004), vectorized over all rows.
    """
    axes = np.array(cells.T, np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_set = (axis & mask) != 0
            swap = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for mask in bit_masks:
        axes ^= np.where(last_axis & mask, mask - 1, 0)

    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


@dataclass(frozen=True)
class Curve:
    """A projection onto a few unit-variance axes, with a grid shift along each axis."""

    centre: np.ndarray
    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def drawn(
        cls, sample: np.ndarray, num_axes: int, rng: np.random.Generator
    ) -> "Curve":
        """Create a curve with random axes biased towards high-variance directions of `sample`."""
        centre = sample.mean(axis=0)
        num_axes = min(num_axes, sample.shape[1], KEY_BITS)
        centred = sample - centre
        directions, _ = np.linalg.qr(
            centred.T @ rng.standard_normal((len(sample), num_axes))
        )
        std_devs = np.maximum(
            (centred @ directions).std(axis=0), np.finfo(np.float32).eps
        )
        return cls(centre, directions / std_devs, rng.uniform(-0.5, 0.5, num_axes))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each row."""
        bits = min(KEY_BITS // len(self.shift), 31)
        # This sigmoid approximates the normal CDF, so cells are filled roughly evenly.
        unit_coords = (
            1 + np.tanh(0.85 * ((vectors - self.centre) @ self.projection + self.shift))
        ) / 2
        cells = np.minimum((unit_coords * 2**bits).astype(np.int64), 2**bits - 1)
        return hilbert_keys(cells, bits)
