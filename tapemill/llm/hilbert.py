"""Hilbert curve sort keys for vectors, computed over shifted random projections."""

from __future__ import annotations

import numpy as np

# Each curve covers a grid with _AXES dimensions and 2 ** _BITS cells per axis.
_AXES, _BITS = 15, 4
# The grid spans this many standard deviations, and is shifted by up to one cell along each axis.
_SPAN = 6


def compute_hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index for each row of grid coordinates in ``[0, 2 ** bits)`` (Skilling, 2004)."""
    axes = np.array(coords.T, np.int16, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.int16((1 << level) - 1)
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)

    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running parity.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class HilbertCurves:
    """A set of Hilbert curves whose grids are centred on a ``sample`` of the indexed vectors.

    Indexed vectors are augmented with an extra coordinate so that they all have the same norm, while queries are only
    normalised. This reduces maximum inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).
    """

    def __init__(self, sample: np.ndarray, count: int, seed: int):
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1] + 1
        self.count = count
        self._radius = float(np.hypot.reduce(sample, axis=1, initial=0).max())
        bases = (
            np.linalg.qr(rng.normal(size=(max(dimension, _AXES), _AXES)))[0]
            for _ in range(count)
        )
        self._directions = np.hstack([basis[:dimension] for basis in bases])

        projected = self._projected(sample, np.ones(len(sample), bool))
        self._cell = np.maximum(projected.std(axis=0), 1e-9) * _SPAN / 2**_BITS
        self._origin = projected.mean(axis=0) - self._cell * (
            2 ** (_BITS - 1) + rng.uniform(-1, 1, count * _AXES)
        )

    def keys(self, vectors: np.ndarray, is_indexed: np.ndarray) -> np.ndarray:
        """Return one row per vector with its key on each curve. Vectors where ``is_indexed`` is false are queries."""
        coords = np.clip(
            (self._projected(vectors, is_indexed) - self._origin) / self._cell,
            0,
            2**_BITS - 1,
        )
        return compute_hilbert_keys(coords.reshape(-1, _AXES), _BITS).reshape(
            len(vectors), self.count
        )

    def _projected(self, vectors: np.ndarray, is_indexed: np.ndarray) -> np.ndarray:
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        scaled = (
            vectors
            / np.where(is_indexed, np.maximum(norms, self._radius), norms)[:, None]
        )
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coord]) @ self._directions
