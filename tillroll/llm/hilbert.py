"""Hilbert curve keys of low-dimensional points, computed on whole arrays."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position along a Hilbert curve of each row of integer cells.

    ``cells`` is (rows, dims) with values below ``2**bits``; ``dims * bits``
    may be at most 63, so keys fit a signed 64-bit integer. Cells that are
    neighbours along the curve are neighbours in space.
    """
    rows, dims = cells.shape
    if dims * bits > 63:
        raise ValueError("dims * bits must be at most 63")
    axes = [cells[:, i].astype(np.int64) for i in range(dims)]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            turned = (axes[i] >> level) & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0]) ^ swap
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, dims):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(rows, np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    keys = np.zeros(rows, np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flip) >> level) & 1
    return keys


def to_cells(points: np.ndarray, bits: int, low: float, high: float) -> np.ndarray:
    """Grid cells of points, where values outside [low, high] take the edge cells."""
    scaled = (points - low) * ((1 << bits) / (high - low))
    return np.clip(np.floor(scaled), 0, (1 << bits) - 1).astype(np.int64)
