"""Binary quantization of vectors, and code substrings for multi-index hashing."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

ROTATION_ITERATIONS = 40


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class Quantizer:
    """Encodes a vector's direction as the signs of its projections onto learned orthogonal axes.

    The axes are the principal components, rotated to minimize quantization error
    (Gong and Lazebnik, "Iterative quantization", 2011).
    """

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_bits: int) -> Quantizer:
        """Learn `num_bits` axes, capped at the number of dimensions, from the rows of `sample`."""
        unit_vectors = _normalize_vectors(sample)
        centre = unit_vectors.sum(axis=0) / max(1, len(sample))
        centred = unit_vectors - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][
            :, :num_bits
        ]
        projected = centred @ components
        num_axes = components.shape[1]
        rotation = np.linalg.qr(
            np.random.default_rng(0).normal(size=(num_axes, num_axes))
        ).Q
        for _ in range(ROTATION_ITERATIONS):
            u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vh
        return cls(centre, components @ rotation)

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.axes.shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as a binary code packed into an unsigned integer."""
        signs = (_normalize_vectors(vectors) - self.centre) @ self.axes > 0
        return signs @ (np.uint64(1) << np.arange(self.bits, dtype=np.uint64))


def bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `max_flips` bits set, by ascending popcount."""
    levels = [np.zeros(int(max_flips >= 0), np.int64)]
    for _ in range(min(max_flips, width)):
        masks = levels[-1]
        levels.append(
            np.concatenate([masks[masks < 1 << bit] | 1 << bit for bit in range(width)])
        )
    return np.concatenate(levels)


@dataclass(frozen=True)
class Substring:
    """A range of `width` consecutive bits in a code, with its lowest bit at `shift`."""

    shift: int
    width: int

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Extract this substring from each of the unsigned `codes`."""
        return (codes >> self.shift & (1 << self.width) - 1).astype(np.int64)


def split_code(num_bits: int, num_rows: int) -> list[Substring]:
    """Split a code into substrings sized for about one row per value (target width >= 8 bits)."""
    num_substrings = -(-num_bits // max(8, num_rows.bit_length()))
    bounds = [num_bits * i // num_substrings for i in range(num_substrings + 1)]
    return [Substring(low, high - low) for low, high in pairwise(bounds)]


def pigeonhole_radii(radius: int, num_substrings: int) -> list[int]:
    """Return per-substring Hamming radii so any code within `radius` matches on some substring."""
    base_radius, remainder = divmod(radius, num_substrings)
    return [base_radius - (i > remainder) for i in range(num_substrings)]
