"""Binary quantization of randomly rotated unit vectors for unbiased inner product estimation (RaBitQ)."""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Shorter vectors are padded to this many dimensions before rotation, which tightens the error bounds.
MIN_BITS = 64


class BinaryCodes(NamedTuple):
    """Each vector's packed sign bits and correction factor (its cosine similarity to its quantized form)."""

    bits: np.ndarray
    factors: np.ndarray

    def estimates(self, rotated_queries: np.ndarray) -> np.ndarray:
        """Estimate the inner product of each rotated unit query vector with every encoded vector."""
        dim = rotated_queries.shape[1]
        signs = np.unpackbits(self.bits, axis=1, count=dim).astype(np.float32) * 2 - 1
        return (
            rotated_queries.astype(np.float32)
            @ (signs / (self.factors[:, None] * np.float32(np.sqrt(dim)))).T
        )

    def margins(self, inner_product: float, size: int, confidence: float) -> np.ndarray:
        """Return error bounds at a true ``inner_product``, exceeded with probability about exp(-confidence**2 / 2)."""
        std_error = (
            np.sqrt(
                (1 - self.factors**2).clip(0)
                * max(1 - inner_product**2, 0)
                / (size - 1)
            )
            / self.factors
        )
        return confidence * std_error + 1e-4


def quantize(rotated: np.ndarray) -> BinaryCodes:
    factors = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
    return BinaryCodes(np.packbits(rotated > 0, axis=1), factors.astype(np.float32))


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """L2-normalize the vectors and apply the random rotation determined by their dimension and ``seed``."""
    return (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        @ _random_rotation_matrix(vectors.shape[1], seed)
    )


@lru_cache(maxsize=4)
def _random_rotation_matrix(size: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((max(size, MIN_BITS), size))
    )
    return (q * np.sign(np.diag(r))).T
