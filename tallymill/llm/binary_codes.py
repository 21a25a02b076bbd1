"""Binary quantization of randomly rotated vectors for unbiased cosine similarity estimation.

A code stores the sign bits of a unit vector after a random rotation. Its correction factor is the
cosine similarity between the vector and its code. Dividing the code by that factor gives the vector
plus an orthogonal, zero-mean error (Gao and Long, "RaBitQ", 2024). Each vector is encoded under two
independent rotations. Codes from different rotations have independent errors, so their inner
product estimates the cosine similarity of two vectors without needing either original.
"""

import math

import numpy as np

from tallymill.llm.arrays import mix_hash
from tallymill.llm.vectors import l2_normalize


class RotationEncoder:
    """Encodes fixed-dimension vectors as ``2 * bits``-bit codes, with ``bits >= dimension``."""

    def __init__(self, dimension: int, bits: int = 256, seed: int = 0):
        self.dimension = dimension
        self.bits = -(-max(bits, dimension) // 8) * 8
        self._seed = seed
        samples = np.random.default_rng(seed).standard_normal((2, self.bits, dimension))
        q, r = np.linalg.qr(samples)
        signs = np.sign(r.diagonal(axis1=1, axis2=2))[:, None]
        self._rotations = (q * signs).astype(np.float32)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed code bytes and two correction factors for each vector."""
        rotated = l2_normalize(vectors) @ self._rotations.reshape(-1, self.dimension).T
        factors = np.abs(rotated).reshape(len(vectors), 2, -1).sum(axis=2) / math.sqrt(
            self.bits
        )
        return np.packbits(rotated > 0, axis=1), factors.astype(np.float32)

    def reconstruct(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return two independent, unbiased estimates of each unit vector, concatenated per row."""
        centered = np.unpackbits(codes, axis=1).reshape(len(codes), 2, -1) - np.float32(
            0.5
        )
        scales = 2 / (factors[:, :, None] * math.sqrt(self.bits))
        return np.hstack(
            [centered[:, i] @ self._rotations[i] * scales[:, i] for i in range(2)]
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise cosine similarities between two outputs of ``reconstruct``."""
        return left @ np.roll(right, self.dimension, axis=1).T / 2

    def deviation(
        self, left: np.ndarray, right: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return a standard error bound for each pair of factors at the given cosine similarity."""
        noise_left, noise_right = (
            (1 / factors.min(axis=-1) ** 2 - 1) / (self.bits - 1)
            for factors in (left, right)
        )
        linear_variance = (noise_left + noise_right) * (1 - cosine**2)
        cross_variance = noise_left * noise_right * self.dimension / 2
        return np.sqrt(linear_variance + cross_variance)

    def band_keys(self, codes: np.ndarray, bands: int, band_bits: int) -> np.ndarray:
        """Return ``bands`` LSH keys per code, each hashing ``band_bits`` randomly sampled bits."""
        bits = np.unpackbits(codes, axis=1)
        samples = np.random.default_rng(self._seed + 1).random((bands, 2 * self.bits))
        keys = np.tile(mix_hash(np.arange(bands, dtype=np.uint64)), (len(codes), 1))
        for shift, bit_indices in enumerate(
            np.argsort(samples, axis=1)[:, :band_bits].T
        ):
            keys ^= bits[:, bit_indices].astype(np.uint64) << np.uint64(shift)
        return keys.view(np.int64)


def choose_lsh_bands(
    n_vectors: int, bucket_size: int, cosine: float, miss_rate: float
) -> tuple[int, int]:
    """Choose ``(bands, band_bits)`` for a target bucket size and miss rate at ``cosine``.

    Two vectors agree on a bit unless a random hyperplane separates them.
    """
    band_bits = math.ceil(math.log2(max(n_vectors / bucket_size, 1)))
    collision_prob = (1 - math.acos(cosine) / math.pi) ** band_bits
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    ), band_bits
