"""Binary quantization of unit vectors for unbiased inner product estimation.

Based on Gao and Long, "RaBitQ" (2024). A vector ``o`` is randomly rotated, and its signs define the
unit vector ``s``. The stored correction factor is ``f = <s, o>``. For any unit vector ``q``,
``<s, q> / f`` is an unbiased estimate of ``c = <o, q>`` with error on the order of
``sqrt((1 - f ** 2) * (1 - c ** 2) / (bits - 1)) / f``. The query vector ``q`` is quantized to
4 bits per component with stochastic rounding, which adds a small error but no bias.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

LEVELS = 15


@dataclass(frozen=True)
class Quantizer:
    """Quantizer for fixed-dimension vectors. A given seed yields the same rotation in all tasks."""

    dimension: int
    seed: int = 0

    @property
    def bits(self) -> int:
        """Code length in bits: the dimension rounded up to a multiple of 64."""
        return -(-self.dimension // 64) * 64

    @property
    def record(self) -> np.dtype:
        """Structured dtype of a code: sign bits, correction factor, 4-bit levels, offset, step."""
        return np.dtype(
            [
                ("signs", "u1", (self.bits // 8,)),
                ("factor", "<f4"),
                ("levels", "u1", (self.bits // 2,)),
                ("low", "<f4"),
                ("step", "<f4"),
            ]
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a structured record."""
        rotation, dither = _get_rotation_and_dither(self)
        rotated = unit_vectors @ rotation
        codes = np.zeros(len(unit_vectors), self.record)
        codes["signs"] = np.packbits(rotated > 0, axis=1)
        codes["factor"] = np.abs(rotated).sum(axis=1) / np.sqrt(self.bits)
        codes["low"], codes["step"] = (
            rotated.min(axis=1),
            np.ptp(rotated, axis=1) / LEVELS,
        )
        scaled = (rotated - codes["low"][:, None]) / codes["step"][:, None]
        levels = np.clip(np.floor(scaled + dither), 0, LEVELS).astype(np.uint8)
        codes["levels"] = levels[:, : self.bits // 2] << 4 | levels[:, self.bits // 2 :]
        return codes

    def estimates(self, codes: np.ndarray, query_codes: np.ndarray) -> np.ndarray:
        """Estimate the pairwise inner products between ``codes`` and ``query_codes``."""
        signs = np.unpackbits(codes["signs"], axis=1).astype(np.float32) * 2 - 1
        signs /= codes["factor"][:, None] * np.float32(np.sqrt(self.bits))
        levels = np.hstack([query_codes["levels"] >> 4, query_codes["levels"] & LEVELS])
        return (
            signs
            @ (levels * query_codes["step"][:, None] + query_codes["low"][:, None]).T
        )

    def may_reach(
        self,
        codes: np.ndarray,
        query_codes: np.ndarray,
        threshold: float,
        confidence: float,
    ) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound is at least ``threshold``.

        The error is sub-Gaussian, so the false negative probability for a pair that meets the
        threshold is below ``exp(-confidence ** 2 / 2)``.
        """
        sign_variance = (1 / codes["factor"] ** 2 - 1) * np.float32(
            (1 - threshold**2) / (self.bits - 1)
        )
        rounding_variance = np.outer(
            1 / codes["factor"] ** 2, query_codes["step"] ** 2 / 4
        )
        margins = np.float32(confidence) * np.sqrt(
            sign_variance[:, None] + rounding_variance
        )
        return self.estimates(codes, query_codes) + margins >= threshold


@lru_cache(maxsize=4)
def _get_rotation_and_dither(quantizer: Quantizer) -> tuple[np.ndarray, np.ndarray]:
    """Return a uniformly random rotation into the padded space and the dither for rounding."""
    rng = np.random.default_rng([quantizer.seed, quantizer.dimension])
    q, r = np.linalg.qr(rng.standard_normal((quantizer.bits, quantizer.dimension)))
    return (q * np.sign(np.diag(r))).T, rng.random(quantizer.bits)
