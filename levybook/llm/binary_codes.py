"""Binary quantisation of unit vectors with unbiased inner products (RaBitQ; Gao and Long, 2024).

Each vector is randomly rotated and quantised to one sign bit per dimension. Its correction factor
is its inner product with the normalised sign vector. Dividing the sign vector's inner product with
any other vector by this factor gives an unbiased estimate of the true value, with an error bound.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from levybook.llm.arrays import binary_to_matrix, matrix_to_binary

CODE_SCHEMA = "signs binary, factor float, probe binary, probe_step float"

# Vectors are padded to a multiple of this many dimensions.
WORD_BITS = 64


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random, angle-preserving matrix mapping vectors into the padded space."""
    padded_dims = WORD_BITS * math.ceil(dimensions / WORD_BITS)
    gaussian = np.random.default_rng([seed, dimensions]).standard_normal(
        (padded_dims, dimensions)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class BinaryCodes:
    """Quantised vectors: packed ``signs``, a correction ``factor`` and a 4-bit ``probe`` code.

    Estimation is asymmetric: it uses the signs of one vector and the probe of the other.
    """

    signs: np.ndarray
    factor: np.ndarray
    probe: np.ndarray
    probe_step: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> "BinaryCodes":
        """Encode unit vectors already transformed by `random_rotation`."""
        magnitudes = np.abs(rotated)
        step = (magnitudes.max(axis=1) / 8).astype(np.float32)
        factor = (magnitudes.sum(axis=1) / math.sqrt(rotated.shape[1])).astype(
            np.float32
        )
        levels = np.clip(np.floor(rotated / step[:, None]) + 8, 0, 15).astype(np.uint8)
        high_nibbles, low_nibbles = np.hsplit(levels, 2)
        return cls(
            np.packbits(rotated > 0, axis=1),
            factor,
            high_nibbles << 4 | low_nibbles,
            step,
        )

    @classmethod
    def from_arrow(cls, rows: pa.RecordBatch) -> "BinaryCodes":
        """Load codes from the `CODE_SCHEMA` columns of a record batch."""
        signs = binary_to_matrix(rows["signs"], "u1")
        probe = binary_to_matrix(rows["probe"], "u1")
        return cls(
            signs, rows["factor"].to_numpy(), probe, rows["probe_step"].to_numpy()
        )

    def to_arrow(self) -> dict[str, pa.Array]:
        """Convert to Arrow columns matching `CODE_SCHEMA`."""
        return {
            "signs": matrix_to_binary(self.signs),
            "factor": pa.array(self.factor),
            "probe": matrix_to_binary(self.probe),
            "probe_step": pa.array(self.probe_step),
        }

    def __getitem__(self, rows: slice) -> "BinaryCodes":
        fields = (self.signs, self.factor, self.probe, self.probe_step)
        return BinaryCodes(*(field[rows] for field in fields))

    def estimates(self, other: "BinaryCodes") -> np.ndarray:
        """Estimate the pairwise inner products between these vectors and those in ``other``."""
        signs = np.unpackbits(self.signs, axis=1) * np.float32(2) - 1
        corrected = signs / (self.factor[:, None] * math.sqrt(signs.shape[1]))
        levels = np.hstack([other.probe >> 4, other.probe & 15])
        return corrected @ ((levels - np.float32(7.5)) * other.probe_step[:, None]).T

    def may_reach(
        self, other: "BinaryCodes", threshold: float, deviations: float
    ) -> np.ndarray:
        """Return a mask of the candidate pairs whose inner product may reach ``threshold``.

        A pair is pruned if its estimate is more than ``deviations`` standard deviations below the
        threshold. The variance combines the sign and probe quantisation errors. It decreases as
        the true inner product grows, so the bound at the threshold also holds above it.
        """
        num_bits = 8 * self.signs.shape[1]
        sign_variance = (
            np.maximum(1 - self.factor**2, 0) * (1 - threshold**2) / (num_bits - 1)
        )
        probe_variance = other.probe_step.max(initial=0) ** 2 / 12
        lower_bound = (
            threshold
            - deviations * np.sqrt(sign_variance + probe_variance) / self.factor
        )
        return self.estimates(other) >= lower_bound[:, None]
