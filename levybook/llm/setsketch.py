"""SetSketch: mergeable, locality-sensitive registers for sets (Ertl, 2021).

Each register stores the minimum of one exponential sample per element as a truncated 16-bit
logarithm. The sketch of a union is the register-wise maximum, and the probability that two sets
collide in a register is at least their Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from levybook.llm.arrays import GOLDEN_GAMMA, Ragged, mix64

REGISTER_TYPE = "<u2"
MAX_REGISTER_VALUE = 65_535
BASE = 1.001
RATE = 20.0


def sketch_sets(sets: Ragged, num_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes, with all zeros for an empty set.

    Each element generates ascending, exponentially spaced points and assigns each to a random
    register. It stops once its latest point cannot lower any of its set's minima, so the elements
    of a large set draw about one point each instead of one per register.
    """
    minima = np.full((len(sets), num_registers), np.inf)
    elements, set_ids = sets.values, sets.owners()
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        counters = np.arange(
            num_drawn + 1, num_drawn + 2 + num_drawn // 3, dtype=np.uint64
        )
        bits = mix64(elements + (counters * GOLDEN_GAMMA)[:, None])
        points = -np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
        points[0] += last_points
        if len(counters) > 1:
            np.cumsum(points, axis=0, out=points)
        slots = set_ids * num_registers + (
            (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        )
        np.minimum.at(minima.reshape(-1), slots.reshape(-1), points.reshape(-1))
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_drawn += len(counters)
    values = np.floor(1 - np.log(minima / (RATE * num_registers)) / math.log(BASE))
    return np.clip(values, 0, MAX_REGISTER_VALUE).astype(REGISTER_TYPE)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise to get the sketch of each union."""
    return np.maximum(left, right)


@dataclass(frozen=True)
class JointEvidence:
    """Register comparison counts for estimating the Jaccard similarity J of pairs of sets.

    Let u be the left set's ``share`` of the summed set sizes and v = 1 - u. A left register is
    ``greater`` with probability u - vJ, ``less`` with v - uJ, and ``equal`` with J, all to within
    `BASE` - 1.
    """

    greater: np.ndarray
    less: np.ndarray
    equal: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> "JointEvidence":
        """Compare sketches row by row. All sets must be non-empty."""
        greater = np.count_nonzero(left > right, 1)
        less = np.count_nonzero(left < right, 1)
        equal = left.shape[1] - greater - less
        return cls(greater, less, equal, left_sizes / (left_sizes + right_sizes))

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given each pair's register counts."""
        u, v = self.share, 1 - self.share
        probabilities = (u - v * similarity, v - u * similarity, similarity)
        outcomes = zip(
            (self.greater, self.less, self.equal), probabilities, strict=True
        )
        return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of J, which is the smaller root of a quadratic."""
        u, v = self.share, 1 - self.share
        quadratic = (self.greater + self.less + self.equal) * u * v
        linear = (self.equal + self.less) * u * u + (self.equal + self.greater) * v * v
        root = np.sqrt(
            np.maximum(linear * linear - 4 * quadratic * self.equal * u * v, 0)
        )
        return (linear - root) / (2 * quadratic)

    def allows(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return False where the set sizes or the likelihood ratio rule out J >= ``threshold``."""
        min_share = np.minimum(self.share, 1 - self.share)
        feasible = min_share / (1 - min_share) >= threshold - 1e-9
        estimate = self.estimate()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return feasible & ((estimate >= threshold) | (log_ratio >= math.log(miss_rate)))
