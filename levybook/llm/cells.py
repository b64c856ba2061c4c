"""Locality-sensitive bucketing of vectors into overlapping random cells on the unit sphere.

A cell combines one random direction from each codebook. Each vector is assigned to the cells with
the highest summed projections (spherical filters over a product code; Becker et al., 2016), so
similar vectors very likely share a cell. The cells are data-independent, so the recall at a given
cosine similarity is known in advance.
"""

import math
from dataclasses import dataclass

import numpy as np

MAX_CODEBOOK = 256
MAX_CELLS_PER_VECTOR = 256
SIMULATED_PAIRS = 2048
VECTORS_PER_STEP = 128


@dataclass(frozen=True)
class CellLayout:
    """A layout of ``size ** codebooks`` cells; each vector goes to its top ``per_vector`` cells."""

    codebooks: int
    size: int
    per_vector: int

    @classmethod
    def plan(
        cls, num_vectors: int, rows_per_cell: int, cosine: float, min_recall: float
    ) -> "CellLayout":
        """Choose the layout with the fewest cells per vector meeting ``min_recall`` at ``cosine``.

        Cells hold about ``rows_per_cell`` vectors, or more if needed to meet the recall target.
        """
        while num_vectors > rows_per_cell:
            cells_per_vector = 4
            while cells_per_vector <= MAX_CELLS_PER_VECTOR:
                num_cells = num_vectors * cells_per_vector / rows_per_cell
                codebooks = math.ceil(math.log(num_cells, MAX_CODEBOOK))
                layout = cls(
                    codebooks, math.ceil(num_cells ** (1 / codebooks)), cells_per_vector
                )
                if layout.recall_at(cosine) >= min_recall:
                    return layout
                cells_per_vector += cells_per_vector // 2
            rows_per_cell *= 8
        return cls(codebooks=1, size=1, per_vector=1)

    def recall_at(self, cosine: float) -> float:
        """Estimate recall as the fraction of simulated pairs at ``cosine`` that share a cell."""
        rng, collisions = np.random.default_rng(0), 0
        for _ in range(SIMULATED_PAIRS // VECTORS_PER_STEP):
            left, noise = rng.standard_normal(
                (2, self.codebooks, VECTORS_PER_STEP, self.size)
            )
            right = cosine * left + math.sqrt(1 - cosine**2) * noise
            pair_cells = np.sort(
                np.hstack([self._best(left), self._best(right)]), axis=1
            )
            collisions += (pair_cells[:, 1:] == pair_cells[:, :-1]).any(axis=1).sum()
        return collisions / SIMULATED_PAIRS

    def cells_of(self, vectors: np.ndarray, seed: int) -> np.ndarray:
        """Return the cell IDs assigned to each vector."""
        shape = (self.codebooks, vectors.shape[1], self.size)
        directions = np.random.default_rng([seed, *shape]).standard_normal(shape)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        batches = np.array_split(vectors, math.ceil(len(vectors) / VECTORS_PER_STEP))
        return np.vstack([self._best(batch @ directions) for batch in batches])

    def _best(self, projections: np.ndarray) -> np.ndarray:
        """Find the cells with the highest summed projections by beam search over the codebooks."""
        sums = np.zeros((projections.shape[1], 1))
        cells = np.zeros(sums.shape, np.int64)
        for scores in projections:
            order = np.argsort(-scores, axis=1)[:, : self.per_vector]
            # Prune by rank: pairing the i-th best sum with the j-th best direction leaves at
            # least i * j - 1 candidates ranked higher.
            ranks = np.outer(
                np.arange(sums.shape[1]) + 1, np.arange(order.shape[1]) + 1
            )
            beam_idx, direction_idx = np.nonzero(ranks <= self.per_vector)
            sums = (
                sums[:, beam_idx]
                + np.take_along_axis(scores, order, axis=1)[:, direction_idx]
            )
            cells = cells[:, beam_idx] * self.size + order[:, direction_idx]
            top_idx = np.argsort(-sums, axis=1)[:, : self.per_vector]
            sums, cells = (
                np.take_along_axis(array, top_idx, axis=1) for array in (sums, cells)
            )
        return cells
