"""Impact-ordered index shards with score-at-a-time search (Anh and Moffat, 2006).

Each dimension's postings are grouped into segments by quantised value. A query processes segments
from all dimensions in descending impact order, updating an upper bound on each vector's score after
every round. It terminates early only when the bounds leave few top-k candidates, which are then
scored exactly.
"""

import io
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from levybook.llm.arrays import lengths_to_offsets

LEVELS = 24
ROUNDS = 8

# The search may terminate early once at most this fraction of the shard remains.
RESCORED_SHARE = 1 / 16

# The limit for exact integers in a double, and the relative error bound for their sums.
MAX_EXACT_DOUBLE_INT = 2.0**53
ROUNDING_TOLERANCE = 1e-9
LONG_RANGE = np.iinfo(np.int64)


def _downcast_integers(integers: np.ndarray) -> np.ndarray:
    """Cast integer values to the narrowest dtype that fits them all."""
    max_abs = np.abs(integers).max(initial=0)
    safe_dtypes = (
        dtype
        for dtype in (np.int8, np.int16, np.int32)
        if max_abs <= np.iinfo(dtype).max
    )
    return integers.astype(next(safe_dtypes, integers.dtype))


def build_shard(ids: np.ndarray, vectors: np.ndarray) -> bytes:
    """Build a serialised shard from vectors of integer-valued doubles. Zeros have no postings."""
    dimensions, rows = np.nonzero(vectors.T)
    values = vectors[rows, dimensions]
    # Scale by a quantile so outliers clip to the top level instead of compressing the other values.
    scale = np.quantile(np.abs(values), 0.999) if len(values) else 1.0
    levels = np.clip(
        np.sign(values) * np.ceil(np.abs(values) / scale * LEVELS), -LEVELS, LEVELS
    )
    segment_keys = _downcast_integers(
        dimensions * (2 * LEVELS + 1) + levels.astype(np.int64)
    )
    order = np.argsort(segment_keys, kind="stable")
    _, starts, lengths = np.unique(
        segment_keys[order], return_index=True, return_counts=True
    )
    buffer = io.BytesIO()
    np.savez(
        buffer,
        ids=ids,
        vectors=_downcast_integers(vectors),
        postings=_downcast_integers(rows[order]),
        lengths=lengths,
        dimension=dimensions[order][starts],
        low=np.minimum.reduceat(values[order], starts),
        high=np.maximum.reduceat(values[order], starts),
    )
    return buffer.getvalue()


@dataclass(frozen=True)
class Hits:
    """Ids and their exact scores, sorted by descending score and then ascending id."""

    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls) -> "Hits":
        """Return an empty result set."""
        return cls(np.zeros(0, np.int64), np.zeros(0, np.int64))

    def best_with(self, ids: np.ndarray, scores: np.ndarray, k: int) -> "Hits":
        """Merge these hits with the given ids and scores and return the top ``k``."""
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        top_indices = np.lexsort((ids, ~scores))[:k]
        return Hits(ids[top_indices], scores[top_indices])


class Shard:
    """A searchable shard loaded from `build_shard` output, with a ``postings_read`` counter."""

    def __init__(self, shard_bytes: bytes):
        arrays = np.load(io.BytesIO(shard_bytes))
        self.ids = arrays["ids"]
        self._vectors = arrays["vectors"].astype(np.float64)
        self._dimension = arrays["dimension"]
        self._lengths = arrays["lengths"]
        self._low = arrays["low"]
        self._high = arrays["high"]
        postings = arrays["postings"].astype(np.intp)
        self._segments = np.split(postings, lengths_to_offsets(self._lengths)[1:-1])
        self._posting_counts = np.count_nonzero(self._vectors, axis=1)
        self._largest = np.abs(self._vectors).max(axis=0)
        self.postings_read = 0

    def search(
        self, query: np.ndarray, k: int, hits: Hits, own_id: int | None = None
    ) -> Hits:
        """Search this shard, excluding ``own_id``, and return the top ``k`` merged with ``hits``."""
        eligible = np.flatnonzero(self.ids != own_id)
        with np.errstate(over="ignore", invalid="ignore"):
            candidates = self._possible_members(query, k, hits, eligible)
            return hits.best_with(
                self.ids[candidates], self._exact_scores(query, candidates), k
            )

    def _possible_members(
        self, query: np.ndarray, k: int, hits: Hits, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune candidates whose upper bound is below the k-th best exact score so far."""
        at_low = query[self._dimension] * self._low
        at_high = query[self._dimension] * self._high
        gains = np.maximum(at_low, at_high)
        impacts = np.maximum(np.abs(at_low), np.abs(at_high))
        order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        offsets = lengths_to_offsets(self._lengths[order])
        round_bounds = np.unique(
            np.searchsorted(offsets, offsets[-1] * np.arange(ROUNDS + 1) / ROUNDS)
        )
        next_impact = np.append(impacts[order], 0)
        tolerance = ROUNDING_TOLERANCE * (np.abs(query) @ self._largest)
        accumulators = np.zeros(len(self.ids))
        unread_counts = self._posting_counts.copy()
        for start, stop in pairwise(round_bounds):
            if len(candidates) <= max(k, RESCORED_SHARE * len(self.ids)):
                break
            segments = order[start:stop]
            rows = np.concatenate(
                [self._segments[segment] for segment in segments.tolist()]
            )
            np.add.at(
                accumulators, rows, np.repeat(gains[segments], self._lengths[segments])
            )
            unread_counts -= np.bincount(rows, minlength=len(unread_counts))
            self.postings_read += len(rows)
            partial_scores = accumulators[candidates]
            top_rows = candidates[np.argpartition(partial_scores, -k)[-k:]]
            top_hits = hits.best_with(
                self.ids[top_rows], self._exact_scores(query, top_rows), k
            )
            upper_bounds = (
                partial_scores
                + unread_counts[candidates] * next_impact[stop]
                + tolerance
            )
            candidates = candidates[
                ~(np.maximum(upper_bounds, LONG_RANGE.min) < top_hits.scores[-1])
            ]
        return candidates

    def _exact_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        vectors = self._vectors[rows]
        if np.abs(query) @ self._largest < MAX_EXACT_DOUBLE_INT:
            return (vectors @ query).astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        scores = to_python_int(vectors) @ to_python_int(query)
        return np.clip(scores, LONG_RANGE.min, LONG_RANGE.max).astype(np.int64)
