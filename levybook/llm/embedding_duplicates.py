"""Near-duplicate embedding detection: prefilter with binary codes, verify with exact cosines.

1. Deduplicate identical vectors into nodes. Assign each a binary code and a few overlapping cells.
2. Compare the codes in each cell, tile by tile. Keep a node in a tile only if the confidence bound
   of at least one of its similarity estimates there reaches the threshold.
3. Join the remaining nodes to their vectors and verify each candidate pair once, in its
   lowest-numbered shared cell.

Tiles emit one link count and one edge per node instead of every matching pair.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from levybook.llm.arrays import Ragged, iter_finite_vectors, label_components, mix64
from levybook.llm.binary_codes import CODE_SCHEMA, BinaryCodes, random_rotation
from levybook.llm.cells import CellLayout
from levybook.llm.classes import relabel_by_component, assign_component_ids
from levybook.llm.tiles import TILE_COLUMNS, assign_tiles, map_tiles, get_tile_offsets
from levybook.operators.components import connected_components
from levybook.storage.scratch import WorkingTable

BLOCK_VECTORS = 1024


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    deviations: float = 4.0,
    cell_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Rows are linked if their ``embedding`` cosine similarity, in double precision, is at least
    ``threshold``; there are no false positives. A pair at the threshold is found with probability
    of about ``recall``, which rises with similarity. ``component_id`` is the minimum id in the
    connected component, and ``kept`` is true for rows with that id.

    Rows are never linked if the id is null, or if the vector is null, empty, zero or contains a
    null or non-finite value. Vectors of different lengths are never linked. Duplicate rows link
    to each other and are preserved in the output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    rows = vectors.select(
        col("vec_id").cast("long"),
        expr("if(vec_id IS NULL, NULL, embedding) AS embedding"),
    )
    layout = CellLayout.plan(rows.count(), cell_rows, threshold, recall)
    search = _SimilaritySearch(layout, threshold, deviations, seed)
    distinct_vectors = rows.groupBy("embedding").agg(count("*").alias("copies"))
    schema = (
        f"embedding {dict(rows.dtypes)['embedding']}, copies long, cells array<long>"
    )
    encoded = distinct_vectors.mapInArrow(search.encode, f"{schema}, {CODE_SCHEMA}")

    with WorkingTable() as node_table, WorkingTable() as edge_table:
        nodes = node_table.store(
            encoded.withColumn("node", monotonically_increasing_id())
        )
        cell_members = nodes.selectExpr(
            "explode(cells) AS bucket",
            "* EXCEPT (embedding, copies, cells)",
            "1 AS weight",
            "false AS settled",
        )
        tiles = assign_tiles(cell_members, BLOCK_VECTORS)
        tile_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in tiles.select(TILE_COLUMNS).dtypes
        )
        candidates = map_tiles(tiles, search.screen, tile_schema).join(nodes, "node")
        edges = edge_table.store(
            map_tiles(candidates, search.verify, "src long, dst long, links long")
        )

        degrees = edges.groupBy(col("src").alias("node")).agg(
            F.sum("links").alias("links")
        )
        link_counts = nodes.join(degrees, "node", "left").selectExpr(
            "embedding", "node AS label", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        clusters = relabel_by_component(link_counts, connected_components(edges))
        labelled = rows.join(clusters, "embedding", "left").drop("embedding")
        return assign_component_ids(labelled.fillna(0, "n_links"), "vec_id")


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (lossless) to avoid overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side encoding, prefiltering and verification for `cluster_embeddings`."""

    layout: CellLayout
    threshold: float
    deviations: float
    seed: int

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append cell ids and a binary code to each finite, nonzero vector and drop the rest."""
        for batch in batches:
            for row_indices, matrix in iter_finite_vectors(batch["embedding"]):
                nonzero = matrix.any(axis=1)
                if nonzero.any():
                    encoded = batch.take(row_indices[nonzero])
                    for name, column in self._describe(
                        _rescale_rows(matrix[nonzero])
                    ).items():
                        encoded = encoded.append_column(name, column)
                    yield encoded

    def _describe(self, matrix: np.ndarray) -> dict[str, pa.Array]:
        n_vectors, n_dims = matrix.shape
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        rotated = unit_vectors @ random_rotation(n_dims, self.seed)
        raw_cell_ids = self.layout.cells_of(rotated, self.seed).astype(np.uint64)
        cells = mix64(mix64(raw_cell_ids) + np.uint64(n_dims)).view(np.int64)
        cell_lists = Ragged(
            cells.reshape(-1), np.arange(n_vectors + 1) * cells.shape[1]
        )
        return {"cells": cell_lists.to_arrow(), **BinaryCodes.of(rotated).to_arrow()}

    def _candidates(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each tile's left and right row slices and a mask of pairs passing the prefilter."""
        codes = BinaryCodes.from_arrow(tiles)
        on_right = np.asarray(tiles["on_right"])
        same_block = tiles["left_block"].to_numpy() == tiles["right_block"].to_numpy()
        for start, stop in pairwise(get_tile_offsets(tiles)):
            left = slice(start, stop - on_right[start:stop].sum())
            right = left if same_block[start] else slice(left.stop, stop)
            pair_mask = codes[left].may_reach(
                codes[right], self.threshold, self.deviations
            )
            yield left, right, np.triu(pair_mask, 1) if same_block[start] else pair_mask

    def screen(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Keep the rows that belong to at least one candidate pair in their tile."""
        is_candidate = np.zeros(tiles.num_rows, bool)
        for left, right, pair_mask in self._candidates(tiles):
            is_candidate[left] |= pair_mask.any(axis=1)
            is_candidate[right] |= pair_mask.any(axis=0)
        return tiles.select(TILE_COLUMNS).filter(is_candidate)

    def verify(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Return, per tile, each linked node's matching row count and its component root."""
        nodes, copies, bucket = (
            tiles[name].to_numpy() for name in ("node", "copies", "bucket")
        )
        cells = tiles["cells"].flatten().to_numpy().reshape(tiles.num_rows, -1)
        link_counts = np.zeros(tiles.num_rows, np.int64)
        roots = np.arange(tiles.num_rows)
        for left, right, pair_mask in self._candidates(tiles):
            pair_mask &= ~_shares_earlier_cell(
                cells[left], cells[right], bucket[left.start]
            )
            if pair_mask.any():
                self._recompute(
                    tiles["embedding"][left], tiles["embedding"][right], pair_mask
                )
                link_counts[left] += pair_mask @ copies[right]
                link_counts[right] += copies[left] @ pair_mask
                left_indices, right_indices = np.nonzero(pair_mask)
                tile_size = right.stop - left.start
                right_offset = right.start - left.start
                labels = label_components(
                    tile_size, left_indices, right_indices + right_offset
                )
                roots[left.start : right.stop] = left.start + labels
        edges = pa.record_batch(
            {"src": nodes, "dst": nodes[roots], "links": link_counts}
        )
        return edges.filter(link_counts > 0)

    def _recompute(self, left: pa.Array, right: pa.Array, pairs: np.ndarray) -> None:
        """Clear entries of ``pairs`` in place where the exact cosine is below the threshold."""
        left_vecs, right_vecs = (
            _rescale_rows(next(iter_finite_vectors(side))[1]) for side in (left, right)
        )
        left_norms = np.linalg.norm(left_vecs, axis=1)
        right_norms = np.linalg.norm(right_vecs, axis=1)
        for row in np.flatnonzero(pairs.any(axis=1)):
            cols = np.flatnonzero(pairs[row])
            cosines = (
                right_vecs[cols]
                @ left_vecs[row]
                / (right_norms[cols] * left_norms[row])
            )
            pairs[row, cols] = cosines >= self.threshold


def _shares_earlier_cell(
    left: np.ndarray, right: np.ndarray, cell_id: int
) -> np.ndarray:
    """Flag pairs that share a cell numbered below ``cell_id`` and are counted there instead."""
    cell_ids, counts = np.unique(np.vstack([left, right]), return_counts=True)
    # In a single-block tile, every row appears on both sides.
    min_count = 4 if np.shares_memory(left, right) else 2
    shared_cells = cell_ids[(counts >= min_count) & (cell_ids < cell_id)]

    def build_membership_matrix(cells: np.ndarray) -> np.ndarray:
        rows, cols = np.nonzero(np.isin(cells, shared_cells))
        matrix = np.zeros((len(cells), len(shared_cells)), np.float32)
        matrix[rows, np.searchsorted(shared_cells, cells[rows, cols])] = 1
        return matrix

    return build_membership_matrix(left) @ build_membership_matrix(right).T > 0
