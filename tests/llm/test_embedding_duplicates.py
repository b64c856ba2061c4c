"""Tests for binary codes, cell layouts, and embedding clusters against a brute-force reference."""

import math

import numpy as np
import pytest

from levybook.llm import embedding_duplicates
from levybook.llm.binary_codes import BinaryCodes, random_rotation
from levybook.llm.cells import CellLayout
from levybook.llm.embedding_duplicates import cluster_embeddings
from tests.llm.corpus import reference_components, make_vectors_df
from tests.support.compare import collect_sorted


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def random_unit_vectors(count, dimensions=64, seed=0):
    return normalize_rows(np.random.default_rng(seed).normal(size=(count, dimensions)))


def random_vectors_at_cosine(matrix, cosine, seed=1):
    """For each unit vector, return a random one with exactly the given cosine similarity to it."""
    noise = random_unit_vectors(*matrix.shape, seed)
    orthogonal = normalize_rows(
        noise - (noise * matrix).sum(axis=1, keepdims=True) * matrix
    )
    return cosine * matrix + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("dimensions", [3, 64, 100])
def test_estimates_are_unbiased_over_rotations_and_within_error_bound(dimensions):
    pair = np.vstack(
        [np.eye(dimensions)[:1], random_vectors_at_cosine(np.eye(dimensions)[:1], 0.9)]
    )
    codes = [
        BinaryCodes.of(pair @ random_rotation(dimensions, seed)) for seed in range(300)
    ]
    assert np.mean([code[:1].estimates(code[1:]) for code in codes]) == pytest.approx(
        0.9, abs=0.01
    )
    assert all(code[:1].may_reach(code[1:], 0.9, deviations=4) for code in codes)


def test_codes_prune_nearly_all_unrelated_pairs():
    codes = BinaryCodes.of(random_unit_vectors(2000))
    assert codes[:1000].may_reach(codes[1000:], 0.9, deviations=4).mean() < 1e-4


@pytest.mark.parametrize("count", [10**4, 10**7])
def test_cell_layout_maintains_recall_and_separates_unrelated_vectors(count):
    layout = CellLayout.plan(count, 512, 0.9, 0.995)
    vectors = random_unit_vectors(2000)

    def collision_rate(other_vectors):
        cell_pairs = zip(
            layout.cells_of(vectors, seed=0), layout.cells_of(other_vectors, seed=0)
        )
        return np.mean([bool(set(left) & set(right)) for left, right in cell_pairs])

    assert collision_rate(random_vectors_at_cosine(vectors, 0.9)) > 0.98
    assert collision_rate(vectors[::-1]) * count < 3 * 512 * layout.per_vector


def brute_force_clusters(matrix):
    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9
    components = reference_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, min_id, min_id == vec_id)
        for vec_id, min_id in components.items()
    ]


def collect_clusters(spark, rows, **options):
    clusters_df = cluster_embeddings(make_vectors_df(spark, rows), **options)
    return collect_sorted(clusters_df, "vec_id", "n_links", "component_id", "kept")


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    base = random_unit_vectors(3000)
    matrix = np.vstack(
        [
            base,
            random_vectors_at_cosine(base[:1500], 0.9001),
            random_vectors_at_cosine(base[1500:], 0.8999),
        ]
    )
    actual = np.array(
        [row[1] for row in collect_clusters(spark, enumerate(matrix.tolist()))]
    )
    expected = np.array([row[1] for row in brute_force_clusters(matrix)])
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum() == 0.98 * 3000


def test_dense_cluster_spanning_tiles_and_cells_counts_each_link_once(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 64)
    base = random_unit_vectors(600)
    cluster = random_vectors_at_cosine(base[:1].repeat(300, axis=0), 0.99)
    angles = 0.3 * np.arange(12)[:, None]
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    matrix = np.vstack(
        [base, cluster, cluster[:1].repeat(100, axis=0), 7 * base[5:9], chain]
    )
    assert collect_clusters(
        spark, enumerate(matrix.tolist()), cell_rows=100
    ) == brute_force_clusters(matrix)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, math.inf]]
    valid_rows = [
        (20, [1, 2]),
        (20, [1, 2]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *valid_rows,
        (23, [1, 2, 0]),
        (None, [1, 2]),
    ]
    assert collect_clusters(spark, rows) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 3, 20, False),
        (23, 0, 23, True),
    ]
