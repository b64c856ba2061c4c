"""Tests that compare the impact-ordered index with brute-force search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from levybook.llm.impact_index import Hits, Shard, build_shard
from levybook.llm.search import ImpactIndex
from tests.llm.corpus import make_vectors_df
from tests.support.compare import collect_sorted

VECTOR_COMPONENTS = st.sampled_from(
    [0, 0, 1, -1, 2, -3, 100, -77, 2.0**31, -(2.0**40), 1e200]
)


def brute_force_top_k(matrix, query, k, own_id=None):
    def score(vector):
        dot_product = sum(int(x) * int(y) for x, y in zip(vector, query))
        return min(max(dot_product, -(2**63)), 2**63 - 1)

    scores = [
        (row, score(vector))
        for row, vector in enumerate(matrix.tolist())
        if row != own_id
    ]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]


def hits_to_list(hits):
    return list(zip(hits.ids.tolist(), hits.scores.tolist()))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    arrays(
        float,
        st.tuples(st.integers(2, 80), st.integers(1, 5)),
        elements=VECTOR_COMPONENTS,
    ),
    st.integers(1, 6),
)
def test_sequential_shard_search_handles_ties_zeros_and_overflow(matrix, k):
    hits, ids = Hits.none(), np.arange(len(matrix))
    for rows in (ids[1::2], ids[::2]):
        hits = Shard(build_shard(rows, matrix[rows])).search(
            matrix[0], k, hits, own_id=0
        )
    assert hits_to_list(hits) == brute_force_top_k(matrix, matrix[0], k, own_id=0)


def test_search_terminates_early_with_exact_results():
    matrix = np.floor(32 * np.random.default_rng(7).normal(size=(4000, 64)))
    shard = Shard(build_shard(np.arange(4000), matrix))
    for row in range(10):
        hits = shard.search(matrix[row], 5, Hits.none(), own_id=row)
        assert hits_to_list(hits) == brute_force_top_k(
            matrix, matrix[row], 5, own_id=row
        )
    assert shard.postings_read < 0.7 * 10 * matrix.size


def search(spark, rows, queries, **options):
    queries_df = make_vectors_df(spark, queries).withColumnRenamed("vec_id", "query_id")
    return collect_sorted(
        ImpactIndex(make_vectors_df(spark, rows)).search(queries_df, **options)
    )


def test_merges_rankings_across_shards_and_query_blocks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    matrix = np.random.default_rng(8).normal(size=(300, 8)).repeat(3, axis=0)
    rows = list(enumerate(matrix.tolist()))
    quantized = np.floor(256 * matrix)
    assert search(spark, rows, rows[::50], skip_own_id=True, block_components=120) == [
        (query_id, rank, *hit)
        for query_id in range(0, 900, 50)
        for rank, hit in enumerate(
            brute_force_top_k(quantized, quantized[query_id], 5, query_id), 1
        )
    ]


def test_handles_invalid_vectors_and_duplicate_rows(spark):
    invalid_rows = list(
        enumerate([None, [], [1, None], [1, math.nan], [-math.inf, 1], [1e308, 1]])
    )
    rows = [
        *invalid_rows,
        (None, [1, 1]),
        (10, [0, 0]),
        *[(11, [-0.001, 0])] * 2,
        (12, [1, 1, 1]),
    ]
    assert search(spark, rows, [*invalid_rows, *[(20, [1, 1])] * 2, (21, [1])]) == [
        (20, 1, 10, 0),
        (20, 2, 11, -256),
        (20, 3, 11, -256),
    ]


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        search(spark, [], [], k=0)
