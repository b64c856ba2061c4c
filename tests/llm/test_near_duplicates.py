"""Tests for SetSketch, tiling, and near-duplicate clusters against a brute-force reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from levybook.llm import near_duplicates
from levybook.llm.arrays import Ragged, mix64, lengths_to_offsets
from levybook.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from levybook.llm.setsketch import JointEvidence, merge_sketches, sketch_sets
from levybook.llm.tiles import assign_tiles, map_tiles, iter_tile_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support.compare import collect_multiset, collect_sorted


def build_sketches(*sets):
    hashes = mix64(
        np.concatenate([np.array(elements, np.uint64) for elements in sets])
        + np.uint64(1)
    )
    return sketch_sets(
        Ragged(hashes, lengths_to_offsets(np.array(list(map(len, sets))))), 252
    )


def test_merged_sketches_equal_sketch_of_union():
    small, large, union, empty = build_sketches(
        range(3), range(2, 9000), range(9000), []
    )
    assert np.array_equal(merge_sketches(small, large), union)
    assert np.array_equal(merge_sketches(small, empty), build_sketches(range(3))[0])


@pytest.mark.parametrize(
    "own, shared, other", [(1, 8, 1), (0, 80, 20), (300, 2400, 300), (90, 60, 10)]
)
def test_joint_estimate_is_unbiased_and_never_rejects_true_similarity(
    own, shared, other
):
    union_size = own + shared + other
    starts = range(0, 3_000_000, 10_000)
    left = build_sketches(*(range(start, start + own + shared) for start in starts))
    right = build_sketches(
        *(range(start + own, start + union_size) for start in starts)
    )
    evidence = JointEvidence.of(
        left, right, np.array(own + shared), np.array(shared + other)
    )
    assert evidence.estimate().mean() == pytest.approx(shared / union_size, abs=0.006)
    assert evidence.estimate().std() <= 1.01 * (evidence.equal / 252).std()
    assert evidence.allows(shared / union_size, 1e-6).all()
    assert not evidence.allows(0.99, 1e-6).any()


def test_bucket_members_are_paired_exactly_once_unless_both_settled(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    members_df = spark.range(90).selectExpr(
        "least(id div 3, 5) AS bucket",
        "id AS node",
        "1 AS weight",
        "id % 5 > 1 AS settled",
    )

    def emit_pairs(tiles):
        left, right = (
            tiles["node"].take(np.concatenate(side))
            for side in zip(*iter_tile_pairs(tiles))
        )
        return pa.record_batch({"one": left, "other": right})

    pairs_df = map_tiles(
        assign_tiles(members_df, 8), emit_pairs, "one long, other long"
    )
    assert collect_multiset(
        pairs_df.selectExpr("least(one, other)", "greatest(one, other)")
    ) == Counter(
        (left.node, right.node)
        for left, right in combinations(members_df.collect(), 2)
        if left.bucket == right.bucket and not (left.settled and right.settled)
    )


def brute_force_clusters(texts, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingles = dict(enumerate(map(get_shingles, texts)))
    edges = (
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if shingles[src]
        and 100 * len(shingles[src] & shingles[dst])
        >= 80 * len(shingles[src] | shingles[dst])
    )
    components = reference_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def collect_clusters(spark, rows, similarity):
    clusters_df = cluster_near_duplicates(make_documents_df(spark, rows), similarity)
    return collect_sorted(clusters_df, "doc_id", "n_shingles", "component_id", "kept")


@pytest.mark.parametrize("size", [2, 5])
def test_clusters_match_brute_force(spark, configure, monkeypatch, size):
    """Cover many variants near the threshold, a long chain, exact duplicates and boundary cases."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)
    variants = [
        replace_random_words(random_text(0, 50 * size), seed, 1 + seed % 8)
        for seed in range(300)
    ]
    chain = [
        " ".join(random_text(1, 900).split()[start : start + 100])
        for start in range(0, 800, 8)
    ]
    words = random_text(2, 100 + size - 1).split()
    boundary = [" ".join(words), " ".join(words[:-20]), " ".join(words[21:])]
    texts = [
        *variants[::-1],
        *chain[::2],
        *chain[1::2],
        *boundary,
        *EDGE_CASE_TEXTS * 2,
        *variants[:1] * 200,
    ]
    expected = brute_force_clusters(texts, size)
    assert 50 < sum(row[3] for row in expected[:300]) < 250
    assert collect_clusters(spark, enumerate(texts), Similarity(size)) == expected


def test_finds_duplicate_pair_when_bucket_pivot_matches_neither_document(spark):
    """The pair shares little except a passage that also appears in hundreds of other documents."""
    passage = random_text(0, 100)
    distractors = [f"{passage} {random_text(seed, 30)}" for seed in range(1, 400)]
    texts = [
        *distractors,
        *(f"{passage} {random_text(seed, 12)}" for seed in (500, 501)),
    ]
    docs_df = make_documents_df(
        spark, enumerate(texts), partitions=1
    ).sortWithinPartitions("doc_id")
    duplicates_df = cluster_near_duplicates(docs_df, Similarity(2)).where("NOT kept")
    assert collect_sorted(duplicates_df, "doc_id", "component_id") == [(400, 399)]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text = random_text(1, 50)
    other_text = random_text(2, 50)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text.upper()),
        (2, other_text),
        (3, None),
        (4, None),
    ]
    assert collect_clusters(spark, rows, Similarity()) == [
        (None, 46, None, True),
        *[(1, 46, 1, True)] * 2,
        (2, 46, 1, False),
        (2, 46, 2, True),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["key", "row", "kept"], lit(0))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (1, text),
        *rows[-3:],
    ]
