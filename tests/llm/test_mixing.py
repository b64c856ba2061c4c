"""Tests for weighted mixing of data sources."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from levybook.llm.mixing import plan_mix, apply_mix_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support.compare import collect_multiset, collect_sorted


def reference_capped_targets(sizes, weights, cap=3):
    """Compute source targets by capping and redistributing the excess until none exceeds its cap."""
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(cap * sizes[name] for name in capped)
        share = remaining / sum(
            weight for name, weight in weights.items() if name not in capped
        )
        targets = {name: share * weight for name, weight in weights.items()}
        targets |= {name: cap * sizes[name] for name in capped}
        over_cap = {name for name in sizes if targets[name] > cap * sizes[name]}
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    counts = {"B": 4, "Z": 150, "a": 600, "é": 60, "😀": 1, None: 30}
    sources = [name for name, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "w " * rng.randint(1, 99), name) for doc_id, name in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(make_documents_df(spark, rows), (5, 2, 1)).collect()


def test_redistributes_targets_until_none_exceeds_cap(rows, plan):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    expected = reference_capped_targets(
        sizes, dict(zip(["B", "Z", "a", "é", "😀", None], [5, 2, 1] * 2))
    )
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(expected)


def test_each_source_is_within_half_a_document_of_target(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        target = source_rows[0].target
        min_copies = int(source_rows[0].target // source_rows[0].source_size)
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 99 / 2
        assert {row.copies for row in source_rows} <= {
            min_copies,
            min(min_copies + 1, 3),
        }


def test_sampling_depends_on_seed_not_partitioning(spark, configure, rows, plan):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = make_documents_df(spark, rows[::-1], partitions=7)
    assert collect_multiset(plan_mix(docs_df, (5, 2, 1))) == Counter(map(tuple, plan))
    assert collect_multiset(plan_mix(docs_df, (5, 2, 1), seed=1)) != Counter(
        map(tuple, plan)
    )


def test_fixed_size_sample_follows_unequal_probabilities(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'only' AS source"
    )
    plan_df = plan_mix(
        docs_df, {"only": 1}, budget_share=0.4, preference=col("doc_id") % 3 + 1
    )
    sample_counts = [
        count
        for _, count in collect_sorted(plan_df.groupBy(col("doc_id") % 3).sum("copies"))
    ]
    assert sum(sample_counts) == 3600
    assert sample_counts == pytest.approx([600, 1200, 1800], abs=80)


def test_applies_plan_to_edge_case_and_duplicate_rows_preserving_columns(spark):
    extra_rows = [
        (None, "no id", "kept"),
        *[(50, "twice", None)] * 2,
        (51, "w", "other"),
    ]
    docs_df = make_documents_df(
        spark, [*((*row, "kept") for row in enumerate(EDGE_CASE_TEXTS)), *extra_rows]
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["copies", "key", "row", "size", "col"], lit("own"))
    )
    sampled_df = apply_mix_plan(
        docs_df, plan_mix(docs_df, {"kept": 1, None: 1}, budget_share=10, max_copies=2)
    )
    assert sampled_df.columns == docs_df.columns
    assert collect_multiset(sampled_df, "doc_id") == {
        (3,): 2,
        (4,): 2,
        (5,): 2,
        (6,): 2,
        (None,): 2,
        (50,): 4,
    }


@pytest.mark.parametrize("share, copies", [(0.25, {1: 500}), (1.25, {1: 1500, 2: 500})])
def test_samples_subset_of_duplicates_preserving_their_columns(spark, share, copies):
    docs_df = spark.range(2000).selectExpr(
        "7L AS doc_id", "'a b' AS text", "'s' AS source", "id turn"
    )
    sampled_df = apply_mix_plan(
        docs_df, plan_mix(docs_df, {"s": 1}, budget_share=share)
    )
    assert sampled_df.dtypes == docs_df.dtypes
    assert Counter(collect_multiset(sampled_df, "turn").values()) == copies


def test_heavily_duplicated_rows_are_ranked_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(2000).selectExpr(
        "7L AS doc_id", "'a b' AS text", "'s' AS source"
    )
    plan_df = plan_mix(docs_df, {"s": 1}, budget_share=0.5)
    assert len(collect_multiset(plan_df, spark_partition_id())) > 1


def test_samples_nothing_from_corpus_without_words(spark):
    plan_df = plan_mix(make_documents_df(spark, [(1, None, "a"), (2, " ", "b")]), (1,))
    assert collect_sorted(plan_df, "doc_id", "size", "target", "copies") == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
    ]


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_documents_df(spark, []), {"a": -1})
