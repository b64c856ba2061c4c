"""Tests for the ordinal model on synthetic data and the classifier on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from levybook.llm import quality
from levybook.llm.arrays import Ragged, lengths_to_offsets
from levybook.llm.ordinal import (
    OrdinalModel,
    SparseRows,
    fit_ordinal,
    negative_log_likelihood,
)
from levybook.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    ratings_from_flags,
    score_quality,
    filter_by_quality,
    train_quality_model,
)
from levybook.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support.compare import collect_by_key, collect_sorted

TRUE_MODEL = OrdinalModel(
    np.array([1, 2, 4, 5]), np.array([-1, 0.5, 2]), np.array([2, -1.5, 1, 0, 0])
)


def sample_training_data(num_rows):
    rng = np.random.default_rng(4)
    feature_mask = rng.random((num_rows, len(TRUE_MODEL.weights))) < 0.4
    feature_indices = Ragged(
        np.nonzero(feature_mask)[1], lengths_to_offsets(feature_mask.sum(axis=1))
    )
    features = SparseRows(feature_indices, rng.uniform(0.7, 1, feature_mask.sum()))
    cumulative_probs = np.cumsum(TRUE_MODEL.probabilities(features), axis=1)[:, :-1]
    return features, (rng.random((num_rows, 1)) > cumulative_probs).sum(axis=1)


def test_gradient_matches_finite_differences():
    loss = negative_log_likelihood(*sample_training_data(200), ridge=0.3)
    params = np.random.default_rng(5).normal(size=8)
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, rel=1e-5)


def test_fit_recovers_weights_and_ordered_thresholds():
    features, ranks = sample_training_data(20_000)
    model = fit_ordinal(features, TRUE_MODEL.grades[ranks], 5, lasso=0.1, ridge=0.01)
    assert model.grades.tolist() == TRUE_MODEL.grades.tolist()
    assert model.thresholds == pytest.approx(TRUE_MODEL.thresholds, abs=0.1)
    assert model.weights == pytest.approx(TRUE_MODEL.weights, abs=0.1)


def test_classifier_separates_clean_from_junk_and_toxic_on_holdout(spark, large_dir):
    docs_df = read_table(spark, large_dir, "documents")
    ratings_df = ratings_from_flags(read_table(spark, large_dir, "labels"))
    is_holdout = "doc_id % 4 = 0"
    model = train_quality_model(docs_df, ratings_df.where(f"NOT {is_holdout}"))
    scored_df = score_quality(
        docs_df.join(ratings_df.where(is_holdout), "doc_id"), model
    )
    means_df = scored_df.groupBy("grade").agg(
        expr("avg(int(kept)) AS kept"), expr("avg(expected_grade) AS expected")
    )
    toxic, junk, clean = (
        collect_by_key(means_df, "grade")[grade] for grade in (TOXIC, JUNK, CLEAN)
    )
    assert clean.kept > 0.99 and junk.kept < 0.02 and toxic.kept < 0.05
    assert toxic.expected < 0.3 and 0.7 < junk.expected < 1.3 and clean.expected > 1.9


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def rated(spark):
    """Return documents and ratings where every other document contains "spam" and is junk."""
    rows = [
        (doc_id, random_text(doc_id, 30) + " spam" * (doc_id % 2))
        for doc_id in range(60)
    ]
    grades = [(doc_id, JUNK if doc_id % 2 else CLEAN) for doc_id in range(60)]
    return make_documents_df(spark, rows * 2), make_ratings_df(
        spark, [*grades * 2, (None, 0), (0, None), (404, 0)]
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, rated):
    model = train_quality_model(*rated)
    assert model.grades.tolist() == [JUNK, CLEAN]
    long_text = random_text(9, 200_000, 10**6)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"{long_text} spam"),
        (9, long_text + " SPAM" * 1000),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("kept", lit("own"))
    scores_by_id = collect_by_key(score_quality(docs_df, model), "doc_id")
    assert all(JUNK <= row.expected_grade <= CLEAN for row in scores_by_id.values())
    assert scores_by_id[0].tail_probability == scores_by_id[1].tail_probability
    assert [doc_id for doc_id, row in scores_by_id.items() if not row.kept] == [9]
    assert collect_sorted(filter_by_quality(docs_df, model), "kept") == [("own",)] * (
        len(rows) - 1
    )


def test_training_sample_respects_max_examples_and_max_features(rated, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_ordinal", lambda features, *args: features.numbers
    )
    assert len(train_quality_model(*rated)) == 60
    assert len(train_quality_model(*rated, max_examples=20)) == 20
    assert 250 < len(train_quality_model(*rated, max_features=300).values) <= 300


@pytest.mark.parametrize(
    "grades, kept", [([], True), ([(1, CLEAN)], True), ([(1, JUNK)], False)]
)
def test_empty_or_single_class_ratings_give_constant_predictions(spark, grades, kept):
    docs_df = make_documents_df(spark, [(1, "rated"), (2, "not rated")])
    model = train_quality_model(docs_df, make_ratings_df(spark, grades))
    assert collect_sorted(score_quality(docs_df, model), "kept") == [(kept,), (kept,)]


def test_null_flag_gives_null_grade_unless_toxic(spark):
    flags = [(1, 1, 0), (2, 0, 0), (3, None, 1), (4, 1, None), (5, None, 0)]
    labels_df = spark.createDataFrame(flags, "doc_id long, quality int, toxic int")
    grades = [grade for _, grade in collect_sorted(ratings_from_flags(labels_df))]
    assert grades == [CLEAN, JUNK, TOXIC, None, None]
