"""Tests for the window network and pseudo-likelihoods on a synthetic language of known structure."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import median

from levybook.llm import language_model
from levybook.llm.language_model import score_pseudo_likelihood, train_masked_model
from levybook.llm.queries import pseudo_likelihoods, read_table
from levybook.llm.text import hash_tokens
from levybook.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support.compare import collect_by_key, collect_sorted


def test_cross_entropy_gradients_match_finite_differences():
    shape = NetworkShape(5, 3, radius=1, embedding=2, hidden=4)
    rng = np.random.default_rng(6)
    point = rng.normal(size=len(shape.initial_parameters(np.ones(3) / 3, seed=0)))
    windows = rng.integers(0, 5, (7, 2))
    classes = rng.integers(0, 3, 7)

    def loss(parameters):
        return (
            -WindowNetwork(shape, parameters).log_probabilities(windows, classes).sum()
        )

    steps = 1e-6 * np.eye(len(point))
    numerical_grads = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in steps
    ]
    input_grads, *layer_grads = WindowNetwork(shape, point).gradients(windows, classes)
    embedding_grads = np.eye(5)[windows.reshape(-1)].T @ input_grads
    analytic_grads = np.concatenate(
        [grad.reshape(-1) for grad in (embedding_grads, *layer_grads)]
    )
    assert analytic_grads == pytest.approx(numerical_grads, abs=1e-6)


def generate_phrases(seed, count=60):
    """Generate phrases of an "open" token, its matching "shut" token and a long-tail token."""
    rng = random.Random(seed)
    id_pairs = ((rng.randrange(8), int(rng.paretovariate(0.7))) for _ in range(count))
    return " ".join(f"open{kind} shut{kind} tail{tail}" for kind, tail in id_pairs)


CORPUS = [(seed, generate_phrases(seed)) for seed in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "FREQUENT_ONE_IN", 15_000)
        return train_masked_model(make_documents_df(spark, CORPUS), mask_rate=1)


def scores(spark, model, rows):
    return collect_by_key(
        score_pseudo_likelihood(make_documents_df(spark, rows), model), "doc_id"
    )


def reference_conditional_probs(model, words, position):
    """Compute the conditional probability of each corpus token at ``position`` by brute force."""
    counts = dict(model.counts.collect())
    vocabulary = model.vocabulary
    network = WindowNetwork(model.shape, model.parameters)
    ranks = vocabulary.ranks_of(hash_tokens(pa.array([" ".join(words)])))
    window = vocabulary.windows(ranks, np.array([position]), model.shape.radius)
    candidates = sorted(
        {word for _, text in CORPUS for word in text.split()} | {"unseen"}
    )
    tokens = hash_tokens(pa.array(candidates))
    classes = vocabulary.classes[vocabulary.ranks_of(tokens).values]
    frequencies = np.array(
        [counts.get(token, 1) for token in tokens.values.view(np.int64).tolist()]
    )
    class_probs = np.exp(
        network.log_probabilities(window.repeat(len(candidates), axis=0), classes)
    )
    return dict(
        zip(
            candidates,
            class_probs * frequencies / np.bincount(classes, frequencies)[classes],
        )
    )


def test_counts_every_corpus_token(model):
    words = [word for _, text in CORPUS for word in text.split()]
    assert collect_sorted(model.counts.selectExpr("count(*)", "sum(n)")) == [
        (len(set(words)), len(words))
    ]


def test_prediction_uses_bidirectional_context_and_masks_target_token(model):
    words = "shut1 tail1 open3 shut3 tail2 open5".split()
    right_context_probs = reference_conditional_probs(model, words, 2)
    left_context_probs = reference_conditional_probs(model, words, 3)
    assert right_context_probs["open3"] > 0.8 and left_context_probs["shut3"] > 0.8
    assert sum(right_context_probs.values()) == pytest.approx(1, rel=1e-4)
    assert (
        reference_conditional_probs(model, [*words[:2], "tail1", *words[3:]], 2)
        == right_context_probs
    )


def test_score_sums_log_probs_of_frequent_rare_and_unseen_tokens(spark, model):
    words = "open1 shut1 tail1 open2 shut2 tail90 open3 unseen tail150 tail170 tail150".split()
    expected = sum(
        math.log(reference_conditional_probs(model, words, i)[word])
        for i, word in enumerate(words)
    )
    scored = scores(
        spark,
        model,
        [(0, generate_phrases(0)), (1, " ".join(words)), (2, generate_phrases(2))],
    )[1]
    assert scored.pseudo_log_likelihood == pytest.approx(expected, rel=1e-4)
    assert scored.pseudo_perplexity == pytest.approx(
        math.exp(-expected / len(words)), rel=1e-3
    )


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    text = generate_phrases(seed=-1000)
    shuffled = " ".join(random.Random(0).sample(text.split(), 180))
    scored = scores(spark, model, [(1, text), (2, shuffled)])
    assert scored[1].pseudo_perplexity < 4 and scored[2].pseudo_perplexity > 40


def test_unsupervised_model_gives_junk_higher_perplexity_than_prose(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    scored_df = pseudo_likelihoods(spark, large_dir).join(labels_df, "doc_id")
    (_, junk_median), (_, prose_median) = collect_sorted(
        scored_df.groupBy("quality").agg(median("pseudo_perplexity"))
    )
    assert junk_median > 2 * prose_median


def test_handles_edge_case_and_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "w " * 700_000)]
    )
    rows = collect_sorted(score_pseudo_likelihood(docs_df, train_masked_model(docs_df)))
    assert rows[0][:2] == (None, 700_000)
    assert rows[1:4] == [(0, 0, 0, None), (1, 0, 0, None), (2, 0, 0, None)]
    assert rows[4] == pytest.approx(rows[5], rel=1e-4)
    assert all(-math.inf < log_likelihood < 0 for _, _, log_likelihood, _ in rows[4:])
