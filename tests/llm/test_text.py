"""Tests that compare the vectorized text and array helpers with pure Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from levybook.llm.arrays import slice_by_weight, label_components
from levybook.llm.text import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    count_words,
    hash_tokens,
    build_shingle_sets,
)
from tests.llm.corpus import reference_components

TEXTS = st.lists(
    st.none() | st.text("aAb \n\t\x00\x1fÉé😀.", max_size=40), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def reference_tokenize(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_tokens(pa.array(["before", *texts], pa.string())[1:])
    assert hashes.lengths().tolist() == [
        len(reference_tokenize(text)) for text in texts
    ]
    words = [word for text in texts for word in reference_tokenize(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(hash_tokens(pa.array(words)).values)) == len(words)


def test_punctuation_can_be_tokenized_separately():
    hashes = hash_tokens(
        pa.array(["So,what?!", "so , WHAT ?!"]), WORD_AND_PUNCTUATION_BYTE_CLASSES
    )
    assert hashes.row(0).tolist() == hashes.row(1).tolist()
    assert count_words(pa.array(["So,what", "é", None, "?!"])).tolist() == [2, 1, 0, 0]


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_overlap_matches_word_ngram_overlap(texts, size):
    def build_ngrams(words):
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        } - {()}

    expected = [build_ngrams(reference_tokenize(text)) for text in texts]
    shingle_sets = build_shingle_sets(pa.array(texts, pa.string()), size)
    assert shingle_sets.lengths().tolist() == list(map(len, expected))
    for index, ngrams in enumerate(expected):
        assert len(np.intersect1d(shingle_sets.row(0), shingle_sets.row(index))) == len(
            expected[0] & ngrams
        )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_connected_component_labels_match_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(label_components(30, left, right))) == reference_components(
        range(30), edges
    )


def test_row_over_weight_limit_gets_its_own_slice():
    slices = slice_by_weight(np.array([2, 3, 9, 0, 5]), 5)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5)]
