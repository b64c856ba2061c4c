"""Document quality classifier using ordinal regression on hashed text features."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    row_number,
    size,
    when,
    xxhash64,
)

from levybook.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)
from levybook.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from levybook.llm.text import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    hash_tokens,
    split_batches,
    iter_text_slices,
)

TOXIC, JUNK, CLEAN = range(3)

FEATURE_BITS = 20

# A term's feature value saturates at 1 once its frequency reaches one in this many tokens.
TERM_SATURATION_SCALE = 300

# Smooth style metrics with this much plain prose, so very short texts trigger no style features.
PLAIN_TOKENS, PLAIN_BYTES = 8, 48

# Each style metric, between 0 and 1, produces one binary feature per threshold it reaches.
STYLE_THRESHOLDS = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
_CHARACTER_CLASSES = [
    bytes(chr(byte) in chars for byte in range(256))
    for chars in (string.ascii_uppercase, string.digits, string.punctuation)
]


def ratings_from_flags(labels: DataFrame) -> DataFrame:
    """Convert 0/1 flags to a ``grade`` for each ``doc_id``.

    The grade is `TOXIC` if ``toxic`` is set, otherwise `JUNK` or `CLEAN` based on ``quality``. It
    is null if a flag needed to determine it is missing.
    """
    quality_grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, CLEAN)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, quality_grade)
    return labels.select("doc_id", grade.alias("grade"))


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word, punctuation and style features from each full text.

    Words are weighted by term frequency with a low cap, so common words do not dominate informative
    ones and a long text is not heavily penalised for a single word.
    """
    text_bytes = to_ragged_bytes(texts)
    tokens = hash_tokens(texts, WORD_AND_PUNCTUATION_BYTE_CLASSES)
    (terms, term_counts), buffer = tokens.tally(), text_bytes.values.tobytes()
    repeats_previous = np.zeros(len(tokens.values) + 1, bool)
    repeats_previous[1:-1] = tokens.values[1:] == tokens.values[:-1]
    repeats_previous[tokens.offsets] = False
    n_bytes = text_bytes.lengths() + PLAIN_BYTES
    n_tokens = tokens.lengths() + PLAIN_TOKENS
    char_class_masks = (
        np.frombuffer(buffer.translate(table), bool) for table in _CHARACTER_CLASSES
    )
    style_metrics = [
        *(text_bytes.sums(mask) / n_bytes for mask in char_class_masks),
        tokens.sums(repeats_previous[:-1]) / n_tokens,
        # Measure repetition with Herdan's C, which is nearly length-independent for ordinary prose.
        1 - np.log(terms.lengths() + PLAIN_TOKENS) / np.log(n_tokens),
    ]
    style_flags = (
        np.stack(style_metrics, axis=1)[:, :, None] >= STYLE_THRESHOLDS
    ).reshape(len(tokens), -1)
    n_terms = terms.lengths()
    n_style_features = style_flags.sum(axis=1)
    offsets = lengths_to_offsets(n_terms + n_style_features)
    hashes = np.empty(offsets[-1], np.uint64)
    values = np.ones(offsets[-1], np.float32)
    term_positions = concat_ranges(offsets[:-1], n_terms)
    hashes[term_positions] = terms.values
    values[term_positions] = np.minimum(
        term_counts * np.repeat(TERM_SATURATION_SCALE / n_tokens, n_terms), 1
    )
    hashes[concat_ranges(offsets[:-1] + n_terms, n_style_features)] = mix64(
        np.nonzero(style_flags)[1].astype(np.uint64)
    )
    return SparseRows(
        Ragged((hashes >> 64 - FEATURE_BITS).astype(np.int32), offsets), values
    )


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 8_000,
    max_features: int = 4_000_000,
    lasso: float = 0.1,
    ridge: float = 0.02,
) -> OrdinalModel:
    """Train a model to predict ``grade`` from ``text``, joining the inputs on ``doc_id``.

    Grades can be any ordinal numeric values. Training uses a hash-based sample limited to
    ``max_examples`` rows and a total of ``max_features`` feature entries across those rows.

    Ratings with nulls or no matching document are ignored. Duplicate rows count once; two grades
    for one document are two examples. With no examples, the model always predicts `CLEAN`.
    """
    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
    )
    matched_ratings = valid_ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_ratings = matched_ratings.orderBy(xxhash64("doc_id"), "grade").limit(
        max_examples
    )
    # Safe to broadcast: the sample has at most max_examples rows.
    examples = docs.select("doc_id", "text").join(broadcast(sampled_ratings), "doc_id")
    hashed_examples = examples.select(
        xxhash64("doc_id", "grade", "text").alias("draw"), "grade", "text"
    )

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = extract_text_features(batch["text"])
            feature_arrays = (
                features.numbers,
                Ragged(features.amounts, features.numbers.offsets),
            )
            columns = [
                batch["draw"],
                batch["grade"],
                *map(Ragged.to_arrow, feature_arrays),
            ]
            yield pa.record_batch(columns, ["draw", "grade", "numbers", "amounts"])

    schema = "draw long, grade double, numbers array<int>, amounts array<float>"
    sample_window = Window.orderBy("draw")
    training_table = (
        hashed_examples.distinct()
        .mapInArrow(featurize, schema)
        .withColumn("examples", row_number().over(sample_window))
        .withColumn("load", F.sum(size("numbers")).over(sample_window))
        .where((col("examples") <= max_examples) & (col("load") <= max_features))
        .toArrow()
    )
    if not training_table.num_rows:
        return OrdinalModel(
            np.array([float(CLEAN)]), np.zeros(0), np.zeros(1 << FEATURE_BITS)
        )
    indices, values = (
        training_table[name].combine_chunks() for name in ("numbers", "amounts")
    )
    offsets = lengths_to_offsets(indices.value_lengths().to_numpy())
    ragged_indices = Ragged(indices.flatten().to_numpy(), offsets)
    features = SparseRows(ragged_indices, values.flatten().to_numpy())
    model = fit_ordinal(
        features, training_table["grade"].to_numpy(), 1 << FEATURE_BITS, lasso, ridge
    )
    release_memory()
    return model


def predict_quality(
    text: Column | str, model: OrdinalModel, min_grade: float = CLEAN
) -> Column:
    """Return a struct of ``expected_grade`` and ``tail_probability``, P(grade >= ``min_grade``)."""
    output_weights = np.stack([model.grades, model.grades >= min_grade], axis=1)

    @arrow_udf("expected_grade double, tail_probability double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.zeros((2, len(texts)))
        for row_slice in iter_text_slices(texts):
            scores[:, row_slice] = (
                model.probabilities(extract_text_features(texts[row_slice]))
                @ output_weights
            ).T
        return pa.StructArray.from_arrays(
            list(scores), ["expected_grade", "tail_probability"]
        )

    return score_texts(text)


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    ``kept`` is true if the tail probability is at least ``min_probability``. Each row is scored
    independently on its full ``text``, with no shuffle. Null text is treated as empty, so its score
    depends only on the model's thresholds. Existing columns with these names are overwritten.
    """
    prediction = predict_quality("text", model, min_grade)
    return docs.withColumns(
        {
            "expected_grade": prediction["expected_grade"],
            "tail_probability": prediction["tail_probability"],
            "kept": prediction["tail_probability"] >= min_probability,
        }
    )


def filter_by_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` would mark as ``kept``, without adding columns."""
    return docs.where(
        predict_quality("text", model, min_grade)["tail_probability"] >= min_probability
    )
