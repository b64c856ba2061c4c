"""Masked pseudo-likelihood document scoring (Salazar et al., 2020) with a corpus-trained model.

Each token is masked in turn and predicted from its left and right context:

    P(token | window) = P(class of the token | window) * P(token | its class)

A `WindowNetwork` predicts the first factor. The most frequent tokens have dedicated classes, and
the rest are bucketed by frequency. The second factor uses exact corpus counts, so vocabulary size
is unbounded: frequent tokens are shipped in the task closure, and rare ones are looked up by join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    log,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from levybook.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from levybook.llm.text import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    count_words,
    hash_tokens,
    split_batches,
)
from levybook.llm.window_network import NetworkShape, WindowNetwork
from levybook.storage.scratch import materialize

# Number of top-ranked tokens with a dedicated class and a dedicated embedding, respectively.
DEDICATED_CLASSES = 96
DEDICATED_EMBEDDINGS = 8192
FREQUENCY_CLASSES = 31

# A token is frequent if its relative frequency exceeds 1 / N, so fewer than N tokens can qualify.
FREQUENT_ONE_IN = 1 << 20

TOKENS_PER_COUNT_BATCH = 1 << 21
WINDOWS_PER_STEP = 512
TRAINED_WINDOWS = -1


class Vocabulary:
    """Frequent tokens indexed by rank. All other tokens map to rank -1 and the last class."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, total: int):
        order = np.lexsort((tokens, -counts))
        self._ranks = pd.Index(tokens[order])
        counts = counts[order]
        cum_counts = lengths_to_offsets(counts[DEDICATED_CLASSES:])
        buckets = DEDICATED_CLASSES + cum_counts[:-1] * FREQUENCY_CLASSES // max(
            cum_counts[-1], 1
        )
        labels = np.r_[
            np.arange(len(counts))[:DEDICATED_CLASSES],
            buckets,
            DEDICATED_CLASSES + FREQUENCY_CLASSES,
        ]
        self.classes = np.unique(labels, return_inverse=True)[1]
        # Add a single pseudocount for all out-of-vocabulary tokens.
        class_counts = np.bincount(
            self.classes, np.r_[counts, total - counts.sum() + 1]
        )
        self.class_shares = class_counts / class_counts.sum()
        self.log_share_of_class = np.log(np.r_[counts, 1] / class_counts[self.classes])
        n_dedicated = min(len(counts), DEDICATED_EMBEDDINGS)
        self._inputs = np.r_[
            np.arange(n_dedicated), n_dedicated + self.classes[n_dedicated:]
        ]
        self._boundary = n_dedicated + len(class_counts)
        self.input_count = self._boundary + 1

    def ranks_of(self, tokens: Ragged) -> Ragged:
        """Return the rank of each hashed token."""
        return Ragged(
            self._ranks.get_indexer(tokens.values.view(np.int64)), tokens.offsets
        )

    def windows(
        self, ranks: Ragged, masked: np.ndarray | slice, radius: int
    ) -> np.ndarray:
        """Return the input ids on either side of each masked token, padded at text boundaries."""
        positions = concat_ranges(
            ranks.offsets[:-1] + radius * np.arange(1, len(ranks) + 1), ranks.lengths()
        )
        input_ids = np.full(
            len(ranks.values) + radius * (len(ranks) + 1), self._boundary
        )
        input_ids[positions] = self._inputs[ranks.values]
        offsets = (offset for offset in range(-radius, radius + 1) if offset)
        return np.stack(
            [input_ids[positions[masked] + offset] for offset in offsets], axis=1
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained network and the token ``counts`` of its training corpus."""

    counts: DataFrame
    vocabulary: Vocabulary
    shape: NetworkShape
    parameters: np.ndarray


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count occurrences (``n``) of each hashed ``token``: a word or a run of ASCII punctuation."""

    def count_chunks(chunks: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(
            np.concatenate(chunks).view(np.int64), return_counts=True
        )
        return pa.record_batch({"token": tokens, "n": counts})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in split_batches(batches):
            chunks.append(
                hash_tokens(batch["text"], WORD_AND_PUNCTUATION_BYTE_CLASSES).values
            )
            if sum(map(len, chunks)) >= TOKENS_PER_COUNT_BATCH:
                yield count_chunks(chunks)
                chunks = []
        if chunks:
            yield count_chunks(chunks)

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "token long, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def train_masked_model(
    docs: DataFrame,
    radius: int = 2,
    mask_rate: float = 0.15,
    rounds: int = 3,
    learning_rate: float = 0.15,
    seed: int = 0,
) -> MaskedModel:
    """Count the tokens in ``text`` and train the network for one epoch.

    Texts are split by hash into ``rounds``. In each round, every task trains a local copy of the
    network on its partition, masking each token with probability ``mask_rate``, and the copies are
    averaged. The parameters therefore vary slightly with partitioning. Null texts count as empty.
    """
    counts = materialize(count_tokens(docs))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(col("n") > total / FREQUENT_ONE_IN).toArrow()
    vocabulary = Vocabulary(
        frequent["token"].to_numpy(), frequent["n"].to_numpy(), total
    )
    shape = NetworkShape(vocabulary.input_count, len(vocabulary.class_shares), radius)
    parameters = shape.initial_parameters(vocabulary.class_shares, seed)
    for round_index in range(rounds):
        round_texts = docs.select("text").where(
            pmod(xxhash64("text"), rounds) == round_index
        )
        trainer = _Trainer(
            vocabulary, shape, parameters, mask_rate, learning_rate, seed
        )
        parameters = parameters + _average_parameter_updates(round_texts, trainer)
    return MaskedModel(counts, vocabulary, shape, parameters)


@dataclass(frozen=True)
class _Trainer:
    """Executor-side trainer for a single round."""

    vocabulary: Vocabulary
    shape: NetworkShape
    start: np.ndarray
    mask_rate: float
    learning_rate: float
    seed: int

    def train(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train on a partition; yield parameter deltas weighted by window count, and that count."""
        network = WindowNetwork(self.shape, self.start.copy())
        n_windows = 0
        for batch in split_batches(batches):
            tokens = hash_tokens(batch["text"], WORD_AND_PUNCTUATION_BYTE_CLASSES)
            ranks = self.vocabulary.ranks_of(tokens)
            # Seed from the batch contents so a retried task masks the same tokens.
            rng = np.random.default_rng([self.seed, int(tokens.values.sum())])
            masked = np.flatnonzero(rng.random(len(ranks.values)) < self.mask_rate)
            rng.shuffle(masked)
            windows = self.vocabulary.windows(ranks, masked, self.shape.radius)
            classes = self.vocabulary.classes[ranks.values[masked]]
            for offset in range(0, len(masked), WINDOWS_PER_STEP):
                minibatch = slice(offset, offset + WINDOWS_PER_STEP)
                network.train(
                    windows[minibatch], classes[minibatch], self.learning_rate
                )
            n_windows += len(masked)
        deltas = (network.parameters - self.start).astype(np.float64) * n_windows
        updated = np.flatnonzero(deltas)
        yield pa.record_batch(
            {
                "parameter": np.r_[updated, TRAINED_WINDOWS],
                "change": np.r_[deltas[updated], n_windows],
            }
        )


def _average_parameter_updates(texts: DataFrame, trainer: _Trainer) -> np.ndarray:
    """Average the per-task updates, aggregating in Spark to collect one value per parameter."""
    updates = texts.mapInArrow(trainer.train, "parameter long, change double")
    update_sums = (
        updates.groupBy("parameter").agg(F.sum("change").alias("change")).toArrow()
    )
    totals = np.zeros(len(trainer.start) + 1)
    totals[update_sums["parameter"].to_numpy()] = update_sums["change"].to_numpy()
    return (totals[:-1] / max(totals[TRAINED_WINDOWS], 1)).astype(np.float32)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score each row with the masked language model.

    Returns ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``.

    The log-likelihood is the sum of ln P(token | window) over all tokens in ``text``. Perplexity is
    normalised per word so that predictable punctuation cannot lower it, with the word count floored
    at a third of the token count. Out-of-vocabulary tokens are scored as if they occurred once in
    the training corpus.

    A text that is null or has no tokens gets log-likelihood 0 and null perplexity. Null ids are
    preserved, and duplicate rows are scored separately.
    """
    vocabulary = model.vocabulary
    shape = model.shape
    parameters = model.parameters

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(shape, parameters)
        for batch in split_batches(batches):
            tokens = hash_tokens(batch["text"], WORD_AND_PUNCTUATION_BYTE_CLASSES)
            ranks = vocabulary.ranks_of(tokens)
            windows = vocabulary.windows(ranks, slice(None), shape.radius)
            log_probs = network.log_probabilities(
                windows, vocabulary.classes[ranks.values]
            )
            log_probs += vocabulary.log_share_of_class[ranks.values]
            rare_tokens = Ragged(tokens.values.view(np.int64), tokens.offsets).where(
                ranks.values < 0
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.lengths(),
                    "n_words": np.maximum(
                        count_words(batch["text"]), tokens.lengths() / 3
                    ),
                    "partial": tokens.sums(log_probs),
                    "rare": rare_tokens.to_arrow(),
                }
            )

    scored = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, n_words double, partial double, rare array<long>",
    )
    partial_scores = materialize(
        scored.withColumn("row", monotonically_increasing_id())
    )
    # Partial scores assume each rare token occurred once, so only higher counts need a correction.
    corrections = (
        partial_scores.select("row", explode("rare").alias("token"))
        .join(model.counts.where("n > 1"), "token")
        .groupBy("row")
        .agg(F.sum(log("n")).alias("correction"))
    )
    return partial_scores.join(corrections, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "partial + coalesce(correction, 0) AS pseudo_log_likelihood",
        "exp(try_divide(-pseudo_log_likelihood, n_words)) AS pseudo_perplexity",
    )
