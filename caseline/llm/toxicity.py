"""Toxicity scoring with a sparse logistic regression trained by FTRL-Proximal.

A text's features are its distinct word unigrams, bigrams and one-skip bigrams, each hashed to 32
bits. Training follows McMahan et al., "Ad click prediction: a view from the trenches" (2013), with
per-coordinate learning rates and L1 regularisation that keeps most weights at exactly zero. Shards
of the training set are fitted in parallel and their weights averaged. Scoring broadcasts the
weights and makes a single pass over the corpus without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, length, lit, pmod, xxhash64

from caseline.llm.arrays import mix64, lengths_to_offsets, is_run_start
from caseline.llm.batches import add_columns, ship_package, slice_batches
from caseline.llm.frames import sample_labelled_docs, text_bytes
from caseline.llm.words import ALPHANUMERIC, split_words
from caseline.session import materialize

# Word offsets of each n-gram type, relative to its first word.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Bias feature present in every text, including empty ones. Its weight is the intercept.
_INTERCEPT = 0


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``, where
    ``n`` is the coordinate's running sum of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 10.0
    l1: float = 5.0
    l2: float = 0.1
    epochs: int = 6

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights minimising the cumulative regularised loss from the accumulators."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: ``features`` in ascending order and their non-zero ``weights``."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features, text_indices = _extract_features(texts)
        weight_indices = np.searchsorted(self.features, features)
        in_model = np.append(self.features, -1)[weight_indices] == features
        return _sigmoid(
            np.bincount(
                text_indices[in_model],
                self.weights[weight_indices[in_model]],
                len(texts),
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    optimiser: FtrlConfig = FtrlConfig(),
    max_examples: int = 40_000,
    max_weights: int = 200_000,
    shard_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train a model on the full text of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and the ``label`` column, 0 or 1. Texts are deduplicated and their
    labels averaged. Each task fits about ``shard_bytes`` of text. Only the top ``max_weights``
    weights by magnitude are kept, which bounds the broadcast size. With no labelled documents, the
    model has no weights and scores every text 0.5.
    """
    ship_package(docs.sparkSession)
    sample_df = sample_labelled_docs(docs, labels, label, max_examples)
    deduplicated_df = sample_df.groupBy(text_bytes().alias("text")).agg(
        avg("label").alias("label")
    )
    examples_df = materialize(deduplicated_df, "toxicity-examples")
    num_examples, total_bytes = examples_df.agg(
        count("*"), F.sum(length("text"))
    ).first()
    num_shards = (total_bytes or 0) // shard_bytes + 1

    def fit_shard(shard: pa.Table) -> pa.Table:
        features, weights = _fit(shard.sort_by("text"), optimiser)
        return pa.table(
            {"feature": features, "weight": weights * len(shard) / num_examples}
        )

    top_weights_df = (
        examples_df.withColumn("shard", pmod(xxhash64("text"), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(F.abs("weight").desc(), "feature")
        .limit(max_weights)
    )
    rows = sorted(top_weights_df.collect())
    return ToxicityModel(
        np.array([row.feature for row in rows], np.int64),
        np.array([row.weight for row in rows]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, based solely on each document's full text.

    A text with no words is scored using only the intercept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    return add_columns(docs, partial(_score, broadcast_model), "score double")


def _score(model: Broadcast, texts: list[bytes]) -> list[np.ndarray]:
    return [ToxicityModel(*model.value).scores(texts)]


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes and the matching text indices, ordered by text."""
    words = split_words(texts, ALPHANUMERIC)
    keys = [np.arange(len(texts)) << 32 | _INTERCEPT]
    for ngram_type, word_offsets in enumerate(NGRAM_OFFSETS):
        text_indices, starts = words.windows(word_offsets[-1] + 1)
        hashes = mix64(
            words.gram_hashes(word_offsets)[starts] + np.uint64(ngram_type)
        ) >> np.uint64(32)
        keys.append(text_indices << 32 | hashes.view(np.int64))
    sorted_keys = np.sort(np.concatenate(keys))
    unique_keys = sorted_keys[is_run_start(sorted_keys)]
    return unique_keys & 0xFFFFFFFF, unique_keys >> 32


def _fit(examples: pa.Table, optimiser: FtrlConfig) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-Proximal on one shard and return its features and weights, omitting zero weights."""
    labels = examples["label"].to_numpy()
    features, rows = _build_design_matrix(examples)
    feature_values = _compute_log_count_ratios(rows, labels, len(features))
    z = np.zeros(len(features))
    n = np.zeros(len(features))
    shuffle = np.random.default_rng(0).permutation
    for _ in range(optimiser.epochs):
        for example_index in shuffle(len(labels)):
            active = rows[example_index]
            x, n_old = feature_values[active], n[active]
            weights = optimiser.weights(z[active], n_old)
            gradient = (_sigmoid((weights * x).sum()) - labels[example_index]) * x
            n[active] = n_new = n_old + gradient**2
            z[active] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / optimiser.alpha * weights
            )
    weights = optimiser.weights(z, n) * feature_values
    return features[weights != 0].astype(np.int64), weights[weights != 0]


def _build_design_matrix(examples: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a shard's features, including the intercept, and each example's indices into them.

    Most features occur in only one example. They are dropped because they could only overfit.
    """
    rows = []
    for batch in slice_batches(examples.to_batches()):
        features, text_indices = _extract_features(batch["text"].to_pylist())
        rows += np.split(
            features.astype(np.uint32),
            lengths_to_offsets(np.bincount(text_indices))[1:-1],
        )
    sorted_features = np.sort(
        np.concatenate([np.array([_INTERCEPT], np.uint32), *rows])
    )
    duplicates = sorted_features[~is_run_start(sorted_features)]
    selected_features = duplicates[is_run_start(duplicates)]
    candidate_indices = (
        np.searchsorted(selected_features, row, "right") - 1 for row in rows
    )
    return selected_features, [
        idx[selected_features[idx] == row] for idx, row in zip(candidate_indices, rows)
    ]


def _compute_log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute each feature's absolute smoothed log-count ratio, used as its value when present.

    Without this scaling (Wang and Manning, 2012), noise from the many common words in a long text
    outweighs the few discriminative ones.
    """
    toxic_counts = np.zeros(num_features)
    total_counts = np.zeros(num_features)
    for active, label in zip(rows, labels):
        toxic_counts[active] += label
        total_counts[active] += 1
    prior = (labels.sum() + 1) / (len(labels) + 2)
    ratios = np.abs(
        np.log1p(toxic_counts)
        - np.log1p((total_counts - toxic_counts) * prior / (1 - prior))
    )
    ratios[_INTERCEPT] = math.log(len(labels) + 2)
    return ratios


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
