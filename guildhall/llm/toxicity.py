"""Toxicity classification with FTRL-proximal logistic regression (McMahan et al., KDD 2013).

Features are unigrams, prefix stems, bigrams and one-word skip-grams, all hashed into a fixed
number of coordinates. Learning rates are per coordinate, and L1 regularisation leaves most weights
at exactly zero, which keeps the broadcast model small.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.llm import arrays, training
from guildhall.llm.columns import sanitize_text
from guildhall.llm.words import hash_strings, split_unicode_words
from guildhall.llm.workers import apply_text_udf

STEM_BYTES = (5, 7)
PAIR_DISTANCES = (1, 2)
NUM_HASH_FEATURES = 1 << 22
PRIOR_TEXTS = 4
ROUNDS, EPOCHS = 3, 3


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal optimiser with two state rows: adjusted and squared gradient sums."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    dropout: float = 0.4

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far, zero where L1 dominates."""
        grad_sums, squared_sums = state
        thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        offset: float,
        label: float,
    ) -> None:
        """Update ``state`` in place for the features of one example."""
        grad_sums, squared_sums = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (training.sigmoid(offset + weights @ values) - label) * values
        new_squared_sums = squared_sums + gradient**2
        sigma = (np.sqrt(new_squared_sums) - np.sqrt(squared_sums)) / self.alpha
        state[:, indices] = grad_sums + gradient - sigma * weights, new_squared_sums


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model over ``coordinates`` hash buckets, storing ``features`` with nonzero weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coordinates: int

    def scores(self, texts: pa.Array) -> pa.Array:
        indices, offsets = _get_known_feature_indices(
            self.features, texts, self.coordinates
        )
        weight_sums = arrays.reduce_rows(self.weights[indices], offsets)
        return pa.array(training.sigmoid(self.bias + weight_sums))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    max_examples: int = training.MAX_EXAMPLES,
    coordinates: int = NUM_HASH_FEATURES,
    shard_bytes: int = training.SHARD_BYTES,
    optimiser: FtrlOptimizer = FtrlOptimizer(),
) -> ToxicityModel:
    """Train on at most ``max_examples`` labelled documents, where a ``label`` of 1 means toxic.

    Every feature, however rare, is hashed into ``coordinates`` buckets, which bounds model size.
    See ``training.sample_examples`` for how invalid and duplicate rows are handled. With no
    examples, every score is 0.5.
    """
    examples = training.sample_examples(
        docs, labels, max_examples, shard_bytes, text=sanitize_text(text)
    )
    # The last coordinate is the bias term, which is active in every example.
    scales = np.append(_compute_feature_scales(examples, coordinates), np.float32(0.25))
    scales_bc = docs.sparkSession.sparkContext.broadcast(scales)
    bias_index = coordinates
    prior = examples.prior_log_odds

    def train_shard(state: np.ndarray, shard: pa.Table, seed: int) -> None:
        doc_features = []
        for batch in training.iter_batches(shard):
            indices, offsets = _get_feature_indices(batch["text"], coordinates)
            doc_features += [indices[start:end] for start, end in pairwise(offsets)]
        # Feature dropout gives weight to insults that mostly co-occur with other insults.
        rng = np.random.default_rng(seed)
        for indices, label in EPOCHS * list(
            zip(doc_features, shard["label"].to_pylist())
        ):
            active = np.append(
                indices[rng.random(len(indices)) >= optimiser.dropout], bias_index
            )
            optimiser.learn(state, active, scales_bc.value[active], prior, label)

    state = np.zeros((2, len(scales)), np.float32)
    for seed in range(ROUNDS):
        state += (
            examples.total_change(state, partial(train_shard, seed=seed))
            / examples.shards
        )
    scales_bc.destroy()
    weights = optimiser.weights(state) * scales
    nonzero = np.flatnonzero(weights[:bias_index]).astype(np.uint32)
    intercept = prior + float(weights[bias_index])
    return ToxicityModel(
        nonzero, weights[nonzero].astype(np.float64), intercept, coordinates
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = training.THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` columns, based only on each row's full text.

    Null text is treated as empty and scored on the bias alone. All rows are preserved, including
    duplicates, and existing columns with these names are replaced.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    score = apply_text_udf(
        spark, lambda texts: model_bc.value.scores(texts), "double", sanitize_text(text)
    )
    return training.with_prediction(docs, score, threshold)


def _compute_feature_scales(
    examples: training.Examples, coordinates: int
) -> np.ndarray:
    """Compute the input scale of each hashed feature.

    The scale is the absolute difference between the feature's smoothed toxicity rate and the base
    rate (after Wang and Manning, ACL 2012). This stops the many neutral words in a long text from
    outweighing a single insult.
    """

    def count_features(counts: np.ndarray, shard: pa.Table) -> None:
        for batch in training.iter_batches(shard):
            indices, offsets = _get_feature_indices(batch["text"], coordinates)
            labels = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
            np.add.at(counts[0], indices, np.float32(1))
            np.add.at(counts[1], indices, labels.astype(np.float32))

    doc_freq, toxic_freq = examples.total_change(
        np.zeros((2, coordinates), np.float32), count_features
    )
    base_rate = float(training.sigmoid(examples.prior_log_odds))
    return np.abs(toxic_freq - base_rate * doc_freq) / (doc_freq + PRIOR_TEXTS)


def _hash_features(texts: pa.Array, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hashed feature index of every feature occurrence."""
    words = split_unicode_words(texts)
    hashes = words.hashes()
    row_ids = arrays.offsets_to_row_indices(words.offsets).astype(np.int32)
    occurrences = [(row_ids, hashes.astype(np.uint32))]
    for size in STEM_BYTES:
        stems = pc.binary_slice(words.distinct, 0, size).dictionary_encode()
        stem_hashes = (hash_strings(stems.dictionary) + np.uint64(size)).astype(
            np.uint32
        )
        occurrences.append(
            (row_ids, stem_hashes.take(stems.indices.to_numpy()).take(words.codes))
        )
    for distance in PAIR_DISTANCES:
        pairs = (
            arrays.mix64(hashes[:-distance] + np.uint64(distance)) + hashes[distance:]
        )
        same_text = row_ids[:-distance] == row_ids[distance:]
        occurrences.append(
            (row_ids[distance:][same_text], pairs[same_text].astype(np.uint32))
        )
    row_ids, features = (np.concatenate(column) for column in zip(*occurrences))
    return row_ids, features % np.uint32(coordinates)


def _get_feature_indices(
    texts: pa.Array, coordinates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a ragged array."""
    indices, _, offsets = arrays.count_values_per_row(
        *_hash_features(texts, coordinates), len(texts)
    )
    return indices, offsets


def _get_known_feature_indices(
    known_features: np.ndarray, texts: pa.Array, coordinates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's features as a ragged array of indices into ``known_features``."""
    row_ids, features = _hash_features(texts, coordinates)
    indices = (
        pc.index_in(features, value_set=pa.array(known_features))
        .fill_null(-1)
        .to_numpy()
    )
    hits = np.flatnonzero(indices >= 0)
    indices, _, offsets = arrays.count_values_per_row(
        row_ids[hits], indices[hits], len(texts)
    )
    return indices, offsets
