"""Text quality scoring with a factorisation machine over hashed words, structure and metadata.

Pairwise terms capture feature interactions that a linear model cannot. For example, a low ratio of
distinct words is normal in a long text but suspicious in a short one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod, xxhash64

from guildhall.llm import arrays, factorisation, training
from guildhall.llm.columns import sanitize_text
from guildhall.llm.factorisation import SparseRows
from guildhall.llm.words import WHITE_SPACE, Words, hash_ngrams, split_words
from guildhall.llm.workers import apply_text_udf

WORD_SLOTS = 1 << 15
METADATA_SLOTS = 1 << 10
STRUCTURE_SLOTS = 1 << 9
LEVELS = 12
FACTOR_RANK = 8
ROUNDS, EPOCHS = 2, 3

SENTENCE_PUNCTUATION = ".,;:?'\"-()"
CHARACTER_GROUPS = (
    ascii_uppercase,
    digits,
    SENTENCE_PUNCTUATION,
    "".join(char for char in punctuation if char not in SENTENCE_PUNCTUATION),
    "\n",
)


@dataclass(frozen=True)
class QualityModel:
    """Trained parameters (about 1 MB) and the SQL expressions that define the metadata features."""

    parameters: np.ndarray
    bias: float
    metadata: Sequence[str]

    def scores(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        log_odds = factorisation.predict_log_odds(
            self.parameters, _extract_features(texts, metadata)
        )
        return pa.array(training.sigmoid(self.bias + log_odds.astype(np.float64)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    metadata: Sequence[str] = (),
    max_examples: int = training.MAX_EXAMPLES,
    shard_bytes: int = training.SHARD_BYTES,
) -> QualityModel:
    """Train on at most ``max_examples`` labeled documents, where ``label`` 1 means high quality.

    ``metadata`` lists SQL expressions used as categorical features, with null as its own category.
    See ``training.sample_examples`` for how irregular rows are handled. With no training examples,
    all scores are close to 0.5.
    """
    inputs = {"text": sanitize_text(text), "metadata": _hash_metadata(metadata)}
    examples = training.sample_examples(
        docs, labels, max_examples, shard_bytes, **inputs
    )
    bias = examples.prior_log_odds

    def train_shard(parameters: np.ndarray, shard: pa.Table) -> None:
        batches = training.iter_batches(shard)
        features = factorisation.stack_rows(
            [_extract_features(batch["text"], batch["metadata"]) for batch in batches]
        )
        factorisation.train(
            parameters, features, shard["label"].to_numpy(), bias, EPOCHS
        )

    parameters = factorisation.init_parameters(
        WORD_SLOTS + METADATA_SLOTS + STRUCTURE_SLOTS, FACTOR_RANK
    )
    for _ in range(ROUNDS):
        parameters = examples.improve(parameters, train_shard)
    return QualityModel(parameters, bias, tuple(metadata))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = training.THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted``, based on the full text and the model's metadata.

    Null text is scored as an empty string. All rows are kept, including duplicates, and existing
    output columns are overwritten.
    """
    return training.with_prediction(docs, _score(docs, model, text), threshold)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = training.THRESHOLD,
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, unchanged."""
    return docs.filter(_score(docs, model, text) >= threshold)


def _score(docs: DataFrame, model: QualityModel, text: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    inputs = sanitize_text(text), _hash_metadata(model.metadata)
    return apply_text_udf(
        docs.sparkSession,
        lambda *columns: broadcast_model.value.scores(*columns),
        "double",
        *inputs
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in metadata]
    return array(*(pmod(hash_col, lit(METADATA_SLOTS)) for hash_col in hashes)).cast(
        "array<int>"
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build a sparse row per text: L2-normalized word features, then metadata and structure."""
    words = split_words(texts, WHITE_SPACE)
    hashes = words.hashes()
    row_indices = arrays.offsets_to_row_indices(words.offsets)
    word_slots, counts, offsets = arrays.count_values_per_row(
        row_indices, hashes % np.uint64(WORD_SLOTS), len(texts)
    )
    word_weights = np.sqrt(counts / np.repeat(np.diff(words.offsets), np.diff(offsets)))

    metadata_slots = WORD_SLOTS + metadata.flatten().to_numpy().reshape(len(texts), -1)
    # Interpolate each statistic between its two nearest levels so its effect is piecewise linear.
    level = np.clip(
        _extract_structural_features(texts, words, hashes, counts, offsets), 0, 1
    ) * (LEVELS - 2)
    lower_slots = (
        WORD_SLOTS
        + METADATA_SLOTS
        + LEVELS * np.arange(level.shape[1])
        + level.astype(int)
    )
    extra_slots = np.hstack([metadata_slots, lower_slots, lower_slots + 1])
    extra_values = np.hstack([np.ones(metadata_slots.shape), 1 - level % 1, level % 1])

    row_ends = np.repeat(offsets[1:], extra_slots.shape[1])
    return SparseRows(
        np.insert(word_slots, row_ends, extra_slots.ravel()).astype(np.uint16),
        np.insert(word_weights, row_ends, extra_values.ravel() / 2).astype(np.float32),
        offsets + extra_slots.shape[1] * np.arange(len(offsets)),
    )


def _extract_structural_features(
    texts: pa.Array,
    words: Words,
    hashes: np.ndarray,
    counts: np.ndarray,
    count_offsets: np.ndarray,
) -> np.ndarray:
    """Compute one row of structural statistics per text. Most values fall between 0 and 1."""
    data, text_offsets = arrays.to_byte_buffer(texts)
    n_bytes = np.maximum(np.diff(text_offsets), 1)
    n_words = np.maximum(np.diff(words.offsets), 1)
    row_indices = arrays.offsets_to_row_indices(words.offsets)
    lengths = words.ends - words.starts

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)) / n_words

    def compute_byte_fraction(characters: str) -> np.ndarray:
        mask = data.translate(bytes(chr(byte) in characters for byte in range(256)))
        return (
            np.diff(
                np.flatnonzero(np.frombuffer(mask, bool)).searchsorted(text_offsets)
            )
            / n_bytes
        )

    def compute_duplicate_ngram_ratio(width: int) -> np.ndarray:
        valid_starts = np.flatnonzero(
            row_indices[: 1 - width] == row_indices[width - 1 :]
        )
        ngram_hashes = hash_ngrams(hashes, width)[valid_starts].astype(np.uint32)
        _, ngram_counts, offsets = arrays.count_values_per_row(
            row_indices[valid_starts], ngram_hashes, len(texts)
        )
        return arrays.reduce_rows(ngram_counts - 1, offsets) / n_words

    statistics = [
        np.log2(n_words) / 20,
        average_over_words(lengths) / 16,
        average_over_words(lengths == 1),
        average_over_words((lengths == 2) | (lengths == 3)),
        arrays.reduce_rows(counts - 1, count_offsets) / n_words,
        arrays.reduce_rows(counts - 1, count_offsets, np.maximum) / n_words,
        compute_duplicate_ngram_ratio(3),
        *(
            np.sqrt(compute_byte_fraction(characters))
            for characters in CHARACTER_GROUPS
        ),
    ]
    return np.column_stack(statistics)
