"""A factorisation machine for sparse rows (Rendle, ICDM 2010).

Each feature has a linear weight and a low-dimensional latent vector, and each pairwise interaction
is the inner product of two such vectors. The sum over all pairs equals half of (square of sums -
sum of squares), so the cost per row is linear in its number of features.
"""

from typing import NamedTuple

import numpy as np

from guildhall.llm import arrays
from guildhall.llm.training import sigmoid

BATCH_ROWS = 16
LEARNING_RATE = 0.1
L2 = 1e-3
INIT_SCALE = 0.02


class SparseRows(NamedTuple):
    """Sparse feature matrix in CSR format, with distinct feature indices within each row."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = arrays.concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entries],
            self.values[entries],
            arrays.lengths_to_offsets(lengths),
        )


def stack_rows(matrices: list[SparseRows]) -> SparseRows:
    """Stack sparse matrices vertically."""
    features, values, offsets = zip(*matrices)
    lengths = np.concatenate([np.diff(matrix_offsets) for matrix_offsets in offsets])
    return SparseRows(
        np.concatenate(features),
        np.concatenate(values),
        arrays.lengths_to_offsets(lengths),
    )


def init_parameters(n_features: int, rank: int) -> np.ndarray:
    """Initialise one row per feature: a zero linear weight and ``rank`` small random factors."""
    parameters = np.random.default_rng(0).normal(0, INIT_SCALE, (n_features, 1 + rank))
    parameters[:, 0] = 0
    return parameters.astype(np.float32)


def predict_log_odds(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the sum of the linear terms and pairwise interactions for each row."""
    return _forward(parameters, rows)[0]


def train(
    parameters: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    bias: float,
    epochs: int,
) -> None:
    """Minimise the logistic loss with mini-batch AdaGrad, updating ``parameters`` in place."""
    sum_sq_grads = np.full_like(parameters, 0.1)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        shuffled = rng.permutation(len(labels))
        for batch in np.array_split(shuffled, len(labels) // BATCH_ROWS + 1):
            active_features, grad = compute_gradient(
                parameters, rows.take(batch), labels[batch], bias
            )
            grad += L2 * parameters[active_features]
            sum_sq_grads[active_features] = updated_sum_sq = (
                sum_sq_grads[active_features] + grad**2
            )
            parameters[active_features] -= (
                LEARNING_RATE * grad / np.sqrt(updated_sum_sq)
            )


def compute_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray, bias: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features in ``rows`` and their gradients of the summed logistic loss."""
    logits, terms, sums = _forward(parameters, rows)
    errors = (sigmoid(bias + logits) - labels).astype(parameters.dtype)
    row_indices = arrays.offsets_to_row_indices(rows.offsets)
    grads = sums.take(row_indices, axis=0) - terms
    grads[:, 0] = 1
    grads *= (errors[row_indices] * rows.values)[:, None]
    order = np.argsort(rows.features, kind="stable")
    runs = arrays.run_offsets(rows.features[order])
    return rows.features[order[runs[:-1]]], arrays.reduce_rows(
        grads.take(order, axis=0), runs
    )


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = parameters.take(rows.features, axis=0) * rows.values[:, None]
    sums = arrays.reduce_rows(terms, rows.offsets)
    square_of_sums = np.einsum("ij,ij->i", sums[:, 1:], sums[:, 1:])
    squares = np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
    interactions = (square_of_sums - arrays.reduce_rows(squares, rows.offsets)) / 2
    return sums[:, 0] + interactions, terms, sums
