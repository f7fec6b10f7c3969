"""Logistic regression on hashed features, for a training sample of bounded size."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forgelake.llm.arrays import Ragged

FEATURE_SCHEMA = "features array<int>, amounts array<float>"
TRAINING_STEPS = 200


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with each row's feature indices in `features` and values in `amounts`."""

    features: Ragged
    amounts: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "SparseRows":
        return cls(
            Ragged.from_arrow(table["features"]),
            Ragged.from_arrow(table["amounts"]).values,
        )

    def columns(self) -> list[Ragged]:
        """Return the matrix as columns matching `FEATURE_SCHEMA`."""
        return [
            self.features,
            self.features.with_values(self.amounts.astype(np.float32)),
        ]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.features.with_values(
            weights[self.features.values] * self.amounts
        ).sums()

    def transposed_times(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        products = np.repeat(row_weights, self.features.sizes) * self.amounts
        return np.bincount(self.features.values, products, n_features)


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    bias: float

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * (rows.times(self.weights) + self.bias))


def fit_logistic(
    rows: SparseRows,
    targets: np.ndarray,
    n_features: int,
    penalty_gradient: Callable[[np.ndarray], np.ndarray],
    learning_rate: float,
    least_weight: float = -np.inf,
) -> LinearScorer:
    """Minimize the summed cross-entropy against `targets` in [0, 1], plus a weight penalty.

    Uses full-batch Adam, so row order does not matter.
    """
    params = np.zeros(n_features + 1)
    weights = params[:-1]
    params[-1] = np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, TRAINING_STEPS + 1):
        errors = LinearScorer(weights, params[-1]).probabilities(rows) - targets
        gradient = rows.transposed_times(errors, n_features) + penalty_gradient(weights)
        gradient = np.append(gradient, errors.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= learning_rate * (1 - step / TRAINING_STEPS) * update
        np.maximum(weights, least_weight, out=weights)
    return LinearScorer(weights.copy(), float(params[-1]))
