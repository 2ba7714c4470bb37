"""A factorization machine (Rendle, 2010) for binary classification.

Each feature has a linear weight and a latent vector, and each pair of features contributes the dot
product of their vectors. This captures interactions between features that have no effect on their
own, and generalizes from observed feature pairs to unseen ones.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in COO format without duplicate entries. Products take time linear in the number of nonzeros."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __pow__(self, exponent: int) -> "SparseMatrix":
        return replace(self, values=self.values**exponent)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 1:
            return np.bincount(
                self.rows, self.values * dense[self.columns], self.shape[0]
            )
        product = np.zeros((self.shape[0], dense.shape[1]))
        for index, column in enumerate(dense.T):
            product[:, index] = self @ column
        return product


FeatureMatrix = np.ndarray | SparseMatrix


class FactorizationMachine(NamedTuple):
    """The model's parameters, or a gradient of the same shape."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: FeatureMatrix) -> np.ndarray:
        """Return the probability of class 1 for each row of `features`."""
        interactions = np.square(features @ self.factors).sum(
            axis=1
        ) - features**2 @ np.square(self.factors).sum(axis=1)
        return 0.5 + 0.5 * np.tanh(
            (self.bias + features @ self.weights + interactions / 2) / 2
        )

    def gradient(
        self, features: FeatureMatrix, labels: np.ndarray, l2_penalty: float
    ) -> "FactorizationMachine":
        """Return the gradient of the mean log loss plus `l2_penalty` / 2 times the sum of squared weights and factors."""
        errors = (self.probabilities(features) - labels) / len(labels)
        interaction_term = features.transpose() @ (
            errors[:, None] * (features @ self.factors)
        )
        self_term = (features.transpose() ** 2 @ errors)[:, None] * self.factors
        weight_grad = features.transpose() @ errors + l2_penalty * self.weights
        return FactorizationMachine(
            errors.sum(),
            weight_grad,
            interaction_term - self_term + l2_penalty * self.factors,
        )


def fit_factorization_machine(
    get_features: Callable[[np.ndarray], FeatureMatrix],
    labels: np.ndarray,
    rank: int,
    l2_penalty: float,
    steps: int = 800,
    batch_size: int = 128,
    learning_rate: float = 0.05,
) -> FactorizationMachine:
    """Fit the model with Adam on seeded mini-batches. `get_features` maps row indices to their features.

    If there are no positive labels, the model always predicts class 0.
    """
    rng = np.random.default_rng(0)
    n_features = get_features(np.arange(0)).shape[1]
    model = FactorizationMachine(
        np.array(-2.0), np.zeros(n_features), np.zeros((n_features, rank))
    )
    if not labels.any():
        return model
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    first_moments = [np.zeros_like(param) for param in model]
    second_moments = [np.zeros_like(param) for param in model]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradient = model.gradient(
            get_features(batch_indices), labels[batch_indices], l2_penalty
        )
        for param, grad, first_moment, second_moment in zip(
            model, gradient, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
