"""A second-order factorization machine for binary classification (Rendle, 2010).

Each pair of features interacts through the dot product of their latent factors. The sum over all
pairs is half the difference between the squared sum and the sum of squares, so the cost per row
is O(number of features * rank).
"""

from dataclasses import dataclass

import numpy as np

from shelfrank.llm.kernels.features import N_FEATURES, N_STATISTICS, Features

BATCH_ROWS = 128
LEARNING_RATE = 0.15
# Clip standardized statistics to this magnitude so outliers don't dominate the quadratic term.
MAX_DEVIATIONS = 6


@dataclass
class FactorizationMachine:
    """``weights`` has one column per feature: linear weights in row 0, latent factors in the rest."""

    bias: float
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def standardised(self, rows: Features) -> np.ndarray:
        """Return the standardized and clipped feature values."""
        values = (rows.values - self.centre[rows.numbers]) / self.spread[rows.numbers]
        return values.clip(-MAX_DEVIATIONS, MAX_DEVIATIONS)

    def scores(self, rows: Features) -> np.ndarray:
        """Return each row's predicted probability of class 1."""
        return self._forward(rows, self.standardised(rows))[0]

    def _forward(self, rows: Features, values: np.ndarray) -> tuple[np.ndarray, ...]:
        terms = self.weights.take(rows.numbers, axis=1) * values
        sums = np.add.reduceat(terms, rows.bounds[:-1], axis=1)
        squares = np.add.reduceat(np.square(terms[1:]), rows.bounds[:-1], axis=1)
        logits = (
            self.bias
            + sums[0]
            + (np.square(sums[1:], dtype=float) - squares).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums

    def gradient(self, rows: Features, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the gradient of the mean log loss with respect to the bias and the weights."""
        values = self.standardised(rows)
        sizes = np.diff(rows.bounds)
        scores, terms, sums = self._forward(rows, values)
        errors = (scores - labels) / len(labels)
        entry_grads = np.repeat(sums, sizes, axis=1) - terms
        entry_grads[0] = 1
        entry_grads *= np.repeat(errors, sizes) * values
        weight_grads = [
            np.bincount(rows.numbers, row, N_FEATURES) for row in entry_grads
        ]
        return errors.sum(), np.array(weight_grads, np.float32)


def fit(
    rows: Features, labels: np.ndarray, rank: int, steps: int, seed: int
) -> FactorizationMachine:
    """Minimize log loss with mini-batch AdaGrad. With no training rows, the model predicts 0.5."""
    n_rows, n_positives = len(labels), labels.sum()
    model = FactorizationMachine(
        bias=float(np.log((n_positives + 1) / (n_rows - n_positives + 1))),
        weights=np.zeros((1 + rank, N_FEATURES), np.float32),
        centre=np.zeros(N_FEATURES, np.float32),
        spread=np.ones(N_FEATURES, np.float32),
    )
    if not n_rows:
        return model
    statistics = rows.values[rows.numbers < N_STATISTICS].reshape(n_rows, N_STATISTICS)
    model.centre[:N_STATISTICS] = statistics.mean(axis=0)
    model.spread[:N_STATISTICS] = statistics.std(axis=0) + 0.01

    rng = np.random.default_rng(seed)
    model.weights[1:] = rng.normal(0, 0.01, (rank, N_FEATURES))
    l2_penalties = _prior_precisions(rank) / n_rows
    squared_grad_sums = np.full_like(model.weights, 0.01)
    for _ in range(steps):
        batch = rng.choice(n_rows, min(BATCH_ROWS, n_rows), replace=False)
        bias_grad, weight_grads = model.gradient(rows.take(batch), labels[batch])
        squared_grad_sums += np.square(weight_grads)
        learning_rates = LEARNING_RATE / np.sqrt(squared_grad_sums)
        model.bias -= LEARNING_RATE * bias_grad
        model.weights = (model.weights - learning_rates * weight_grads) / (
            1 + learning_rates * l2_penalties
        )
    return model


def _prior_precisions(rank: int) -> np.ndarray:
    """Return L2 strengths. Words are many, weak features, so are penalized more than statistics."""
    precisions = np.full((1 + rank, N_FEATURES), 30, np.float32)
    precisions[0, :N_STATISTICS] = 1
    precisions[0, N_STATISTICS:] = 3
    return precisions
