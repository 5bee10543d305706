"""Cumulative-link regression (McCullagh, 1980) on a sparse matrix of bounded size.

An example's score is the weighted sum of its features, and P(grade > g) = logistic(score - threshold[g]). All
thresholds share the same weights, so the cumulative probabilities never cross.
"""

from dataclasses import dataclass

import numpy as np

# Adam's initial learning rate (decayed linearly to zero) and the decay rates of its first and second moments.
STEP_SIZE = 0.3
GRADIENT_DECAY = 0.8
SQUARE_DECAY = 0.95


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix of shape (examples, features) in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights.take(self.columns), self.shape[0]
        )

    def transposed(self) -> "SparseMatrix":
        """Return the transpose, of shape (features, examples)."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-values)) without overflow."""
    return (1 + np.tanh(values / 2)) / 2


def fit_cumulative_link(
    features: SparseMatrix,
    grades: np.ndarray,
    top_grade: int,
    penalty: float,
    steps: int = 300,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds to ``grades`` (0 to ``top_grade``) by maximum likelihood.

    ``penalty`` is the strength of the L1 regularisation, which leaves most weights at exactly zero.
    """
    # Parameter layout: the first threshold, the gaps between consecutive thresholds, then the weights.
    parameters = np.concatenate([np.ones(top_grade), np.zeros(features.shape[1])])
    lower_bounds = np.concatenate(
        [[-np.inf], np.full(top_grade - 1, 1e-3), np.zeros(features.shape[1])]
    )
    mean, mean_square = np.zeros((2, len(parameters)))
    for step in range(1, steps + 1):
        gaps, weights = np.split(parameters, [top_grade])
        threshold_grad, weight_grad = loss_gradients(
            features, grades, weights, gaps.cumsum()
        )
        gradient = np.concatenate(
            [threshold_grad[::-1].cumsum()[::-1], weight_grad + penalty]
        )
        mean += (1 - GRADIENT_DECAY) * (gradient - mean)
        mean_square += (1 - SQUARE_DECAY) * (gradient**2 - mean_square)
        direction = (
            mean
            / (1 - GRADIENT_DECAY**step)
            / (np.sqrt(mean_square / (1 - SQUARE_DECAY**step)) + 1e-3)
        )
        parameters = np.maximum(
            parameters - STEP_SIZE * (1 - step / steps) * direction, lower_bounds
        )
    return parameters[top_grade:], parameters[:top_grade].cumsum()


def loss_gradients(
    features: SparseMatrix,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the thresholds and the weights."""
    scores = features.times(weights)
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    # This form avoids dividing by a grade's probability, which can underflow a double.
    gap_term = (1 / np.expm1(np.diff(bounds)))[grades]
    lower_grad = logistic(bounds[grades] - scores) + gap_term
    upper_grad = -logistic(scores - bounds[grades + 1]) - gap_term
    bound_grad = np.bincount(grades, lower_grad, len(bounds)) + np.bincount(
        grades + 1, upper_grad, len(bounds)
    )
    return bound_grad[1:-1], features.transposed().times(-lower_grad - upper_grad)
