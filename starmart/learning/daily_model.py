"""A robust multiplicative model of daily totals.

Spark aggregates sales to one total per day. The series is bounded by the calendar, so it is fitted in memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np

# Keeps the coefficients finite when a month or weekday has no sales.
_RIDGE_PENALTY = 1e-2
# A day's influence on the fit is capped at this many standard deviations. Outliers are never modified or dropped.
_HUBER_THRESHOLD = 4
# Converts the median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
_PLAIN_STEPS, _ROBUST_STEPS = 20, 10
_SINGULAR_TOLERANCE = 1e-11


def build_seasonal_features(dates: Sequence[date]) -> np.ndarray:
    """Build a design matrix with one row per date: an intercept plus month and weekday indicators."""
    months, weekdays = (
        np.array([(day.month, day.weekday()) for day in dates]).reshape(-1, 2).T
    )
    return np.column_stack(
        [
            np.ones(len(dates)),
            months[:, None] == range(2, 13),
            weekdays[:, None] == range(1, 7),
        ]
    )


def _weighted_gram_matrix(
    features: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Compute the weighted inner products of all pairs of feature columns.

    Uses `einsum` because the matrices are small, so BLAS thread contention would dominate on a busy machine.
    """
    return np.einsum("id,dj->ij", features.T * weights, features)


def _linear_combination(matrix: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j->i", matrix, coefficients)


@dataclass(frozen=True)
class DailyFit:
    """A fitted quasi-Poisson regression whose expected total is `level * exp(features @ coefficients)`."""

    level: float
    coefficients: np.ndarray
    covariance: np.ndarray
    # Outlier flag per training day: 1 if far above the fitted value, -1 if far below, otherwise 0.
    surprises: np.ndarray
    # Variance of a coefficient that the data does not constrain.
    prior_variance: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the expected total for each row of `features`."""
        return self.level * np.exp(_linear_combination(features, self.coefficients))


def fit_daily_model(
    features: np.ndarray, totals: np.ndarray, baseline_counts: np.ndarray | None = None
) -> DailyFit:
    """Fit a Huber-weighted regression to daily `totals`, whose sum must be positive.

    Totals are order line counts by default. For amounts, pass each day's typical line count as
    `baseline_counts`. Days are weighted by line count, regardless of the amount per line.
    """
    level = totals.mean()
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    coefficients = np.zeros(features.shape[1])
    weights = np.ones(len(totals))
    for iteration in range(_PLAIN_STEPS + _ROBUST_STEPS):
        expected = level * np.exp(_linear_combination(features, coefficients))
        line_counts = expected if baseline_counts is None else baseline_counts
        residuals = line_counts * (totals / expected - 1)
        scaled_residuals = np.abs(residuals) / np.sqrt(line_counts + 1)
        if iteration >= _PLAIN_STEPS:
            threshold = _HUBER_THRESHOLD * max(
                _MAD_SCALE_FACTOR * np.median(scaled_residuals), 1
            )
            weights = threshold / np.maximum(scaled_residuals, threshold)
        information = _weighted_gram_matrix(features, weights * line_counts) + ridge
        update = np.linalg.solve(
            information,
            _linear_combination(features.T, weights * residuals)
            - _RIDGE_PENALTY * coefficients,
        )
        coefficients += update / max(
            np.abs(_linear_combination(features, update)).max(), 1
        )

    residual_dof_ratio = max(
        len(totals)
        - np.linalg.matrix_rank(
            _weighted_gram_matrix(features), rtol=_SINGULAR_TOLERANCE
        ),
        1,
    ) / len(totals)
    dispersion = ((weights * residuals) ** 2).sum() / (
        line_counts.sum() * residual_dof_ratio
    )
    outlier_signs = np.sign(residuals) * (weights < 1)
    return DailyFit(
        level,
        coefficients,
        dispersion * np.linalg.inv(information),
        outlier_signs,
        float(dispersion / _RIDGE_PENALTY),
    )
