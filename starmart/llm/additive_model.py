"""A generalized additive classifier with pairwise interactions (GA2M), stored as lookup tables.

Training follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013).
Cyclic boosting fits shallow trees to one feature at a time and adds each tree to that feature's
lookup table. The feature pairs that best explain the residuals are then fitted in the same way.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

Term = tuple[int, ...]

# L2 penalty added to each leaf's Hessian sum, which shrinks leaves with few examples toward zero.
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for model size and training."""

    bins: int = 64
    leaves: int = 3
    cycles: int = 60
    pairs: int = 8
    pair_cycles: int = 30
    learning_rate: float = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """A model of log-odds as an intercept plus one table lookup per feature and per selected feature pair."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: Mapping[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the model to a matrix of finite features and 0/1 labels. With no training rows, it always predicts 0.5."""
    edges = [_bin_edges(column, config.bins) for column in features.T]
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    booster = _Booster(
        _bin_features(features, edges),
        [len(splits) + 1 for splits in edges],
        labels,
        intercept,
    )

    varying_features = [feature for feature, splits in enumerate(edges) if len(splits)]
    tables = booster.boost(
        [(feature,) for feature in varying_features],
        lambda gradients, curvatures: _fit_interval_tree(
            gradients, curvatures, config.leaves
        ),
        config.cycles,
        config.learning_rate,
    )
    pairs = sorted(
        combinations(varying_features, 2),
        key=booster.interaction_strength,
        reverse=True,
    )[: config.pairs]
    tables |= booster.boost(
        pairs, _fit_pair_tree, config.pair_cycles, config.learning_rate
    )
    return AdditiveModel(edges, intercept, tables)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return edges midway between observed values: half at quantiles, half evenly spaced to resolve sparse tails."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    candidates = np.concatenate(
        [
            np.quantile(values, fractions),
            distinct[0] + fractions * (distinct[-1] - distinct[0]),
        ]
    )
    upper_indices = np.unique(
        np.searchsorted(distinct, candidates, side="right").clip(1, len(distinct) - 1)
    )
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(splits, column) for splits, column in zip(edges, features.T)
    ]


class _Booster:
    """Histogram-based Newton boosting with logistic loss."""

    def __init__(
        self,
        bins: Sequence[np.ndarray],
        sizes: Sequence[int],
        labels: np.ndarray,
        intercept: float,
    ) -> None:
        self._bins = bins
        self._sizes = sizes
        self._labels = labels
        self._move_to(np.full(len(labels), intercept))

    def boost(
        self,
        terms: Sequence[Term],
        fit_tree: Callable,
        cycles: int,
        learning_rate: float,
    ) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        cells = {term: self._cells(term) for term in terms}
        for _ in range(cycles):
            for term, table in tables.items():
                step = learning_rate * fit_tree(
                    *self._histograms(cells[term], table.shape)
                )
                table += step
                self._move_to(self._log_odds + step.ravel()[cells[term]])
        return tables

    def interaction_strength(self, pair: Term) -> float:
        gradients, curvatures = self._histograms(self._cells(pair), self._shape(pair))
        return float((gradients * _fit_pair_tree(gradients, curvatures)).sum())

    def _move_to(self, log_odds: np.ndarray) -> None:
        probabilities = 1 / (1 + np.exp(-log_odds))
        self._log_odds = log_odds
        self._derivatives = self._labels - probabilities, probabilities * (
            1 - probabilities
        )

    def _shape(self, term: Term) -> tuple[int, ...]:
        return tuple(self._sizes[feature] for feature in term)

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self._bins[feature] for feature in term], self._shape(term)
        )

    def _histograms(
        self, cells: np.ndarray, shape: tuple[int, ...]
    ) -> list[np.ndarray]:
        return [
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in self._derivatives
        ]


def _split_scores(gradients: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Score a split after each bin along the last axis. The last entry is the score without a split."""
    left = gradients.cumsum(axis=-1)
    left_weight = curvatures.cumsum(axis=-1)
    right = left[..., -1:] - left
    right_weight = left_weight[..., -1:] - left_weight
    return left**2 / (left_weight + _RIDGE_PENALTY) + right**2 / (
        right_weight + _RIDGE_PENALTY
    )


def _fit_interval_tree(
    gradients: np.ndarray, curvatures: np.ndarray, leaves: int
) -> np.ndarray:
    """Greedily fit a tree on one feature and return the leaf value for each bin."""
    splits = [0, len(gradients)]
    for _ in range(leaves - 1):
        scores = [
            _split_scores(gradients[start:stop], curvatures[start:stop])
            for start, stop in pairwise(splits)
        ]
        gains = np.concatenate(
            [leaf_scores - leaf_scores[-1] for leaf_scores in scores]
        )
        splits = sorted({*splits, int(gains.argmax()) + 1})
    leaf_values = np.add.reduceat(gradients, splits[:-1]) / (
        np.add.reduceat(curvatures, splits[:-1]) + _RIDGE_PENALTY
    )
    return np.repeat(leaf_values, np.diff(splits))


def _fit_pair_tree(gradients: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Return per-cell leaf values of the best tree that splits on one feature, then on the other in each branch."""
    trees = (
        _fit_rows_first_tree(gradients, curvatures),
        _fit_rows_first_tree(gradients.T, curvatures.T).T,
    )
    return max(trees, key=lambda values: (gradients * values).sum())


def _fit_rows_first_tree(gradients: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    prefix_sums = gradients.cumsum(axis=0), curvatures.cumsum(axis=0)
    suffix_sums = [sums[-1] - sums for sums in prefix_sums]
    row = int(
        (
            _split_scores(*prefix_sums).max(axis=1)
            + _split_scores(*suffix_sums).max(axis=1)
        ).argmax()
    )
    subtrees = [
        _fit_interval_tree(sums[row], weights[row], leaves=2)
        for sums, weights in (prefix_sums, suffix_sums)
    ]
    return np.repeat(subtrees, [row + 1, len(gradients) - row - 1], axis=0)
