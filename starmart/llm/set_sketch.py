"""SetSketch (Ertl, 2021): a mergeable sketch for cardinality estimation and similarity search.

Each element generates points with exponential inter-arrival times, each assigned to a random register.
A register stores its minimum arrival time, quantized to 16 bits on a logarithmic scale. The probability
that two sketches match in a register is then at least the Jaccard similarity of their sets.
"""

import math
from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_row_indices
from starmart.llm.words import HashSets

_BASE = 1.001
_RATE = 20.0
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max

_POINTS_PER_STEP = 2**15
_CHOICE_BITS = 24
_GRID = np.linspace(0, 1, 101)
_EPSILON = 1e-12


@dataclass(frozen=True)
class SetSketch:
    """Builds and compares sketches with `width` registers."""

    width: int
    dtype = np.dtype("<u2")

    def sketch(self, sets: HashSets) -> np.ndarray:
        """Return one row of registers per set. An empty set yields all zeros."""
        min_times = np.full((len(sets), self.width), np.inf)
        seeds = sets.values
        set_indices = sizes_to_row_indices(sets.sizes)
        last_times = np.zeros(len(sets.values))
        n_emitted = 0
        while len(seeds):
            n_points = min(max(_POINTS_PER_STEP // len(seeds), 1), self.width)
            bits = mix64(
                seeds
                + GOLDEN_GAMMA
                * np.arange(n_emitted, n_emitted + n_points, dtype=np.uint64)[:, None]
            )
            deltas = -np.log(((bits >> _CHOICE_BITS) + 0.5) / 2 ** (64 - _CHOICE_BITS))
            deltas[0] += last_times
            times = deltas.cumsum(axis=0) if n_points > 1 else deltas
            registers = (
                (bits & (2**_CHOICE_BITS - 1)).astype(np.int64) * self.width
            ) >> _CHOICE_BITS
            np.minimum.at(
                min_times.reshape(-1),
                (set_indices * self.width + registers).ravel(),
                times.ravel(),
            )
            # Drop an element once it can no longer lower the minimum of any register.
            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[set_indices])
            seeds = seeds[active]
            set_indices = set_indices[active]
            last_times = times[-1, active]
            n_emitted = n_emitted + n_points
        levels = np.floor(
            1 - np.log(min_times / (_RATE * self.width)) / math.log(_BASE)
        )
        return levels.clip(0, _MAX_REGISTER_VALUE).astype(self.dtype)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of both sets."""
        return np.maximum(left, right)

    def estimate_size(self, sketches: np.ndarray) -> np.ndarray:
        """Estimate the cardinality of each sketched set, for unions whose exact size is unknown."""
        weights = (_BASE ** -sketches.astype(float)).sum(axis=-1)
        return self.width * (1 - 1 / _BASE) / (_RATE * math.log(_BASE) * weights)

    def estimate_similarity(
        self, query: np.ndarray, size: int, candidates: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity to each candidate, to two decimal places."""
        return _GRID[
            self._log_likelihoods(query, size, candidates, sizes, _GRID).argmax(axis=1)
        ]

    def evidence_against(
        self,
        query: np.ndarray,
        size: int,
        candidates: np.ndarray,
        sizes: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return the log-likelihood ratio (nats) of the best lower similarity to `threshold`, floored at zero."""
        log_likelihoods = self._log_likelihoods(
            query, size, candidates, sizes, threshold * _GRID[::10]
        )
        return log_likelihoods.max(axis=1) - log_likelihoods[:, -1]

    def _log_likelihoods(
        self,
        query: np.ndarray,
        size: int,
        candidates: np.ndarray,
        sizes: np.ndarray,
        similarities: np.ndarray,
    ) -> np.ndarray:
        """Compute log-likelihoods. Given the set sizes, counts of larger, smaller and equal registers suffice."""
        n_larger = (query > candidates).sum(axis=1, keepdims=True)
        n_smaller = (query < candidates).sum(axis=1, keepdims=True)
        size_fraction = (size / (size + sizes))[:, None]
        p_larger = _larger_register_probability(
            size_fraction - (1 - size_fraction) * similarities
        )
        p_smaller = _larger_register_probability(
            1 - size_fraction - size_fraction * similarities
        )
        p_equal = np.maximum(1 - p_larger - p_smaller, _EPSILON)
        n_equal = self.width - n_larger - n_smaller
        return (
            n_larger * np.log(p_larger)
            + n_smaller * np.log(p_smaller)
            + n_equal * np.log(p_equal)
        )


def _larger_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is larger, given the fraction of the union exclusive to it."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, _EPSILON) * (1 - 1 / _BASE)
    ) / math.log(_BASE)
