"""Pivot selection, Voronoi partitioning and pruning bounds for the nearest-neighbour join.

Ranking by inner product does not depend on the query's norm, so queries are treated as unit vectors.
Data cells are bounded by balls around the pivots, and query cells by cones around the same pivots.
"""

from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 5
# Loosens every bound by enough to absorb floating-point rounding error.
_TOLERANCE = 1e-6


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Choose pivots with a few k-means (Lloyd) iterations, initialized from the first rows of the sample."""
    pivots = sample[:n_pivots].copy()
    for _ in range(_LLOYD_ITERATIONS):
        cells = nearest_pivots(sample, pivots)[0]
        sums = np.zeros_like(pivots)
        sizes = np.bincount(cells, minlength=len(pivots))[:, None]
        np.add.at(sums, cells, sample)
        pivots = np.where(sizes > 0, sums / np.maximum(sizes, 1), pivots)
    return pivots[_nearest_neighbour_order(normalize_vectors(pivots))]


def _nearest_neighbour_order(axes: np.ndarray) -> list[int]:
    """Order axes greedily by nearest unvisited neighbour, so that consecutive cells are close together."""
    order, similarities = [0], axes @ axes.T
    for _ in range(len(axes) - 1):
        similarities[:, order[-1]] = -np.inf
        order.append(int(similarities[order[-1]].argmax()))
    return order


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Zero vectors are unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each data vector's cell index and its distance to that cell's pivot."""
    cells = (vectors @ pivots.T - (pivots**2).sum(axis=1) / 2).argmax(axis=1)
    return cells, np.linalg.norm(vectors - pivots[cells], axis=1)


def nearest_axes(
    queries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's cell index and its angle to that cell's pivot."""
    cosines = normalize_vectors(queries) @ normalize_vectors(pivots).T
    return cosines.argmax(axis=1), np.arccos(cosines.max(axis=1).clip(-1, 1))


def score_lower_bounds(queries: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each normalized query's k-th best score, using a sample of the data vectors."""
    if len(sample) < k:
        return np.full(len(queries), -np.inf)
    lower_bounds = np.partition(normalize_vectors(queries) @ sample.T, -k, axis=1)[
        :, -k
    ]
    # A zero query scores the same against every vector, so nothing can be pruned.
    return np.where(queries.any(axis=1), lower_bounds, -np.inf)


@dataclass(frozen=True)
class Cones:
    """Bounding cones of the query cells: each cell's axis, maximum angle and minimum score lower bound."""

    axes: np.ndarray
    angles: np.ndarray
    floors: np.ndarray

    def need(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a (balls, cones) mask of whether any point in a ball could reach a cone's score lower bound."""
        norms = np.linalg.norm(centres, axis=1, keepdims=True)
        angular_gaps = (
            np.arccos((normalize_vectors(centres) @ self.axes.T).clip(-1, 1))
            - self.angles
        )
        upper_bounds = norms * np.cos(np.maximum(angular_gaps, 0)) + radii[:, None]
        return (
            upper_bounds
            + _TOLERANCE * (1 + norms + np.abs(self.floors).clip(max=2.0**64))
            >= self.floors
        )
