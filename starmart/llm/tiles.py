"""The near-duplicate linking rule and its application to a tile, a size-bounded group of documents."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol, Self

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    from_binary,
    from_lists,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    reduce_rows,
)
from starmart.llm.words import HashSets


class Sketcher(Protocol):
    """Builds sketches whose per-value collision probability is at least the Jaccard similarity of their sets."""

    width: int
    dtype: np.dtype

    def sketch(self, sets: HashSets) -> np.ndarray:
        """Return one row of `width` values per set."""

    def evidence_against(
        self,
        query: np.ndarray,
        size: int,
        candidates: np.ndarray,
        sizes: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return each candidate's log-likelihood ratio against a similarity of at least `threshold`."""


@dataclass(frozen=True)
class LinkRule:
    """Documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`."""

    sketcher: Sketcher
    threshold: Fraction
    shingle_words: int
    bands: int
    miss_rate: float

    @classmethod
    def of(
        cls,
        make_sketcher: Callable[[int], Sketcher],
        threshold: float,
        shingle_words: int,
        rows_per_band: int,
        miss_rate: float,
    ) -> Self:
        """Create a rule with enough LSH bands that the false negative rate at `threshold` is at most `miss_rate`."""
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        bands = (
            1
            if threshold == 1
            else math.ceil(
                math.log(miss_rate) / math.log1p(-(threshold**rows_per_band))
            )
        )
        exact_threshold = Fraction(threshold).limit_denominator()
        return cls(
            make_sketcher(bands * rows_per_band),
            exact_threshold,
            shingle_words,
            bands,
            miss_rate,
        )

    def is_met(self, overlap, size, other_size):
        """Check the Jaccard threshold given the intersection size and both set sizes. Accepts arrays or columns."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )


def link_tile(tile: pa.Table, rule: LinkRule) -> pa.Table:
    """Find a tile's connected components and return a spanning forest as rows of `pivot`, `doc_id` and `root`.

    Documents marked `is_settled` are already connected to the pivot, which becomes the root of their
    component. If the tile has two sides, only cross-side pairs are considered. Pairs already in the
    same component are skipped, so a group of duplicates costs one comparison per duplicate.
    """
    tile = tile.sort_by([("is_settled", "descending"), ("doc_id", "ascending")])
    doc_ids, is_settled, sides = (
        tile[name].to_numpy() for name in ("doc_id", "is_settled", "side")
    )
    documents = _TileDocuments(tile, rule)
    roots = np.where(is_settled, tile["pivot"][0].as_py(), doc_ids)
    if sides.min() == sides.max():
        sides = np.arange(len(tile))

    for row in range(len(tile) - 1):
        remaining = slice(row + 1, None)
        candidates = (
            row
            + 1
            + np.flatnonzero(
                (roots[remaining] != roots[row]) & (sides[remaining] != sides[row])
            )
        )
        if len(linked := documents.linked_with(row, candidates)):
            in_component = np.isin(roots, roots[np.append(linked, row)])
            roots[in_component] = roots[in_component.argmax()]
    forest = pa.table({"pivot": tile["pivot"], "doc_id": doc_ids, "root": roots})
    return forest.filter(~is_settled & (roots != doc_ids))


class _TileDocuments:
    def __init__(self, tile: pa.Table, rule: LinkRule) -> None:
        self._rule = rule
        shingles, offsets = from_lists(tile["shingles"])
        self._sets = HashSets(shingles.view(np.uint64), offsets)
        self._sketches = (
            from_binary(tile["sketch"])[0]
            .view(rule.sketcher.dtype)
            .reshape(len(tile), -1)
        )
        by_band = self._sketches.reshape(len(tile), rule.bands, -1)
        self._band_keys = by_band @ mix64(
            np.arange(1, by_band.shape[2] + 1, dtype=np.uint64)
        )

    def linked_with(self, row: int, candidates: np.ndarray) -> np.ndarray:
        for predicate in (self._shares_band, self._is_plausible, self._is_similar):
            if len(candidates):
                candidates = candidates[predicate(row, candidates)]
        return candidates

    def _shares_band(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return (self._band_keys[candidates] == self._band_keys[row]).any(axis=1)

    def _is_plausible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Apply a likelihood-ratio test whose false negative rate is at most the rule's `miss_rate`."""
        sizes, rule = self._sets.sizes, self._rule
        log_likelihood_ratios = rule.sketcher.evidence_against(
            self._sketches[row],
            sizes[row],
            self._sketches[candidates],
            sizes[candidates],
            float(rule.threshold),
        )
        return log_likelihood_ratios < -math.log(rule.miss_rate)

    def _is_similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        shingles = self._sets[row]
        sizes = self._sets.sizes[candidates]
        candidate_shingles = self._sets.values[
            concat_ranges(self._sets.offsets[candidates], sizes)
        ]
        is_shared = (
            shingles.take(shingles.searchsorted(candidate_shingles), mode="clip")
            == candidate_shingles
        )
        return self._rule.is_met(
            reduce_rows(np.add, is_shared, sizes_to_offsets(sizes)),
            len(shingles),
            sizes,
        )
