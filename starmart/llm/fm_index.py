"""An FM-index over word sequences that computes matching statistics by backward search.

The index stores the Burrows-Wheeler transform in a wavelet tree; the text and its suffix array are
discarded. Matching follows Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal
Exact Matches on Compressed Full-Text Indexes" (2010): a match is extended to the left as far as
possible and falls back to its parent interval on a mismatch.
"""

import numpy as np

from starmart.llm.arrays import sizes_to_row_indices, starts_run
from starmart.llm.wavelet_tree import WaveletTree


class FMIndex:
    """An index over ordered sequences that supports restricting a search to the first N sequences."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Build the index from one or more ragged sequences. Symbol ids must be contiguous and start at 0."""
        sizes = np.diff(offsets)
        text = np.insert(symbols, offsets[1:], symbols.max(initial=-1) + 1)
        self._codes = _inverse(np.argsort(-np.bincount(text), kind="stable"))
        text = self._codes[text]

        suffix_array, lcp = _sort_suffixes(text, int(sizes.max()) + 1)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._common = np.concatenate(
            [[-1], lcp, [-1]], dtype=np.min_scalar_type(-lcp.max(initial=0) - 1)
        )
        self._previous_smaller, self._next_smaller = _nearest_smaller(self._common)
        self._first_sequences = _RangeMinimumTable(
            sizes_to_row_indices(sizes + 1).astype(np.min_scalar_type(len(sizes)))[
                suffix_array
            ]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        sequence_limits: np.ndarray,
        min_length: int = 0,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the ragged queries.

        Query `i` is matched against the first `sequence_limits[i]` sequences only. Queries use the
        index's symbol ids and are processed in lockstep. A query stops early, leaving its remaining
        positions at zero, once they can no longer yield a match of `min_length` symbols.
        """
        statistics = np.zeros(len(symbols), np.int32)
        symbols = self._codes[symbols]
        queries = np.flatnonzero(np.diff(offsets))
        positions = offsets[queries + 1] - 1
        lengths = np.zeros(len(queries), np.int32)
        intervals = np.repeat([[0], [len(self._common) - 1]], len(queries), axis=1)
        while len(queries):
            extended = self._transform.sorted_positions(symbols[positions], intervals)
            is_match = extended[0] < extended[1]
            is_match[is_match] = (
                self._first_sequences.within(*extended[:, is_match])
                < sequence_limits[queries[is_match]]
            )
            needs_retry = ~is_match & (lengths > 0)

            intervals = np.where(is_match, extended, intervals)
            lengths = lengths + is_match
            intervals[:, needs_retry], lengths[needs_retry] = self._parents(
                *intervals[:, needs_retry]
            )
            statistics[positions] = lengths * ~needs_retry
            positions -= ~needs_retry

            remaining = positions - offsets[queries] + 1
            is_active = (remaining > 0) & (lengths + remaining >= min_length)
            queries = queries[is_active]
            positions = positions[is_active]
            lengths = lengths[is_active]
            intervals = intervals[:, is_active]
        return statistics

    def _parents(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent of each suffix interval and the length of the parent's longest common prefix."""
        boundary = np.where(self._common[starts] >= self._common[stops], starts, stops)
        return (
            np.stack([self._previous_smaller[boundary], self._next_smaller[boundary]]),
            self._common[boundary],
        )


class _RangeMinimumTable:
    """A sparse table for range minimum queries, storing the minimum of every range of power-of-two length."""

    def __init__(self, values: np.ndarray) -> None:
        self._minima = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._minima)):
            half = 2 ** (level - 1)
            prev_minima = self._minima[level - 1]
            np.minimum(
                prev_minima[:-half], prev_minima[half:], out=self._minima[level, :-half]
            )

    def within(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        levels = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self._minima[levels, starts], self._minima[levels, stops - (1 << levels)]
        )


def _inverse(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rotations of a text by their first `depth` symbols using prefix doubling.

    Also returns the longest common prefix (LCP) length of each adjacent pair, capped at `depth`.
    """
    ranks, width = [text], 1
    while True:
        keys = (ranks[-1].astype(np.int64) << 32) | np.roll(ranks[-1], -width)
        suffix_array = np.argsort(keys)
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = np.cumsum(starts_run(keys[suffix_array]))
        width *= 2
        if width >= depth:
            break

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, prefix_ranks in reversed(list(enumerate(ranks))):
        left, right = (
            prefix_ranks.take(starts + lcp, mode="wrap")
            for starts in (suffix_array[:-1], suffix_array[1:])
        )
        lcp += (left == right) << level
    return suffix_array, np.minimum(lcp, depth)


def _nearest_smaller(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the previous and next smaller value for each element.

    Expects small, non-negative values with a -1 sentinel at each end.
    """
    previous_smaller, next_smaller = np.zeros((2, len(values)), np.int32)
    for value in range(values.max() + 1):
        smaller = np.flatnonzero(values < value)
        positions = np.flatnonzero(values == value)
        next_indices = np.searchsorted(smaller, positions)
        previous_smaller[positions], next_smaller[positions] = (
            smaller[next_indices - 1],
            smaller[next_indices],
        )
    return previous_smaller, next_smaller
