"""Bin packing on a histogram of lengths, so that cost scales with sequence capacity rather than corpus size.

Each sequence starts with the longest remaining piece. Its free space is looked up in tables of the sums
of one, two and three available lengths, and an exact complement is reused for as many sequences as the
counts allow. Pieces with no exact fit fall back to best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

# The ordered piece lengths of one sequence.
Layout = tuple[int, ...]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Layout]:
    """Pack all pieces and return the number of sequences per layout.

    `histogram` maps piece lengths (1 to `capacity` tokens) to piece counts.
    """
    pool = _Stock(histogram, capacity)
    plan = Counter()
    residuals = Counter()
    while longest := pool.longest_within(capacity):
        layout = _fill_sequence(pool, longest, capacity)
        if sum(layout) == capacity:
            plan[layout] += pool.consume(layout)
        else:
            residuals[longest] += pool.consume_all(longest)
    return plan + _best_fit_decreasing(residuals, capacity)


def _fill_sequence(pool: "_Stock", longest: int, capacity: int) -> Layout:
    """Try to fill a sequence exactly, greedily adding pieces until at most three more can fill the remaining space."""
    layout, free_space = [], capacity
    while longest:
        pool.change(longest, -1)
        layout.append(longest)
        free_space -= longest
        if complement := pool.complement(free_space):
            break
        longest = pool.longest_within(free_space)
    for length in layout:
        pool.change(length, 1)
    return (*layout, *complement)


class _Stock:
    """Counts of available pieces by length, with lookup tables indexed by sums of those lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(histogram)] = list(histogram.values())
        # The number of ordered ways to form each sum from one, two and three available lengths.
        self._singles = (self._counts > 0).astype(np.int64)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def longest_within(self, max_length: int) -> int:
        lengths = np.flatnonzero(self._singles[: max_length + 1])
        return int(lengths[-1]) if len(lengths) else 0

    def complement(self, target: int) -> Layout:
        """Return the fewest available pieces (at most three) that sum to `target`, or an empty tuple if none do."""
        if self._singles[target]:
            return (target,)
        return self._pair(target, self._counts) or self._triple(target)

    def consume(self, layout: Layout) -> int:
        """Allocate pieces to sequences with this layout and return the number of sequences.

        A layout of more than two pieces gets only half of its possible sequences, so that
        complements are drawn evenly from the available lengths.
        """
        required_counts = Counter(layout)
        num_sequences = min(
            int(self._counts[length]) // required
            for length, required in required_counts.items()
        )
        num_sequences = num_sequences if len(layout) <= 2 else (num_sequences + 1) // 2
        for length, required in required_counts.items():
            self.change(length, -required * num_sequences)
        return num_sequences

    def consume_all(self, length: int) -> int:
        count = int(self._counts[length])
        self.change(length, -count)
        return count

    def change(self, length: int, delta: int) -> None:
        self._counts[length] += delta
        sign = int(self._counts[length] > 0) - int(self._singles[length])
        if not sign:
            return
        # The tables hold the coefficients of P, P**2 and P**3, where the polynomial P gains or loses x**length.
        self._add(self._triples, 3 * sign * self._pairs, length)
        self._add(self._triples, 3 * self._singles, 2 * length)
        self._add(self._pairs, 2 * sign * self._singles, length)
        for table, power in ((self._triples, 3), (self._pairs, 2), (self._singles, 1)):
            table[power * length : power * length + 1] += sign**power

    @staticmethod
    def _add(table: np.ndarray, values: np.ndarray, shift: int) -> None:
        table[shift:] += values[: len(table[shift:])]

    def _pair(self, target: int, counts: np.ndarray) -> Layout:
        """Return the pair summing to `target` that can be repeated most often, to conserve rare lengths."""
        if not self._pairs[target]:
            return ()
        pair_counts = np.minimum(
            counts[target // 2 :: -1], counts[target - target // 2 : target + 1]
        )
        pair_counts[0] //= 2 - target % 2
        best_index = int(pair_counts.argmax())
        return (
            (target - target // 2 + best_index, target // 2 - best_index)
            if pair_counts[best_index]
            else ()
        )

    def _triple(self, target: int) -> Layout:
        if not self._triples[target]:
            return ()
        candidates = np.flatnonzero(
            self._singles[: target + 1] * self._pairs[target::-1]
        )
        for length in candidates[
            np.argsort(-self._counts[candidates], kind="stable")
        ].tolist():
            remaining_counts = self._counts.copy()
            remaining_counts[length] -= 1
            if pair := self._pair(target - length, remaining_counts):
                return (length, *pair)
        return ()


def _best_fit_decreasing(histogram: Counter[int], capacity: int) -> Counter[Layout]:
    """Assign each piece, longest first, to the sequence it fits most tightly. Identical layouts are processed in bulk."""
    bin_groups: list[tuple[int, Layout, int]] = [(capacity, (), histogram.total())]
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, layout, num_sequences = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            per_sequence = min(free_space // length, count)
            num_filled = min(num_sequences, count // per_sequence)
            insort(
                bin_groups,
                (
                    free_space - per_sequence * length,
                    layout + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(bin_groups, (free_space, layout, num_sequences - num_filled))
            count -= per_sequence * num_filled
    plan = Counter()
    for _, layout, num_sequences in bin_groups:
        if layout:
            plan[layout] += num_sequences
    return plan
