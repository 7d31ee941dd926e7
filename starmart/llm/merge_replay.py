"""Apply byte-pair encoding (BPE) merges to a batch of words in rank order.

The words are concatenated into one doubly linked list of tokens. An inverted index maps each merge
rank to the positions of the adjacent pairs that would form its token. Each merge reads only its own
positions and reindexes only the two pairs it changes, so unaffected words add no work.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

from starmart.llm.arrays import sizes_to_offsets, sizes_to_row_indices, starts_run

# Marks word boundaries and positions removed by a merge. Never part of a pair.
_SENTINEL = -1
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Lookup tables from each byte to its token, and from each mergeable token pair to its merged token."""

    byte_tokens: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Self:
        """Derive the merges from token ranks, which must cover all 256 single bytes."""
        merges = {
            (ranks[token[:split]] << 32) | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merges[np.iinfo(np.int64).max] = _NO_MERGE
        pairs, merged = zip(*sorted(merges.items()))
        byte_tokens = [ranks[bytes([value])] for value in range(256)]
        return cls(
            np.array(byte_tokens, np.int32),
            np.array(pairs, np.int64),
            np.array(merged, np.int32),
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `_NO_MERGE` if it cannot be merged."""
        pairs = (left.astype(np.int64) << 32) | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], _NO_MERGE)


def replay_merges(
    table: MergeTable, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a ragged array of word bytes and return the tokens and their offsets.

    Equivalent to repeatedly merging each word's lowest-ranked pair (leftmost on ties) until no merge applies.
    """
    return _MergeReplay(table, data, offsets).run()


class _MergeReplay:
    def __init__(
        self, table: MergeTable, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._table = table
        self._gaps = offsets + np.arange(len(offsets))
        size = len(data) + len(offsets)
        positions = (
            np.arange(len(data)) + sizes_to_row_indices(np.diff(offsets)) + 1
        ).astype(np.int32)
        self._tokens = np.full(size, _SENTINEL, np.int32)
        self._tokens[positions] = table.byte_tokens[data]
        self._next = np.arange(1, size + 1, dtype=np.int32)
        self._previous = np.arange(-1, size - 1, dtype=np.int32)
        self._ranks = np.full(size, _NO_MERGE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []

        byte_pair_ranks = table.ranks_of(
            table.byte_tokens[:, None], table.byte_tokens[None, :]
        )
        ranks = np.where(
            np.diff(positions) == 1, byte_pair_ranks[data[:-1], data[1:]], _NO_MERGE
        )
        self._post(positions[:-1], ranks)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        while self._pending:
            rank = heapq.heappop(self._pending)
            positions = np.concatenate(self._index.pop(rank))
            positions = positions[self._ranks[positions] == rank]
            if len(positions):
                positions.sort()
                self._merge(rank, positions)
        is_token = self._tokens != _SENTINEL
        return self._tokens[is_token], sizes_to_offsets(is_token)[self._gaps]

    def _post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pair starting at each position. Older entries for that position go stale and are skipped later."""
        self._ranks[positions] = ranks
        is_mergeable = ranks != _NO_MERGE
        entries = (ranks[is_mergeable].astype(np.int64) << 32) | positions[is_mergeable]
        entries.sort()
        positions = entries.astype(np.int32)
        ranks = entries >> 32
        starts = np.flatnonzero(starts_run(ranks))
        bounds = [*starts.tolist(), len(entries)]
        for rank, start, stop in zip(ranks[starts].tolist(), bounds, bounds[1:]):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._pending, rank)
            self._index[rank].append(positions[start:stop])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left_positions = self._without_overlaps(positions)
        changed_positions, ranks = self._new_pairs(rank, left_positions)
        if ranks.min() < rank:
            # A new pair has a lower rank, so it must be merged before this pair's other occurrences in the word.
            is_first = starts_run(self._gaps.searchsorted(positions))
            left_positions = positions[is_first]
            deferred = positions[~is_first]
            self._post(deferred, self._ranks[deferred])
            changed_positions, ranks = self._new_pairs(rank, left_positions)

        right_positions = self._next[left_positions]
        next_positions = self._next[right_positions]
        (
            self._tokens[left_positions],
            self._tokens[right_positions],
            self._ranks[right_positions],
        ) = (rank, _SENTINEL, _NO_MERGE)
        self._next[left_positions], self._previous[next_positions] = (
            next_positions,
            left_positions,
        )
        self._post(changed_positions, ranks[: len(changed_positions)])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs by keeping every other pair, from the left, in a run of identical tokens."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _new_pairs(
        self, token: int, left_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions whose pairs change and their new ranks, followed by the ranks of transient pairs.

        When two merges are adjacent, the result of the first forms a transient pair with the second's left token.
        """
        prev_positions = self._previous[left_positions]
        next_positions = self._next[self._next[left_positions]]
        adjacent_merges = np.flatnonzero(next_positions[:-1] == left_positions[1:])
        next_tokens = self._tokens[next_positions]
        transient_tokens = next_tokens[adjacent_merges]
        if len(adjacent_merges):
            next_tokens[adjacent_merges] = token
            prev_positions = np.delete(prev_positions, adjacent_merges + 1)
        left = np.concatenate(
            [
                self._tokens[prev_positions],
                np.full(len(left_positions) + len(transient_tokens), token, np.int32),
            ]
        )
        right = np.concatenate(
            [
                np.full(len(prev_positions), token, np.int32),
                next_tokens,
                transient_tokens,
            ]
        )
        return np.concatenate([prev_positions, left_positions]), self._table.ranks_of(
            left, right
        )
