"""An entropy-shaped wavelet tree for batched rank queries."""

from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import sizes_to_offsets, run_offsets


class _BitVector:
    """A bit vector that packs each 32-bit word with its prefix popcount, so a rank query is one memory access."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        words = np.pad(packed, (0, 4 - len(packed) % 4)).view("<u4")
        self._words = (sizes_to_offsets(np.bitwise_count(words))[:-1] << 32) | words

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        words = self._words[positions >> 5]
        return (words >> 32) + np.bitwise_count(words & ((1 << (positions & 31)) - 1))

    @property
    def nbytes(self) -> int:
        return self._words.nbytes


@dataclass(frozen=True)
class _Level:
    """The concatenated nodes at one depth, with each symbol's branch direction and child node offset."""

    bits: _BitVector
    first_symbol: int
    goes_right: np.ndarray
    shifts: np.ndarray


class WaveletTree:
    """A wavelet tree that stores each occurrence of a symbol in about log2(length / symbol count) levels.

    Symbols must be numbered from 0 in descending order of frequency. Their Shannon codes are then
    ordered by both value and length, so each level drops a prefix of the previous level.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        counts = np.bincount(symbols)
        self._smaller = sizes_to_offsets(counts)
        codes = (self._smaller[:-1] << 31) // len(symbols)
        self._depths = np.ceil(np.log2(len(symbols) / counts)).astype(np.uint8)
        self._levels = []
        for depth in range(self._depths[-1]):
            first_symbol, next_first_symbol = np.searchsorted(
                self._depths, [depth, depth + 1], side="right"
            )
            prefixes = codes[first_symbol:] >> (30 - depth)
            goes_right = (prefixes & 1).astype(bool)
            offsets = _rank_offsets(prefixes, counts[first_symbol:]) - (
                self._smaller[next_first_symbol] - self._smaller[first_symbol]
            )
            bits = goes_right[symbols - first_symbol]
            self._levels.append(
                _Level(
                    _BitVector(bits), first_symbol, goes_right, offsets.astype(np.int32)
                )
            )

            rank1 = sizes_to_offsets(bits)[:-1]
            next_positions = (
                np.where(bits, rank1, np.arange(len(bits)) - rank1)
                + offsets[symbols - first_symbol]
            )
            next_symbols = np.empty_like(symbols)
            # Symbols that have reached their leaf get negative indices, which place them at the end.
            next_symbols[next_positions] = symbols
            symbols = next_symbols[
                : self._smaller[-1] - self._smaller[next_first_symbol]
            ]
        self._dropped = self._smaller[
            np.searchsorted(
                self._depths, np.arange(len(self._levels) + 1), side="right"
            )
        ]

    @property
    def sequence_bytes(self) -> int:
        """The size of the encoded sequence in bytes, including its rank samples."""
        return sum(level.bits.nbytes for level in self._levels)

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the total count of smaller symbols plus the symbol's rank (occurrences before each position).

        `positions` has one column per symbol and any number of rows.
        """
        depths = self._depths[symbols]
        order = np.argsort(depths, kind="stable")
        symbols = symbols[order]
        positions = positions[:, order]
        depths = depths[order]
        for level, first_active in zip(
            self._levels,
            np.searchsorted(depths, np.arange(depths.max(initial=0)), side="right"),
        ):
            active_positions = positions[:, first_active:]
            symbol_idx = symbols[first_active:] - level.first_symbol
            rank1 = level.bits.ones_before(active_positions)
            positions[:, first_active:] = (
                np.where(level.goes_right[symbol_idx], rank1, active_positions - rank1)
                + level.shifts[symbol_idx]
            )
        result = np.empty_like(positions)
        result[:, order] = positions + self._dropped[depths]
        return result


def _rank_offsets(prefixes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the per-symbol offsets that map a bit's rank on one level to its position on the next.

    A zero is offset by the ones in earlier nodes, and a one by the zeros up to the end of its own node.
    """
    node_offsets = run_offsets(prefixes >> 1)
    cum_ones = sizes_to_offsets(counts * (prefixes & 1))
    cum_zeros = sizes_to_offsets(counts * (~prefixes & 1))
    node_sizes = np.diff(node_offsets)
    return np.where(
        prefixes & 1,
        np.repeat(cum_zeros[node_offsets[1:]], node_sizes),
        np.repeat(cum_ones[node_offsets[:-1]], node_sizes),
    )
