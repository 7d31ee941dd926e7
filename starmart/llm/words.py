"""Vectorized word tokenization, shingling and hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    reduce_rows,
    starts_run,
    to_binary,
    to_lists,
)

# Masks that select the first 0 to 8 bytes of a little-endian integer.
_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_LONG_SPAN = 64


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _BYTE_MASKS.take(sizes, mode="clip"))
        + sizes.astype(np.uint64) * GOLDEN_GAMMA
    )
    active_spans = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining_bytes = sizes[active_spans] - offset
        chunks = uint64_view[starts[active_spans] + offset] & _BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[active_spans] = mix64(hashes[active_spans] ^ chunks)
        active_spans = active_spans[remaining_bytes > 8]
    for span in active_spans.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask that is False for ASCII whitespace (tab through carriage return, and space)."""
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask that is True for ASCII letters (A-Z and a-z)."""
    return (data | 0x20) - np.uint8(ord("a")) < 26


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | (is_ascii_letter(data).view(np.uint8) << 5)


@dataclass(frozen=True)
class Words:
    """The byte spans of the words in a batch of texts. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lower_case: bool = False) -> Self:
        """Tokenize on ASCII whitespace, optionally lowercasing ASCII letters. A null text has no words."""
        data, byte_offsets = from_binary(texts)
        return cls.where(
            is_non_whitespace(data),
            lower_ascii(data) if lower_case else data,
            byte_offsets,
        )

    @classmethod
    def where(
        cls, word_mask: np.ndarray, data: np.ndarray, byte_offsets: np.ndarray
    ) -> Self:
        """Tokenize by mask: each maximal run of `word_mask` bytes within a text is a word."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[byte_offsets] = False
        return cls(
            data,
            byte_offsets,
            np.flatnonzero(word_mask & ~continues_word[:-1]),
            np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The starting word offset of each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.byte_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return sizes_to_row_indices(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_spans(self.data, self.starts, self.stops - self.starts)

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram that starts at each word, truncating it at the end of the text."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, ngram_size):
            prefix_hashes = ngram_hashes[:-shift]
            np.copyto(
                prefix_hashes,
                prefix_hashes * GOLDEN_GAMMA + self.hashes[shift:],
                where=self.remaining[:-shift] > shift,
            )
        return mix64(ngram_hashes)

    def segments(self) -> pa.BinaryArray:
        """Return the words interleaved with their separators: word `i` is segment `2 * i`."""
        return to_binary(
            self.data,
            np.append(np.column_stack([self.starts, self.stops]), len(self.data)),
        )

    def joined(self, start_indices: np.ndarray, sizes: np.ndarray) -> pa.StringArray:
        """Join each range of consecutive words with single spaces."""
        word_lists = to_lists(
            self.segments().take(2 * concat_ranges(start_indices, sizes)),
            sizes_to_offsets(sizes),
        )
        return pc.binary_join(word_lists, b" ").view(pa.string())


@dataclass(frozen=True)
class HashSets:
    """One set of 64-bit hashes per row, each in ascending order."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, offsets: np.ndarray) -> Self:
        """Sort and deduplicate each row of a ragged array."""
        values, is_first = sort_within_rows(values, offsets)
        return cls(
            values[is_first], sizes_to_offsets(reduce_rows(np.add, is_first, offsets))
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]


def sort_within_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values sorted within each row and a mask of each value's first occurrence in its row."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = starts_run(values)
    is_first[offsets[offsets < len(values)]] = True
    return values, is_first


def shingle_sets(texts: pa.Array, shingle_size: int) -> HashSets:
    """Return the distinct hashes of each text's shingles of `shingle_size` words, with ASCII letters lowercased.

    A shorter text produces a single shingle of all its words; a text with no words produces none.
    """
    words = Words.of(texts, lower_case=True)
    is_shingle_start = words.remaining >= shingle_size
    is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return HashSets.of(
        words.gram_hashes(shingle_size)[is_shingle_start],
        sizes_to_offsets(shingle_counts),
    )
