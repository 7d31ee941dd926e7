"""Tokenize a block of texts, encoding each distinct word only once.

Byte-level BPE pre-tokenizes text with a regex and then encodes each match independently. This module
splits texts into chunks at boundaries that no match can span, so a chunk always encodes to the same
token IDs regardless of its context.

Token IDs are packed into a binary value of little-endian unsigned 32-bit integers. This is the format
a trainer reads, and it is much cheaper for Spark to transfer than an array column.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.arrays import from_binary, to_binary, to_lists
from starmart.llm.tasks import make_text_udf
from starmart.llm.words import is_ascii_letter, is_non_whitespace

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

# Larger blocks contain more repeated words and amortize the lookup cost.
ENCODING_BLOCK_BYTES = 8 * 2**20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_MEMORY_BYTES = 24 * 2**20


def count_ids(packed_ids: Column | str) -> Column:
    """Return the number of token IDs in each packed value."""
    return (F.octet_length(packed_ids) / ID_TYPE.itemsize).cast("long")


def unpack_ids(packed_ids: Column | str) -> Column:
    """Unpack token IDs into an integer array. Null input produces an empty array."""

    def unpack(values: pa.Array) -> pa.Array:
        ids, offsets = read_ids(values)
        return to_lists(ids.astype(np.int64), offsets)

    return make_text_udf(unpack, "array<long>")(packed_ids)


def read_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a column of packed token IDs."""
    data, offsets = from_binary(packed_ids)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


class ChunkEncoder:
    """Encodes texts by applying a function to their distinct chunks, keeping results in a size-bounded cache.

    When the encoder is broadcast, each Python worker reuses its cache across tasks.
    """

    def __init__(self, encode_chunks: Callable[[pa.BinaryArray], pa.ListArray]) -> None:
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token IDs. Null texts produce no tokens."""
        data, byte_offsets = from_binary(texts)
        chunks, chunk_offsets = _split_chunks(data, byte_offsets)
        num_cached = len(self._chunks)
        dict_encoded = (
            pa.chunked_array([self._chunks, chunks])
            .dictionary_encode()
            .combine_chunks()
        )
        ids = self._ids
        if len(dict_encoded.dictionary) > num_cached:
            ids = pa.concat_arrays(
                [ids, self._encode_chunks(dict_encoded.dictionary[num_cached:])]
            )
        self._remember(dict_encoded.dictionary, ids)
        ids_by_chunk = ids.take(dict_encoded.indices[num_cached:])
        return to_binary(
            ids_by_chunk.values.to_numpy(),
            ids_by_chunk.offsets.to_numpy()[chunk_offsets],
        )

    def _remember(self, chunks: pa.BinaryArray, ids: pa.ListArray) -> None:
        """Cache the earliest-seen chunks up to the size limit, since they tend to be the most frequent."""
        cumulative_bytes = from_binary(chunks)[1] + 4 * ids.offsets.to_numpy().astype(
            np.int64
        )
        count = int(np.searchsorted(cumulative_bytes, _MEMORY_BYTES)) - 1
        self._chunks, self._ids = chunks[:count], ids[:count]


def _split_chunks(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split where ASCII whitespace begins and where an ASCII letter is followed by an ASCII non-letter."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    may_end_space = np.zeros(len(prev_bytes), bool)
    for byte in _UNICODE_SPACE_PENULTIMATE_BYTES:
        may_end_space[1:] |= prev_bytes[:-1] == byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ~is_non_whitespace(next_bytes) & (prev_bytes > ord(" ")) & ~may_end_space
    )
    is_boundary[1:-1] |= (
        is_ascii_letter(prev_bytes) & ~is_ascii_letter(next_bytes) & (next_bytes < 128)
    )
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.searchsorted(boundaries, byte_offsets)
