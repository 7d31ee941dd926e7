"""Byte-level BPE encoding and decoding as column functions.

Each task deduplicates the words in its partition and applies the BPE merges to them as a batch.
No text is shuffled, and the merge cost of a word is the same regardless of how often it occurs
in the corpus.
"""

import base64
from collections.abc import Mapping
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from starmart.llm.arrays import from_binary, to_binary, to_lists
from starmart.llm.chunks import (
    ENCODING_BLOCK_BYTES,
    SPLIT_PATTERN,
    ChunkEncoder,
    read_ids,
)
from starmart.llm.merge_replay import MergeTable, replay_merges
from starmart.llm.tasks import make_text_udf
from starmart.sources.files import read_text


class BytePairCodec:
    """A BPE encoder and decoder that uses token ranks as token IDs. It has no special tokens."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        tokens = pa.array(tokens, pa.binary())
        # Both broadcasts scale with vocabulary size, not corpus size.
        self._tokens = spark.sparkContext.broadcast(tokens)
        self._encoder = spark.sparkContext.broadcast(
            ChunkEncoder(_ReplayEncoder(tokens, MergeTable.of(ranks)))
        )

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str) -> Self:
        """Load a codec from a file with one line per token: its Base64-encoded bytes, a space and its rank."""
        lines = (line.split() for line in read_text(spark, path).splitlines() if line)
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed token IDs. Null and empty texts produce no tokens."""
        encoder = self._encoder
        return make_text_udf(
            lambda texts: encoder.value.encode(texts), "binary", ENCODING_BLOCK_BYTES
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token IDs to bytes. Null input and unknown IDs produce no bytes."""
        tokens = self._tokens
        return make_text_udf(
            lambda packed_ids: _decode(tokens.value, packed_ids), "binary"
        )(ids)


def _decode(tokens: pa.BinaryArray, packed_ids: pa.Array) -> pa.BinaryArray:
    ids, offsets = read_ids(packed_ids)
    data, byte_offsets = from_binary(
        tokens.take(pa.array(ids, mask=ids >= len(tokens)))
    )
    return to_binary(data, byte_offsets[offsets])


class _ReplayEncoder:
    def __init__(self, tokens: pa.BinaryArray, merges: MergeTable) -> None:
        self._tokens = tokens
        self._merges = merges
        self._pattern = regex.compile(SPLIT_PATTERN)

    def __call__(self, chunks: pa.BinaryArray) -> pa.ListArray:
        words = self._split(chunks.cast(pa.string()))
        dict_encoded = words.values.cast(pa.binary()).dictionary_encode()
        ids_by_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return to_lists(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[words.offsets.to_numpy()]
        )

    def _split(self, chunks: pa.StringArray) -> pa.ListArray:
        """Pre-tokenize each chunk. Most chunks are a single run of Latin letters and skip the full split regex."""
        is_word = pc.match_substring_regex(chunks, "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$").to_numpy(
            zero_copy_only=False
        )
        matches = [
            self._pattern.findall(chunk)
            for chunk in chunks.filter(~is_word).to_pylist()
        ]
        return _interleave_lists(
            is_word, chunks.filter(is_word), pa.array(matches, pa.list_(pa.string()))
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words. A word in the vocabulary maps directly to its ID, even if no merge sequence produces it."""
        token_ids = pc.index_in(words, self._tokens)
        is_token = token_ids.is_valid().to_numpy(zero_copy_only=False)
        merged_ids = to_lists(
            *replay_merges(self._merges, *from_binary(words.filter(~is_token)))
        )
        return _interleave_lists(is_token, token_ids.drop_null(), merged_ids)


def _interleave_lists(
    is_scalar: np.ndarray, scalars: pa.Array, lists: pa.ListArray
) -> pa.ListArray:
    """Return one list per row: the next scalar as a singleton list where `is_scalar`, otherwise the next list."""
    combined = pa.concat_arrays([to_lists(scalars, np.arange(len(scalars) + 1)), lists])
    return combined.take(
        np.where(is_scalar, np.cumsum(is_scalar), len(scalars) + np.cumsum(~is_scalar))
        - 1
    )
