"""Text encoding with a tokenizer file from the Hugging Face `tokenizers` library."""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from starmart.llm.arrays import from_binary, sizes_to_offsets, to_binary, to_lists
from starmart.llm.chunks import ENCODING_BLOCK_BYTES, ID_TYPE, ChunkEncoder
from starmart.llm.tasks import make_text_udf
from starmart.sources.files import read_text

_CHUNKS_PER_CALL = 512


def token_ids(spark: SparkSession, tokenizer_path: str, text: Column | str) -> Column:
    """Encode the full text as packed token ids. Null text yields no tokens.

    Special tokens are not added, and any that appear in the input are encoded as plain text.
    """
    tokenizer = _FileTokenizer(read_text(spark, tokenizer_path))
    encoder = (
        ChunkEncoder(tokenizer.encode_chunks)
        if tokenizer.is_plain_byte_level()
        else tokenizer
    )
    # The broadcast size depends on the vocabulary, not the corpus.
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    return make_text_udf(
        lambda texts: broadcast_encoder.value.encode(texts),
        "binary",
        ENCODING_BLOCK_BYTES,
    )(text)


class _FileTokenizer:
    def __init__(self, definition: str) -> None:
        self._definition = definition

    def is_plain_byte_level(self) -> bool:
        """Return whether only standard byte-level splitting precedes the merges, so chunks encode independently."""
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["model"].get("continuing_subword_prefix")
            and not config["model"].get("end_of_word_suffix")
            and all(token["special"] for token in config["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        rows = [np.array(self._ids(text or ""), ID_TYPE) for text in texts.to_pylist()]
        return to_binary(
            np.concatenate(rows), sizes_to_offsets(np.array([len(row) for row in rows]))
        )

    def encode_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Encode chunks in batches, then map the tokens back to their chunks by byte offset."""
        words = chunks.cast(pa.string())
        batches = (
            words[i : i + _CHUNKS_PER_CALL].to_pylist()
            for i in range(0, len(words), _CHUNKS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.int32)
        return to_lists(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), from_binary(chunks)[1]
            ),
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text], isinstance(text, list), add_special_tokens=False
        )[0].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes
