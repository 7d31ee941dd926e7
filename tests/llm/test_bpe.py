"""Tests that BPE merge replay matches tiktoken's token IDs and that decoding round-trips the text."""

import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import chunks
from starmart.llm.arrays import from_binary, to_lists
from starmart.llm.bpe import BytePairCodec
from starmart.llm.chunks import SPLIT_PATTERN, ChunkEncoder, read_ids, unpack_ids
from starmart.llm.merge_replay import MergeTable, replay_merges
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
)

EDGE_CASE_CHARACTERS = "ast'dlZ09.,!é½日🙂   \n\t\r\x1c\x7f\u0085     　​́"


def build_tiktoken_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.from_rank_file(
        spark, get_tokenizer_path("byte_bpe_50k.tiktoken")
    )


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=6, max_size=30), min_size=1, max_size=10),
)
def test_merge_replay_matches_tiktoken_for_any_rank_order(tokens, words):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    actual = to_lists(
        *replay_merges(MergeTable.of(ranks), *from_binary(pa.array(words)))
    )
    assert actual.to_pylist() == list(
        map(build_tiktoken_encoder(ranks).encode_ordinary, words)
    )


def test_chunking_preserves_regex_matches_when_cache_is_full(monkeypatch):
    def get_match_lengths(texts):
        return [
            [len(match) for match in regex.findall(SPLIT_PATTERN, text)]
            for text in texts
        ]

    monkeypatch.setattr(chunks, "_MEMORY_BYTES", 500)
    encoder = ChunkEncoder(
        lambda batch: pa.array(
            get_match_lengths(batch.cast(pa.string()).to_pylist()), pa.list_(pa.int32())
        )
    )
    rng = random.Random(11)
    for _ in range(20):
        texts = [
            "".join(rng.choices(EDGE_CASE_CHARACTERS, k=rng.randrange(30)))
            for _ in range(200)
        ]
        assert to_lists(
            *read_ids(encoder.encode(pa.array(texts)))
        ).to_pylist() == get_match_lengths(texts)


def test_encoding_matches_tiktoken_and_round_trips(spark, codec):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        "the" * 3_000,
    ]
    texts += ["".join(rng.choices(EDGE_CASE_CHARACTERS, k=60)) for _ in range(300)]
    lines = Path(get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    reference_encoder = build_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )

    ids = codec.encode("text")
    actual = (
        documents(spark, enumerate(texts))
        .select(unpack_ids(ids), codec.decode(ids).cast("string"))
        .collect()
    )
    assert actual == [
        (reference_encoder.encode_ordinary(text or ""), text or "") for text in texts
    ]


def test_handles_unknown_ids_nulls_and_empty_input(spark, codec):
    ids_df = spark.createDataFrame(
        [(b"\x00\x00\x00\x00\xff\xff\xff\xff",), (None,)], "ids binary"
    )
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        b"!",
        b"",
    ]
    assert documents(spark, {}).select(codec.encode("text")).collect() == []
    assert documents(spark, {1: None}).select(codec.encode("text")).first()[0] == b""
