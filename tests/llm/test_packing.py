"""Tests that sequence packing preserves all tokens, respects the length limit and is near-optimal."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.chunks import unpack_ids
from starmart.llm.packing import assemble_sequences, split_documents, pack_pieces
from starmart.llm.packing_plan import plan_sequences
from starmart.llm.tokenizer_files import token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

TOKEN_SCHEMA = "doc_id long, ids binary"


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 50)))
def test_plan_assigns_each_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for layout, num_sequences in plan_sequences(histogram, 30).items():
        assert 0 < sum(layout) <= 30
        assigned_counts.update(layout * num_sequences)
    assert assigned_counts == histogram


def test_exact_fit_outperforms_plain_best_fit():
    # Best fit alone would pack 5 with 4 and need three sequences.
    assert plan_sequences(Counter([5, 4, 3, 3, 3, 2]), 10).total() == 2
    assert plan_sequences({6: 1, 2: 3}, 12) == {(6, 2, 2, 2): 1}


@pytest.mark.parametrize("scale", [1, 10**6])
def test_plan_is_near_optimal_for_realistic_lengths(scale):
    lengths = np.random.default_rng(4).lognormal(5, 1, 20_000).astype(int) % 512 + 1
    plan = plan_sequences(
        {length: count * scale for length, count in Counter(lengths.tolist()).items()},
        512,
    )
    assert plan.total() <= 1.001 * scale * lengths.sum() / 512 + 1


def test_packed_sequences_preserve_document_tokens(spark):
    sizes = [0, 15, 16, 31, 32, 500, *[4] * 60, *range(1, 30)]
    tokens = {
        doc_id: list(range(100 * doc_id + 1, 100 * doc_id + 1 + size))
        for doc_id, size in enumerate(sizes)
    }
    rows = [(doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in tokens.items()]
    pieces_df = split_documents(
        with_conflicting_columns(
            spark.createDataFrame([*rows, rows[1], (None, None)], TOKEN_SCHEMA)
        ),
        16,
    )
    pieces_df = with_conflicting_columns(pieces_df.withColumnRenamed("start", "begin"))
    packed_df = pack_pieces(pieces_df, 16, pieces_per_lane=7)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]

    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", unpack_ids("ids")).collect()
    )
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.begin,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )
    expected = Counter()
    for doc_id, ids in [*tokens.items(), (1, tokens[1]), (None, [])]:
        for piece, stop in enumerate(range(len(ids) % 16 + 1, len(ids) + 2, 16)):
            expected[
                doc_id,
                piece,
                max(stop - 16, 0),
                tuple([*ids, 0][max(stop - 16, 0) : stop]),
            ] += 1
    total_tokens = sum(len(piece[3]) for piece in expected.elements())
    assert actual == expected
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 16
    )
    # Fekete-Schepers lower bound: with the piece weights below, each sequence has a total weight of at most 12.
    lengths = [len(piece[3]) for piece in expected.elements()]
    assert len(sequences) == -(
        -sum(length // 4 * (4 if length % 4 else 3) for length in lengths) // 12
    )


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    pieces_df = spark.createDataFrame(
        [(None, 9), (0, 9), (17, 9), (3, 9)], "length int, offset int"
    )
    actual = pack_pieces(pieces_df, 16).sort("length").collect()
    assert actual == [(None, None, None), (0, None, None), (3, 0, 0), (17, None, None)]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(split_documents(spark.createDataFrame([], TOKEN_SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(5), 20_000)]
    result_df = documents(spark, enumerate(texts)).select(
        unpack_ids(token_ids(spark, get_tokenizer_path(name), "text"))
    )
    assert result_df.collect() == [
        (tokenizer.encode(text or "", add_special_tokens=False).ids,) for text in texts
    ]
