"""Tests that the FM-index and substring deduplication match brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.arrays import sizes_to_offsets
from starmart.llm.fm_index import FMIndex
from starmart.llm.substrings import remove_repeated_spans, find_repeated_spans
from starmart.llm.wavelet_tree import WaveletTree
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words


def trim_duplicate_substrings_brute_force(texts: dict, window: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        results[doc_id] = (
            [word for index, word in enumerate(words) if index not in removed],
            len(words),
            len(removed),
        )
        seen.update(ngrams)
    return results


def trimmed(df) -> dict:
    return {
        row.doc_id: (split_words(row.text), row.n_words, row.n_removed)
        for row in df.collect()
    }


def test_wavelet_tree_answers_rank_queries_and_compresses():
    rng = np.random.default_rng(6)
    _, symbols, counts = np.unique(
        rng.zipf(1.5, 50_000), return_inverse=True, return_counts=True
    )
    symbols = np.argsort(np.argsort(-counts))[symbols]
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 200)
    positions = rng.integers(0, 50_001, (1, 200))
    expected = [
        (symbols < symbol).sum() + (symbols[:pos] == symbol).sum()
        for symbol, pos in zip(query_symbols, positions[0])
    ]
    assert tree.sorted_positions(query_symbols, positions)[0].tolist() == expected
    assert tree.sequence_bytes < symbols.astype(np.uint16).nbytes * 0.75


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=25), min_size=1, max_size=8))
def test_matching_statistics_against_earlier_sequences(texts):
    symbols = np.unique(np.array(list("".join(texts))), return_inverse=True)[1]
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    expected = [
        sum(
            any(text[start:stop] in earlier for earlier in texts[:index])
            for stop in range(start + 1, len(text) + 1)
        )
        for index, text in enumerate(texts)
        for start in range(len(text))
    ]
    assert (
        FMIndex(symbols, offsets)
        .matching_statistics(symbols, offsets, np.arange(len(texts)))
        .tolist()
        == expected
    )


def test_deduplicates_documents_passages_and_boilerplate_across_shards(
    spark, as_if_large
):
    rng = random.Random(7)
    boilerplate = generate_text(rng, 15)
    original = generate_text(rng, 3_000)
    passage = generate_text(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original,
        original.replace(" ", "\n"),
        original.upper(),
        f"{passage} {passage}",
    ]
    texts += [
        f"{generate_text(rng, 20)} {boilerplate} {generate_text(rng, 20)}"
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(rng, 5)} {' '.join(original.split()[50 * size :][:size])} end"
        for size in range(10, 30)
    ]
    texts = dict(zip(rng.sample(range(-100, 100), len(texts)), texts))
    assert trimmed(
        remove_repeated_spans(documents(spark, texts), shard_words=300)
    ) == trim_duplicate_substrings_brute_force(texts, 13)


@pytest.mark.parametrize("window", [1, 8])
def test_matches_brute_force_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(20))) for doc_id in range(60)
    }
    assert trimmed(
        remove_repeated_spans(documents(spark, texts), window)
    ) == trim_duplicate_substrings_brute_force(texts, window)


def test_preserves_whitespace_and_deduplicates_ids(spark):
    rows = [
        (1, " a b\tc "),
        (1, " a b\tc "),
        (None, "x y z"),
        (2, "x\n\na  b c\ny z\n"),
        (2, None),
    ]
    actual = (
        remove_repeated_spans(documents(spark, rows), window=3).sort("doc_id").collect()
    )
    assert actual == [(1, " a b\tc ", 3, 0), (2, "x\n\ny z\n", 6, 3)]
    assert find_repeated_spans(documents(spark, rows), window=3).collect() == [
        (2, 1, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, {})).collect() == []
