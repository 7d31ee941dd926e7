"""Tests that MinHash approximates Jaccard similarity and that the LSH band join matches brute force."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    find_similar_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_near_duplicates_brute_force,
    documents,
    generate_text,
    collect_unique_rows,
    shingles_of,
)


def test_fingerprint_similarity_approximates_full_text_jaccard(spark):
    rng = random.Random(16)
    original = generate_text(rng, 60_000)
    variants = [
        original[: len(original) * tenths // 10]
        + generate_text(rng, 6_000 * (10 - tenths))
        for tenths in (0, 3, 5, 9, 10)
    ]
    pairs_df = spark.createDataFrame(
        [(original, variant) for variant in variants], "first string, second string"
    )
    actual = pairs_df.select(
        fingerprint_similarity(fingerprint("first", 512), fingerprint("second", 512))
    ).collect()
    original_shingles = shingles_of(original)
    expected = [
        len(original_shingles & shingles) / len(original_shingles | shingles)
        for shingles in map(shingles_of, variants)
    ]
    assert [row[0] for row in actual] == pytest.approx(expected, abs=0.07)


def test_fingerprints_match_iff_shingle_sets_match(spark):
    texts = [*EDGE_CASE_TEXTS, "WORD\n", *reversed(EDGE_CASE_TEXTS)]
    fingerprints = [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(F.hex(fingerprint("text")))
        .collect()
    ]
    shingle_sets = [shingles_of(text) for text in texts]
    assert [fingerprints.index(value) for value in fingerprints] == [
        shingle_sets.index(shingles) for shingles in shingle_sets
    ]


def test_similarity_is_null_for_null_fingerprints_or_mismatched_lengths(spark):
    rows = [
        (b"abcdefgh", b"abcdefgX"),
        (None, b"abcd"),
        (b"abcd", b"abcdefgh"),
        (None, None),
    ]
    actual = (
        spark.createDataFrame(rows, "a binary, b binary")
        .select(fingerprint_similarity("a", "b"))
        .collect()
    )
    assert [row[0] for row in actual] == [0.5, None, None, None]


def test_lsh_band_join_clusters_match_brute_force(spark):
    rng = random.Random(17)
    originals = [generate_text(rng, 120) for _ in range(12)]
    texts = dict(
        enumerate(
            [
                *(text[: rng.randrange(300, 900)] for text in originals * 6),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    result_df = find_similar_documents(
        documents(spark, [*texts.items(), (0, texts[0]), (None, texts[0])])
    )
    assert collect_unique_rows(result_df) == find_near_duplicates_brute_force(
        texts, "0.8"
    )


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, {}).select(fingerprint("text")).collect() == []
    assert find_similar_documents(documents(spark, {})).collect() == []
