"""Tests for SetSketch merging and estimation, and for near-duplicate clustering against brute force."""

import random

import numpy as np
import pytest

from starmart.llm.arrays import mix64, sizes_to_offsets
from starmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from starmart.llm.set_sketch import SetSketch
from starmart.llm.words import HashSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_near_duplicates_brute_force,
    documents,
    generate_text,
    collect_unique_rows,
)
from tests.support import bag


def compute_sketches(sketcher: SetSketch, *sets: range) -> np.ndarray:
    hashes = mix64(np.concatenate([np.array(members, np.uint64) for members in sets]))
    return sketcher.sketch(
        HashSets.of(
            hashes, sizes_to_offsets(np.array([len(members) for members in sets]))
        )
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_merged_sketches_equal_union_sketch():
    sketcher = SetSketch(1_024)
    first, second, singleton, empty = compute_sketches(
        sketcher, range(3_000), range(2_000, 9_000), range(1), range(0)
    )
    union = compute_sketches(sketcher, range(9_000))[0]
    assert (sketcher.merge(first, second) == union).all()
    assert singleton.all() and not empty.any()
    assert sketcher.estimate_size(np.stack([union, singleton])) == pytest.approx(
        [9_000, 1], rel=0.1
    )


def test_joint_estimate_approximates_jaccard_similarity():
    sketcher = SetSketch(1_024)
    other_sets = [range(1_000), range(900), range(333, 1_333), range(5_000, 5_100)]
    query_sketch, *other_sketches = compute_sketches(
        sketcher, range(1_000), *other_sets
    )
    estimator_args = (
        query_sketch,
        1_000,
        np.stack(other_sketches),
        np.array([len(members) for members in other_sets]),
    )
    assert sketcher.estimate_similarity(*estimator_args) == pytest.approx(
        [1, 0.9, 0.5, 0], abs=0.04
    )
    assert (
        sketcher.evidence_against(*estimator_args, threshold=0.85) > 14
    ).tolist() == [False, False, True, True]


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = [f"w{index}" for index in range(104)]
    texts = [
        " ".join(words),
        " ".join(words[:89]).upper(),
        " ".join(words[:77]),
        " ".join(words[16:]),
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "a b c",
                "A\tb  c",
                "a b",
                "É",
                "é",
            ]
        )
    )
    expected = find_near_duplicates_brute_force(texts, "0.85")
    assert {
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 73, 0, False),
        (3, 84, 3, True),
    } < expected
    assert (
        collect_unique_rows(near_duplicate_classes(documents(spark, texts), 0.85))
        == expected
    )


def test_large_cluster_split_into_blocks_matches_brute_force(spark, as_if_large):
    rng = random.Random(10)
    texts = [generate_text(rng, 200)] * 40
    for _ in range(160):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(1, 6)))
    texts += [generate_text(rng, 30) for _ in range(30)] + [
        long_text := generate_text(rng, 30_000),
        apply_random_edits(rng, long_text, 50),
    ]
    texts = dict(zip(rng.sample(range(1_000), len(texts)), texts))
    result_df = near_duplicate_classes(documents(spark, texts), block_shingles=25_000)
    assert collect_unique_rows(result_df) == find_near_duplicates_brute_force(
        texts, "0.8"
    )


def test_deduplication_preserves_columns_and_null_id_rows(spark):
    documents_df = documents(
        spark,
        [(2, "same"), (1, "same"), (1, "same"), (None, "same"), (3, None), (4, None)],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert bag(deduplicated_df, "doc_id") == {(1,): 2, (None,): 1, (3,): 1, (4,): 1}


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, {})).collect() == []
