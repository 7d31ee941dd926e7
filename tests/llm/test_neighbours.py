"""Tests that the Voronoi k-NN join returns exactly the same neighbours as brute force."""

import math
from operator import mul

import numpy as np

from starmart.llm.neighbours import TilingConfig, quantize, top_k_neighbours
from starmart.llm.voronoi import (
    Cones,
    choose_pivots,
    normalize_vectors,
    nearest_axes,
    score_lower_bounds,
)
from tests.llm.support import collect_unique_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_TILES = TilingConfig(max_pivots=12, queries_per_tile=9, vectors_per_tile=70)


def create_vectors_df(spark, vectors):
    return with_conflicting_columns(
        spark.createDataFrame(list(vectors), VECTOR_SCHEMA).coalesce(2)
    )


def find_top_k_brute_force(queries: dict, vectors: dict, k: int) -> set[tuple]:
    neighbours = set()
    for query_id, query in queries.items():
        scored = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        neighbours |= {
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        }
    return neighbours


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(9)
    return (
        rng.normal(0, 300, (8, 6))[rng.integers(0, 8, count)]
        + rng.normal(0, 15, (count, 6))
    ).astype(int)


def test_top_k_matches_brute_force_with_clusters_ties_and_skew(spark):
    rows = generate_clustered_vectors(400).tolist()
    vectors = dict(
        enumerate(
            [*rows, *[rows[0]] * 200, [0] * 6, [], [900], [1] * 9, [2**27 + 1] * 6],
            start=-50,
        )
    )
    queries = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vec_id % 10 == 0 or vec_id >= 550
    } | {999: [-5] * 12}
    result_df = top_k_neighbours(
        create_vectors_df(spark, queries.items()),
        create_vectors_df(spark, vectors.items()),
        5,
        SMALL_TILES,
    )
    assert collect_unique_rows(result_df) == find_top_k_brute_force(queries, vectors, 5)


def test_bounds_prune_most_clustered_vectors():
    vectors = normalize_vectors(generate_clustered_vectors(2_000).astype(float))
    pivots = choose_pivots(vectors[:300], 24)
    cells, angles = nearest_axes(vectors, pivots)
    in_cell = cells == cells[0]
    lower_bounds = score_lower_bounds(vectors[in_cell], vectors[:300], 6)
    cone = Cones(
        normalize_vectors(pivots[cells[:1]]),
        angles[in_cell].max(keepdims=True),
        lower_bounds.min(keepdims=True),
    )
    is_candidate = cone.need(vectors, np.zeros(len(vectors)))[:, 0]
    assert is_candidate.mean() < 0.3
    assert is_candidate[np.argsort(vectors[in_cell] @ vectors.T)[:, -6:]].all()


def test_handles_small_inputs_nulls_and_duplicates(spark):
    vectors_df = create_vectors_df(
        spark,
        [
            (1, [1, 2]),
            (1, [1, 2]),
            (2, [3, -4]),
            (3, None),
            (4, [1, None]),
            (None, [9, 9]),
        ],
    )
    assert collect_unique_rows(top_k_neighbours(vectors_df, vectors_df)) == {
        (1, 1, 2, -5),
        (2, 1, 1, -5),
    }
    assert top_k_neighbours(vectors_df.limit(0), vectors_df).collect() == []
    assert top_k_neighbours(vectors_df, vectors_df.limit(0)).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    result_df = spark.createDataFrame(
        [(vector,) for vector in embeddings], "values array<float>"
    ).select(quantize("values"))
    assert [row[0] for row in result_df.collect()] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]
