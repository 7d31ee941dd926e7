"""Exact top-k search by inner product, as a Voronoi kNN join.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012):

1. Partition queries and data into Voronoi cells by nearest pivot.
2. Use small per-cell summaries to compute a lower bound on each query cell's top-k scores.
3. Group neighbouring query cells, and replicate a vector only to groups where it could meet that bound.
4. Search each group in tiles of bounded size, then merge the per-tile top-k results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    from_lists,
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    run_offsets,
    to_lists,
)
from starmart.llm.documents import deduplicate_by_id
from starmart.llm.sampling import bottom_k_sample
from starmart.llm.tasks import map_batches, map_groups, stored
from starmart.llm.voronoi import (
    Cones,
    choose_pivots,
    normalize_vectors,
    nearest_axes,
    nearest_pivots,
    score_lower_bounds,
)

_SAMPLE_PER_PIVOT = 8
_ROWS_PER_BATCH = 256
_SCORES_PER_BATCH = 2**21


@dataclass(frozen=True)
class TilingConfig:
    """Limits on summary size and per-task workload. These settings never affect the results."""

    max_pivots: int = 1024
    queries_per_tile: int = 8192
    vectors_per_tile: int = 16384


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to floor(scale * x).

    Returns null if the vector is null or has a null or non-finite component.
    """

    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    return F.when(
        F.forall(embedding, is_finite),
        F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Self-matches (same id)
    are excluded, and ties are broken by ascending id. A query with fewer than `k` candidates returns
    fewer rows. Null vectors and vectors with a null component are dropped, and shorter ones are
    zero-padded. Null and duplicate ids are handled by `deduplicate_by_id`. Scores are clamped to int64.
    """
    spark = vectors.sparkSession
    queries = _filter_valid_vectors(queries)
    data = _filter_valid_vectors(vectors)
    num_vectors, width = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not num_vectors:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    # The sample, summaries and broadcasts stay small: only a few vectors per pivot.
    num_cells = min(math.isqrt(num_vectors), tiling.max_pivots)
    sample = bottom_k_sample(
        data, "id", num_cells * _SAMPLE_PER_PIVOT, num_vectors
    ).toArrow()
    pivots = choose_pivots(_to_matrix(sample["vector"], width).astype(float), num_cells)
    data = stored(
        _map_vectors(data, _assign_data_cells, pivots, "cell long, distance double")
    )
    distance_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy("distance", "id")
    )
    pivot_neighbours = _to_matrix(
        data.withColumn("place", distance_rank)
        .where(F.col("place") <= k + 1)
        .toArrow()["vector"],
        width,
    )
    summaries = pivots, pivot_neighbours.astype(float), k + 1
    queries = stored(
        _map_vectors(
            queries,
            _assign_query_cells,
            summaries,
            "cell long, angle double, floor double",
        )
    )

    routes = _plan_routes(queries, data, pivots, tiling)
    routed_queries = _map_vectors(queries, _route_queries, routes, "tile array<long>")
    routed_data = _map_vectors(data, _route_data, routes, "tile array<long>")
    tiles = routed_queries.withColumn("is_query", F.lit(True)).unionByName(
        routed_data.withColumn("is_query", F.lit(False))
    )
    tiles = tiles.withColumn("tile", F.explode("tile"))
    candidates = map_groups(
        tiles,
        ["tile"],
        partial(_search_tile, k=k, width=width),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.where(F.forall("vector", lambda value: value.isNotNull()))
    return deduplicate_by_id(
        valid_vectors.select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("vector").cast("array<long>"),
        )
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each to `width` components.

    Truncation is safe because the extra components would be multiplied by zero.
    """
    values, offsets = from_lists(vectors)
    sizes = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = values[
        concat_ranges(offsets[:-1], sizes)
    ]
    return matrix


def _map_vectors(
    rows: DataFrame, func: Callable, summaries: object, extra_schema: str
) -> DataFrame:
    """Return `id`, `vector` and the columns that `func` computes from each small batch and the broadcast summaries."""

    def process_batches(
        batches: Iterator[pa.RecordBatch], summaries_bc: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch[start : start + _ROWS_PER_BATCH]
                yield pa.record_batch(
                    {"id": chunk["id"], "vector": chunk["vector"]}
                    | func(chunk, summaries_bc.value)
                )

    summaries_bc = rows.sparkSession.sparkContext.broadcast(summaries)
    return map_batches(
        rows,
        partial(process_batches, summaries_bc=summaries_bc),
        f"id long, vector array<long>, {extra_schema}",
    )


def _assign_data_cells(rows: pa.RecordBatch, pivots: np.ndarray) -> dict:
    cells, distances = nearest_pivots(
        _to_matrix(rows["vector"], pivots.shape[1]).astype(float), pivots
    )
    return {"cell": cells, "distance": distances}


def _assign_query_cells(
    rows: pa.RecordBatch, summaries: tuple[np.ndarray, np.ndarray, int]
) -> dict:
    pivots, pivot_neighbours, rank = summaries
    queries = _to_matrix(rows["vector"], pivots.shape[1]).astype(float)
    cells, angles = nearest_axes(queries, pivots)
    return {
        "cell": cells,
        "angle": angles,
        "floor": score_lower_bounds(queries, pivot_neighbours, rank),
    }


@dataclass(frozen=True)
class _RoutingPlan:
    """Groups of consecutive query cells, each with a tile grid that splits queries by row and data by column."""

    cones: Cones
    cells: np.ndarray
    group_offsets: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @property
    def first_tiles(self) -> np.ndarray:
        return sizes_to_offsets(self.rows * self.columns)


def _plan_routes(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, tiling: TilingConfig
) -> _RoutingPlan:
    def collect_cell_stats(rows: DataFrame, *aggregates: Column) -> list[np.ndarray]:
        summaries = (
            rows.groupBy("cell")
            .agg(F.count("*"), *aggregates)
            .toArrow()
            .sort_by("cell")
        )
        return [column.to_numpy() for column in summaries.columns]

    query_cells, query_counts, angles, lower_bounds = collect_cell_stats(
        queries, F.max("angle"), F.min("floor")
    )
    data_cells, vector_counts, radii = collect_cell_stats(data, F.max("distance"))
    cones = Cones(normalize_vectors(pivots[query_cells]), angles, lower_bounds)
    group_offsets = run_offsets(_group_cells(query_counts, tiling.queries_per_tile))
    candidate_counts = vector_counts @ np.logical_or.reduceat(
        cones.need(pivots[data_cells], radii), group_offsets[:-1], axis=1
    )
    grid_rows = -(
        -np.add.reduceat(query_counts, group_offsets[:-1]) // tiling.queries_per_tile
    )
    return _RoutingPlan(
        cones,
        query_cells,
        group_offsets,
        grid_rows,
        candidate_counts // tiling.vectors_per_tile + 1,
    )


def _group_cells(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign group ids to consecutive cells, filling each group up to `capacity`. An oversized cell gets its own group."""
    group_ids, group_id, group_size = [], 0, 0
    for size in sizes.tolist():
        group_id, group_size = (
            (group_id, group_size + size)
            if group_size + size <= capacity
            else (group_id + 1, size)
        )
        group_ids.append(group_id)
    return np.array(group_ids)


def _hash_to_buckets(ids: np.ndarray, num_buckets: np.ndarray) -> np.ndarray:
    return (mix64(ids.view(np.uint64)) >> 1).astype(np.int64) % num_buckets


def _route_queries(rows: pa.RecordBatch, routes: _RoutingPlan) -> dict:
    """Route each query to all tiles in one row of its group's grid."""
    group_ids = (
        np.searchsorted(
            routes.cells[routes.group_offsets[:-1]],
            rows["cell"].to_numpy(),
            side="right",
        )
        - 1
    )
    grid_columns = routes.columns[group_ids]
    first_tiles = (
        routes.first_tiles[group_ids]
        + _hash_to_buckets(rows["id"].to_numpy(), routes.rows[group_ids]) * grid_columns
    )
    return {
        "tile": to_lists(
            concat_ranges(first_tiles, grid_columns), sizes_to_offsets(grid_columns)
        )
    }


def _route_data(rows: pa.RecordBatch, routes: _RoutingPlan) -> dict:
    """Route each vector to all tiles in one grid column of every group for which it is a candidate."""
    vectors = _to_matrix(rows["vector"], routes.cones.axes.shape[1]).astype(float)
    cell_mask = routes.cones.need(vectors, np.zeros(len(vectors)))
    group_mask = np.logical_or.reduceat(cell_mask, routes.group_offsets[:-1], axis=1)
    vector_indices, group_ids = np.nonzero(group_mask)
    grid_rows = routes.rows[group_ids]
    grid_columns = routes.columns[group_ids]
    first_tiles = routes.first_tiles[group_ids] + _hash_to_buckets(
        rows["id"].to_numpy()[vector_indices], grid_columns
    )
    pair_indices = sizes_to_row_indices(grid_rows)
    tiles = (
        first_tiles[pair_indices]
        + concat_ranges(np.zeros_like(grid_rows), grid_rows)
        * grid_columns[pair_indices]
    )
    return {"tile": to_lists(tiles, sizes_to_offsets(group_mask @ routes.rows))}


def _search_tile(tile: pa.Table, k: int, width: int) -> pa.Table:
    is_query = tile["is_query"].to_numpy()
    queries = tile.filter(is_query)
    data = tile.filter(~is_query).sort_by("id")
    vector_ids = data["id"].to_numpy()
    vectors = _to_matrix(data["vector"], width)
    results = [np.empty((3, 0), np.int64)]
    batch_size = _SCORES_PER_BATCH // max(len(data), 1) + 1
    for start in range(0, len(queries) if len(data) else 0, batch_size):
        batch = queries[start : start + batch_size]
        query_ids = batch["id"].to_numpy()
        scores = _inner_products(_to_matrix(batch["vector"], width), vectors)
        query_indices, vector_indices = np.nonzero(_top_k_mask(scores, k + 1))
        candidates = np.stack(
            [
                query_ids[query_indices],
                vector_ids[vector_indices],
                scores[query_indices, vector_indices],
            ]
        )
        results.append(candidates[:, candidates[0] != candidates[1]])
    return pa.table(
        dict(zip(("query_id", "vec_id", "score"), np.concatenate(results, axis=1)))
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floating point only when no rounding can occur."""
    float_queries = queries.astype(float)
    float_vectors = vectors.astype(float)
    if (
        np.linalg.norm(float_queries, axis=1).max()
        * np.linalg.norm(float_vectors, axis=1).max()
        < 2**52
    ):
        return (float_queries @ float_vectors.T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(-(2**63), 2**63 - 1)
        .astype(np.int64)
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest scores in each row, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
