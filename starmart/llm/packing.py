"""Pack tokenized documents into as few training sequences as possible, without unnecessary splits.

Only a histogram of piece lengths is collected to the driver. The resulting packing plan reserves a
slot for each piece, which executors look up by the piece's length and its rank within that length.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import sizes_to_offsets
from starmart.llm.chunks import ID_TYPE, count_ids
from starmart.llm.packing_plan import Layout, plan_sequences
from starmart.llm.tasks import make_batch_udf, stored
from starmart.operators.skew import shuffle_partitions
from starmart.runtime import with_pushdown_barrier

SEQUENCE_LENGTH = 2048


def split_documents(
    documents: DataFrame, capacity: int = SEQUENCE_LENGTH, end_id: int | None = 0
) -> DataFrame:
    """Append `end_id` to each document (`doc_id`, packed `ids`) and split those longer than `capacity`.

    The first piece holds the remainder and the others are full. Returns `doc_id`, a zero-based `piece`
    index, the `start` offset in the document, `length` and `ids`. Null `ids` are treated as empty, and a
    document with no tokens yields no pieces. Null and duplicate document ids are passed through; other
    columns are ignored.
    """
    eos_bytes = np.array([] if end_id is None else [end_id], ID_TYPE).tobytes()
    ids_with_eos = F.concat(F.coalesce("ids", F.lit(b"")), F.lit(eos_bytes))
    terminated_docs = with_pushdown_barrier(
        documents.select("doc_id", ids_with_eos.alias("ids"))
    )
    num_tokens = count_ids("ids")
    piece = F.col("piece")
    stops = F.when(
        num_tokens > 0,
        F.sequence((num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity)),
    )
    length = F.least(F.col("stop"), F.lit(capacity))
    start = F.col("stop") - length
    ids = F.substring(
        "ids",
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    return terminated_docs.select(
        "*", F.posexplode(stops).alias("piece", "stop")
    ).select(
        "doc_id", piece, start.alias("start"), length.alias("length"), ids.alias("ids")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pieces_per_lane: int = 200_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` based on its `length`. Pieces in a sequence are contiguous.

    All other columns are passed through, so drop the tokens first if only the layout is needed.
    Existing `sequence_id` and `offset` columns are overwritten. Pieces of equal length are assigned in
    input order, and duplicate rows get separate slots. Both new columns are null if the length is null
    or outside 1 to `capacity`.
    """
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("int")
    )
    row_id = F.monotonically_increasing_id()
    # Materialize to freeze the row ids, so that ranks stay the same across task retries.
    indexed_pieces = stored(
        pieces.select(
            length.alias("size"), row_id.alias("row"), F.struct("*").alias("piece")
        )
    )
    # Safe to collect: one row per length, so at most `capacity` + 1 rows.
    histogram = dict(indexed_pieces.groupBy("size").count().collect())
    plan = plan_sequences(
        {size: count for size, count in histogram.items() if size}, capacity
    )
    # Safe to broadcast: each layout at least halves the count of some length, so there are at most 64 * capacity layouts.
    index_bc = pieces.sparkSession.sparkContext.broadcast(
        _PlacementIndex.of(plan, capacity)
    )
    position = make_batch_udf(
        lambda ranked_pieces: index_bc.value.positions(ranked_pieces), "long"
    )(F.struct("size", "rank"))
    positioned_pieces = _rank_within_size(
        indexed_pieces, histogram, pieces_per_lane
    ).select("piece", position.alias("position"))
    passthrough_columns = [
        F.col("piece")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return positioned_pieces.select(
        *passthrough_columns,
        F.expr(f"position DIV {capacity} AS sequence_id"),
        (F.col("position") % capacity).alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: `sequence_id`, `length`, `ids`, `doc_ids` and their `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_size(
    df: DataFrame, histogram: Mapping[int, int], pieces_per_lane: int
) -> DataFrame:
    """Add a zero-based `rank` within each size. Frequent sizes are salted into buckets (`lane`) to avoid skew."""
    half_partition_size = sum(histogram.values()) // (2 * shuffle_partitions(df)) + 1
    pieces_per_lane = min(pieces_per_lane, half_partition_size)
    salt_counts = (
        histogram.get(size, 0) // pieces_per_lane + 1
        for size in range(max(histogram, default=0) + 1)
    )
    num_salts = F.expr(f"array({', '.join(map(str, salt_counts))})")[F.col("size")]
    df = df.withColumn("lane", F.pmod(F.xxhash64("row"), num_salts))
    running_count = F.sum("count").over(Window.partitionBy("size").orderBy("lane"))
    bucket_offsets = (
        df.groupBy("size", "lane")
        .count()
        .select("size", "lane", (running_count - F.col("count")).alias("first"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("size", "lane").orderBy("row")) - 1
    )
    return df.join(bucket_offsets, ["size", "lane"]).withColumn(
        "rank", F.col("first") + rank_in_bucket
    )


@dataclass(frozen=True)
class _PlacementIndex:
    """A run-length encoded packing plan, sorted by piece length.

    Each run is a group of equal-length pieces that repeats across consecutive sequences.
    """

    capacity: int
    lengths: np.ndarray
    first_positions: np.ndarray
    per_sequence: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, plan: Counter[Layout], capacity: int) -> Self:
        runs, sequence_id = [], 0
        for layout, num_sequences in plan.items():
            position = sequence_id * capacity
            for length, group in groupby(layout):
                count = len(list(group))
                runs.append((length, position, count, count * num_sequences))
                position += count * length
            sequence_id += num_sequences
        lengths, first_positions, per_sequence, slot_counts = (
            np.array(sorted(runs), np.int64).reshape(-1, 4).T
        )
        return cls(
            capacity,
            lengths,
            first_positions,
            per_sequence,
            sizes_to_offsets(slot_counts),
        )

    def positions(self, ranked_pieces: pa.StructArray) -> pa.Array:
        """Return each piece's start offset in the concatenation of all sequences."""
        sizes, ranks = (field.to_numpy() for field in ranked_pieces.flatten())
        is_valid = sizes > 0
        positions = np.zeros(len(sizes), np.int64)
        global_ranks = (
            self.offsets[np.searchsorted(self.lengths, sizes[is_valid])]
            + ranks[is_valid]
        )
        run = np.searchsorted(self.offsets, global_ranks, side="right") - 1
        sequence, slot = np.divmod(
            global_ranks - self.offsets[run], self.per_sequence[run]
        )
        positions[is_valid] = (
            self.first_positions[run]
            + sequence * self.capacity
            + slot * self.lengths[run]
        )
        return pa.array(positions, mask=~is_valid)
