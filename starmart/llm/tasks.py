"""Helpers for running NumPy and Arrow code in Spark tasks, on blocks of text that fit in worker memory."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import Context
from functools import cache
from importlib.resources import files
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.runtime import (
    IterationCheckpointer,
    scratch_folder,
    scratch_scope,
    settings,
)

BLOCK_BYTES = 2 * 2**20

# Per-row overhead, so that a block of empty texts is also bounded in size.
_ROW_BYTES = 256
_RELEASE_EVERY_BYTES = 7 * 2**20


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices containing one text plus at most `block_bytes` more. Texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    block_starts = np.flatnonzero(
        np.diff(end_offsets // block_bytes, prepend=-1)
    ).tolist()
    last_release_offset = 0
    for start, stop in pairwise([*block_starts, len(texts)]):
        yield slice(start, stop)
        if end_offsets[
            stop - 1
        ] - last_release_offset > _RELEASE_EVERY_BYTES or stop == len(texts):
            last_release_offset = end_offsets[stop - 1]
            _release_memory()


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that takes an Arrow array and returns one result per value."""

    def process_batch(values: pa.Array) -> pa.Array:
        return func(values)

    _ship_library(SparkSession.active().sparkContext)
    return F.arrow_udf(process_batch, return_type)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that takes a block of texts and returns one result per text."""

    def process_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in blocks(texts, block_bytes)]
        )

    return make_batch_udf(process_blocks, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` once per partition to an iterator of its record batches."""
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_text_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to blocks of rows sized by their `text` column."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[block]) for batch in batches for block in blocks(batch["text"])
        )

    return map_batches(df, process_blocks, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller must choose keys that bound the group size."""

    def process_group(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.nbytes > BLOCK_BYTES:
            _release_memory()
        return result

    _ship_library(df.sparkSession.sparkContext)
    return df.groupBy(*keys).applyInArrow(process_group, schema)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage and immediately clean up its upstream shuffle files."""
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate data it stored."""
    checkpointer = IterationCheckpointer(spark)
    with scratch_scope(), settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return checkpointer.advance(compute())


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and allocators would retain each task's peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


@cache
def _ship_library(context: SparkContext) -> None:
    """Make the library importable on the executors, unless it was already loaded from an archive."""
    package = files("starmart")
    if not isinstance(package, Path):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    # Executors that join later fetch the archive too, so it must outlive the current scratch scope.
    folder = Context().run(scratch_folder, SparkSession.active(), "library")
    folder.write_bytes("starmart-tasks.zip", buffer.getvalue())
    context.addPyFile(str(folder / "starmart-tasks.zip"))
