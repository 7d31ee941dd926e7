"""Spark session configuration, shared scratch storage and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import Folder

T = TypeVar("T")

_FIXED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

# Applied only if not already set by the cluster or the caller.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when a dimension's partitions are small enough, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# For small datasets on a single machine, where query planning and code generation dominate the run time.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_scratch_scope: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for warehouse loads. These settings never affect results."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**_FIXED_SETTINGS, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a scratch folder accessible to all executors. It is deleted when its scope or the application exits."""
    folder = (
        Folder.at(spark, _shared_scratch_root(spark)) / f"{label}-{uuid.uuid4().hex}"
    )
    scope = _scratch_scope.get()
    folder.create(temporary=scope is None)
    if scope is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they don't accumulate in long-running jobs."""
    created_folders: list[Folder] = []
    token = _scratch_scope.set(created_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in created_folders:
            folder.remove()


def _shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_folder = Folder.at(spark, tempfile.mkdtemp(prefix="starmart-"))
    temp_folder.create(temporary=True)
    sc.setCheckpointDir(str(temp_folder))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, so they are computed only once.

    The result survives executor loss, has a truncated lineage and has accurate size statistics.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession, "rows") / "data")


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = scratch_folder(spark, "passes")
        self._count = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state. The previous checkpoint is deleted and can no longer be read."""
        self._count += 1
        checkpointed_df = _write_and_read(rows, self._folder / str(self._count))
        if self._count > 1:
            (self._folder / str(self._count - 1)).remove()
        return checkpointed_df


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Return the same rows with a barrier that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the column expressions it references,
    so expensive expressions are evaluated repeatedly. It cannot do this through a generator.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions in parallel. An exception is raised only after all tasks have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
