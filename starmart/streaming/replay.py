"""Replay stored tables through a streaming job to backfill it or test restart recovery."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql.streaming import StreamingQuery

from starmart.runtime import run_in_parallel, scratch_folder
from starmart.sources.catalog import Sources
from starmart.streaming.runner import read_stream


def replay(
    sources: Sources,
    batch_filters: Mapping[str, Sequence[Column]],
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Replay sources in batches, starting the job and running it to completion after each batch lands.

    `batch_filters` maps each source name to one filter per batch. All sources must have the same
    number of filters. `start_query` receives one stream per source, in the mapping's order.
    """
    spark = sources.spark
    replay_dir = scratch_folder(spark, "replay")
    pending_dir = replay_dir / "pending"
    landing_dir = replay_dir / "landing"
    batches = [
        dict(zip(batch_filters, conditions))
        for conditions in zip(*batch_filters.values(), strict=True)
    ]

    def stage_batch(name: str, index: int) -> None:
        sources.read(name).where(batches[index][name]).write.parquet(
            str(pending_dir / f"{name}/{index}")
        )
        (landing_dir / name).create()

    run_in_parallel(
        spark,
        [
            partial(stage_batch, name, index)
            for index, batch in enumerate(batches)
            for name in batch
        ],
    )
    for index, batch in enumerate(batches):
        for name in batch:
            (pending_dir / f"{name}/{index}").move_to(landing_dir / f"{name}/{index}")
        start_query(
            *(read_stream(spark, name, str(landing_dir / name)) for name in batch)
        ).awaitTermination()
