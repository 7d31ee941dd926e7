"""Read a landing directory as a stream and process each micro-batch exactly once."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.skew import scan_partition_bytes
from starmart.runtime import scratch_scope, settings
from starmart.sources.schemas import SCHEMAS
from starmart.sources.warehouse import Transaction, Warehouse

_TASKS_PER_CORE = 4
# Use RocksDB because state that is never evicted can outgrow the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, source_name: str, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `folder` using the declared schema of `source_name`.

    A backlog is processed in micro-batches of `batch_bytes`, sized by default for a few scan tasks per core.
    """
    batch_bytes = (
        batch_bytes
        or _TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism
        * scan_partition_bytes(spark)
    )
    reader = spark.readStream.schema(SCHEMAS[source_name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(folder)


def configure_state_stores(
    spark: SparkSession, num_partitions: int | None, on_disk: bool = False
) -> AbstractContextManager:
    """Configure state stores for jobs started in this context, with one partition per core by default.

    These settings are checkpointed on a job's first run and cannot be changed afterwards.
    """
    partition_conf = {
        "spark.sql.shuffle.partitions": str(
            num_partitions or spark.sparkContext.defaultParallelism
        )
    }
    return settings(
        spark, partition_conf | (_ROCKSDB_STATE_SETTINGS if on_disk else {})
    )


def start_job(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a job with trigger interval `every` (e.g. "1 minute"), or an available-now trigger if omitted.

    Spark retries a micro-batch that was interrupted before being checkpointed. The batch ID is
    committed in the same transaction as the batch's writes, so retries are idempotent.
    """
    last_batch_key = f"stream.{name}.last_batch"
    checkpoint = warehouse.root / "_checkpoints" / name
    if last_batch_key in warehouse.snapshot().marks and not checkpoint.exists():
        raise RuntimeError(
            f"{checkpoint} is missing, so {name} cannot tell new rows from loaded ones"
        )

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.transaction() as txn:
            if batch_id <= txn.marks.get(last_batch_key, -1):
                # Stateful operators update their state only when their output is consumed.
                batch.write.format("noop").mode("append").save()
            else:
                apply_batch(txn, batch)
                txn.marks[last_batch_key] = batch_id

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(apply_batch_once)
        .start()
    )
