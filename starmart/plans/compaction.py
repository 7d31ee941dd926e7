"""Compaction of the small files that incremental and streaming loads write to a fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.warehouse import Snapshot, Warehouse
from starmart.star import FACT_SALES, in_months

TARGET_FILE_BYTES = 128 * 2**20


def files_by_month(snapshot: Snapshot, table_name: str = FACT_SALES) -> DataFrame:
    """Return the number of data `files` and their total `bytes` per `order_month`, using only the file listing."""
    reader = snapshot.spark.read.options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    month = (
        F.regexp_extract("path", r"/order_month=([^/]+)/[^/]+$", 1)
        .try_cast("int")
        .alias("order_month")
    )
    listing = reader.load(snapshot.locations(table_name), "binaryFile")
    return listing.groupBy(month).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_months(
    warehouse: Warehouse,
    table_name: str = FACT_SALES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list:
    """Compact the month partitions that have more files than their size requires, and return those months.

    Rows and watermarks are unchanged.
    """
    with warehouse.transaction() as txn:
        file_stats = files_by_month(txn, table_name).withColumn(
            "wanted", F.ceil(F.col("bytes") / target_bytes)
        )
        # Safe to collect: one row per month.
        target_file_counts = dict(
            file_stats.where("files > wanted").select("order_month", "wanted").collect()
        )
        if target_file_counts:
            facts = txn.read(table_name).where(in_months(list(target_file_counts)))
            repartitioned = _repartition_by_target_files(facts, target_file_counts)
            txn.replace_partitions(
                table_name,
                repartitioned,
                "order_month",
                target_file_counts,
                rebalance=False,
            )
    return list(target_file_counts)


def _repartition_by_target_files(
    facts: DataFrame, target_file_counts: dict[int | None, int]
) -> DataFrame:
    map_entries, num_partitions = [], 0
    for month, file_count in target_file_counts.items():
        map_entries.append(
            f"{-1 if month is None else month}, array({num_partitions}, {file_count})"
        )
        num_partitions += file_count
    offset_and_count = F.expr(
        f"map({', '.join(map_entries)})[coalesce(order_month, -1)]"
    )
    return facts.repartitionById(
        num_partitions,
        offset_and_count[0] + F.pmod(F.hash(*facts.columns), offset_and_count[1]),
    )
