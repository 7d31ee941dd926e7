"""Snapshot the operational tables to a landing area so that all steps and retries of a load read the same rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.catalog import Sources
from starmart.sources.schemas import OPERATIONAL_TABLES
from starmart.sources.warehouse import Warehouse

SNAPSHOT_MANIFEST = "snapshot_manifest"


def take_snapshot(sources: Sources, landing: Warehouse) -> DataFrame:
    """Copy the four source tables unchanged and return a manifest computed from the copies.

    All schemas are validated before anything is copied, and the copies are committed atomically.
    """
    sources = sources.verified(*OPERATIONAL_TABLES)
    with landing.transaction() as txn:
        txn.replace_all(
            {name: sources.read_as_stored(name) for name in OPERATIONAL_TABLES}
        )
        entries = (
            _build_manifest_entry(name, txn.read(name)) for name in OPERATIONAL_TABLES
        )
        txn.replace(SNAPSHOT_MANIFEST, reduce(DataFrame.unionByName, entries))
    return txn.read(SNAPSHOT_MANIFEST)


def load_snapshot_sources(landing: Warehouse) -> Sources:
    """Return sources that read from the latest snapshot."""
    snapshot = landing.snapshot()
    return Sources(
        landing.spark, {name: snapshot.read(name) for name in OPERATIONAL_TABLES}
    )


def _build_manifest_entry(name: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(name).alias("source_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(df.columns[0]).alias("key_count"),
        F.lit(",".join(df.columns)).alias("column_names"),
    )
