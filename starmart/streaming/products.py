"""Type-2 product history from the product change stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.changes import is_delete, latest_per_key
from starmart.operators.lookup import lookup
from starmart.operators.ordering import Timelines
from starmart.operators.scd2 import VALIDITY_COLUMNS, end_validity_columns
from starmart.runtime import materialize
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.warehouse import Snapshot, Transaction, Warehouse
from starmart.star import PRODUCT
from starmart.streaming.runner import start_job

# No-op changes are stored too: a late-arriving change just before one can turn it into a new version.
PRODUCT_TIMELINE = KeyedTable("product_timeline", (PRODUCT.natural_key, "start_date"))


def start_product_history(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a job that merges changes into the history in event-time order. Deletes do not expire versions."""
    updates = changes.where(~is_delete()).select(
        "change_id",
        F.col("product_id").alias(PRODUCT.natural_key),
        *PRODUCT.attributes,
        F.col("changed_at").alias("start_date"),
        PRODUCT.hash_of(changes).alias("hash_diff"),
    )
    return start_job("product_history", updates, warehouse, _merge, every)


def read_product_history(snapshot: Snapshot) -> DataFrame:
    """Return one row per product version, identified by the `change_id` that created it."""
    versions = (
        PRODUCT_TIMELINE.read(snapshot)
        .where("opens_version")
        .withColumns(end_validity_columns(F.col("next_start")))
    )
    return versions.select(
        "change_id", PRODUCT.natural_key, *PRODUCT.attributes, *VALIDITY_COLUMNS
    )


def _merge(change: Transaction, batch: DataFrame) -> None:
    """Recompute version boundaries for the rows the batch can affect, and upsert only new or changed rows."""
    bounds = F.struct("opens_version", "next_start")
    bounds_type = "struct<opens_version:boolean,next_start:timestamp_ntz>"
    df = batch.withColumn("stored_role", F.lit(None).cast(bounds_type))
    if PRODUCT_TIMELINE.name in change:
        df = df.unionByName(
            _affected_rows(change, batch).select(
                *batch.columns, bounds.alias("stored_role")
            )
        )
    deduplicated = latest_per_key(
        df, PRODUCT_TIMELINE.keys, ["change_id", "stored_role"]
    )

    opens_version = ~F.col("hash_diff").eqNullSafe(F.col("previous_hash"))
    recomputed = (
        Timelines.of(deduplicated, PRODUCT.natural_key, [F.col("start_date")])
        .with_previous(previous_hash=F.col("hash_diff"))
        .with_next(next_start=F.when(opens_version, F.col("start_date")))
        .rows()
        .withColumns(
            {
                "opens_version": opens_version,
                "next_start": F.when(opens_version, F.col("next_start")),
            }
        )
    )
    changed_rows = recomputed.where(~bounds.eqNullSafe(F.col("stored_role")))
    PRODUCT_TIMELINE.upsert(change, changed_rows.drop("stored_role", "previous_hash"))


def _affected_rows(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Return the version in effect at each product's earliest new change and all later rows, skipping older history."""
    earliest = materialize(
        batch.groupBy(PRODUCT.natural_key).agg(F.min("start_date").alias("earliest"))
    )
    is_unexpired_version = F.col("opens_version") & (
        F.coalesce("next_start", "earliest") >= F.col("earliest")
    )
    is_affected = (F.col("start_date") >= F.col("earliest")) | is_unexpired_version
    timelines = materialize(
        PRODUCT_TIMELINE.read(snapshot, only=earliest.select(PRODUCT.natural_key))
    )
    return lookup(timelines, earliest, PRODUCT.natural_key, "semi", where=is_affected)
