"""Backfill product history in a single pass instead of replaying each nightly load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.calendar import DateRange
from starmart.operators.changes import is_delete, latest_per_key
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.scd2 import end_validity_columns
from starmart.sources.warehouse import Warehouse
from starmart.star import PRODUCT


def build_nightly_history(
    catalog: DataFrame, changes: DataFrame, days: DateRange
) -> DataFrame:
    """Build the product versions that a load at the start of each day in `days` would produce.

    Each load reflects `catalog` with all strictly earlier changes applied. Events are first deduplicated
    to the latest per product and night, which bounds each window partition by the number of nights.
    """
    night = F.col("night")
    batched = changes.withColumn(
        "night",
        F.greatest(days.day_number(F.col("changed_at").cast("date")) + 1, F.lit(0)),
    )
    # Catalog rows have a null change timestamp, so they sort before all changes in the first load.
    initial_rows = catalog.withColumns({"night": F.lit(0), "change_type": F.lit("I")})
    events = batched.unionByName(initial_rows, allowMissingColumns=True).where(
        night < days.day_count
    )
    nightly_states = latest_per_key(events, ["product_id", "night"]).where(~is_delete())

    product_window = Window.partitionBy(PRODUCT.natural_key).orderBy(night)
    versions = (
        nightly_states.withColumnRenamed("product_id", PRODUCT.natural_key)
        .withColumn("hash_diff", PRODUCT.hash_of(nightly_states))
        .withColumn(
            "is_repeat",
            F.col("hash_diff").eqNullSafe(F.lag("hash_diff").over(product_window)),
        )
        .where(~F.col("is_repeat"))
        .withColumn("start_date", days.day_at(night).cast("timestamp_ntz"))
        .withColumns(end_validity_columns(F.lead("start_date").over(product_window)))
    )
    return assign_surrogate_keys(
        versions, None, PRODUCT.key, [PRODUCT.natural_key, "night"]
    ).select(*PRODUCT.columns)


def backfill_products(
    catalog: DataFrame, changes: DataFrame, days: DateRange, warehouse: Warehouse
) -> DataFrame:
    """Write and return the backfilled dimension. This assigns new surrogate keys, so the table must not exist yet."""
    if PRODUCT.name in warehouse.snapshot():
        raise ValueError(
            f"{PRODUCT.name} exists already, and facts may point to its keys"
        )
    return warehouse.replace(
        PRODUCT.name, build_nightly_history(catalog, changes, days)
    )
