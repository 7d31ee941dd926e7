"""Migration of dimensions from another warehouse, preserving their keys and history for subsequent loads."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import format_timestamp
from starmart.functions.sales import count_total
from starmart.plans.dimensions import validate_sources
from starmart.sources.catalog import Sources
from starmart.sources.warehouse import Snapshot, Warehouse
from starmart.star import FLAGS, PRODUCT, STATE, STORED_DIMENSIONS


def adopt_dimensions(sources: Sources, warehouse: Warehouse) -> None:
    """Atomically copy the three stored dimensions, without cleansing, into a warehouse that has none of them.

    Missing columns, incompatible types and null or duplicate surrogate keys are rejected before any write.
    """
    with warehouse.transaction() as txn:
        if existing_tables := [name for name in STORED_DIMENSIONS if name in txn]:
            raise ValueError(
                f"The warehouse already holds {', '.join(existing_tables)}"
            )
        sources = validate_sources(sources, list(STORED_DIMENSIONS.values()))
        txn.replace_all(
            {name: sources.read(source) for name, source in STORED_DIMENSIONS.items()}
        )


def dimension_health(snapshot: Snapshot) -> DataFrame:
    """Return data quality metrics for each dimension.

    These cover row and member counts, members with zero or multiple current rows, hash mismatches,
    the maximum surrogate key and the latest start date.
    """
    reports = []
    natural_keys = {
        PRODUCT: [PRODUCT.natural_key],
        STATE: [STATE.natural_key],
        FLAGS: FLAGS.attributes,
    }
    for dimension, key_cols in natural_keys.items():
        df = snapshot.read(dimension.name)
        member_stats = df.groupBy(*key_cols).agg(
            F.count("*").alias("rows"),
            F.count_if("is_current").alias("current"),
            F.count_if(F.col("hash_diff") != dimension.hash_of(df)).alias("stale"),
            F.max(dimension.key).alias("key"),
            F.max("start_date").alias("start"),
        )
        report = member_stats.agg(
            F.lit(dimension.name).alias("dim"),
            count_total("rows").alias("total_rows"),
            count_total("current").alias("current_rows"),
            F.count("*").alias("member_count"),
            F.count_if(F.col("current") == 0).alias("no_current_members"),
            F.count_if(F.col("current") > 1).alias("multi_current_members"),
            count_total("stale").alias("hash_mismatches"),
            F.max("key").alias("max_key"),
            format_timestamp(F.max("start")).alias("last_start"),
        )
        reports.append(report)
    return reduce(DataFrame.unionByName, reports)
