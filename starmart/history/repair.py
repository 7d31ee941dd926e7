"""Repair SCD Type 2 history so that each member has contiguous versions and one current row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.history.maintenance import remap_fact_keys
from starmart.operators.ordering import Timelines
from starmart.operators.scd2 import Dimension, end_validity_columns
from starmart.sources.warehouse import Warehouse


def build_survivor_map(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each version to its `surviving_key` and the survivor's repaired validity interval.

    Among versions with the same start date, the one with the highest key is the leader. A leader survives
    if its hash differs from the previous leader's, and all rows up to the next survivor are merged into it.
    """
    key = F.col(dimension.key)
    start_date = F.col("start_date")
    stored_hash = F.col("hash_diff")
    is_leader = ~start_date.eqNullSafe(F.col("previous_start"))
    is_survivor = is_leader & ~stored_hash.eqNullSafe(F.col("previous_leader_hash"))
    survivor_struct = F.when(is_survivor, F.struct(key, start_date))

    projected = versions.select(key, dimension.natural_key, start_date, stored_hash)
    sequenced = (
        Timelines.of(projected, dimension.natural_key, [start_date, F.bitwise_not(key)])
        .with_previous(previous_start=start_date)
        .with_previous(previous_leader_hash=F.when(is_leader, stored_hash))
        .with_previous(previous_survivor=survivor_struct)
        .with_next(next_survivor_start=F.when(is_survivor, start_date))
        .rows()
    )
    survivor = F.coalesce(survivor_struct, F.col("previous_survivor"))
    return sequenced.withColumns(
        end_validity_columns(F.col("next_survivor_start"))
    ).select(
        key,
        dimension.natural_key,
        survivor[dimension.key].alias("surviving_key"),
        survivor.start_date.alias("start_date"),
        "end_date",
        "is_current",
    )


def repair_history(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Keep only the surviving versions and remap all fact tables to them. Write and return the key map."""
    with warehouse.transaction() as txn:
        versions = txn.read(dimension.name)
        key_map_table = f"{dimension.name}_key_map"
        txn.replace(key_map_table, build_survivor_map(versions, dimension))
        key_map = txn.read(key_map_table)
        is_survivor = F.col(dimension.key) == F.col("surviving_key")
        validity = key_map.where(is_survivor).select(
            dimension.key, "end_date", "is_current"
        )
        repaired = versions.drop("end_date", "is_current").join(validity, dimension.key)
        txn.replace(dimension.name, repaired.select(*versions.columns))
        remap_fact_keys(
            txn,
            dimension.key,
            key_map.where(~is_survivor).withColumnRenamed("surviving_key", "new_key"),
        )
    return key_map
