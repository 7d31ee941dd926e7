"""Product dimension maintenance outside the standard load: deletions, late-arriving members and stale fact keys."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import money_total
from starmart.operators import scd2
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.lookup import lookup
from starmart.operators.skew import fits_broadcast
from starmart.plans.dimensions import (
    advance_load_time,
    validate_sources,
    refresh_dimension,
)
from starmart.runtime import materialize
from starmart.sources import schemas
from starmart.sources.catalog import Sources
from starmart.sources.warehouse import Transaction, Warehouse
from starmart.star import (
    FACT_SALES,
    FACT_TABLES,
    LIVE_FACTS,
    PRODUCT,
    in_months,
    distinct_months,
    product_members,
    read_facts,
)


def expire_deleted_products(
    sources: Sources, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Expire and return the current versions of products deleted from the catalog."""
    members = product_members(validate_sources(sources, [schemas.PRODUCTS]))
    with warehouse.transaction() as txn:
        advance_load_time(txn, PRODUCT.name, load_time)
        before = txn.read(PRODUCT.name)
        txn.replace(
            PRODUCT.name, scd2.expire_deleted(before, members, PRODUCT, load_time)
        )
    return scd2.closed_rows(before, txn.read(PRODUCT.name), PRODUCT.key, load_time)


def add_inferred_members(
    sales: DataFrame, warehouse: Warehouse, load_time: datetime
) -> None:
    """Insert a placeholder flagged `is_inferred` for each product in `sales` that has no current version.

    This prevents the fact load from dropping sales of those products.
    """
    with warehouse.transaction() as txn:
        advance_load_time(txn, PRODUCT.name, load_time)
        existing = txn.read(PRODUCT.name)
        sold = (
            sales.select("product_id")
            .dropna()
            .distinct()
            .to(schemas.SCHEMAS[schemas.PRODUCTS])
        )
        missing = lookup(
            PRODUCT.members(sold, "product_id"),
            scd2.current_rows(existing),
            PRODUCT.natural_key,
            "anti",
        )
        placeholders = assign_surrogate_keys(
            missing, existing, PRODUCT.key, [PRODUCT.natural_key]
        ).withColumns(
            {**scd2.open_validity_columns(load_time), "is_inferred": F.lit(True)}
        )
        combined = existing.unionByName(placeholders, allowMissingColumns=True)
        txn.replace(PRODUCT.name, combined.fillna({"is_inferred": False}))


def resolve_inferred_members(sources: Sources, warehouse: Warehouse) -> None:
    """Populate inferred members that are now in the catalog. Their keys are preserved, so facts are unaffected."""
    members = product_members(validate_sources(sources, [schemas.PRODUCTS]))
    update_cols = (*PRODUCT.attributes, "hash_diff")
    updates = members.select(
        PRODUCT.natural_key, F.struct(*update_cols).alias("arrival")
    )
    with warehouse.transaction() as txn:
        existing = txn.read(PRODUCT.name)
        is_inferred = F.col("is_inferred").eqNullSafe(True)
        resolved = lookup(
            existing.where(is_inferred), updates, PRODUCT.natural_key, "left"
        ).withColumns(
            {name: F.coalesce(f"arrival.{name}", name) for name in update_cols}
            | {"is_inferred": F.isnull("arrival")}
        )
        txn.replace(
            PRODUCT.name,
            existing.where(~is_inferred).unionByName(resolved.drop("arrival")),
        )


def with_product_sales(
    versions: DataFrame, sales: DataFrame, *aggregations: Column
) -> DataFrame:
    """Add the product's `sale_count` and any extra sales `aggregations` to each version."""
    product_totals = sales.groupBy(F.col("product_id").alias(PRODUCT.natural_key)).agg(
        F.count("*").alias("sale_count"), *aggregations
    )
    return lookup(versions, product_totals, PRODUCT.natural_key, "left").fillna(
        {"sale_count": 0}
    )


def rekey_facts(
    sources: Sources, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Refresh the product dimension and remap facts from newly expired versions to their successors in one commit.

    Returns each expired version that had facts, with its successor's key and hash, fact count and net amount.
    """
    sources = validate_sources(sources, [schemas.PRODUCTS])
    with warehouse.transaction() as txn:
        before = txn.read(PRODUCT.name)
        old_facts = read_facts(txn)
        refresh_dimension(sources, txn, load_time, PRODUCT.name)
        after = txn.read(PRODUCT.name)
        expired = scd2.closed_rows(before, after, PRODUCT.key, load_time).select(
            PRODUCT.key, PRODUCT.natural_key
        )
        successors = scd2.latest_current_rows(
            after.drop(*PRODUCT.attributes), PRODUCT
        ).select(PRODUCT.natural_key, F.col(PRODUCT.key).alias("new_key"), "hash_diff")
        key_mapping = materialize(lookup(expired, successors, PRODUCT.natural_key))
        # Skip the point-in-time fact table, which must keep referencing the versions valid on each order date.
        remap_fact_keys(txn, PRODUCT.key, key_mapping, [FACT_SALES, LIVE_FACTS])

    fact_totals = old_facts.groupBy(PRODUCT.key).agg(
        F.count("*").alias("fact_count"), money_total("net_amount").alias("net_amount")
    )
    return key_mapping.join(fact_totals, PRODUCT.key)


def remap_fact_keys(
    txn: Transaction,
    key: str,
    key_mapping: DataFrame,
    tables: Sequence[str] = FACT_TABLES,
) -> None:
    """Replace `key` with `new_key` from `key_mapping` in each fact table, rewriting only the affected partitions."""
    key_mapping = key_mapping.select(key, "new_key")
    for table in filter(txn.__contains__, tables):
        facts = txn.read(table)
        if key in facts.columns and (
            months := distinct_months(lookup(facts, key_mapping, key, "semi"))
        ):
            affected = lookup(facts.where(in_months(months)), key_mapping, key, "left")
            remapped = affected.withColumn(key, F.coalesce("new_key", key)).drop(
                "new_key"
            )
            # A broadcast join keeps rows partitioned by month, so the rebalance shuffle can be skipped.
            txn.replace_partitions(
                table,
                remapped,
                "order_month",
                months,
                rebalance=not fits_broadcast(key_mapping),
            )
