"""Deduplication of redelivered sales and detection of conflicting records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.grouping import aggregate_mostly_unique
from starmart.operators.keys import duplicate_keys
from starmart.operators.lookup import lookup
from starmart.runtime import materialize
from starmart.sources.schemas import SALE_COLUMNS
from starmart.sources.warehouse import Warehouse

CLEAN_SALES = "clean_sales"


def distinct_sales(sales: DataFrame, skew_of: DataFrame | None = None) -> DataFrame:
    """Return one row per distinct sale, with its earliest `recorded_at` and its number of copies.

    `skew_of` is an optional, cheaper DataFrame to use for detecting skew from heavily duplicated sales.
    """
    aggs = F.min("recorded_at").alias("first_recorded_at"), F.count("*").alias("copies")
    return aggregate_mostly_unique(sales, SALE_COLUMNS, *aggs, skew_of=skew_of)


def drop_resent_sales(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate the sales, then write and return the result."""
    return warehouse.replace(CLEAN_SALES, distinct_sales(sales))


def duplicate_sale_keys(sales: DataFrame) -> DataFrame:
    """Return duplicate (order, product) keys. One variant means exact duplicates; more mean conflicting records."""
    keys = ["order_number", "product_id"]
    # Only the two key columns are shuffled for all sales; the other seven only for the few duplicate keys.
    duplicates = lookup(
        sales, materialize(duplicate_keys(sales, keys)), keys, "semi", null_safe=True
    )
    variants = distinct_sales(duplicates, skew_of=sales).groupBy(*keys)
    return variants.agg(
        F.sum("copies").alias("occurrences"), F.count("*").alias("variants")
    )
