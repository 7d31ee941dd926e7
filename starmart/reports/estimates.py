"""Approximate aggregations. Every row is scanned, but only bounded-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import cast_to_money, net
from starmart.mart import SalesMart
from starmart.sources.warehouse import Warehouse

DISTINCT_SKETCHES = "distinct_sketches"

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a normalized rank error of about 0.1%.
_KLL_SIZE = 2500
_MAX_CENTS = 2**63 - 1
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters keeps the frequency error below 0.1% of the total row count.
_TRACKED_VALUES = 3000
_MERGE_GROUPS = 256


def write_distinct_sketches(mart: SalesMart, warehouse: Warehouse) -> DataFrame:
    """Write and return HyperLogLog sketches of orders and products per region and month."""
    sketches = (
        mart.facts("region_id")
        .groupBy(
            "region_id",
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
        )
        .agg(
            F.count("*").alias("fact_count"),
            # The sketch ignores empty strings, so hash the order number to count those too.
            F.hll_sketch_agg(F.xxhash64("order_number"), _HLL_BITS).alias("orders"),
            F.hll_sketch_agg("product_id", _HLL_BITS).alias("products"),
        )
    )
    return warehouse.replace(DISTINCT_SKETCHES, sketches)


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and products per region and month, per region and year, per region, and overall."""
    return sketches.rollup("region_id", "order_year", "order_month").agg(
        F.sum("fact_count").alias("fact_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
    )


def amount_quantiles(mart: SalesMart) -> DataFrame:
    """Estimate the median and upper quantiles of non-null line revenue per year and category.

    The sketch stores integer cents rather than doubles, so each estimate is an amount present in the data.
    """
    cents = F.coalesce(
        (net() * 100).try_cast("long"),
        F.when(net() > 0, _MAX_CENTS).otherwise(-_MAX_CENTS),
    )
    sketches = (
        mart.facts_among(
            mart.sales().dropna(subset=["quantity", "unit_price", "discount_amount"]),
            "product_category",
        )
        .groupBy(F.year("order_date").alias("order_year"), "product_category")
        .agg(
            F.count("*").alias("value_count"),
            F.kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: cast_to_money(
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
                "decimal(20,0)"
            )
            / 100
        )
        for name, rank in _QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """For each column, return the non-null values whose estimated share of the rows is at least `min_share`.

    A single scan builds a frequent-items sketch per task and column. The sketches are merged in groups
    first, so that no single task has to merge them all.
    """
    max_items = F.lit(_TRACKED_VALUES)
    partial_sketches = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        *(
            F.call_function("approx_top_k_accumulate", F.col(name), max_items).alias(
                name
            )
            for name in columns
        ),
    )
    # Without a grouping key, a task that has no sketches to combine would fail.
    merged_sketches = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        *(
            F.call_function("approx_top_k_combine", F.col(name), max_items).alias(name)
            for name in columns
        ),
    )
    top_k_by_column = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function("approx_top_k_estimate", F.col(name), max_items)
            .cast("array<struct<key_value: string, approx_count: bigint>>")
            .alias("leaders"),
        )
        for name in columns
    )
    return (
        merged_sketches.select(F.inline(F.array(*top_k_by_column)), "total_rows")
        .select("column_name", F.inline("leaders"), "total_rows")
        .where(
            F.isnotnull("key_value")
            & (F.col("approx_count") >= F.col("total_rows") * min_share)
        )
    )
