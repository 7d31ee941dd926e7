"""Export the star schema as a wide table for reporting tools or as a sample for development."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import is_weekend
from starmart.functions.sales import sale_flags, sale_measures
from starmart.mart import SalesMart
from starmart.operators.lookup import lookup
from starmart.sources.files import Folder
from starmart.sources.schemas import SALE_COLUMNS
from starmart.sources.warehouse import Snapshot, Warehouse, new_write_folder
from starmart.star import (
    MONTH_PARTITION_COLUMNS,
    COLLATION_MARK,
    DIM_DATE,
    FACT_SALES,
    FLAGS,
    PRODUCT,
    STATE,
    Dimensions,
    with_order_month,
    read_facts,
)

WIDE_SALES = "wide_sales"

_WIDE_SALES_STAGE = "wide_sales_unpublished"
_YEAR_AND_MONTH = ("order_year", "order_month")
_WIDE_ATTRIBUTES = (
    "product_sku",
    "product_name",
    "product_category",
    "item_group",
    "state_name",
    "region_name",
)


def export_wide_sales(mart: SalesMart, target: Warehouse) -> DataFrame:
    """Overwrite the denormalized export of all facts, partitioned by order year and month.

    Reporting tools read `<root>/wide_sales` as plain Parquet. The new export is written to a staging
    folder and renamed into place once complete; the previous export is kept as an unreferenced folder.
    """
    wide_sales = mart.facts(*_WIDE_ATTRIBUTES).select(
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        *SALE_COLUMNS,
        is_weekend("order_date").alias("is_weekend"),
        *_WIDE_ATTRIBUTES,
    )
    wide_sales = wide_sales.withColumns(sale_flags() | sale_measures())
    published = target.root / WIDE_SALES
    staging = target.root / new_write_folder(_WIDE_SALES_STAGE)
    wide_sales.hint("rebalance", *_YEAR_AND_MONTH).write.partitionBy(
        *_YEAR_AND_MONTH
    ).parquet(str(staging))
    _publish_export(
        staging, published, superseded=target.root / new_write_folder(_WIDE_SALES_STAGE)
    )
    return (
        target.spark.read.schema(wide_sales.schema)
        .parquet(str(published))
        .select(*wide_sales.columns)
    )


def _publish_export(staging: Folder, published: Folder, superseded: Folder) -> None:
    """Replace `published` with `staging`, restoring the previous export on failure."""
    if published.exists():
        published.move_to(superseded)
    try:
        staging.move_to(published)
    except Exception:
        if superseded.exists():
            superseded.move_to(published)
        raise


def in_sample(share: float, seed: int = 0) -> Column:
    """Return a predicate that selects the fraction `share` of all order numbers.

    Selection depends only on the order number and the seed, so whole orders are sampled without a
    shuffle, and a sample taken after the warehouse grows is a superset of the earlier one.
    """
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "order_number"), 1) / float(2**63)
        < share
    )


def sample_star(
    snapshot: Snapshot, target: Warehouse, share: float, seed: int = 0
) -> None:
    """Copy the fraction `share` of a star schema's orders to `target`, preserving surrogate keys."""
    write_star(
        read_facts(snapshot).where(in_sample(share, seed)),
        Dimensions.read(snapshot),
        snapshot.read(DIM_DATE),
        target,
    )


def write_star(
    facts: DataFrame, dimensions: Dimensions, calendar: DataFrame, target: Warehouse
) -> None:
    """Write `facts`, the calendar, the collation and only the dimension rows that the facts reference."""
    with target.transaction() as txn:
        txn.marks[COLLATION_MARK] = dimensions.collation.value
        txn.replace(FACT_SALES, with_order_month(facts), MONTH_PARTITION_COLUMNS)
        written_facts = txn.read(FACT_SALES)
        tables = {DIM_DATE: calendar}
        for dimension, df in (
            (PRODUCT, dimensions.product),
            (STATE, dimensions.state),
            (FLAGS, dimensions.flags),
        ):
            tables[dimension.name] = lookup(
                df,
                written_facts.select(dimension.key).distinct(),
                dimension.key,
                "semi",
            )
        txn.replace_all(tables)
