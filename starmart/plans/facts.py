"""Rebuild the sales fact tables. Existing rows stay readable until the rebuild is complete."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.functions.sales import sale_measures
from starmart.operators.as_of import DailyVersions
from starmart.operators.calendar import DateRange
from starmart.operators.skew import KeySample
from starmart.quality.reconciliation import find_rejects
from starmart.runtime import run_in_parallel
from starmart.sources import schemas
from starmart.sources.catalog import Sources
from starmart.sources.warehouse import Snapshot, Transaction, Warehouse
from starmart.star import (
    MONTH_PARTITION_COLUMNS,
    DIM_DATE,
    FACT_SALES,
    FACT_SALES_AS_OF,
    LIVE_FACTS,
    PRODUCT,
    STATE,
    Dimensions,
    with_order_month,
    in_months,
    distinct_months,
    filter_to_calendar,
    sales_extract,
    with_date_keys,
)

FACT_STAGE = "stage_fact_sales"
# Sales before the high-water mark that produced no fact row, with their rejection reasons.
UNMATCHED_SALES = "unmatched_sales"
# Sales at the latest timestamp of a load without a cutoff. More may still arrive with that timestamp.
LATEST_LOADED_SALES = "newest_loaded_sales"

# Set only while the fact table covers exactly the sales recorded before this timestamp.
HIGH_WATER_MARK = f"{FACT_SALES}.recorded_before"


def recorded_before(cutoff: datetime | str) -> Column:
    """Return a predicate for sales recorded before the cutoff."""
    return F.col("recorded_at") < time_literal(cutoff)


def facts_within_calendar(
    snapshot: Snapshot, sales: DataFrame, skew_of: KeySample | None = None
) -> DataFrame:
    """Build fact rows for the `sales` whose order date falls within the calendar."""
    sales_in_range = filter_to_calendar(sales_extract(sales), snapshot.read(DIM_DATE))
    return with_order_month(
        Dimensions.read(snapshot).facts_of(sales_in_range, skew_of=skew_of)
    )


def load_facts(
    sources: Sources, warehouse: Warehouse, cutoff: datetime | None = None
) -> None:
    """Rebuild the fact table against the warehouse's current dimension rows and calendar.

    With a `cutoff`, only sales recorded before it are loaded, and incremental loads resume from there.
    """
    sales = sources.read_verified(schemas.SALES)
    with warehouse.transaction() as txn:
        rebuild_facts(txn, sales, cutoff)


def rebuild_facts(
    change: Transaction, sales: DataFrame, cutoff: datetime | None
) -> None:
    """Rebuild the fact table within an existing transaction. See `load_facts`."""
    _reset_load_state(change, sales, cutoff)
    key_sample = None
    if cutoff:
        sales = sales.where(recorded_before(cutoff))
        change.marks[HIGH_WATER_MARK] = str(cutoff)
        key_sample = Dimensions.read(change).key_sample(sales)
        set_aside_unmatched(change, sales, key_sample)
    change.replace(
        FACT_SALES,
        facts_within_calendar(change, sales, key_sample),
        MONTH_PARTITION_COLUMNS,
    )


def load_facts_staged(sources: Sources, warehouse: Warehouse) -> None:
    """Rebuild the fact table through a staging table, keeping sales with null or out-of-range order dates."""
    sales = sources.read_verified(schemas.SALES)
    facts = Dimensions.read(warehouse.snapshot()).facts_of(sales)
    with warehouse.staged(
        FACT_STAGE, facts
    ) as staged_facts, warehouse.transaction() as txn:
        _reset_load_state(txn, sales, cutoff=None)
        txn.replace(FACT_SALES, with_order_month(staged_facts), MONTH_PARTITION_COLUMNS)


def has_required_fields() -> Column:
    """Return a predicate for sales with all required fields set, which can only fail on a dimension lookup."""
    return (
        F.isnotnull("order_date")
        & F.isnotnull("product_id")
        & F.isnotnull("customer_state_id")
    )


def set_aside_unmatched(
    change: Transaction, sales: DataFrame, skew_of: KeySample | None = None
) -> None:
    """Quarantine the `sales` that produce no fact row, overwriting the retryable partition and appending the rest."""
    rejects = find_rejects(
        sales, Dimensions.read(change), change.read(DIM_DATE), skew_of
    )
    rejects = rejects.withColumn("can_retry", has_required_fields().cast("int"))
    change.replace_partitions(UNMATCHED_SALES, rejects, "can_retry", [1])


def drop_superseded_live_facts(change: Transaction, is_loaded: Column) -> None:
    """Drop streamed facts that a batch load now covers, to avoid double counting."""
    if LIVE_FACTS in change and (
        months := distinct_months(change.read(LIVE_FACTS).where(is_loaded))
    ):
        remaining_facts = change.read(LIVE_FACTS).where(in_months(months) & ~is_loaded)
        change.replace_partitions(LIVE_FACTS, remaining_facts, "order_month", months)


def _reset_load_state(
    change: Transaction, sales: DataFrame, cutoff: datetime | None
) -> None:
    change.marks.pop(HIGH_WATER_MARK, None)
    change.forget(UNMATCHED_SALES, LATEST_LOADED_SALES)
    if LIVE_FACTS in change:
        is_in_source = F.col("recorded_at") <= time_literal(
            sales.agg(F.max("recorded_at")).first()[0] or datetime.min
        )
        drop_superseded_live_facts(
            change, recorded_before(cutoff) if cutoff else is_in_source
        )


def load_facts_as_of(
    sources: Sources, warehouse: Warehouse, date_range: DateRange
) -> DataFrame:
    """Rebuild a separate point-in-time fact table that references the dimension versions valid on each order date.

    Every sale ordered in `date_range` produces exactly one row, with null keys where no version is valid.
    """
    snapshot = warehouse.snapshot()
    sales = sources.read_verified(schemas.SALES).where(
        date_range.contains(F.col("order_date"))
    )
    dim_columns = {
        STATE: [STATE.key, "region_id"],
        PRODUCT: [PRODUCT.key, "retail_price"],
    }
    tasks = [
        partial(
            DailyVersions.of, snapshot.read(dim.name), dim, dim_columns[dim], date_range
        )
        for dim in dim_columns
    ]
    states, products = run_in_parallel(warehouse.spark, tasks)

    sales_with_state = states.add_to(sales, "customer_state_id", "order_date")
    facts = with_date_keys(
        products.add_to(sales_with_state, "product_id", "order_date", skew_of=sales)
    ).select(
        "order_number",
        "order_date_key",
        "ship_date_key",
        "product_id",
        PRODUCT.key,
        F.col("retail_price").alias("list_price"),
        "customer_state_id",
        STATE.key,
        "region_id",
        "quantity",
        "unit_price",
        "discount_amount",
    )
    return warehouse.replace(
        FACT_SALES_AS_OF,
        with_order_month(facts.withColumns(sale_measures())),
        MONTH_PARTITION_COLUMNS,
    ).drop(*MONTH_PARTITION_COLUMNS)
