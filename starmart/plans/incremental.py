"""Incrementally load the sales that have arrived since the last load.

Progress is tracked by a high-water mark on `recorded_at`, not on the order date, so late-arriving
sales are still picked up. The mark is committed atomically with the facts. Sales before the mark that
produce no fact row are quarantined in the unmatched sales table, and every later load retries those
that have all required fields.

A cutoff assumes that all sales recorded before it have arrived. Without one, the sales loaded at the
latest timestamp are tracked, so later arrivals with the same timestamp are still loaded exactly once.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, month_key, time_literal
from starmart.plans.facts import (
    HIGH_WATER_MARK,
    LATEST_LOADED_SALES,
    UNMATCHED_SALES,
    facts_within_calendar,
    has_required_fields,
    recorded_before,
    drop_superseded_live_facts,
    set_aside_unmatched,
)
from starmart.runtime import run_in_parallel, materialize, scratch_scope
from starmart.sources import schemas
from starmart.sources.catalog import Sources
from starmart.sources.warehouse import Transaction, Warehouse
from starmart.star import (
    MONTH_PARTITION_COLUMNS,
    DIM_DATE,
    FACT_SALES,
    Dimensions,
    distinct_months,
    filter_to_calendar,
)

_ONE_MICROSECOND = timedelta(microseconds=1)


def append_new_facts(
    sources: Sources, warehouse: Warehouse, cutoff: datetime | None = None
) -> DataFrame | None:
    """Append facts for the sales recorded since the high-water mark and before `cutoff`, if given.

    Returns the appended rows, or None if the high-water mark has already reached the cutoff.
    """
    sales = sources.read_verified(schemas.SALES)
    with warehouse.transaction() as txn:
        new_sales = _advance_high_water_mark(txn, sales, cutoff)
        if new_sales is None:
            return None
        sales_to_load = new_sales.unionByName(_read_retryable_sales(txn, sales))
        append_facts = partial(
            txn.append,
            FACT_SALES,
            facts_within_calendar(txn, sales_to_load),
            MONTH_PARTITION_COLUMNS,
        )
        run_in_parallel(
            warehouse.spark,
            [append_facts, partial(set_aside_unmatched, txn, sales_to_load)],
        )
    return txn.read_last_write(FACT_SALES)


def reload_changed_months(
    sources: Sources, warehouse: Warehouse, cutoff: datetime | None = None
) -> list[int]:
    """Rebuild the month partitions with new sales or unmatched sales that now match; return their month keys.

    Unlike appending, this compacts each month's files and updates its keys to the current dimension versions.
    """
    sales = sources.read_verified(schemas.SALES)
    with scratch_scope(), warehouse.transaction() as txn:
        # On the initial load every sale is new, so a materialized copy would be no cheaper to read than the source.
        new_sales = _advance_high_water_mark(
            txn, sales, cutoff, read_once=FACT_SALES in txn
        )
        if new_sales is None:
            return []
        retryable_sales = _read_retryable_sales(txn, sales)
        new_sale_months = filter_to_calendar(new_sales, txn.read(DIM_DATE)).select(
            month_key("order_date").alias("order_month")
        )
        months = sorted(
            distinct_months(
                new_sale_months.unionByName(
                    facts_within_calendar(txn, retryable_sales).select(
                        *MONTH_PARTITION_COLUMNS
                    )
                )
            )
        )
        sales_to_validate, key_sample = new_sales.unionByName(retryable_sales), None
        if months:
            # A simple date predicate can be pushed down, letting the scan skip older files.
            recent_sales = sales.where(
                F.col("order_date") >= date_from_key(F.lit(months[0] * 100 + 1))
            )
            is_reloaded = has_required_fields() & month_key("order_date").isin(months)
            sales_to_load = recent_sales.where(
                is_reloaded & recorded_before(txn.marks[HIGH_WATER_MARK])
            )
            sales_to_validate = sales_to_validate.where(~is_reloaded).unionByName(
                sales_to_load
            )
            key_sample = Dimensions.read(txn).key_sample(sales_to_validate)
            txn.replace_partitions(
                FACT_SALES,
                facts_within_calendar(txn, sales_to_load, key_sample),
                "order_month",
                months,
            )
        set_aside_unmatched(txn, sales_to_validate, key_sample)
    return months


def _read_retryable_sales(txn: Transaction, sales: DataFrame) -> DataFrame:
    if UNMATCHED_SALES not in txn:
        return sales.limit(0)
    return txn.read(UNMATCHED_SALES).where("can_retry = 1").select(*sales.columns)


def _advance_high_water_mark(
    txn: Transaction, sales: DataFrame, cutoff: datetime | None, read_once: bool = False
) -> DataFrame | None:
    """Advance the high-water mark and return the unprocessed sales, or None if it has already reached the cutoff.

    With `read_once`, sales since the mark are materialized in one scan so later steps do not rescan the source.
    """
    if HIGH_WATER_MARK not in txn.marks and FACT_SALES in txn:
        raise ValueError(
            f"{FACT_SALES} was loaded without a cutoff, so its last sale is unknown"
        )
    high_water_mark = datetime.fromisoformat(
        txn.marks.get(HIGH_WATER_MARK, str(datetime.min))
    )
    if cutoff and cutoff <= high_water_mark:
        return None
    if read_once:
        sales = sales.where(
            ~recorded_before(
                high_water_mark - _ONE_MICROSECOND
                if LATEST_LOADED_SALES in txn
                else high_water_mark
            )
        )
        sales = materialize(sales.where(recorded_before(cutoff)) if cutoff else sales)

    def get_sales_at(timestamp: datetime) -> DataFrame:
        return sales.where(F.col("recorded_at") == time_literal(timestamp))

    new_sales = sales.where(~recorded_before(high_water_mark))
    if LATEST_LOADED_SALES in txn:
        new_sales = new_sales.unionByName(
            get_sales_at(high_water_mark - _ONE_MICROSECOND).exceptAll(
                txn.read(LATEST_LOADED_SALES)
            )
        )
    if cutoff:
        txn.forget(LATEST_LOADED_SALES)
    elif max_recorded_at := new_sales.agg(F.max("recorded_at")).first()[0]:
        txn.replace(LATEST_LOADED_SALES, get_sales_at(max_recorded_at))
        cutoff = max_recorded_at + _ONE_MICROSECOND
    high_water_mark = txn.marks[HIGH_WATER_MARK] = str(cutoff or high_water_mark)
    drop_superseded_live_facts(txn, recorded_before(high_water_mark))
    return new_sales.where(recorded_before(high_water_mark))
