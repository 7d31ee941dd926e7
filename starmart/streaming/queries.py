"""Queries that replay a data directory through each streaming job, restarting the job between batches."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.dataset import Dataset, format_for_display
from starmart.functions.dates import time_literal
from starmart.operators.keys import max_key
from starmart.operators.lookup import lookup
from starmart.operators.scd2 import current_rows
from starmart.sources.schemas import (
    ORDER_CHANGES,
    PRODUCT_CHANGES,
    PRODUCTS,
    SALES,
    STORED_FLAGS,
)
from starmart.star import MONTH_PARTITION_COLUMNS, FLAGS, LIVE_FACTS
from starmart.streaming import orders, products, sales, waiting
from starmart.streaming.replay import replay

_DELIVERY_CUTOFFS = (datetime(2020, 1, 1), datetime(2022, 1, 1))


def _arrival_order() -> list[Column]:
    """Return filters that split sales into three batches in `recorded_at` order."""
    from_second, from_third = (
        F.col("recorded_at") >= time_literal(cutoff) for cutoff in _DELIVERY_CUTOFFS
    )
    return [~from_second, from_second & ~from_third, from_third]


def _shuffled_order() -> list[Column]:
    """Return filters that split a change feed into three batches by the hash of `change_id`.

    Change feeds have no arrival time, so they are replayed out of order, the worst case for a job.
    """
    from_second, from_third = (
        F.hash("change_id") >= bound for bound in (-(2**31) // 3, 2**31 // 3)
    )
    return [~from_second, from_second & ~from_third, from_third]


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sales through the fact load using the stored dimensions, and return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse(with_calendar=True)
    replay(
        dataset.sources,
        {SALES: _arrival_order()},
        partial(sales.start_fact_load, warehouse=warehouse),
    )
    return warehouse.read(LIVE_FACTS).drop(*MONTH_PARTITION_COLUMNS)


def stream_sale_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sales into the stored flags dimension and return each combination's key and usage statistics."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse()
    replay(
        dataset.sources,
        {SALES: _arrival_order()},
        partial(sales.start_sale_flags, warehouse=warehouse),
    )

    snapshot = warehouse.snapshot()
    key = F.col(FLAGS.key)
    flag_keys = (
        current_rows(snapshot.read(FLAGS.name))
        .groupBy(*FLAGS.attributes)
        .agg(F.max(key).alias(FLAGS.key))
        .withColumn(
            "stored_key",
            F.when(key <= max_key(dataset.read(STORED_FLAGS), FLAGS.key), key),
        )
    )
    usage = lookup(
        sales.FLAG_USAGE.read(snapshot), flag_keys, FLAGS.attributes, null_safe=True
    )
    return usage.select(
        *flag_keys.columns, "sale_count", "first_recorded_at", "last_recorded_at"
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sales and return the daily totals per region."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    start_query = partial(
        sales.start_daily_sales, mart=dataset.mart(), warehouse=warehouse
    )
    replay(dataset.sources, {SALES: _arrival_order()}, start_query)
    return sales.DAILY_SALES.read(warehouse.snapshot())


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay product changes and return the resulting SCD2 versions."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    replay(
        dataset.sources,
        {PRODUCT_CHANGES: _shuffled_order()},
        partial(products.start_product_history, warehouse=warehouse),
    )
    return format_for_display(products.read_product_history(warehouse.snapshot()))


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay order changes and return the status of each order."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    replay(
        dataset.sources,
        {ORDER_CHANGES: _shuffled_order()},
        partial(orders.start_order_status, warehouse=warehouse),
    )
    return orders.ORDER_STATUS.read(warehouse.snapshot())


def stream_release_pending_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sales and product changes together, and return the released and pending sales with their `status`."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    start_query = partial(
        waiting.start_release, catalog=dataset.read(PRODUCTS), warehouse=warehouse
    )
    replay(
        dataset.sources,
        {SALES: _arrival_order(), PRODUCT_CHANGES: _shuffled_order()},
        start_query,
    )

    snapshot = warehouse.snapshot()
    released = snapshot.read(waiting.RELEASED_SALES).withColumn(
        "status", F.lit("released")
    )
    return released.unionByName(
        waiting.read_pending_sales(snapshot).withColumn("status", F.lit("waiting"))
    )
