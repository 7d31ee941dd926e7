"""Streaming jobs that process incoming sales."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import utc_now
from starmart.functions.sales import count_total, money_total, net, sale_flags
from starmart.mart import SalesMart
from starmart.plans.dimensions import new_flag_rows
from starmart.plans.facts import HIGH_WATER_MARK, recorded_before
from starmart.quality.reconciliation import find_rejects
from starmart.runtime import run_in_parallel
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.warehouse import Transaction, Warehouse
from starmart.star import (
    MONTH_PARTITION_COLUMNS,
    DIM_DATE,
    FLAGS,
    LIVE_FACTS,
    Dimensions,
    with_order_month,
    filter_to_calendar,
)
from starmart.streaming.runner import start_job, configure_state_stores

LIVE_REJECTS = "live_rejected_sales"
FLAG_USAGE = KeyedTable("sale_flag_usage", FLAGS.attributes)
DAILY_SALES = KeyedTable("daily_region_sales", ("order_date", "region_id"))


def start_fact_load(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a job that appends sales to the fact or reject table. Each micro-batch uses the latest dimensions.

    Streamed facts are stored in monthly partitions alongside batch-loaded facts until a batch load covers them.
    Sales recorded before the batch high-water mark are skipped to avoid loading them twice.
    """

    def load_facts(txn: Transaction, batch: DataFrame) -> None:
        if HIGH_WATER_MARK in txn.marks:
            batch = batch.where(~recorded_before(txn.marks[HIGH_WATER_MARK]))
        dimensions = Dimensions.read(txn)
        calendar = txn.read(DIM_DATE)
        facts = with_order_month(
            dimensions.facts_of(
                filter_to_calendar(batch, calendar), keep=["recorded_at"]
            )
        )
        writes = [
            partial(txn.accumulate, LIVE_FACTS, facts, MONTH_PARTITION_COLUMNS),
            partial(
                txn.accumulate, LIVE_REJECTS, find_rejects(batch, dimensions, calendar)
            ),
        ]
        run_in_parallel(warehouse.spark, writes)

    return start_job("fact_load", sales, warehouse, load_facts, every)


def start_sale_flags(
    sales: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a job that counts sales per flag combination and assigns surrogate keys to new combinations.

    The counts are kept in the state store, with one entry per dimension row. `state_partitions`
    defaults to one per core and cannot be changed after the first run.
    """
    usage = (
        sales.withColumns(sale_flags())
        .groupBy(*FLAGS.attributes)
        .agg(
            F.count("*").alias("sale_count"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )

    def upsert_flags(txn: Transaction, batch: DataFrame) -> None:
        combinations = FLAG_USAGE.upsert(txn, batch).select(*FLAGS.attributes)
        txn.accumulate(FLAGS.name, new_flag_rows(txn, combinations, utc_now()))

    with configure_state_stores(sales.sparkSession, state_partitions):
        return start_job("sale_flags", usage, warehouse, upsert_flags, every)


def start_daily_sales(
    sales: DataFrame, mart: SalesMart, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a job that maintains daily totals per region. Late-arriving sales count toward their order date."""

    def upsert_totals(txn: Transaction, batch: DataFrame) -> None:
        contributions = mart.facts_among(batch, "region_id").select(
            *DAILY_SALES.keys,
            F.lit(1).alias("fact_count"),
            (F.col("recorded_at").cast("date") > F.col("order_date"))
            .cast("int")
            .alias("late_count"),
            F.col("quantity").alias("units"),
            net().alias("net_amount"),
            F.lit(True).alias("is_new"),
        )
        if DAILY_SALES.name in txn:
            contributions = contributions.unionByName(
                DAILY_SALES.read(txn), allowMissingColumns=True
            )
        totals = contributions.groupBy(*DAILY_SALES.keys).agg(
            *(
                count_total(name).alias(name)
                for name in ("fact_count", "late_count", "units")
            ),
            money_total("net_amount").alias("net_amount"),
            F.bool_or("is_new").alias("has_changed"),
        )
        DAILY_SALES.upsert(txn, totals.where("has_changed").drop("has_changed"))

    return start_job("daily_sales", sales, warehouse, upsert_totals, every)
