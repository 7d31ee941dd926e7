"""Keep a sales table in sync with the order change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_key
from starmart.functions.sales import sale_measures
from starmart.operators.changes import CHANGE_ORDER, is_delete, latest_per_key
from starmart.operators.lookup import lookup
from starmart.operators.screening import split_by_bloom_filter
from starmart.operators.skew import fits_broadcast
from starmart.runtime import settings
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.schemas import SALE_COLUMNS
from starmart.sources.warehouse import Transaction, Warehouse
from starmart.star import MONTH_PARTITION_COLUMNS, in_months, distinct_months

ORDER_LINES = "order_lines"
LINE_KEY = ("order_number", "product_id")

_APPLIED_CHANGES = KeyedTable("order_lines_changes", LINE_KEY)
# Let a task that writes only a few month partitions keep one writer open for each, avoiding a sort.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


def accept_changes(
    txn: Transaction, applied_changes: KeyedTable, batch: DataFrame
) -> DataFrame:
    """Upsert and return each line's latest change in `batch`, if it is newer than any already applied.

    Deletes are kept as tombstones, so an older change that arrives late cannot restore a deleted line.
    """
    candidates = batch.withColumn("is_applied", F.lit(False))
    if applied_changes.name in txn:
        previous_changes = applied_changes.read(txn, only=batch.select(*LINE_KEY))
        candidates = candidates.unionByName(
            previous_changes.withColumn("is_applied", F.lit(True))
        )
    latest_changes = latest_per_key(candidates, LINE_KEY, [*CHANGE_ORDER, "is_applied"])
    return applied_changes.upsert(
        txn, latest_changes.where(~F.col("is_applied")).drop("is_applied")
    )


def initialize_order_lines(warehouse: Warehouse, sales: DataFrame) -> None:
    """Initialize the merge target table from `sales`, discarding previously applied changes."""
    # Derive the amounts after the shuffle to reduce the data shuffled.
    sales_by_month = sales.withColumn("order_month", month_key("order_date")).hint(
        "rebalance", *MONTH_PARTITION_COLUMNS
    )
    with warehouse.transaction() as txn:
        txn.forget(ORDER_LINES, _APPLIED_CHANGES.name)
        _write_months(
            txn, _to_order_lines(sales_by_month, F.lit(None).cast("long")), replaced=[]
        )


def merge_order_changes(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge a batch of changes and return the table. Only the affected month partitions are rewritten.

    A line's latest change either replaces or deletes all rows with the same order and product.
    """
    with warehouse.transaction() as txn:
        accepted = accept_changes(txn, _APPLIED_CHANGES, batch)
        lines = txn.read(ORDER_LINES)
        upserts = _to_order_lines(accepted.where(~is_delete()), F.col("change_id"))
        changed_keys = accepted.select(*LINE_KEY)
        can_broadcast = fits_broadcast(changed_keys)
        candidates, non_candidates = (
            (lines, None)
            if can_broadcast
            else split_by_bloom_filter(lines, changed_keys)
        )
        if months := distinct_months(
            lookup(candidates, changed_keys, LINE_KEY, "semi").unionByName(upserts)
        ):
            in_affected_months = in_months(months)
            unchanged = lookup(
                candidates.where(in_affected_months), changed_keys, LINE_KEY, "anti"
            )
            # A broadcast join preserves the month partitioning, so only upserts and shuffled rows need rebalancing.
            partitioned, to_rebalance = (
                (unchanged, upserts)
                if can_broadcast
                else (
                    non_candidates.where(in_affected_months),
                    unchanged.unionByName(upserts),
                )
            )
            _write_months(
                txn,
                partitioned.unionByName(
                    to_rebalance.hint("rebalance", *MONTH_PARTITION_COLUMNS)
                ),
                replaced=months,
            )
    return warehouse.read(ORDER_LINES).drop(*MONTH_PARTITION_COLUMNS)


def _write_months(
    txn: Transaction, lines: DataFrame, replaced: list[int | None]
) -> None:
    """Write order lines that are already partitioned by month."""
    with settings(txn.spark, _UNSORTED_WRITE):
        txn.replace_partitions(
            ORDER_LINES, lines, "order_month", replaced, rebalance=False
        )


def _to_order_lines(sales: DataFrame, change_id: Column) -> DataFrame:
    derived_columns = {
        **sale_measures(),
        "last_change_id": change_id,
        "order_month": month_key("order_date"),
    }
    return sales.withColumns(derived_columns).select(*SALE_COLUMNS, *derived_columns)
