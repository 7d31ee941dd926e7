"""Maintain the current status of each order from the order change stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.sales import money_total, net
from starmart.operators.changes import CHANGE_ORDER, is_delete
from starmart.plans.order_lines import LINE_KEY
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.warehouse import Snapshot, Transaction, Warehouse
from starmart.streaming.runner import start_job, configure_state_stores

ORDER_STATUS = KeyedTable("order_status", ("order_number",))
LINE_STATUS = KeyedTable("order_line_status", LINE_KEY)

_LINE_COUNT_COLUMNS = ("live_lines", "deleted_lines", "unshipped_lines")


def start_order_status(
    changes: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a job that upserts the status of the lines and orders changed in each micro-batch.

    Spark's state store deduplicates changes and keeps the latest one per line. Neither operation is
    keyed by order alone, so large orders do not cause skew. There is no watermark because duplicate
    or out-of-order changes may arrive at any time.
    """
    version = F.struct(
        *CHANGE_ORDER, (~is_delete()).alias("is_live"), "ship_date", net().alias("net")
    )
    latest = F.col("latest")
    line_status = (
        changes.select(*LINE_KEY, "change_id", version.alias("version"))
        .dropDuplicates(["change_id"])
        .groupBy(*LINE_KEY)
        .agg(F.count("*").alias("change_count"), F.max("version").alias("latest"))
        .select(
            *LINE_KEY,
            "change_count",
            latest.changed_at.alias("last_changed_at"),
            latest.is_live.cast("long").alias("live_lines"),
            (~latest.is_live).cast("long").alias("deleted_lines"),
            (latest.is_live & latest.ship_date.isNull())
            .cast("long")
            .alias("unshipped_lines"),
            F.when(latest.is_live, latest.net).alias("net_amount"),
        )
    )

    def upsert_status(txn: Transaction, batch: DataFrame) -> None:
        _update_order_status(warehouse.snapshot(), txn, LINE_STATUS.upsert(txn, batch))

    with configure_state_stores(changes.sparkSession, state_partitions, on_disk=True):
        return start_job("order_status", line_status, warehouse, upsert_status, every)


def _update_order_status(
    previous_snapshot: Snapshot, txn: Transaction, changed_lines: DataFrame
) -> None:
    """Update order totals by subtracting old line values and adding new ones. Unchanged lines are skipped."""
    contributions = changed_lines
    if ORDER_STATUS.name in previous_snapshot:
        negated = {
            name: -F.col(name)
            for name in ("change_count", *_LINE_COUNT_COLUMNS, "net_amount")
        }
        retractions = LINE_STATUS.read(
            previous_snapshot, only=changed_lines.select(*LINE_KEY)
        ).withColumns(negated)
        stored_orders = ORDER_STATUS.read(
            previous_snapshot, only=changed_lines.select("order_number")
        )
        contributions = (
            changed_lines.unionByName(retractions)
            .drop("product_id")
            .unionByName(stored_orders)
        )
    order_status = contributions.groupBy("order_number").agg(
        F.sum("change_count").alias("change_count"),
        F.max("last_changed_at").alias("last_changed_at"),
        *(F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS),
        money_total("net_amount").alias("net_amount"),
    )
    ORDER_STATUS.upsert(txn, order_status)
