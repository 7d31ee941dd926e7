"""Incrementally maintain a month-by-product aggregate from the order change feed.

Applying a batch never scans the sales. Affected lines are looked up in a narrow table of totals sorted
by order, and affected groups in the aggregate, which is sorted by month and product.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_key
from starmart.functions.sales import count_total, money_total, net
from starmart.operators.changes import is_delete
from starmart.operators.lookup import lookup, filter_by_keys
from starmart.operators.skew import UniformKeySample
from starmart.plans.order_lines import LINE_KEY, accept_changes
from starmart.runtime import materialize
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.warehouse import Snapshot, Warehouse

AGGREGATE = KeyedTable("monthly_product_sales", ("order_month", "product_id"))

_ORIGINAL_LINES = "monthly_product_sales_lines"
_APPLIED_CHANGES = KeyedTable("monthly_product_sales_changes", LINE_KEY)
_MEASURES = ("sale_count", "units", "net_amount")


def build_aggregate(warehouse: Warehouse, sales: DataFrame) -> None:
    """Write the aggregate of `sales` and each line's contribution to it, discarding previously applied changes."""
    line_totals = _sum_measures(_contributions(sales), [*LINE_KEY, "order_month"])
    with warehouse.transaction() as txn:
        txn.forget(AGGREGATE.name, _APPLIED_CHANGES.name)
        txn.replace(
            _ORIGINAL_LINES, line_totals.repartitionByRange(*LINE_KEY), sort_by=LINE_KEY
        )
        AGGREGATE.upsert(
            txn,
            _sum_measures(txn.read(_ORIGINAL_LINES)).repartitionByRange(
                *AGGREGATE.keys
            ),
        )


def apply_change_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Update the aggregate groups affected by a batch of changes.

    Each accepted change retracts its line's previous contribution and, unless it is a delete, adds the new one.
    Duplicate and stale changes are ignored.
    """
    before = warehouse.snapshot()
    with warehouse.transaction() as txn:
        accepted = accept_changes(txn, _APPLIED_CHANGES, batch)
        retractions = _current_contributions(
            before, accepted.select(*LINE_KEY)
        ).withColumns({name: -F.col(name) for name in _MEASURES})
        deltas = materialize(
            _sum_measures(
                retractions.unionByName(_contributions(accepted.where(~is_delete())))
            )
        )
        existing = AGGREGATE.read(txn, only=deltas.select(*AGGREGATE.keys))
        AGGREGATE.upsert(txn, _sum_measures(existing.unionByName(deltas)))


def read_aggregate(snapshot: Snapshot) -> DataFrame:
    """Return the aggregate groups that still have sales."""
    return AGGREGATE.read(snapshot).where(F.col("sale_count") > 0)


def _current_contributions(snapshot: Snapshot, line_keys: DataFrame) -> DataFrame:
    """Return each given line's contribution from its latest applied change, falling back to its original sales."""
    # The totals have one row per line and month regardless of the number of sales, so there is no key skew.
    original = filter_by_keys(
        snapshot.read(_ORIGINAL_LINES), line_keys, few_per_key=True
    )
    if _APPLIED_CHANGES.name not in snapshot:
        return original
    changed = materialize(_APPLIED_CHANGES.read(snapshot, only=line_keys))
    unchanged = lookup(
        original, changed, LINE_KEY, "anti", skew_of=UniformKeySample(original)
    )
    return unchanged.unionByName(_contributions(changed.where(~is_delete())))


def _contributions(sales: DataFrame) -> DataFrame:
    return sales.select(
        *LINE_KEY,
        month_key("order_date").alias("order_month"),
        F.lit(1).alias("sale_count"),
        F.col("quantity").cast("long").alias("units"),
        net().alias("net_amount"),
    )


def _sum_measures(df: DataFrame, keys: Sequence[str] = AGGREGATE.keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        count_total("sale_count").alias("sale_count"),
        count_total("units").alias("units"),
        money_total("net_amount").alias("net_amount"),
    )
