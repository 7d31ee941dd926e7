"""Test that the rows read by a small incremental batch stay bounded when the history grows tenfold."""

from functools import partial

import pytest

from starmart.plans import monthly_aggregate
from starmart.sources.schemas import (
    ORDER_CHANGES,
    PRODUCT_CHANGES,
    PRODUCTS,
    SALES,
    SCHEMAS,
)
from starmart.sources.warehouse import Warehouse
from starmart.streaming import orders, products, waiting
from starmart.streaming.runner import read_stream
from tests.support import counted_reads, create_source_df

SHORT_HISTORY_ROWS = 20_000


def generate_source_df(spark, name: str, first: int, count: int):
    """Generate `count` source rows with sequential order numbers and product IDs, starting at `first`."""
    return (
        spark.range(first, first + count, numPartitions=2)
        .selectExpr(
            f"id + {count} * 1000000L AS change_id",
            f"TIMESTAMP_NTZ '2023-02-0{2 if count == 1 else 1}' AS changed_at",
            "'U' AS change_type",
            "format_string('SO%07d', id) AS order_number",
            "id AS product_id",
            "date_add(DATE '2022-01-01', int(id % 50)) AS order_date",
            f"{count} AS quantity",
            f"{count} AS channels",
        )
        .to(SCHEMAS[name])
    )


def make_stream_runner(start_stream, *source_names: str):
    def run_batch(spark, warehouse: Warehouse, first: int, count: int) -> None:
        landing_dirs = {
            name: str(warehouse.root / "_landing" / name) for name in source_names
        }
        for name, landing_dir in landing_dirs.items():
            generate_source_df(spark, name, first, count).write.parquet(
                landing_dir, "append"
            )
        start_stream(
            *(read_stream(spark, *source) for source in landing_dirs.items()),
            warehouse=warehouse,
        ).awaitTermination()

    return run_batch


def release(sales, changes, warehouse):
    return waiting.start_release(
        sales, changes, create_source_df(warehouse.spark, PRODUCTS, []), warehouse
    )


def aggregate(spark, warehouse: Warehouse, first: int, count: int) -> None:
    if count > 1:
        monthly_aggregate.build_aggregate(
            warehouse, generate_source_df(spark, SALES, first, count)
        )
    else:
        monthly_aggregate.apply_change_batch(
            warehouse, generate_source_df(spark, ORDER_CHANGES, first, count)
        )


JOBS = {
    "order status": make_stream_runner(
        partial(orders.start_order_status, state_partitions=2), ORDER_CHANGES
    ),
    "product history": make_stream_runner(
        products.start_product_history, PRODUCT_CHANGES
    ),
    "waiting sales": make_stream_runner(release, SALES, PRODUCT_CHANGES),
    "monthly aggregate": aggregate,
}


@pytest.mark.parametrize("job", JOBS)
def test_single_change_reads_bounded_rows_regardless_of_history_size(
    spark, tmp_path, job
):
    read_counts = []
    for history_size in (SHORT_HISTORY_ROWS, 10 * SHORT_HISTORY_ROWS):
        warehouse = Warehouse(spark, str(tmp_path / str(history_size)))
        JOBS[job](spark, warehouse, first=0, count=history_size)
        with counted_reads(spark) as rows_read:
            JOBS[job](spark, warehouse, first=1_234, count=1)
        read_counts += rows_read
    assert max(read_counts) < SHORT_HISTORY_ROWS / 2, read_counts
