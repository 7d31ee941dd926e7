"""Tests that applying a change batch scans each stored table once and handles edge-case order lines."""

from datetime import date, datetime

from starmart.operators.lookup import filter_by_keys
from starmart.plans.monthly_aggregate import (
    apply_change_batch,
    build_aggregate,
    read_aggregate,
)
from starmart.runtime import materialize, settings
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.schemas import ORDER_CHANGES, SALES, SCHEMAS
from tests.support import bag, counted_reads, create_source_df, get_physical_plan, sale

LINE_COUNT = 100_000


def lines(spark, source_name: str, step: int = 1):
    """Generate every `step`-th order line with quantity `step`. Each has a unique product, so forms its own group."""
    df = spark.range(0, LINE_COUNT, step, 2).selectExpr(
        f"id + {step * LINE_COUNT} AS change_id",
        "TIMESTAMP_NTZ '2023-02-01' AS changed_at",
        "'U' AS change_type",
        "format_string('SO%07d', id) AS order_number",
        "id AS product_id",
        "DATE '2022-01-01' AS order_date",
        f"{step} AS quantity",
    )
    return materialize(df.to(SCHEMAS[source_name]))


def test_sparse_change_batch_scans_order_lines_and_aggregate_once(spark, warehouse):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "256",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
    }
    build_aggregate(warehouse, lines(spark, SALES))
    for step in (100, 200):
        batch_df = lines(spark, ORDER_CHANGES, step)
        with settings(spark, conf), counted_reads(spark) as reads:
            apply_change_batch(warehouse, batch_df)
        assert reads[0] < 2.5 * LINE_COUNT
    assert bag(read_aggregate(warehouse.snapshot()), "units") == {
        (1,): 99_000,
        (100,): 500,
        (200,): 500,
    }


def test_filter_by_keys_computes_all_key_ranges_in_one_scan(spark):
    stored_df = lines(spark, SALES)
    keys_df = lines(spark, SALES, 100).select("order_number", "product_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), counted_reads(
        spark
    ) as reads:
        filtered_df = filter_by_keys(stored_df, keys_df)
    assert reads == [1_000] and bag(filtered_df, *keys_df.columns) == bag(keys_df)


def test_partial_key_read_salts_hot_keys(spark, warehouse, as_if_large):
    table = KeyedTable("lines", ("basket", "line"))
    with warehouse.transaction() as txn:
        table.upsert(
            txn,
            spark.range(20_000).selectExpr(
                "if(id % 5 = 0, 0, id) AS basket", "id AS line"
            ),
        )
    result_df = table.read(warehouse.snapshot(), only=spark.range(2).toDF("basket"))
    assert "_salt" in get_physical_plan(result_df) and result_df.count() == 4_001


def test_handles_null_keys_duplicates_and_empty_batch(spark, warehouse, as_if_large):
    sales = [
        *[sale("moved")] * 3,
        *[sale("kept", product_id=None)] * 2,
        sale("undated", order_date=None),
        sale("gone"),
    ]
    cdc_fields = {"changed_at": datetime(2023, 2, 1), "change_type": "U"}
    changes = [
        *[sale("moved", order_date=None, quantity=5, change_id=1) | cdc_fields] * 2,
        sale("", order_date=date(2020, 1, 1), quantity=None, change_id=2) | cdc_fields,
        sale("gone", change_id=3) | cdc_fields | {"change_type": "D"},
    ]
    build_aggregate(warehouse, create_source_df(spark, SALES, sales))
    for batch in ([], changes):
        apply_change_batch(warehouse, create_source_df(spark, ORDER_CHANGES, batch))
    groups = bag(
        read_aggregate(warehouse.snapshot()),
        "order_month",
        "product_id",
        "sale_count",
        "units",
    )
    assert groups == {(201905, None, 2, 2): 1, (None, 1, 2, 6): 1, (202001, 1, 1, 0): 1}
