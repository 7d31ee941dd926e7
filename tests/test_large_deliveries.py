"""Test that joins against key sets too large to broadcast shuffle little more than the matching rows."""

from collections import Counter

import pytest

from starmart.operators.lookup import filter_by_keys
from starmart.operators.screening import split_by_bloom_filter
from starmart.plans import order_lines
from starmart.runtime import materialize, settings
from starmart.sources.schemas import ORDER_CHANGES, SALES, SCHEMAS
from tests.support import bag, recorded_stages

LINE_COUNT = 100_000
CHANGE_INTERVAL = 50


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    }
    with settings(spark, spark_conf):
        yield


def lines(spark, name: str, step: int = 1):
    """Generate every `step`-th order line of a year, with `step` as its quantity.

    With the change feed schema, a third of the rows are deletes.
    """
    df = spark.range(0, LINE_COUNT, step, 2).selectExpr(
        "id AS change_id",
        "TIMESTAMP_NTZ '2023-02-01' AS changed_at",
        "if(id % 3 = 0, 'D', 'U') AS change_type",
        "format_string('SO%07d', id) AS order_number",
        "id AS product_id",
        "date_add(DATE '2022-01-01', int(id % 365)) AS order_date",
        f"{step} AS quantity",
    )
    return materialize(df.to(SCHEMAS[name]))


def test_large_merge_avoids_shuffling_unchanged_lines(spark, warehouse):
    order_lines.initialize_order_lines(warehouse, lines(spark, SALES))
    with recorded_stages(spark) as stages:
        merged_df = order_lines.merge_order_changes(
            warehouse, lines(spark, ORDER_CHANGES, CHANGE_INTERVAL)
        )
    unchanged = [
        (line_id, 1, None) for line_id in range(LINE_COUNT) if line_id % CHANGE_INTERVAL
    ]
    updated = [
        (line_id, CHANGE_INTERVAL, line_id)
        for line_id in range(0, LINE_COUNT, CHANGE_INTERVAL)
        if line_id % 3
    ]
    assert bag(merged_df, "product_id", "quantity", "last_change_id") == Counter(
        unchanged + updated
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < LINE_COUNT / 4


def test_large_key_lookup_avoids_shuffling_unmatched_rows(spark):
    sales_df = lines(spark, SALES)
    keys_df = lines(spark, SALES, CHANGE_INTERVAL).select(*order_lines.LINE_KEY)
    with recorded_stages(spark) as stages:
        matched_keys = bag(filter_by_keys(sales_df, keys_df), *keys_df.columns)
    assert matched_keys == bag(keys_df)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < LINE_COUNT / 4


@pytest.mark.parametrize("key_count", [0, 1, 500, 20_000])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(spark, key_count):
    def to_composite_keys(ids_df):
        return ids_df.selectExpr(
            "nullif(id DIV 2, 0) AS word", "nullif(string(id DIV 2 % 7), '0') AS mask"
        )

    df = to_composite_keys(spark.range(50_000))
    keys_df = to_composite_keys(spark.range(2 * key_count))
    candidates, non_matches = map(bag, split_by_bloom_filter(df, keys_df))
    assert candidates + non_matches == bag(df)
    assert non_matches and not non_matches.keys() & bag(keys_df).keys()
