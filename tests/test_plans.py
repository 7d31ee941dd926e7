"""Tests for the physical plans of the most expensive jobs: column pruning, predicate pushdown and shuffle counts."""

import re
from datetime import date

import pytest

from starmart.dataset import CALENDAR
from starmart.mart import SalesMart
from starmart.operators.lookup import lookup
from starmart.plans.queries import load_fact_sales
from starmart.reports import queries as reports
from starmart.reports.revenue import sales_cube
from starmart.runtime import settings
from tests.support import (
    bag,
    get_physical_plan,
    product,
    recorded_write_plans,
    sale,
    create_small_sources,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def parse_sales_scan(plan: str) -> tuple[set[str], str]:
    """Return the columns read by the sales scan and the filters pushed down to it."""
    filters, columns = re.search(
        r"src_sales.*PushedFilters: \[(.*)], ReadSchema: struct<(.*)>", plan
    ).groups()
    return set(re.findall(r"(\w+):", columns)), filters


def test_fact_load_pushes_down_date_filter_and_shuffles_only_by_month(
    spark, tables_dir
):
    with recorded_write_plans() as write_plans:
        load_fact_sales(spark, tables_dir)
    columns, filters = parse_sales_scan(write_plans[-1])
    assert (
        "recorded_at" not in columns
        and "LessThanOrEqual(order_date,2022-12-31)" in filters
    )
    assert re.findall(r"Exchange \w+partitioning\((\w+)", write_plans[-1]) == [
        "order_month"
    ]


def test_report_prunes_columns_and_pushes_down_date_filter(spark, tables_dir):
    columns, filters = parse_sales_scan(
        get_physical_plan(reports.shipping_lead_times(spark, tables_dir))
    )
    assert columns == {"order_date", "ship_date", "product_id", "customer_state_id"}
    assert "GreaterThanOrEqual(order_date,2018-01-01)" in filters


def test_salting_large_input_preserves_column_pruning(spark, tables_dir, as_if_large):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        plan = get_physical_plan(reports.shipping_lead_times(spark, tables_dir))
    assert "_salt" in plan and parse_sales_scan(plan)[0] == {
        "order_date",
        "ship_date",
        "product_id",
        "customer_state_id",
    }


def test_salting_supports_maps_variants_and_dotted_column_names(spark, as_if_large):
    exprs = (
        "map('a', id) AS tags",
        "array(struct(map(1, id))) AS nested",
        "parse_json('1') AS json",
        "id AS `a.b`",
    )
    df = spark.range(5_000).selectExpr("if(id % 3 = 0, 0, id) AS key", *exprs)
    joined_df = lookup(df, spark.range(5_000).toDF("key"), "key")
    assert (
        "_salt" in get_physical_plan(joined_df)
        and joined_df.columns == df.columns
        and joined_df.count() == 5_000
    )


def test_top_products_applies_window_group_limit_before_shuffle(spark, tables_dir):
    assert re.search(
        r"WindowGroupLimit.*10, Partial",
        get_physical_plan(reports.top_products_by_region(spark, tables_dir)),
    )


def test_cube_scans_sales_once_and_handles_very_large_order(spark, tables_dir):
    plan = get_physical_plan(reports.sales_cube(spark, tables_dir))
    assert plan.count("src_sales.parquet") == 1 and "collect_" not in plan
    assert "order_number" not in plan[: plan.rindex("Generate")]

    years = range(2018, 2023)
    state_ids = range(9)
    product_ids = range(900)
    sources = create_small_sources(
        spark,
        src_sales=[
            sale(
                order_date=date(year, 1, 1),
                customer_state_id=state_id,
                product_id=product_id,
            )
            for year in years
            for state_id in state_ids
            for product_id in product_ids
        ],
        src_product=[
            product(product_id, product_category=str(product_id))
            for product_id in product_ids
        ],
        src_state=[
            {"state_id": state_id, "region_id": state_id} for state_id in state_ids
        ],
        src_region=[{"region_id": state_id} for state_id in state_ids],
    )
    assert bag(sales_cube(SalesMart(sources, CALENDAR)), "order_count") == {
        (1,): 6 * 10 * 901
    }


def test_multiple_distinct_counts_avoid_expand_operator(spark, tables_dir):
    assert "Expand" not in get_physical_plan(
        reports.promotion_performance(spark, tables_dir)
    )
