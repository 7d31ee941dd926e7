"""Test approximate aggregations and sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starmart.dataset import Dataset
from starmart.plans.exports import sample_star
from starmart.plans.queries import sample_warehouse
from starmart.quality.queries import fact_preview
from starmart.reports import queries
from starmart.star import DIM_DATE, FACT_SALES, FLAGS, PRODUCT, STATE
from tests.support import run_sql, bag


@pytest.fixture(params=["tables_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, folder
):
    exact_sql = """SELECT region_id, order_year, month(order_date) AS month, count(*), count(DISTINCT order_number),
               count(DISTINCT product_id) FROM $facts GROUP BY ROLLUP (region_id, order_year, month)"""
    exact_counts = {row[:3]: row[3:] for row in run_sql(folder, exact_sql)}
    estimates = queries.approx_distinct_rollup(spark, folder).collect()
    assert Counter(row[:3] for row in estimates) == Counter(exact_counts.keys())
    for row in estimates:
        fact_count, order_count, product_count = exact_counts[row[:3]]
        assert row[3:] == (
            fact_count,
            pytest.approx(order_count, rel=0.05, abs=2),
            pytest.approx(product_count, rel=0.05, abs=2),
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact_sql = "SELECT order_year, product_category, list(net ORDER BY net) FROM $facts WHERE net IS NOT NULL GROUP BY ALL"
    amounts_by_group = {row[:2]: row[2] for row in run_sql(folder, exact_sql)}
    estimates = queries.approx_amount_quantiles(spark, folder).collect()
    assert Counter(row[:3] for row in estimates) == Counter(
        (*group, len(amounts)) for group, amounts in amounts_by_group.items()
    )
    for row in estimates:
        amounts = amounts_by_group[row[:2]]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low_rank = bisect_left(amounts, value)
            high_rank = bisect_right(amounts, value)
            assert low_rank < high_rank
            assert (
                low_rank <= (quantile + 0.005) * len(amounts) + 1
                and high_rank >= (quantile - 0.005) * len(amounts) - 1
            )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, folder):
    exact_sql = """SELECT name, value, count(*) FROM (UNPIVOT (SELECT product_id::VARCHAR AS product_id, promotion_code,
               customer_state_id::VARCHAR AS customer_state_id FROM src_sales) ON columns(*)) GROUP BY ALL"""
    exact_counts, [(total,)] = {
        row[:2]: row[2] for row in run_sql(folder, exact_sql)
    }, run_sql(folder, "SELECT count(*) FROM src_sales")
    hot_keys = queries.approx_hot_keys(spark, folder).collect()
    assert {row[:2] for row in hot_keys} >= {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    }
    for row in hot_keys:
        assert row.total_rows == total and exact_counts[row[:2]] >= 0.005 * total
        assert abs(row.approx_count - exact_counts[row[:2]]) <= 0.002 * total


def test_preview_returns_ten_existing_fact_rows(spark, folder):
    preview_rows = bag(fact_preview(spark, folder))
    assert preview_rows.total() == 10
    assert preview_rows <= Counter(
        run_sql(folder, "SELECT $fact_columns FROM $matched_sales WHERE in_calendar")
    )


def test_sample_contains_expected_fraction_of_complete_orders(spark, folder):
    sampled_rows = bag(sample_warehouse(spark, folder))
    sampled_orders = {row[0] for row in sampled_rows}
    assert sampled_rows == Counter(
        row
        for row in run_sql(folder, "SELECT $sale_columns FROM $facts")
        if row[0] in sampled_orders
    )
    strata_sql = "SELECT list(DISTINCT order_number) FROM $facts GROUP BY GROUPING SETS ((), region_id, order_year)"
    for (orders,) in run_sql(folder, strata_sql):
        assert (
            abs(len(sampled_orders.intersection(orders)) - 0.05 * len(orders))
            <= 5 * math.sqrt(0.0475 * len(orders)) + 1
        )


def test_sample_is_deterministic_and_keeps_only_referenced_dimension_rows(
    spark, awkward_dir, warehouse
):
    dataset, samples = Dataset(spark, awkward_dir), []
    source_warehouse = dataset.stored_warehouse(with_calendar=True)
    for num_partitions, seed in ((1, 1), (1, 2), (3, 2)):
        source_warehouse.replace(
            FACT_SALES, dataset.stored_facts().repartition(num_partitions)
        )
        sample_star(source_warehouse.snapshot(), warehouse, share=0.1, seed=seed)
        samples.append(bag(warehouse.read(FACT_SALES)))
    assert samples[0] != samples[1] == samples[2]
    assert warehouse.read(DIM_DATE).count() == 1826
    for dimension in (PRODUCT, STATE, FLAGS):
        referenced_keys = bag(warehouse.read(FACT_SALES), dimension.key).keys()
        assert bag(warehouse.read(dimension.name), dimension.key) == Counter(
            referenced_keys
        )
