"""Tests that month reloads scan the source only a few times and produce the same result as a full load."""

from datetime import date, datetime

import pytest

from starmart.dataset import CALENDAR
from starmart.plans.facts import UNMATCHED_SALES, load_facts
from starmart.plans.full_load import load_warehouse
from starmart.plans.incremental import reload_changed_months
from starmart.runtime import materialize
from starmart.sources.catalog import Sources
from starmart.sources.schemas import SALES, SCHEMAS
from starmart.star import FACT_SALES
from tests.support import (
    bag,
    counted_reads,
    recorded_write_plans,
    sale,
    create_small_sources,
)

LINE_COUNT = 50_000
MONDAY, TUESDAY, WEDNESDAY = (datetime(2023, 1, day) for day in (2, 3, 4))


@pytest.fixture
def loaded(spark, warehouse):
    load_warehouse(
        create_small_sources(spark), warehouse, CALENDAR, MONDAY, cutoff=MONDAY
    )
    return warehouse


def test_reload_steps_reuse_new_sales_and_hot_key_detection(spark, loaded, as_if_large):
    sales_df = spark.range(LINE_COUNT, numPartitions=2).selectExpr(
        "string(id) AS order_number",
        "DATE '2019-05-05' AS order_date",
        "1L AS product_id",
        "10L AS customer_state_id",
        "if(id % 100 = 0, TIMESTAMP_NTZ '2023-01-03', TIMESTAMP_NTZ '2019-05-05') AS recorded_at",
    )
    sources = Sources(spark, {SALES: materialize(sales_df.to(SCHEMAS[SALES]))})
    with counted_reads(spark) as load_reads:
        load_facts(sources, loaded, MONDAY)
    with counted_reads(spark) as reload_reads, recorded_write_plans() as plans:
        assert reload_changed_months(sources, loaded) == [201905]
    assert loaded.read(FACT_SALES).count() == LINE_COUNT
    facts_plan, unmatched_plan = (
        plan for plan in plans if "order_number" in plan and "Join" in plan
    )
    assert "_salt" in facts_plan and "_salt" in unmatched_plan
    assert load_reads[0] < 3.5 * LINE_COUNT and reload_reads[0] < 4.5 * LINE_COUNT, (
        load_reads,
        reload_reads,
    )


def test_reload_matches_full_load_on_edge_cases(spark, loaded):
    new_sales = [
        *[sale("twice", recorded_at=MONDAY)] * 2,
        sale("no date", order_date=None, recorded_at=MONDAY),
        sale(
            "no product",
            product_id=None,
            order_date=date(2020, 2, 2),
            recorded_at=TUESDAY,
        ),
        sale(
            "unknown product",
            product_id=9,
            order_date=date(2021, 3, 3),
            recorded_at=WEDNESDAY,
        ),
        sale("", quantity=None, order_date=date(2021, 3, 3), recorded_at=WEDNESDAY),
    ]
    sources = create_small_sources(spark, src_sales=[sale(), *new_sales])
    reloaded_months = [
        reload_changed_months(sources, loaded, cutoff)
        for cutoff in (TUESDAY, None, None)
    ]
    assert reloaded_months == [[201905], [202002, 202103], []]
    incremental_results = [
        bag(loaded.read(name)) for name in (FACT_SALES, UNMATCHED_SALES)
    ]
    load_facts(sources, loaded, datetime(2024, 1, 1))
    assert incremental_results == [
        bag(loaded.read(name)) for name in (FACT_SALES, UNMATCHED_SALES)
    ]
    assert [rows.total() for rows in incremental_results] == [4, 3]


def test_empty_source_reloads_nothing(spark, loaded):
    assert (
        reload_changed_months(create_small_sources(spark, src_sales=[]), loaded) == []
    )
    assert bag(loaded.read(FACT_SALES), "order_number") == {("A",): 1}
