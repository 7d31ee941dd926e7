"""Test that the sales cube shuffles each order once and gives exact counts for edge cases and skewed orders."""

from datetime import date

import pytest

from starmart.dataset import CALENDAR
from starmart.mart import SalesMart
from starmart.reports.revenue import sales_cube
from starmart.runtime import materialize, settings
from starmart.sources.catalog import Sources
from starmart.sources.schemas import SALES, SCHEMAS
from tests.support import bag, product, recorded_stages, sale, create_small_sources

LINE_COUNT = 100_000


@pytest.mark.parametrize(
    ("order", "order_count"),
    [("id", LINE_COUNT), ("if(id % 5 = 0, 0, id)", LINE_COUNT * 4 // 5 + 1)],
)
def test_cube_shuffles_orders_once_and_preaggregates_skewed_order(
    spark, order, order_count
):
    sales_df = spark.range(LINE_COUNT, numPartitions=2).selectExpr(
        f"string({order}) AS order_number",
        "DATE '2019-05-05' AS order_date",
        "id % 2 + 1 AS product_id",
        "10L AS customer_state_id",
    )
    base_sources = create_small_sources(
        spark, src_product=[product(1), product(2, product_category=None)]
    )
    sources = Sources(
        spark,
        {**base_sources.bindings, SALES: materialize(sales_df.to(SCHEMAS[SALES]))},
    )
    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ), recorded_stages(spark) as stages:
        cube_rows = bag(
            sales_cube(SalesMart(sources, CALENDAR)),
            "rolled_up",
            "fact_count",
            "order_count",
        )
    assert cube_rows[7, LINE_COUNT, order_count] == 1
    assert sum(stage.shuffleWriteRecords() for stage in stages) < order_count * 1.1


def test_cube_handles_null_keys_duplicates_and_orders_spanning_cells(spark):
    sales = [
        *[sale("A")] * 2,
        sale("A", product_id=2),
        sale("A", product_id=2, order_date=date(2020, 1, 1)),
        sale("B", product_id=2, quantity=None),
        *[sale(None, product_id=2)] * 2,
        sale("no fact", product_id=None),
    ]
    sources = create_small_sources(
        spark,
        src_sales=sales,
        src_product=[product(1), product(2, product_category=None)],
    )
    cube_df = sales_cube(SalesMart(sources, CALENDAR)).where("region_id IS NULL")
    assert set(
        bag(
            cube_df,
            "rolled_up",
            "order_year",
            "product_category",
            "fact_count",
            "order_count",
            "units",
        )
    ) == {
        (2, 2019, "Plane", 2, 1, 2),
        (2, 2019, None, 4, 3, 3),
        (2, 2020, None, 1, 1, 1),
        (3, 2019, None, 6, 3, 5),
        (3, 2020, None, 1, 1, 1),
        (6, None, "Plane", 2, 1, 2),
        (6, None, None, 5, 3, 4),
        (7, None, None, 7, 3, 6),
    }


def test_cube_is_empty_without_sales(spark):
    assert sales_cube(
        SalesMart(create_small_sources(spark, src_sales=[]), CALENDAR)
    ).isEmpty()
