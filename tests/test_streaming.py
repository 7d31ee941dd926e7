"""Tests for streaming job failure recovery and exactly-once processing."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmart.dataset import CALENDAR, LOAD_TIME
from starmart.mart import SalesMart
from starmart.operators.scd2 import OPEN_END
from starmart.plans.facts import load_facts
from starmart.plans.full_load import load_warehouse
from starmart.plans.incremental import append_new_facts
from starmart.sources.schemas import ORDER_CHANGES, PRODUCT_CHANGES, PRODUCTS, SALES
from starmart.sources.warehouse import Warehouse
from starmart.star import FLAGS, read_facts
from starmart.streaming import orders, products, queries, sales, waiting
from starmart.streaming.runner import read_stream
from tests.support import bag, product, sale, create_small_sources, write_tables


class LandingZone:
    """Input directories where tests write files for streaming jobs to read."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0

    def stream(self, table_name: str):
        (self.folder / table_name).mkdir(exist_ok=True)
        return read_stream(self.spark, table_name, str(self.folder / table_name))

    def deliver(self, table_name: str, *rows: dict) -> None:
        self.deliveries += 1
        write_tables(
            self.folder / table_name / str(self.deliveries), {table_name: list(rows)}
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Run a job that fails after committing a batch to the warehouse but before Spark checkpoints the commit."""
    original_commit = Warehouse._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise OSError("power cut")

    def run_until_crash(start_query) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Warehouse, "_commit", commit_then_fail)
            start_query().awaitTermination()

    return run_until_crash


def change(change_id: int, day: int, change_type: str = "U") -> dict:
    return {
        "change_id": change_id,
        "changed_at": datetime(2023, 2, day),
        "change_type": change_type,
    }


def test_facts_and_rejects_are_appended_exactly_once(
    spark, warehouse, landing, crash_after_commit
):
    load_warehouse(create_small_sources(spark), warehouse, CALENDAR, LOAD_TIME)
    start_query = partial(sales.start_fact_load, landing.stream(SALES), warehouse)
    landing.deliver(SALES, sale("A"), sale("A"), sale("lost", product_id=None))
    crash_after_commit(start_query)
    landing.deliver(SALES, sale("B"))
    start_query().awaitTermination()
    assert bag(warehouse.read(sales.LIVE_FACTS), "order_number") == {
        ("A",): 2,
        ("B",): 1,
    }
    assert bag(warehouse.read(sales.LIVE_REJECTS), "order_number", "no_product") == {
        ("lost", True): 1
    }


def test_read_facts_includes_streamed_facts_until_superseded_by_batch_load(
    spark, warehouse, landing
):
    old, new, newest = (
        sale(str(year), recorded_at=datetime(year, 1, 1)) for year in (2020, 2021, 2022)
    )
    load_warehouse(
        create_small_sources(spark, src_sales=[old]),
        warehouse,
        CALENDAR,
        LOAD_TIME,
        cutoff=datetime(2020, 6, 1),
    )
    landing.deliver(SALES, old, new, newest)
    sales.start_fact_load(landing.stream(SALES), warehouse).awaitTermination()
    expected = Counter([("2020",), ("2021",), ("2022",)])
    assert bag(read_facts(warehouse.snapshot()), "order_number") == expected
    assert all(
        "/order_month=201905/" in path
        for path in warehouse.read(sales.LIVE_FACTS).inputFiles()
    )
    for load, source_sales in (
        (append_new_facts, [old, new]),
        (load_facts, [old, new, newest]),
    ):
        load(create_small_sources(spark, src_sales=source_sales), warehouse)
        assert bag(read_facts(warehouse.snapshot()), "order_number") == expected


def test_flag_surrogate_keys_are_stable_across_batches(
    warehouse, landing, crash_after_commit
):
    start_query = partial(sales.start_sale_flags, landing.stream(SALES), warehouse)
    landing.deliver(SALES, sale(), sale(promotion_code=""))
    crash_after_commit(start_query)
    initial_rows = bag(warehouse.read(FLAGS.name))
    landing.deliver(SALES, sale(), sale(promotion_code="NEW"))
    start_query().awaitTermination()
    assert (
        initial_rows < bag(warehouse.read(FLAGS.name))
        and len(bag(warehouse.read(FLAGS.name), FLAGS.key)) == 3
    )
    usage_df = sales.FLAG_USAGE.read(warehouse.snapshot())
    assert bag(usage_df, "promotion_code", "sale_count") == Counter(
        [(None, 2), ("", 1), ("NEW", 1)]
    )


def test_late_arriving_sale_updates_daily_aggregate(
    spark, warehouse, landing, crash_after_commit
):
    mart = SalesMart(create_small_sources(spark), CALENDAR)
    start_query = partial(
        sales.start_daily_sales, landing.stream(SALES), mart, warehouse
    )
    landing.deliver(SALES, sale())
    crash_after_commit(start_query)
    landing.deliver(SALES, sale(quantity=2, recorded_at=datetime(2030, 1, 1)))
    start_query().awaitTermination()
    assert [
        row[2:] for row in sales.DAILY_SALES.read(warehouse.snapshot()).collect()
    ] == [(2, 1, 3, Decimal("59.70"))]


def test_late_and_duplicate_changes_do_not_restore_deleted_order_line(
    warehouse, landing, crash_after_commit
):
    start_query = partial(
        orders.start_order_status, landing.stream(ORDER_CHANGES), warehouse
    )
    deleted_line = sale() | change(1, 9, "D")
    other_line = sale(product_id=2) | change(2, 3)
    landing.deliver(ORDER_CHANGES, deleted_line, other_line)
    crash_after_commit(start_query)
    landing.deliver(ORDER_CHANGES, sale() | change(3, 1, "I"), other_line)
    start_query().awaitTermination()
    status_df = orders.ORDER_STATUS.read(warehouse.snapshot())
    assert status_df.collect() == [
        ("A", 3, datetime(2023, 2, 9), 1, 1, 1, Decimal("19.90"))
    ]


def test_late_changes_split_and_merge_scd2_versions(
    warehouse, landing, crash_after_commit
):
    start_query = partial(
        products.start_product_history, landing.stream(PRODUCT_CHANGES), warehouse
    )

    def read_versions() -> list:
        return sorted(
            bag(
                products.read_product_history(warehouse.snapshot()),
                "change_id",
                "end_date",
            ).elements()
        )

    landing.deliver(PRODUCT_CHANGES, product() | change(1, 1), product() | change(2, 9))
    crash_after_commit(start_query)
    assert read_versions() == [(1, OPEN_END)]

    landing.deliver(
        PRODUCT_CHANGES,
        product(product_name="Other") | change(3, 5),
        product() | change(1, 1),
    )
    start_query().awaitTermination()
    assert read_versions() == [
        (1, datetime(2023, 2, 5)),
        (2, OPEN_END),
        (3, datetime(2023, 2, 9)),
    ]

    landing.deliver(
        PRODUCT_CHANGES, product() | change(4, 5), product() | change(5, 20, "D")
    )
    start_query().awaitTermination()
    assert read_versions() == [(1, OPEN_END)]


def test_sale_is_released_once_regardless_of_product_arrival_order(
    spark, warehouse, landing, crash_after_commit
):
    streams = landing.stream(SALES), landing.stream(PRODUCT_CHANGES)
    start_query = partial(
        waiting.start_release,
        *streams,
        create_small_sources(spark).read(PRODUCTS),
        warehouse
    )
    landing.deliver(
        SALES,
        sale("known"),
        sale("sale first", product_id=7),
        sale("only deleted", product_id=9),
    )
    landing.deliver(
        PRODUCT_CHANGES, product(8) | change(1, 1), product(9) | change(2, 1, "D")
    )
    start_query().awaitTermination()
    landing.deliver(SALES, sale("product first", product_id=8))
    landing.deliver(
        PRODUCT_CHANGES, product(7) | change(3, 2), product(7) | change(4, 2)
    )
    crash_after_commit(start_query)
    landing.deliver(
        PRODUCT_CHANGES, product(7) | change(5, 3), product(8) | change(1, 1)
    )
    start_query().awaitTermination()
    assert bag(warehouse.read(waiting.RELEASED_SALES), "order_number") == {
        ("sale first",): 1,
        ("product first",): 1,
    }
    assert bag(waiting.read_pending_sales(warehouse.snapshot()), "order_number") == {
        ("only deleted",): 1
    }


def test_job_fails_to_start_when_checkpoint_is_missing(warehouse, landing):
    with warehouse.transaction() as txn:
        txn.marks["stream.fact_load.last_batch"] = 4
    with pytest.raises(RuntimeError, match="is missing"):
        sales.start_fact_load(landing.stream(SALES), warehouse)
