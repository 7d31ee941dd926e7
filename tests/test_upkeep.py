"""Tests that jobs modifying stored tables are idempotent and independent of batch arrival order."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.dataset import CALENDAR, LOAD_TIME, Dataset
from starmart.history import maintenance
from starmart.history.audit import audit_history
from starmart.history.backfill import backfill_products, build_nightly_history
from starmart.history.repair import repair_history
from starmart.history.rollback import roll_back
from starmart.ingest.sales_export import (
    EXPORT_QUARANTINE,
    EXPORTED_SALES,
    ingest_lines,
    read_export_files,
)
from starmart.ingest.snapshot import load_snapshot_sources, take_snapshot
from starmart.mart import SalesMart
from starmart.operators.calendar import DateRange
from starmart.plans import monthly_aggregate, order_lines
from starmart.plans.compaction import compact_months, files_by_month
from starmart.plans.dimensions import load_dimensions
from starmart.plans.exports import WIDE_SALES, export_wide_sales, sample_star
from starmart.plans.facts import load_facts, load_facts_as_of, load_facts_staged
from starmart.plans.full_load import load_warehouse
from starmart.sources import schemas
from starmart.sources.catalog import Sources
from starmart.sources.files import Folder
from starmart.sources.warehouse import Warehouse
from starmart.star import (
    MONTH_PARTITION_COLUMNS,
    FACT_SALES,
    FACT_SALES_AS_OF,
    FACT_TABLES,
    FLAGS,
    LIVE_FACTS,
    PRODUCT,
    TABLES,
    Collation,
)
from tests.awkward import generate_edge_case_tables
from tests.support import run_sql, bag, product, sale, create_small_sources


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def unruly_deliveries(data) -> list:
    """Return out-of-order change batches: the newest changes, then older ones, then a full replay."""
    changes_df = data.read(schemas.ORDER_CHANGES)
    return [
        changes_df.where("changed_at >= '2023-02-14'"),
        changes_df.where("changed_at < '2023-02-15'"),
        changes_df,
    ]


def test_order_line_merge_handles_out_of_order_and_replayed_batches(
    data, warehouse, unruly_deliveries
):
    order_lines.initialize_order_lines(warehouse, data.sales())
    *_, merged_df, replayed_df = [
        order_lines.merge_order_changes(warehouse, batch_df)
        for batch_df in unruly_deliveries
    ]
    expected = run_sql(
        data.folder, "SELECT $sale_columns, last_change_id FROM $merged_sales"
    )
    assert bag(replayed_df, *schemas.SALE_COLUMNS, "last_change_id") == Counter(
        expected
    )
    assert sorted(replayed_df.inputFiles()) == sorted(merged_df.inputFiles())


def test_monthly_aggregate_handles_out_of_order_and_replayed_batches(
    data, warehouse, unruly_deliveries
):
    monthly_aggregate.build_aggregate(warehouse, data.sales())
    for batch_df in unruly_deliveries:
        monthly_aggregate.apply_change_batch(warehouse, batch_df)
    expected_sql = "SELECT order_month, product_id, count(*), $unit_total, $net_total FROM $merged_sales GROUP BY ALL"
    assert bag(monthly_aggregate.read_aggregate(warehouse.snapshot())) == Counter(
        run_sql(data.folder, expected_sql)
    )


def test_history_repair_is_valid_idempotent_and_preserves_referential_integrity(data):
    warehouse = data.stored_warehouse(with_calendar=True)
    load_facts(data.sources, warehouse)
    load_facts_as_of(data.sources, warehouse, CALENDAR)
    warehouse.replace(LIVE_FACTS, warehouse.read(FACT_SALES), MONTH_PARTITION_COLUMNS)
    fact_counts = {
        name: warehouse.read(name).dropna(subset=PRODUCT.key).count()
        for name in FACT_TABLES
    }
    repair_history(warehouse, PRODUCT)
    repaired_df = warehouse.read(PRODUCT.name)
    assert set(bag(audit_history(repaired_df, PRODUCT), "problem")) == {
        ("hash_mismatch",)
    }
    assert {
        name: warehouse.read(name).join(repaired_df, PRODUCT.key).count()
        for name in FACT_TABLES
    } == fact_counts

    assert (
        repair_history(warehouse, PRODUCT)
        .where("product_key <> surviving_key")
        .isEmpty()
    )
    assert bag(warehouse.read(PRODUCT.name)) == bag(repaired_df)


@pytest.mark.parametrize("load", [load_facts, load_facts_staged])
def test_rekeyed_facts_reference_current_versions_of_same_products(data, load):
    warehouse = data.stored_warehouse(with_calendar=True)
    load(data.sources, warehouse)

    def join_facts_to_current_products() -> Counter:
        current_df = (
            warehouse.read(PRODUCT.name)
            .where("is_current")
            .select(PRODUCT.key, PRODUCT.natural_key)
        )
        return bag(
            warehouse.read(FACT_SALES)
            .join(current_df, PRODUCT.key, "left")
            .drop(PRODUCT.key)
        )

    facts_before = join_facts_to_current_products()
    assert not maintenance.rekey_facts(data.sources, warehouse, LOAD_TIME).isEmpty()
    assert join_facts_to_current_products() == facts_before


def test_rollback_restores_all_tables_and_is_idempotent(spark, warehouse):
    def read_tables() -> dict:
        return {name: bag(warehouse.read(name)) for name in (*TABLES, FACT_SALES_AS_OF)}

    def load(sources: Sources, load_time: datetime) -> None:
        load_warehouse(sources, warehouse, CALENDAR, load_time)
        load_facts_as_of(sources, warehouse, CALENDAR)

    load(create_small_sources(spark), datetime(2019, 1, 1))
    expected = read_tables()
    later_sale = sale(
        "B",
        order_date=date(2021, 1, 1),
        promotion_code="NEW",
        recorded_at=datetime(2021, 1, 1),
    )
    bad_sources = create_small_sources(
        spark,
        src_sales=[sale(), later_sale],
        src_product=[product(1, product_name="Oops"), product(3)],
    )
    load(bad_sources, datetime(2020, 6, 1))
    for _ in range(2):
        roll_back(bad_sources, warehouse, datetime(2020, 1, 1), CALENDAR)
        assert read_tables() == expected


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_marks(
    spark, warehouse
):
    def make_facts(month: int, num_files: int):
        return spark.range(0, 40_000, numPartitions=num_files).selectExpr(
            "xxhash64(id) AS key", f"{month} AS order_month"
        )

    with warehouse.transaction() as txn:
        txn.marks["progress"] = 1
        txn.replace_partitions(
            FACT_SALES,
            make_facts(1, 10).union(make_facts(2, 2)),
            "order_month",
            [],
            rebalance=False,
        )
    assert [compact_months(warehouse, target_bytes=120_000) for _ in range(2)] == [
        [1],
        [],
    ]
    assert bag(files_by_month(warehouse.snapshot()), "order_month", "files") == Counter(
        [(1, 3), (2, 2)]
    )
    assert bag(warehouse.read(FACT_SALES)) == bag(txn.read(FACT_SALES))
    assert warehouse.snapshot().marks == {"progress": 1}


def test_deleted_products_are_expired_once(data):
    warehouse = data.stored_warehouse()
    expired_counts = [
        maintenance.expire_deleted_products(data.sources, warehouse, LOAD_TIME).count()
        for _ in range(2)
    ]
    rows_before = bag(data.read(schemas.STORED_PRODUCTS))
    rows_after = bag(warehouse.read(PRODUCT.name))
    assert (
        expired_counts[0]
        == len(rows_before - rows_after)
        == len(rows_after - rows_before)
        > 0
        == expired_counts[1]
    )


def test_inferred_members_keep_surrogate_keys_without_new_versions(spark, warehouse):
    sources = create_small_sources(
        spark, src_sales=[sale(product_id=product_id) for product_id in (2, 2, 3, None)]
    )
    load_dimensions(
        create_small_sources(spark, src_product=[]),
        warehouse,
        LOAD_TIME,
        [PRODUCT.name],
    )
    for _ in range(2):
        maintenance.add_inferred_members(
            sources.read(schemas.SALES), warehouse, LOAD_TIME
        )
    surrogate_keys = dict(
        warehouse.read(PRODUCT.name)
        .where("is_inferred")
        .select(PRODUCT.natural_key, PRODUCT.key)
        .collect()
    )

    maintenance.resolve_inferred_members(sources, warehouse)
    load_dimensions(sources, warehouse, LOAD_TIME + timedelta(days=1), [PRODUCT.name])
    sold_products_df = warehouse.read(PRODUCT.name).where("product_id_nk > 1")
    assert bag(
        sold_products_df, PRODUCT.key, "product_sku", "is_inferred", "is_current"
    ) == Counter(
        [(surrogate_keys[2], "A2", False, True), (surrogate_keys[3], None, True, True)]
    )


def test_backfill_matches_sequential_nightly_loads(spark, data, warehouse):
    tables = generate_edge_case_tables()
    date_range = DateRange(date(2023, 2, 1), date(2023, 2, 4))
    changes = sorted(
        tables[schemas.PRODUCT_CHANGES],
        key=lambda change: (change["changed_at"], change["change_id"]),
    )
    for load_time in (
        LOAD_TIME + timedelta(day_offset) for day_offset in range(date_range.day_count)
    ):
        rows_as_of_load = [
            *tables[schemas.PRODUCTS],
            *(change for change in changes if change["changed_at"] < load_time),
        ]
        latest_rows = {row["product_id"]: row for row in rows_as_of_load}.values()
        active_products = [row for row in latest_rows if row.get("change_type") != "D"]
        load_dimensions(
            create_small_sources(spark, src_product=active_products),
            warehouse,
            load_time,
            [PRODUCT.name],
        )

    inputs = (
        data.read(schemas.PRODUCTS),
        data.read(schemas.PRODUCT_CHANGES),
        date_range,
    )
    assert bag(build_nightly_history(*inputs).drop(PRODUCT.key)) == bag(
        warehouse.read(PRODUCT.name).drop(PRODUCT.key)
    )
    with pytest.raises(ValueError, match="exists already"):
        backfill_products(*inputs, warehouse)


def test_snapshot_is_atomic_and_matches_source(spark, data, warehouse):
    take_snapshot(data.sources, warehouse)
    failing_df = data.sales().where(F.raise_error("connection lost").isNull())
    with pytest.raises(PySparkException):
        take_snapshot(
            Sources(
                spark,
                {**create_small_sources(spark).bindings, schemas.SALES: failing_df},
            ),
            warehouse,
        )
    for name in schemas.OPERATIONAL_TABLES:
        snapshot_df = load_snapshot_sources(warehouse).read_as_stored(name)
        source_df = data.sources.read_as_stored(name)
        assert (snapshot_df.dtypes, bag(snapshot_df)) == (
            source_df.dtypes,
            bag(source_df),
        )


def test_each_export_file_is_ingested_once(spark, warehouse, tmp_path):
    # Synthetic outlet files; the second line of the first file is deliberately corrupt.
    valid_line = "X\t2022-01-31\t\t1\t2\t3\t19.9\t0\t"
    invalid_line = "Y\t2022-02-30\t\t1\t2\t3\t19.9\t0\t"
    north_path, south_path = (
        tmp_path / "in" / outlet / "2022-01.tsv" for outlet in ("north", "south")
    )
    for path, text in {
        north_path: f"order_number\tdate\r\n{invalid_line}\r\n\r\n{valid_line}\r\n{valid_line}",
        south_path: valid_line,
    }.items():
        path.parent.mkdir(parents=True)
        path.write_text(text)
        ingest_lines(read_export_files(spark, str(tmp_path / "in")), warehouse)
    assert bag(warehouse.read(EXPORTED_SALES), "file_name", "unit_price") == {
        (f"file:{north_path}", Decimal("19.90")): 2,
        (f"file:{south_path}", Decimal("19.90")): 1,
    }
    assert bag(warehouse.read(EXPORT_QUARANTINE).drop("line_id")) == {
        (f"file:{north_path}", invalid_line, "date"): 1
    }


def test_new_export_replaces_previous_export(spark, warehouse):
    for order_date in (date(2018, 3, 1), date(2019, 5, 5)):
        export_wide_sales(
            SalesMart(
                create_small_sources(spark, src_sales=[sale(order_date=order_date)]),
                CALENDAR,
            ),
            warehouse,
        )
    exported_df = spark.read.parquet(str(warehouse.root / WIDE_SALES))
    (path,) = exported_df.inputFiles()
    assert (
        f"/{WIDE_SALES}/order_year=2019/order_month=5/" in path
        and exported_df.count() == 1
    )
    assert len(warehouse.unused_folders()) == 1


def test_failed_publish_preserves_previous_export(spark, warehouse):
    export_wide_sales(SalesMart(create_small_sources(spark), CALENDAR), warehouse)
    original_move_to = Folder.move_to
    move_targets = []

    def fail_second_move(folder: Folder, target: Folder) -> None:
        move_targets.append(target)
        if len(move_targets) == 2:
            raise OSError("The file system is unavailable")
        original_move_to(folder, target)

    with mock.patch.object(Folder, "move_to", fail_second_move), pytest.raises(
        OSError, match="unavailable"
    ):
        export_wide_sales(
            SalesMart(create_small_sources(spark, src_sales=[sale("B")]), CALENDAR),
            warehouse,
        )
    assert bag(
        spark.read.parquet(str(warehouse.root / WIDE_SALES)), "order_number"
    ) == {("A",): 1}


def test_sample_inherits_source_warehouse_collation(spark, warehouse, tmp_path):
    def make_sources(promotion_code: str) -> Sources:
        return create_small_sources(
            spark, src_sales=[sale(promotion_code=promotion_code)]
        )

    load_warehouse(
        make_sources("SPRING"),
        warehouse,
        CALENDAR,
        LOAD_TIME,
        collation=Collation.FOLDED,
    )
    sample_warehouse = Warehouse(spark, str(tmp_path / "sample"))
    sample_star(warehouse.snapshot(), sample_warehouse, share=1)
    load_facts(make_sources("spring "), sample_warehouse)
    assert bag(sample_warehouse.read(FACT_SALES), FLAGS.key) == bag(
        warehouse.read(FACT_SALES), FLAGS.key
    )
