"""Tests for reading sources by logical name and for atomic writes to warehouse tables."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.runtime import (
    build_session,
    run_in_parallel,
    scratch_folder,
    scratch_scope,
    settings,
)
from starmart.sources.catalog import Location, SourceError, Sources
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.schemas import PRODUCTS, REGIONS, SALES, SCHEMAS
from starmart.sources.warehouse import Warehouse, WriteConflict
from tests.support import bag, get_executed_plan, create_source_df, product, sale


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def exists_on_disk(location: str) -> bool:
    return Path(urlparse(location).path).exists()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_source_round_trips_in_every_file_format(spark, tmp_path, file_format):
    sales_df = create_source_df(
        spark, SALES, [sale(), sale("B", quantity=None, promotion_code="é")]
    )
    path = str(tmp_path / "sales")
    sales_df.write.format(file_format).option("header", True).save(path)
    sources = Sources.from_config(
        spark,
        {SALES: {"path": path, "format": file_format, "options": {"header": "true"}}},
    )
    assert (
        bag(sources.read(SALES)) == bag(sources.read_verified(SALES)) == bag(sales_df)
    )


def test_catalog_table_with_narrower_types_and_extra_columns_is_conformed(spark):
    products_df = create_source_df(spark, PRODUCTS, [product()])
    narrow_df = products_df.withColumns(
        {"product_id": F.col("product_id").cast("short"), "note": F.lit("")}
    )
    narrow_df.select(*reversed(narrow_df.columns)).createOrReplaceTempView(
        "narrow_products"
    )
    conformed_df = Sources(
        spark, {PRODUCTS: Location(table="narrow_products")}
    ).read_verified(PRODUCTS)
    assert (conformed_df.dtypes, conformed_df.collect()) == (
        products_df.dtypes,
        products_df.collect(),
    )


def test_column_mapping_renames_and_casts_source_columns(spark, tmp_path):
    (tmp_path / "regions.csv").write_text("Name;Number\nNorth;7\n")
    column_mapping = {"region_id": "CAST(Number AS INT)", "region_name": "Name"}
    location = Location(
        str(tmp_path),
        "csv",
        options={"header": "true", "sep": ";"},
        columns=column_mapping,
    )
    assert Sources(spark, {REGIONS: location}).read_verified(REGIONS).collect() == [
        (7, "North")
    ]


def test_timezone_aware_timestamps_are_read_as_utc(spark):
    tz_aware_df = create_source_df(spark, SALES, [sale()]).withColumn(
        "recorded_at", F.expr("TIMESTAMP '2019-11-03 01:30:00.000001-08'")
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        recorded_at = (
            Sources(spark, {SALES: tz_aware_df})
            .read_verified(SALES)
            .first()
            .recorded_at
        )
    assert recorded_at == datetime(2019, 11, 3, 9, 30, 0, 1)


def test_all_schema_errors_are_reported(spark):
    invalid_df = (
        create_source_df(spark, SALES, [sale()])
        .drop("quantity")
        .withColumn("unit_price", F.lit(1.5))
    )
    with pytest.raises(
        SourceError, match="lacks the column quantity; src_sales.unit_price is double"
    ):
        Sources(spark, {SALES: invalid_df}).verified(SALES)
    with pytest.raises(SourceError, match="No location"):
        Sources(spark, {}).read(SALES)


def test_cluster_config_overrides_session_defaults(spark):
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    assert spark.conf.get(threshold_key) == "32m"
    with settings(spark, {threshold_key: "1m"}):
        assert build_session().conf.get(threshold_key) == "1m"


def test_cluster_without_shared_scratch_space_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_scratch_scope_deletes_only_directories_created_inside_it(spark):
    outer_dir = scratch_folder(spark, "outside")
    with scratch_scope():
        (inner_dir,) = run_in_parallel(spark, [lambda: scratch_folder(spark, "inside")])
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_transaction_writes_are_invisible_until_commit(spark, warehouse):
    warehouse.replace("a", spark.range(2))
    before_df = warehouse.read("a")
    reader = Warehouse(spark, warehouse.root)
    with warehouse.transaction() as txn:
        txn.append("a", spark.range(2, 4))
        txn.replace("b", txn.read("a"))
        assert ids(reader.read("a")) == [0, 1] and "b" not in reader.snapshot()
    assert ids(reader.read("a")) == ids(reader.read("b")) == [0, 1, 2, 3]
    assert ids(before_df) == [0, 1]


def test_failed_transaction_is_rolled_back(spark, warehouse):
    warehouse.replace("a", spark.range(2))
    with pytest.raises(PySparkException), warehouse.transaction() as txn:
        txn.marks["progress"] = 1
        txn.replace("a", spark.range(5))
        txn.replace("b", spark.range(5).where(F.raise_error("broken").isNull()))
    assert ids(warehouse.read("a")) == [0, 1]
    assert (warehouse.snapshot().marks, warehouse.unused_folders()) == ({}, [])


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("a", spark.range(1))
        warehouse.replace("b", spark.range(2))
    with pytest.raises(
        WriteConflict, match="changed a"
    ), warehouse.transaction() as txn:
        txn.append("a", spark.range(1))
        warehouse.replace("a", spark.range(3))
    assert (ids(warehouse.read("a")), ids(warehouse.read("b"))) == ([0, 1, 2], [0, 1])


def test_append_resolves_columns_by_name_and_rejects_type_mismatch(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("a", spark.range(1).withColumn("text", F.lit("x")))
        txn.append("a", spark.range(1, 2).select(F.lit("y").alias("text"), "id"))
        with pytest.raises(TypeError):
            txn.append("a", spark.range(1).withColumn("text", F.lit(0)))
    assert bag(warehouse.read("a")) == Counter([(0, "x"), (1, "y")])


def test_replace_partitions_preserves_files_in_other_partitions(spark, warehouse):
    df = spark.range(6).withColumns(
        {"outer": F.lit(1), "inner": F.nullif(F.col("id") % 3, F.lit(0))}
    )
    retained_files = {
        path
        for path in warehouse.replace("a", df, ["outer", "inner"]).inputFiles()
        if "inner=1" in path
    }
    with warehouse.transaction() as txn:
        txn.replace_partitions("a", df.where("id = 2"), "inner", [2, None])
    assert ids(warehouse.read("a")) == [1, 2, 4]
    assert retained_files and retained_files < set(warehouse.read("a").inputFiles())
    assert "PartitionFilters: [isnotnull(inner" in get_executed_plan(
        warehouse.read("a").where("inner = 1")
    )


@pytest.mark.parametrize(("partition_by", "files"), [([], 1), (["part"], 2)])
def test_compaction_merges_files_and_preserves_rows(
    spark, warehouse, partition_by, files
):
    with warehouse.transaction() as txn:
        for _ in range(3):
            txn.append(
                "a", spark.range(4).withColumn("part", F.col("id") % 2), partition_by
            )
        txn.compact("a")
    assert ids(warehouse.read("a")) == sorted([0, 1, 2, 3] * 3)
    assert len(warehouse.read("a").inputFiles()) == files


def test_only_directories_written_by_current_run_are_deleted(
    spark, warehouse, tmp_path
):
    create_source_df(spark, SALES, [sale()]).write.parquet(str(tmp_path / "outside"))
    with warehouse.transaction() as txn:
        txn.adopt("adopted", str(tmp_path / "outside"), SCHEMAS[SALES])
        txn.replace("stage", spark.range(9))
    (stale_dir,) = warehouse.snapshot().locations("stage")

    next_run = Warehouse(spark, warehouse.root)
    next_run.drop("adopted")
    with next_run.staged("stage", spark.range(1)) as staging_df:
        (staging_dir,) = next_run.snapshot().locations("stage")
        assert ids(staging_df) == [0]
    assert not next_run.snapshot().tables
    assert (
        (tmp_path / "outside").exists()
        and exists_on_disk(stale_dir)
        and not exists_on_disk(staging_dir)
    )
    assert next_run.unused_folders() == [stale_dir]


def test_repeated_appends_keep_manifest_small_without_rewriting_old_files(
    spark, warehouse
):
    locations = []
    for step in range(7):
        with warehouse.transaction() as txn:
            txn.accumulate(
                "a",
                spark.range(step, step + 1).selectExpr("id", "id % 2 AS part"),
                ["part"],
                fan_in=2,
            )
        locations.append(txn.locations("a"))
    assert [len(dirs) for dirs in locations] == [1, 1, 2, 1, 2, 2, 3] and locations[3][
        0
    ] == locations[6][0]
    assert ids(warehouse.read("a")) == list(range(7))


def test_upserts_write_only_incoming_rows_and_are_compacted_periodically(
    spark, warehouse
):
    table = KeyedTable("a", ("key",), fan_in=3)
    expected = {}
    for step in range(6):
        updates_df = spark.range(step, step + 2).selectExpr(
            "nullif(id % 4, 0) AS key", f"{step} AS step"
        )
        with warehouse.transaction() as txn:
            written_rows = table.upsert(txn, updates_df).collect()
        expected |= dict(written_rows)
        assert len(written_rows) == 2 and len(warehouse.snapshot().locations("a")) <= 3
        assert bag(table.read(warehouse.snapshot())) == Counter(expected.items())
