"""End-to-end tests for the command-line interface."""

import json
from datetime import datetime

import pytest

from starmart.cli import main
from starmart.sources.schemas import (
    OPERATIONAL_TABLES,
    ORDER_CHANGES,
    PRODUCT_CHANGES,
    SALES,
)
from starmart.sources.warehouse import Warehouse
from starmart.star import FACT_SALES, PRODUCT, STORED_DIMENSIONS
from tests.support import (
    run_sql,
    bag,
    product,
    sale,
    create_small_sources,
    write_tables,
)


def test_snapshot_initial_load_incremental_load_and_check(
    warehouse, awkward_dir, tmp_path, capsys
):
    config_path = tmp_path / "sources.json"
    landing_dir = str(tmp_path / "landing")
    config_path.write_text(
        json.dumps(
            {
                name: {"path": f"{awkward_dir}/{name}.parquet"}
                for name in OPERATIONAL_TABLES
            }
        )
    )
    main(["take-snapshot", "--sources", str(config_path), "--warehouse", landing_dir])

    path_args = ["--sources", landing_dir, "--warehouse", str(warehouse.root)]
    main(
        [
            "load",
            *path_args,
            "--load-time",
            "2024-01-01T02:00+02:00",
            "--cutoff",
            "2020-01-01",
        ]
    )
    main(["append-facts", *path_args, "--cutoff", "2022-12-01"])
    main(["reload-months", *path_args])
    assert [(warehouse.read(FACT_SALES).count(),)] == run_sql(
        awkward_dir, "SELECT count(*) FROM $facts"
    )
    assert set(bag(warehouse.read(PRODUCT.name), "start_date")) == {
        (datetime(2024, 1, 1),)
    }

    main(["check", *path_args])
    assert "|1826      |2018-01-01|2022-12-31|0 " in capsys.readouterr().out
    main(
        [
            "sql",
            "SELECT count_if(is_weekend) FROM dim_date",
            "--warehouse",
            str(warehouse.root),
        ]
    )
    assert "521|" in capsys.readouterr().out


def test_remaining_commands_run_on_shared_warehouse(spark, warehouse, tmp_path):
    cdc_fields = {
        "change_id": 1,
        "changed_at": datetime(2023, 2, 1),
        "change_type": "U",
    }
    tables = {
        name: df.toArrow() for name, df in create_small_sources(spark).bindings.items()
    }
    tables |= {
        ORDER_CHANGES: [sale() | cdc_fields],
        PRODUCT_CHANGES: [product() | cdc_fields],
    }
    landing_dirs = {
        name: write_tables(tmp_path / name, {name: rows})
        for name, rows in tables.items()
    }
    (tmp_path / "export.tsv").write_text("order_number\n")

    def run_cli(command: str, **options: str) -> None:
        main(
            [
                command,
                f"--warehouse={warehouse.root}",
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )

    sources_dir = write_tables(tmp_path / "tables", tables)
    run_cli("load-calendar")
    for command in (
        *(
            "validate",
            "extend-calendar",
            "load-dimensions",
            "load-facts-staged",
            "load-facts",
            "load-facts-as-of",
        ),
        *(
            "load-fulfilment",
            "merge-orders",
            "update-aggregate",
            "infer-products",
            "rekey-facts",
            "expire-products",
        ),
        "export",
    ):
        run_cli(command, sources=sources_dir)
    for command in ("repair-products", "compact", "unused-folders"):
        run_cli(command)
    for job, name in {
        "facts": SALES,
        "flags": SALES,
        "orders": ORDER_CHANGES,
        "products": PRODUCT_CHANGES,
    }.items():
        run_cli(f"stream-{job}", files=landing_dirs[name])
    run_cli("stream-daily-sales", sources=sources_dir, files=landing_dirs[SALES])
    run_cli(
        "stream-release",
        sources=sources_dir,
        files=landing_dirs[SALES],
        changes=landing_dirs[PRODUCT_CHANGES],
    )
    run_cli("ingest-export", files=str(tmp_path / "export.tsv"))
    run_cli("sample", target=str(tmp_path / "sample"), share="1")

    for name in (
        FACT_SALES,
        "fact_orders",
        "order_lines",
        "live_fact_sales",
        "order_status",
        "daily_region_sales",
    ):
        assert warehouse.read(name).count() == 1
    assert Warehouse(spark, str(tmp_path / "sample")).read(PRODUCT.name).count() == 1


def test_adopted_dimensions_can_be_rolled_back_before_any_load(warehouse, awkward_dir):
    paths = (f"{awkward_dir}/{source}.parquet" for source in STORED_DIMENSIONS.values())
    options = (
        f"--{option}={path}"
        for option, path in zip(("products", "states", "flags"), paths)
    )
    main(["adopt-dimensions", f"--warehouse={warehouse.root}", *options])
    main(
        [
            "roll-back",
            f"--warehouse={warehouse.root}",
            f"--sources={awkward_dir}",
            "--restore-time=2022-07-01",
        ]
    )

    products_df = warehouse.read(PRODUCT.name)
    referenced_keys = set(bag(warehouse.read(FACT_SALES), PRODUCT.key))
    assert referenced_keys and referenced_keys <= set(bag(products_df, PRODUCT.key))
    assert max(bag(products_df, "start_date")) <= (datetime(2022, 7, 1),)


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "dimension_summary",
            awkward_dir,
            "--output",
            str(tmp_path / "summary"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "summary")).count() == 4


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "."])
    assert "invalid choice" in capsys.readouterr().err
