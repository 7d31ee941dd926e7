"""Tests for warehouse loads on hand-written rows: filtering, validation and failure recovery."""

import logging
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starmart.cli import main
from starmart.dataset import CALENDAR, Dataset
from starmart.mart import SalesMart
from starmart.operators.scd2 import OPEN_END
from starmart.plans import queries
from starmart.plans.adoption import adopt_dimensions
from starmart.plans.calendar import extend_calendar_for_sales, load_calendar
from starmart.plans.dimensions import list_changes, load_dimensions
from starmart.plans.facts import (
    FACT_STAGE,
    UNMATCHED_SALES,
    load_facts,
    load_facts_staged,
)
from starmart.plans.full_load import load_warehouse
from starmart.plans.incremental import append_new_facts, reload_changed_months
from starmart.reports.operations import shipping_lead_times
from starmart.reports.products import top_products
from starmart.reports.revenue import sales_cube
from starmart.sources.catalog import SourceError, Sources
from starmart.sources.schemas import SALES, STORED_STATES
from starmart.sources.warehouse import Warehouse
from starmart.star import (
    DIM_DATE,
    FACT_SALES,
    FLAGS,
    PRODUCT,
    STATE,
    STORED_DIMENSIONS,
    TABLES,
    Collation,
    filter_to_calendar,
)
from tests.support import (
    run_sql,
    bag,
    create_source_df,
    product,
    sale,
    create_small_sources,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day) for day in (1, 2, 3))

EDGE_SALES = [
    sale("first day", order_date=date(2018, 1, 1), quantity=2),
    sale(
        "discounted", quantity=3, discount_amount=Decimal("5.97"), promotion_code="SALE"
    ),
    sale(
        "ships after the calendar",
        order_date=date(2022, 12, 31),
        ship_date=date(2023, 1, 2),
        promotion_code="SALE",
    ),
    sale("before the calendar", order_date=date(2017, 12, 31)),
    sale("no date", order_date=None),
    sale("unknown product", product_id=999, promotion_code="LOST"),
    sale("state without a region", customer_state_id=20),
    sale("unknown discount", discount_amount=None),
    sale("code that looks like null", promotion_code="<NULL>"),
    sale("empty code", promotion_code=""),
    sale("negative discount", discount_amount=Decimal("-1.00")),
    sale("discount above the price", discount_amount=Decimal("25.00")),
]
OUTSIZED_SALE = sale("outsized", quantity=1000, unit_price=Decimal(10**15))


def read_warehouse_tables(warehouse: Warehouse) -> dict[str, Counter]:
    return {name: bag(warehouse.read(name)) for name in TABLES}


def test_direct_and_staged_fact_loads_handle_edge_cases(spark, warehouse, caplog):
    sources = create_small_sources(spark, src_sales=EDGE_SALES)
    with caplog.at_level(logging.INFO, "starmart"):
        report = load_warehouse(sources, warehouse, CALENDAR, MONDAY)
    assert [step.table for step in report.steps] == list(
        TABLES
    ) and "published after" in caplog.messages[-1]

    facts = {row.order_number: row for row in warehouse.read(FACT_SALES).collect()}
    assert {
        order_number: str(row.net_amount) for order_number, row in facts.items()
    } == {
        "first day": "39.80",
        "discounted": "53.73",
        "ships after the calendar": "19.90",
        "unknown discount": "None",
        "code that looks like null": "19.90",
        "empty code": "19.90",
        "negative discount": "20.90",
        "discount above the price": "-5.10",
    }
    assert facts["ships after the calendar"].ship_date_key == 20230102
    assert warehouse.read(FLAGS.name).count() == 7

    warehouse.replace(FACT_STAGE, spark.range(3))
    load_facts_staged(sources, warehouse)
    staged_orders = [row.order_number for row in warehouse.read(FACT_SALES).collect()]
    assert sorted(staged_orders) == sorted([*facts, "before the calendar", "no date"])
    assert FACT_STAGE not in warehouse.snapshot()


def test_scd2_tracks_versions_across_three_loads(spark, warehouse):
    repriced = product(1, retail_price=Decimal("24.90"))
    uppercased = product(2, product_name="GLIDER")
    products_by_load_time = {
        MONDAY: [product(1), product(2), product(3), product(4)],
        TUESDAY: [repriced, uppercased, product(3, demographic="")],
        WEDNESDAY: [product(1), uppercased, product(5)],
    }
    keys = set()
    for load_time, products in products_by_load_time.items():
        load_dimensions(
            create_small_sources(spark, src_product=products),
            warehouse,
            load_time,
            [PRODUCT.name],
        )
        prev_keys = keys
        keys = set(
            bag(
                warehouse.read(PRODUCT.name),
                PRODUCT.key,
                PRODUCT.natural_key,
                "start_date",
            )
        )
        assert prev_keys < keys and min(keys - prev_keys) > max(prev_keys, default=(0,))

    assert sorted(
        bag(
            warehouse.read(PRODUCT.name),
            PRODUCT.natural_key,
            "start_date",
            "end_date",
            "is_current",
        )
    ) == [
        (1, MONDAY, TUESDAY, False),
        (1, TUESDAY, WEDNESDAY, False),
        (1, WEDNESDAY, OPEN_END, True),
        (2, MONDAY, TUESDAY, False),
        (2, TUESDAY, OPEN_END, True),
        (3, MONDAY, OPEN_END, True),
        (4, MONDAY, OPEN_END, True),
        (5, WEDNESDAY, OPEN_END, True),
    ]
    with pytest.raises(ValueError, match="which is after"):
        load_dimensions(create_small_sources(spark), warehouse, TUESDAY, [PRODUCT.name])


def test_region_rename_versions_its_states_once(spark, warehouse):
    load_dimensions(create_small_sources(spark), warehouse, MONDAY)
    updated_sources = create_small_sources(
        spark, src_region=[{"region_id": 1, "region_name": "Far North"}]
    )
    for expected in ([(STATE.name, "added", 10), (STATE.name, "closed", 10)], []):
        before = warehouse.snapshot()
        load_dimensions(updated_sources, warehouse, TUESDAY)
        changes_df = list_changes(before, warehouse.snapshot(), TUESDAY)
        assert sorted(bag(changes_df, "dim", "action", "member_id")) == expected


@pytest.mark.parametrize(
    "unfit",
    [
        {"src_product": [product()] * 2},
        {"src_state": [{"state_id": None}]},
        {"src_region": [{"region_id": 1}] * 2},
    ],
)
def test_null_or_duplicate_ids_are_rejected_before_any_write(spark, warehouse, unfit):
    with pytest.raises(SourceError, match=next(iter(unfit))):
        load_warehouse(
            create_small_sources(spark, **unfit), warehouse, CALENDAR, MONDAY
        )
    assert not warehouse.root.exists()


def test_load_resumed_after_stop_and_failure_matches_uninterrupted_load(
    spark, warehouse, tmp_path
):
    products = [product(1, product_name="Renamed"), product(3)]
    sources = create_small_sources(spark, src_product=products, src_sales=EDGE_SALES)
    baseline = Warehouse(spark, str(tmp_path / "undisturbed"))
    for target in (warehouse, baseline):
        load_warehouse(create_small_sources(spark), target, CALENDAR, MONDAY)
    load_warehouse(sources, baseline, CALENDAR, TUESDAY)
    published_tables = warehouse.snapshot().tables

    assert not load_warehouse(
        sources, warehouse, CALENDAR, TUESDAY, stop_after=PRODUCT.name
    ).published
    overflow_sources = create_small_sources(
        spark, src_product=products, src_sales=[*EDGE_SALES, OUTSIZED_SALE]
    )
    with pytest.raises(PySparkException, match="does not fit"):
        load_warehouse(
            overflow_sources, Warehouse(spark, warehouse.root), CALENDAR, TUESDAY
        )
    assert warehouse.snapshot().tables == published_tables

    report = load_warehouse(
        sources, Warehouse(spark, warehouse.root), CALENDAR, TUESDAY
    )
    assert [step.table for step in report.steps if not step.resumed] == [FACT_SALES]
    expected = read_warehouse_tables(baseline)
    assert read_warehouse_tables(warehouse) == expected

    rerun = load_warehouse(sources, warehouse, CALENDAR, WEDNESDAY)
    assert (
        not any(step.resumed for step in rerun.steps)
        and read_warehouse_tables(warehouse) == expected
    )


def test_draft_is_discarded_after_concurrent_warehouse_write(spark, warehouse):
    load_warehouse(
        create_small_sources(spark),
        warehouse,
        CALENDAR,
        TUESDAY,
        stop_after=PRODUCT.name,
    )
    load_dimensions(
        create_small_sources(spark, src_product=[product(9)]),
        warehouse,
        MONDAY,
        [PRODUCT.name],
    )
    load_warehouse(create_small_sources(spark), warehouse, CALENDAR, TUESDAY)
    assert sorted(bag(warehouse.read(PRODUCT.name), PRODUCT.natural_key)) == [
        (1,),
        (2,),
        (9,),
    ]


def test_failed_fact_loads_preserve_existing_rows(spark, warehouse):
    load_warehouse(create_small_sources(spark), warehouse, CALENDAR, MONDAY)
    for load in (load_facts, load_facts_staged):
        with pytest.raises(PySparkException, match="does not fit"):
            load(create_small_sources(spark, src_sales=[OUTSIZED_SALE]), warehouse)
        assert bag(warehouse.read(FACT_SALES), "order_number") == Counter([("A",)])


def test_calendar_extension_is_idempotent(spark, warehouse):
    load_calendar(warehouse, CALENDAR)
    sales_df = create_source_df(
        spark,
        SALES,
        [
            sale(order_date=date(1, 6, 1), ship_date=date(9999, 1, 1)),
            sale(order_date=None),
        ],
    )
    assert [
        extend_calendar_for_sales(warehouse, sales_df).count() for _ in range(2)
    ] == [730, 0]
    assert warehouse.read(DIM_DATE).count() == CALENDAR.day_count + 730


def test_sales_in_calendar_gaps_are_filtered_out(spark, warehouse):
    load_calendar(warehouse, CALENDAR)
    sales_df = create_source_df(
        spark,
        SALES,
        [
            sale(str(year), order_date=date(year, 1, 1))
            for year in (1999, 2000, 2001, 2020)
        ],
    )
    extend_calendar_for_sales(warehouse, sales_df.where("order_number = '2000'"))
    assert sorted(
        bag(filter_to_calendar(sales_df, warehouse.read(DIM_DATE)), "order_number")
    ) == [("2000",), ("2020",)]
    assert filter_to_calendar(sales_df, warehouse.read(DIM_DATE).limit(0)).isEmpty()


def test_incremental_loads_continue_from_previous_full_or_incremental_load(
    spark, warehouse
):
    sales = [
        sale("loaded in full", order_date=date(2018, 1, 9)),
        sale("loaded in full"),
        *[sale("appended at the cutoff", recorded_at=MONDAY)] * 2,
        sale("reloaded", recorded_at=WEDNESDAY),
        sale(
            "gives no fact",
            order_date=date(2020, 2, 2),
            product_id=None,
            recorded_at=WEDNESDAY,
        ),
    ]
    sources = create_small_sources(spark, src_sales=sales)
    load_warehouse(sources, warehouse, CALENDAR, MONDAY, cutoff=MONDAY)
    initial_files = set(warehouse.read(FACT_SALES).inputFiles())

    assert append_new_facts(sources, warehouse, TUESDAY).count() == 2
    assert append_new_facts(sources, warehouse, TUESDAY) is None
    assert initial_files < set(warehouse.read(FACT_SALES).inputFiles())

    assert [reload_changed_months(sources, warehouse) for _ in range(2)] == [
        [201905, 202002],
        [],
    ]
    (unchanged_file,) = initial_files.intersection(
        warehouse.read(FACT_SALES).inputFiles()
    )
    assert "order_month=201801" in unchanged_file

    incremental_facts = bag(warehouse.read(FACT_SALES))
    load_facts(sources, warehouse)
    assert bag(warehouse.read(FACT_SALES)) == incremental_facts
    with pytest.raises(ValueError, match="without a cutoff"):
        append_new_facts(sources, warehouse)


@pytest.mark.parametrize("catch_up", [append_new_facts, reload_changed_months])
def test_sales_with_tied_timestamps_or_late_arriving_dimensions_load_exactly_once(
    spark, warehouse, catch_up
):
    sales = [sale("listed later", product_id=3), sale("hopeless", product_id=None)]
    load_warehouse(
        create_small_sources(spark, src_sales=sales),
        warehouse,
        CALENDAR,
        MONDAY,
        cutoff=MONDAY,
    )
    duplicate = sale("twin", recorded_at=TUESDAY)
    promo_sale = sale("voucher", promotion_code="NEW", recorded_at=TUESDAY)
    for batch in ([duplicate], [duplicate, promo_sale]):
        sales += batch
        catch_up(create_small_sources(spark, src_sales=sales), warehouse)
    assert bag(warehouse.read(FACT_SALES), "order_number") == {("twin",): 2}
    unmatched = bag(warehouse.read(UNMATCHED_SALES), "order_number")
    assert unmatched == {("listed later",): 1, ("hopeless",): 1, ("voucher",): 1}

    sources = create_small_sources(
        spark, src_sales=sales, src_product=[product(1), product(3)]
    )
    load_dimensions(sources, warehouse, WEDNESDAY)
    catch_up(sources, warehouse)
    assert bag(warehouse.read(UNMATCHED_SALES), "order_number") == {("hopeless",): 1}
    incremental_facts = bag(warehouse.read(FACT_SALES))
    load_facts(sources, warehouse)
    assert (
        bag(warehouse.read(FACT_SALES)) == incremental_facts
        and incremental_facts.total() == 4
    )


def test_folded_collation_reuses_existing_keys_and_persists_across_loads(
    spark, warehouse
):
    def create_sources(*codes: str):
        return create_small_sources(
            spark, src_sales=[sale(promotion_code=code) for code in codes]
        )

    load_warehouse(create_sources("SALE", "Sale"), warehouse, CALENDAR, MONDAY)
    existing_keys = bag(warehouse.read(FLAGS.name), FLAGS.key)
    load_warehouse(
        create_sources("sale ", "SALE", "new", "NEW"),
        warehouse,
        CALENDAR,
        TUESDAY,
        collation=Collation.FOLDED,
    )
    (new_key,) = bag(warehouse.read(FLAGS.name), FLAGS.key) - existing_keys
    assert bag(warehouse.read(FACT_SALES), FLAGS.key) == {
        max(existing_keys): 2,
        new_key: 2,
    }
    load_warehouse(create_sources("New  "), warehouse, CALENDAR, WEDNESDAY)
    assert (
        bag(warehouse.read(FACT_SALES), FLAGS.key) == {new_key: 1}
        and warehouse.read(FLAGS.name).count() == 3
    )


def test_adopt_dimensions_rejects_duplicate_keys_and_never_overwrites(
    spark, warehouse, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    duplicated_df = dataset.read(STORED_STATES).unionAll(dataset.read(STORED_STATES))
    with pytest.raises(SourceError, match="state_key"):
        adopt_dimensions(
            Sources(spark, {**dataset.sources.bindings, STORED_STATES: duplicated_df}),
            warehouse,
        )
    assert not warehouse.root.exists()

    paths = (f"{awkward_dir}/{source}.parquet" for source in STORED_DIMENSIONS.values())
    options = (
        f"--{option}={path}"
        for option, path in zip(("products", "states", "flags"), paths)
    )
    main(["adopt-dimensions", f"--warehouse={warehouse.root}", *options])
    assert all(
        bag(warehouse.read(name)) == bag(dataset.read(source))
        for name, source in STORED_DIMENSIONS.items()
    )
    with pytest.raises(ValueError, match="already holds"):
        adopt_dimensions(dataset.sources, warehouse)


@pytest.mark.parametrize(
    ("query", "stored"),
    [
        (queries.load_dim_product, "stored_dim_product"),
        (queries.load_dim_state, "stored_dim_state"),
        (queries.load_dim_sale_flags, "stored_dim_flags"),
    ],
)
def test_existing_surrogate_keys_are_preserved_and_new_keys_are_higher(
    spark, tables_dir, query, stored
):
    hashes = {
        row[0]: row[-1].hex() for row in run_sql(tables_dir, f"SELECT * FROM {stored}")
    }
    loaded_rows = query(spark, tables_dir).collect()
    assert len({row[0] for row in loaded_rows}) == len(loaded_rows) > len(hashes)
    assert {
        row[0]: row.hash_diff for row in loaded_rows if row[0] <= max(hashes)
    } == hashes


def test_initial_load_maps_surrogate_keys_to_natural_keys_one_to_one(
    spark, awkward_dir
):
    facts_df = queries.load_warehouse_initial(spark, awkward_dir)
    natural_keys = {
        PRODUCT.key: [PRODUCT.natural_key],
        STATE.key: [STATE.natural_key],
        FLAGS.key: FLAGS.attributes,
    }
    for surrogate_key, natural_key_cols in natural_keys.items():
        pairs = bag(facts_df, surrogate_key, *natural_key_cols)
        assert (
            len(pairs)
            == len({pair[0] for pair in pairs})
            == len({pair[1:] for pair in pairs})
            > 1
        )


def test_reports_on_star_schema_match_reports_on_sources(spark, awkward_dir, warehouse):
    dataset = Dataset(spark, awkward_dir)
    load_warehouse(dataset.sources, warehouse, CALENDAR, MONDAY)
    for report in (sales_cube, top_products, shipping_lead_times):
        assert bag(report(SalesMart.of_star(warehouse.snapshot(), CALENDAR))) == bag(
            report(dataset.mart())
        )
