"""Schedulable warehouse jobs. Each public function is a CLI subcommand whose parameters define its options."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.history import audit, maintenance, repair, rollback
from starmart.ingest import sales_export, snapshot
from starmart.mart import SalesMart
from starmart.operators.calendar import DateRange
from starmart.plans import (
    adoption,
    calendar,
    compaction,
    dimensions,
    exports,
    facts,
    fulfilment,
    full_load,
    incremental,
    monthly_aggregate,
    order_lines,
)
from starmart.quality import checks, reconciliation, validation
from starmart.registry import all_queries
from starmart.sources.catalog import Location, Sources
from starmart.sources.schemas import ORDER_CHANGES, PRODUCT_CHANGES, PRODUCTS, SALES
from starmart.sources.warehouse import Warehouse
from starmart.star import (
    DIM_DATE,
    FACT_SALES,
    PRODUCT,
    STORED_DIMENSIONS,
    Collation,
    Dimensions,
    read_facts,
    read_facts_by_month,
)
from starmart.streaming.orders import start_order_status
from starmart.streaming.products import start_product_history
from starmart.streaming.runner import read_stream
from starmart.streaming.sales import (
    start_daily_sales,
    start_fact_load,
    start_sale_flags,
)
from starmart.streaming.waiting import start_release


def take_snapshot(sources: Sources, warehouse: Warehouse) -> None:
    """Snapshot the sources into a landing area that later commands can use as their sources."""
    snapshot.take_snapshot(sources, warehouse).show(truncate=False)


def ingest_export(spark: SparkSession, files: str, warehouse: Warehouse) -> None:
    """Ingest the tab-separated sales files that have not been ingested yet."""
    sales_export.ingest_lines(sales_export.read_export_files(spark, files), warehouse)


def validate(sources: Sources, warehouse: Warehouse) -> None:
    """Validate sales against the data quality rules and quarantine failing rows."""
    validation.validate_sales(sources, warehouse).show(truncate=False)


def adopt_dimensions(
    warehouse: Warehouse, products: str, states: str, flags: str
) -> None:
    """Import another warehouse's dimensions, preserving their keys and history, and show a health report."""
    locations = dict(
        zip(STORED_DIMENSIONS.values(), map(Location, (products, states, flags)))
    )
    adoption.adopt_dimensions(Sources(warehouse.spark, locations), warehouse)
    adoption.dimension_health(warehouse.snapshot()).show(truncate=False)


def load(
    sources: Sources,
    warehouse: Warehouse,
    days: DateRange,
    load_time: datetime,
    cutoff: datetime | None,
    stop_after: str | None,
    collation: Collation | None,
) -> None:
    """Run a full load of the star schema, or resume an incomplete one."""
    options = {"cutoff": cutoff, "stop_after": stop_after, "collation": collation}
    full_load.load_warehouse(sources, warehouse, days, load_time, **options)


def load_calendar(warehouse: Warehouse, days: DateRange) -> None:
    """Rebuild the date dimension."""
    calendar.load_calendar(warehouse, days)


def extend_calendar(sources: Sources, warehouse: Warehouse) -> None:
    """Extend the date dimension to cover every year referenced by a sale."""
    calendar.extend_calendar_for_sales(warehouse, sources.read(SALES))


def load_dimensions(
    sources: Sources, warehouse: Warehouse, load_time: datetime, only: Sequence[str]
) -> None:
    """Refresh the product, state and flag dimensions."""
    dimensions.load_dimensions(sources, warehouse, load_time, only)


def load_facts(sources: Sources, warehouse: Warehouse, cutoff: datetime | None) -> None:
    """Rebuild the fact table from sales with order dates in the calendar range."""
    facts.load_facts(sources, warehouse, cutoff)


def load_facts_staged(sources: Sources, warehouse: Warehouse) -> None:
    """Rebuild the fact table through a staging table, without filtering by order date."""
    facts.load_facts_staged(sources, warehouse)


def load_facts_as_of(sources: Sources, warehouse: Warehouse, days: DateRange) -> None:
    """Rebuild the point-in-time fact table, which references the dimension versions valid on each order date."""
    facts.load_facts_as_of(sources, warehouse, days)


def load_fulfilment(sources: Sources, warehouse: Warehouse, days: DateRange) -> None:
    """Rebuild the order summary and the backlog snapshot."""
    fulfilment.load_order_summary(SalesMart(sources, days), warehouse)
    fulfilment.load_backlog_snapshot(SalesMart(sources, days), warehouse)


def append_facts(
    sources: Sources, warehouse: Warehouse, cutoff: datetime | None
) -> None:
    """Append fact rows for newly recorded sales."""
    incremental.append_new_facts(sources, warehouse, cutoff)


def reload_months(
    sources: Sources, warehouse: Warehouse, cutoff: datetime | None
) -> None:
    """Rebuild the monthly fact partitions that have newly recorded sales."""
    print("Reloaded:", *incremental.reload_changed_months(sources, warehouse, cutoff))


def merge_orders(sources: Sources, warehouse: Warehouse) -> None:
    """Merge order changes into the order lines table, initializing it from sales if it does not exist."""
    if order_lines.ORDER_LINES not in warehouse.snapshot():
        order_lines.initialize_order_lines(warehouse, sources.read_verified(SALES))
    order_lines.merge_order_changes(warehouse, sources.read_verified(ORDER_CHANGES))


def update_aggregate(sources: Sources, warehouse: Warehouse) -> None:
    """Apply the order changes to the monthly aggregate, which is first built from the sales."""
    if monthly_aggregate.AGGREGATE.name not in warehouse.snapshot():
        monthly_aggregate.build_aggregate(warehouse, sources.read_verified(SALES))
    monthly_aggregate.apply_change_batch(
        warehouse, sources.read_verified(ORDER_CHANGES)
    )


def stream_facts(
    spark: SparkSession, files: str, warehouse: Warehouse, every: str | None
) -> None:
    """Load facts from a stream of sales files."""
    start_fact_load(
        read_stream(spark, SALES, files), warehouse, every
    ).awaitTermination()


def stream_flags(
    spark: SparkSession, files: str, warehouse: Warehouse, every: str | None
) -> None:
    """Add new combinations to the flag dimension from a stream of sales files."""
    start_sale_flags(
        read_stream(spark, SALES, files), warehouse, every
    ).awaitTermination()


def stream_daily_sales(
    sources: Sources,
    files: str,
    warehouse: Warehouse,
    days: DateRange,
    every: str | None,
) -> None:
    """Maintain daily totals per region from a stream of sales files."""
    sales = read_stream(sources.spark, SALES, files)
    start_daily_sales(
        sales, SalesMart(sources, days), warehouse, every
    ).awaitTermination()


def stream_orders(
    spark: SparkSession, files: str, warehouse: Warehouse, every: str | None
) -> None:
    """Maintain each order's status from a stream of order change files."""
    start_order_status(
        read_stream(spark, ORDER_CHANGES, files), warehouse, every
    ).awaitTermination()


def stream_products(
    spark: SparkSession, files: str, warehouse: Warehouse, every: str | None
) -> None:
    """Keep product history from arriving files of product changes."""
    start_product_history(
        read_stream(spark, PRODUCT_CHANGES, files), warehouse, every
    ).awaitTermination()


def stream_release(
    sources: Sources, files: str, changes: str, warehouse: Warehouse, every: str | None
) -> None:
    """Hold arriving sales of unknown products until a product change introduces them."""
    streams = read_stream(sources.spark, SALES, files), read_stream(
        sources.spark, PRODUCT_CHANGES, changes
    )
    start_release(*streams, sources.read(PRODUCTS), warehouse, every).awaitTermination()


def infer_products(sources: Sources, warehouse: Warehouse, load_time: datetime) -> None:
    """Add placeholders for sold but unknown products, and fill in those that the catalog now lists."""
    maintenance.add_inferred_members(sources.read_verified(SALES), warehouse, load_time)
    maintenance.resolve_inferred_members(sources, warehouse)


def rekey_facts(sources: Sources, warehouse: Warehouse, load_time: datetime) -> None:
    """Refresh the product dimension and remap fact keys to the new versions."""
    maintenance.rekey_facts(sources, warehouse, load_time)


def expire_products(
    sources: Sources, warehouse: Warehouse, load_time: datetime
) -> None:
    """Expire the current versions of products deleted from the catalog."""
    print(
        "Closed:",
        maintenance.expire_deleted_products(sources, warehouse, load_time).count(),
    )


def repair_products(warehouse: Warehouse) -> None:
    """Repair the product history and move the facts to the surviving versions."""
    repair.repair_history(warehouse, PRODUCT)


def roll_back(
    sources: Sources, warehouse: Warehouse, restore_time: datetime, days: DateRange
) -> None:
    """Roll back all loads after the restore time and rebuild the facts to match."""
    rollback.roll_back(sources, warehouse, restore_time, days)


def check(sources: Sources, warehouse: Warehouse) -> None:
    """Run data quality checks on the loaded star schema and show the results."""
    star = warehouse.snapshot()
    sales = sources.read(SALES)
    dim_date = star.read(DIM_DATE)
    dims = Dimensions.read(star)
    fact_sales = read_facts(star)
    results = {
        "Calendar": checks.calendar_profile(dim_date, sales),
        "First days": checks.first_dates(dim_date),
        "First weekend days": checks.first_weekend_dates(dim_date),
        "Dimensions": checks.dimension_summary(dim_date, dims),
        "Problems in product history": audit.audit_history(dims.product, PRODUCT)
        .groupBy("problem")
        .count(),
        "Facts": checks.row_count(fact_sales),
        "Some facts": checks.preview(fact_sales),
        "Foreign keys": checks.key_integrity(fact_sales, dims, dim_date).orderBy(
            "foreign_key", "points_to"
        ),
        "Sales without a fact": checks.row_count(
            reconciliation.find_rejects(sales, dims, dim_date)
        ),
    }
    for title, df in results.items():
        print(title)
        df.show(truncate=False)


def export(sources: Sources, warehouse: Warehouse, days: DateRange) -> None:
    """Export sales as a denormalized table and print its path."""
    exports.export_wide_sales(SalesMart(sources, days), warehouse)
    print(warehouse.root / exports.WIDE_SALES)


def sample(warehouse: Warehouse, target: str, share: float) -> None:
    """Copy a sample of orders and their dimension rows into a development warehouse."""
    exports.sample_star(warehouse.snapshot(), Warehouse(warehouse.spark, target), share)


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact the small files written to a table by appends and streaming jobs."""
    with warehouse.transaction() as txn:
        txn.compact(table)


def compact_months(warehouse: Warehouse, table: str, file_bytes: int) -> None:
    """Compact only the monthly fact partitions that have more files than their size requires."""
    print("Compacted:", *compaction.compact_months(warehouse, table, file_bytes))


def unused_folders(warehouse: Warehouse) -> None:
    """List data folders that are no longer referenced by any table."""
    print(*warehouse.unused_folders(), sep="\n")


def query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a predefined query on a folder of tables."""
    _write_or_show(all_queries()[name](spark, data_dir), output)


def sql(warehouse: Warehouse, statement: str, output: str | None) -> None:
    """Run a Spark SQL statement against the five star schema tables."""
    star = warehouse.snapshot()
    star.create_views([DIM_DATE, *dimensions.DIMENSIONS])
    read_facts_by_month(star).createOrReplaceTempView(FACT_SALES)
    _write_or_show(warehouse.spark.sql(statement), output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()
