"""Entry points that run the warehouse loads on a directory of tables."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.dataset import CALENDAR, LOAD_TIME, Dataset, format_for_display
from starmart.functions.dates import month_key, time_literal, format_timestamp
from starmart.functions.sales import money_total
from starmart.operators.keys import max_key
from starmart.plans import (
    adoption,
    calendar,
    collation,
    dimensions,
    exports,
    facts,
    fulfilment,
    incremental,
    monthly_aggregate,
    order_lines,
)
from starmart.plans.full_load import load_warehouse
from starmart.quality.checks import table_row_counts, with_fact_totals, with_sale_counts
from starmart.sources import schemas
from starmart.sources.warehouse import Snapshot
from starmart.star import (
    DIM_DATE,
    FACT_SALES,
    FLAGS,
    PRODUCT,
    STATE,
    Collation,
    Columns,
    Dimensions,
    filter_to_calendar,
    read_facts,
)

_MONTHLY_CUTOFFS = (datetime(2022, 11, 1), datetime(2022, 12, 1), datetime(2023, 1, 1))
_SECOND_BATCH_START = datetime(2023, 2, 15)
_SAMPLE_SHARE = 0.05


def load_warehouse_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema in an empty warehouse; return the facts with their dimension attributes."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    load_warehouse(dataset.sources, warehouse, CALENDAR, LOAD_TIME)
    return _read_enriched_facts(
        warehouse.snapshot(),
        product=[PRODUCT.natural_key, "product_sku"],
        state=[STATE.natural_key, "region_name"],
        flags=FLAGS.attributes,
    )


def load_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse that has history; return the facts with the dimension versions they now reference."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse()
    load_warehouse(dataset.sources, warehouse, CALENDAR, LOAD_TIME)
    version_start = format_timestamp(F.col("start_date"))
    return _read_enriched_facts(
        warehouse.snapshot(),
        product=[PRODUCT.natural_key, version_start.alias("product_start")],
        state=[STATE.natural_key, version_start.alias("state_start")],
        flags=["promotion_code", "has_discount"],
    )


def _read_enriched_facts(snapshot: Snapshot, **columns: Columns) -> DataFrame:
    return Dimensions.read(snapshot).describe(read_facts(snapshot), **columns)


def load_warehouse_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with a collation that ignores case and trailing spaces; return the flag rows with their fact totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse()
    load_warehouse(
        dataset.sources, warehouse, CALENDAR, LOAD_TIME, collation=Collation.FOLDED
    )
    key = F.col(FLAGS.key)
    stored_key = F.when(
        key <= max_key(dataset.read(schemas.STORED_FLAGS), FLAGS.key), key
    )
    flags = Collation.FOLDED.prepare(warehouse.read(FLAGS.name)).select(
        key,
        stored_key.alias("stored_key"),
        "promotion_code",
        *Collation.FOLDED.compared,
        "is_current"
    )
    return with_fact_totals(flags, read_facts(warehouse.snapshot()), FLAGS.key)


def adopt_stored_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the stored dimensions into an empty warehouse; return their health report."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    adoption.adopt_dimensions(dataset.sources, warehouse)
    return adoption.dimension_health(warehouse.snapshot())


def load_warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery: stop a load twice, finish it and reload a day later; return each table's row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse()
    for stop_after in (PRODUCT.name, FACT_SALES, None):
        load_warehouse(
            dataset.sources, warehouse, CALENDAR, LOAD_TIME, stop_after=stop_after
        )
    next_day = LOAD_TIME + timedelta(days=1)
    load_warehouse(dataset.sources, warehouse, CALENDAR, next_day)
    return table_row_counts(
        warehouse.snapshot(), first_load_rows=LOAD_TIME, second_load_rows=next_day
    )


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension; return it with the number of sales ordered on each day."""
    dataset = Dataset(spark, data_dir)
    return with_sale_counts(
        calendar.load_calendar(dataset.empty_warehouse(), CALENDAR), dataset.sales()
    )


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to every year referenced by a sale; return it with the new dates flagged."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    calendar.load_calendar(warehouse, CALENDAR)
    calendar.extend_calendar_for_sales(warehouse, dataset.sales())
    return warehouse.read(DIM_DATE).withColumn(
        "is_added", ~CALENDAR.contains(F.col("date"))
    )


def ship_date_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales within the calendar with their order date and ship date attributes."""
    dataset = Dataset(spark, data_dir)
    return calendar.with_date_attributes(dataset.sales(), dataset.calendar())


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalog into the stored product dimension; return all versions."""
    return _load_dimension(Dataset(spark, data_dir), PRODUCT.name)


def load_dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the states and their regions into the stored state dimension; return all versions."""
    return _load_dimension(Dataset(spark, data_dir), STATE.name)


def load_dim_sale_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new flag combinations to the stored flag dimension; return all rows."""
    return _load_dimension(Dataset(spark, data_dir), FLAGS.name)


def _load_dimension(dataset: Dataset, name: str) -> DataFrame:
    warehouse = dataset.stored_warehouse()
    dimensions.load_dimensions(dataset.sources, warehouse, LOAD_TIME, [name])
    return format_for_display(warehouse.read(name))


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three stored dimensions together; return the rows that were closed or added."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse()
    before = warehouse.snapshot()
    dimensions.load_dimensions(dataset.sources, warehouse, LOAD_TIME)
    return format_for_display(
        dimensions.list_changes(before, warehouse.snapshot(), LOAD_TIME)
    )


def collated_flags_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales and spelling variants per flag combination, ignoring case and trailing spaces."""
    return collation.folded_flag_usage(Dataset(spark, data_dir).sales(), LOAD_TIME)


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the facts against the stored dimensions and the calendar, and return them."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse(with_calendar=True)
    facts.load_facts(dataset.sources, warehouse)
    return read_facts(warehouse.snapshot())


def load_fact_sales_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the facts through a staging table without filtering on order date, and return them."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse()
    facts.load_facts_staged(dataset.sources, warehouse)
    return read_facts(warehouse.snapshot())


def load_fact_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return facts that reference the dimension versions valid on their order dates."""
    dataset = Dataset(spark, data_dir)
    return facts.load_facts_as_of(dataset.sources, dataset.stored_warehouse(), CALENDAR)


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four incremental loads by arrival time, repeating the second; return appended totals per run and month."""
    dataset = Dataset(spark, data_dir)
    sources = dataset.sources.verified(schemas.SALES)
    warehouse = dataset.stored_warehouse(with_calendar=True)
    cutoffs = (*_MONTHLY_CUTOFFS, None)
    run_results = []
    for run_number in (1, 2, 2, 3, 4):
        appended = incremental.append_new_facts(
            sources, warehouse, cutoffs[run_number - 1]
        )
        if appended is not None:
            run_results.append(appended.withColumn("run_number", F.lit(run_number)))
    return (
        reduce(DataFrame.unionByName, run_results)
        .groupBy("run_number", "order_month")
        .agg(
            F.count("*").alias("fact_count"),
            money_total("net_amount").alias("net_amount"),
        )
    )


def reload_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts up to year end, then reload months with later arrivals; return before/after counts per month."""
    dataset = Dataset(spark, data_dir)
    sources = dataset.sources.verified(schemas.SALES)
    warehouse = dataset.stored_warehouse(with_calendar=True)
    facts.load_facts(sources, warehouse, cutoff=_MONTHLY_CUTOFFS[-1])
    before = warehouse.read(FACT_SALES).select(
        "order_month", F.lit(True).alias("before")
    )
    reloaded_months = incremental.reload_changed_months(sources, warehouse)
    after = warehouse.read(FACT_SALES).select(
        "order_month", F.lit(True).alias("after"), "net_amount"
    )
    return (
        warehouse.read(DIM_DATE)
        .select(month_key("date").alias("order_month"))
        .unionByName(before, allowMissingColumns=True)
        .unionByName(after, allowMissingColumns=True)
        .groupBy(
            "order_month", F.col("order_month").isin(reloaded_months).alias("reloaded")
        )
        .agg(
            F.count("before").alias("rows_before"),
            F.count("after").alias("rows_after"),
            money_total("net_amount").alias("net_amount"),
        )
    )


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales, merge the order change feed into them, and return the merged table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    order_lines.initialize_order_lines(warehouse, dataset.sales())
    return order_lines.merge_order_changes(
        warehouse, dataset.read(schemas.ORDER_CHANGES)
    )


def maintain_monthly_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly aggregate, apply the order change feed in two deliveries, and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    sales = dataset.sales()
    changes = dataset.read(schemas.ORDER_CHANGES)
    monthly_aggregate.build_aggregate(warehouse, sales)
    in_first_batch = F.col("changed_at") < time_literal(_SECOND_BATCH_START)
    for batch in (changes.where(in_first_batch), changes.where(~in_first_batch)):
        monthly_aggregate.apply_change_batch(warehouse, batch)
    return monthly_aggregate.read_aggregate(warehouse.snapshot())


def load_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one fact row per order."""
    dataset = Dataset(spark, data_dir)
    return fulfilment.load_order_summary(dataset.mart(), dataset.empty_warehouse())


def load_backlog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily snapshot of unshipped order lines by region."""
    dataset = Dataset(spark, data_dir)
    return fulfilment.load_backlog_snapshot(dataset.mart(), dataset.empty_warehouse())


def export_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts with their dimension attributes, and read the export back."""
    dataset = Dataset(spark, data_dir)
    return exports.export_wide_sales(dataset.mart(), dataset.empty_warehouse())


def sample_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a development copy of the star schema with 5% of the orders; return its facts as sales."""
    dataset = Dataset(spark, data_dir)
    full_warehouse = dataset.empty_warehouse()
    dev_warehouse = dataset.empty_warehouse()
    dimensions.load_dimensions(dataset.sources, full_warehouse, LOAD_TIME)
    dims = Dimensions.read(full_warehouse.snapshot())
    dim_date = dataset.calendar()
    sampled_sales = filter_to_calendar(
        dataset.sales().where(exports.in_sample(_SAMPLE_SHARE)), dim_date
    )
    exports.write_star(dims.facts_of(sampled_sales), dims, dim_date, dev_warehouse)
    return Dimensions.read(dev_warehouse.snapshot()).sales_of(
        dev_warehouse.read(FACT_SALES)
    )
