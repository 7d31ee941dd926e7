"""Queries that run each load step on a data directory, listed in pipeline order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import star
from starmart.dataset import CALENDAR, LOAD_TIME, Dataset, format_for_display
from starmart.functions import dates, sales
from starmart.ingest.sales_export import parse_lines
from starmart.operators import calendar, junk, keys, scd2
from starmart.plans import collation
from starmart.quality.checks import row_count
from starmart.sources import schemas
from starmart.star import FLAGS, PRODUCT


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales source by logical name and validate it against its declared schema."""
    return Dataset(spark, data_dir).sources.read_verified(schemas.SALES)


def sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine sales columns used by the fact load."""
    return star.sales_extract(Dataset(spark, data_dir).sales())


def date_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every date in the smallest range covering the standard calendar and all order dates."""
    bounds = (
        Dataset(spark, data_dir)
        .sales()
        .agg(F.min("order_date"), F.max("order_date"))
        .first()
    )
    boundary_dates = [day for day in (*bounds, CALENDAR.first, CALENDAR.last) if day]
    return calendar.date_series(
        spark, calendar.DateRange(min(boundary_dates), max(boundary_dates))
    )


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar attributes for each order date."""
    return calendar.calendar_attributes(_daily_sale_counts(Dataset(spark, data_dir)))


def calendar_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count and Sunday-based week number for each order date."""
    return _daily_sale_counts(Dataset(spark, data_dir)).withColumn(
        "week_of_year", dates.week_of_year("date")
    )


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count and weekend flag for each order date."""
    return _daily_sale_counts(Dataset(spark, data_dir)).withColumn(
        "is_weekend", dates.is_weekend("date")
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the product catalog to the dimension's column names and types."""
    return star.product_members(
        Dataset(spark, data_dir).sources.verified(schemas.PRODUCTS)
    ).drop("hash_diff")


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with their change detection hash."""
    return format_for_display(star.product_members(Dataset(spark, data_dir).sources))


def flatten_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state that has a region, with its region name and sale count."""
    dataset = Dataset(spark, data_dir)
    states = star.flatten_hierarchy(
        dataset.read(schemas.STATES), dataset.read(schemas.REGIONS)
    )
    counts = (
        dataset.sales()
        .groupBy(F.col("customer_state_id").alias("state_id"))
        .agg(F.count("*").alias("sale_count"))
    )
    return states.join(counts, "state_id", "left").fillna({"sale_count": 0})


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions in the stored product dimension."""
    return format_for_display(_current_products(Dataset(spark, data_dir)))


def current_member_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current versions in the stored product dimension."""
    return row_count(_current_products(Dataset(spark, data_dir)))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored products with multiple current versions, which cause join fan-out in the fact load."""
    return keys.duplicate_keys(
        _current_products(Dataset(spark, data_dir)), [PRODUCT.natural_key]
    )


def changed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current product versions that no longer match the catalog."""
    return format_for_display(
        scd2.changed_members(
            *_stored_and_source_products(Dataset(spark, data_dir)), PRODUCT
        )
    )


def missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog products that need a new version."""
    return format_for_display(
        scd2.missing_members(
            *_stored_and_source_products(Dataset(spark, data_dir)), PRODUCT
        )
    )


def scd2_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after expiring changed versions and before inserting new ones."""
    return format_for_display(
        scd2.expire_changed(
            *_stored_and_source_products(Dataset(spark, data_dir)), PRODUCT, LOAD_TIME
        )
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the new product versions."""
    stored, source = _stored_and_source_products(Dataset(spark, data_dir))
    missing = scd2.missing_members(stored, source, PRODUCT).select(PRODUCT.natural_key)
    return keys.assign_surrogate_keys(
        missing, stored, PRODUCT.key, [PRODUCT.natural_key]
    )


def scd2_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product versions that an SCD2 load inserts."""
    return format_for_display(
        scd2.new_versions(
            *_stored_and_source_products(Dataset(spark, data_dir)), PRODUCT, LOAD_TIME
        )
    )


def sale_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the discount and promotion flags to the sales."""
    return sales_extract(spark, data_dir).withColumns(sales.sale_flags())


def distinct_flag_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct flag combinations in the sales."""
    return star.flag_combinations(Dataset(spark, data_dir).sales())


def flags_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag combinations with their `hash_diff`."""
    combinations = distinct_flag_combos(spark, data_dir)
    return format_for_display(
        combinations.withColumn("hash_diff", FLAGS.hash_of(combinations))
    )


def missing_flag_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flag combinations missing from the stored junk dimension."""
    stored = Dataset(spark, data_dir).read(schemas.STORED_FLAGS)
    return junk.missing_combinations(
        stored, distinct_flag_combos(spark, data_dir), FLAGS
    )


def order_date_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to sales whose order date is in the calendar."""
    return star.filter_to_calendar(
        sales_extract(spark, data_dir), Dataset(spark, data_dir).calendar()
    )


def surrogate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current product surrogate key for each sale, dropping unmatched sales."""
    return (
        Dataset(spark, data_dir)
        .stored_dimensions()
        .links()["product"]
        .add_key(sales_extract(spark, data_dir))
    )


def flags_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current flags surrogate key for each sale, dropping unmatched sales."""
    return (
        Dataset(spark, data_dir)
        .stored_dimensions()
        .links()["flags"]
        .add_key(sale_flags(spark, data_dir))
    )


def collated_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up exactly one flags key for each sale, ignoring case and trailing spaces."""
    flagged = sale_flags(spark, data_dir)
    warehouse = Dataset(spark, data_dir).empty_warehouse()
    dimension = warehouse.replace(
        collation.FOLDED_FLAGS.name, collation.build_folded_flags(flagged, LOAD_TIME)
    )
    return collation.folded_flags_lookup(flagged, dimension)


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the order date and ship date keys to the sales."""
    return star.with_date_keys(sales_extract(spark, data_dir))


def sale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the gross and net amounts to the sales."""
    return sales_extract(spark, data_dir).withColumns(sales.sale_measures())


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a product list from the stored dimension, overwrite it from the catalog, and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    for products in (_current_products(dataset), star.product_members(dataset.sources)):
        warehouse.replace(
            "product_list", products.select(PRODUCT.natural_key, *PRODUCT.attributes)
        )
    return warehouse.read("product_list")


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source sales and then the valid outlet export rows to one table, and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    for df in (
        dataset.sales(),
        parse_lines(dataset.read(schemas.SALES_EXPORT)).where(
            F.isnull("reject_reason")
        ),
    ):
        with warehouse.transaction() as txn:
            txn.append("all_sales", star.sales_extract(df))
    return warehouse.read("all_sales")


def stage_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales and their amounts to a staging table, then load and return the target table."""
    warehouse = Dataset(spark, data_dir).empty_warehouse()
    with warehouse.staged(
        "stage_valued_sales", sale_measures(spark, data_dir)
    ) as staged_sales:
        return warehouse.replace("valued_sales", staged_sales)


def _daily_sale_counts(dataset: Dataset) -> DataFrame:
    return (
        dataset.sales()
        .groupBy(F.col("order_date").alias("date"))
        .agg(F.count("*").alias("sale_count"))
        .dropna()
    )


def _current_products(dataset: Dataset) -> DataFrame:
    return scd2.current_rows(dataset.read(schemas.STORED_PRODUCTS))


def _stored_and_source_products(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    return dataset.read(schemas.STORED_PRODUCTS), star.product_members(dataset.sources)
