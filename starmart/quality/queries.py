"""Entry points for running the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.dataset import CALENDAR, LOAD_TIME, Dataset
from starmart.plans.calendar import load_calendar
from starmart.plans.dimensions import load_dimensions
from starmart.quality import checks, duplicates, profile, reconciliation, validation
from starmart.sources.schemas import OPERATIONAL_TABLES
from starmart.star import Dimensions


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar, then profile the written table and its coverage of the sales."""
    dataset = Dataset(spark, data_dir)
    return checks.calendar_profile(
        load_calendar(dataset.empty_warehouse(), CALENDAR), dataset.sales()
    )


def calendar_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten calendar dates with their sale counts."""
    dataset = Dataset(spark, data_dir)
    return checks.with_sale_counts(
        checks.first_dates(dataset.calendar()), dataset.sales()
    )


def calendar_first_weekend_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten weekend dates in the calendar with their sale counts."""
    dataset = Dataset(spark, data_dir)
    return checks.with_sale_counts(
        checks.first_weekend_dates(dataset.calendar()), dataset.sales()
    )


def dimension_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the calendar and the current rows in each stored dimension."""
    dataset = Dataset(spark, data_dir)
    return checks.dimension_summary(dataset.calendar(), dataset.stored_dimensions())


def fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows produced by a load against the stored dimensions."""
    return checks.row_count(Dataset(spark, data_dir).stored_facts())


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary fact rows produced by a load against the stored dimensions."""
    return checks.preview(Dataset(spark, data_dir).stored_facts())


def audit_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the stored facts after refreshing only the dimensions."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse()
    load_dimensions(dataset.sources, warehouse, LOAD_TIME)
    return checks.key_integrity(
        dataset.stored_facts(),
        Dimensions.read(warehouse.snapshot()),
        dataset.calendar(),
    )


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four source tables."""
    dataset = Dataset(spark, data_dir)
    return profile.profile_columns(
        {name: dataset.read(name) for name in OPERATIONAL_TABLES}
    )


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sales that fail validation and return failure counts per rule."""
    dataset = Dataset(spark, data_dir)
    return validation.validate_sales(dataset.sources, dataset.empty_warehouse())


def duplicate_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (order, product) keys that occur more than once."""
    return duplicates.duplicate_sale_keys(Dataset(spark, data_dir).sales())


def drop_resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales, then write and return the result."""
    dataset = Dataset(spark, data_dir)
    return duplicates.drop_resent_sales(dataset.sales(), dataset.empty_warehouse())


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales dropped by a load against the stored dimensions."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.write_rejects(
        dataset.sales(),
        dataset.stored_dimensions(),
        dataset.calendar(),
        dataset.empty_warehouse(),
    )


def reconcile_fact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged and standard fact loads against the source by month."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_fact_loads(
        dataset.sales(), dataset.stored_dimensions(), dataset.calendar()
    )
