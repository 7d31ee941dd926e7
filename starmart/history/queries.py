"""Entry points that run the dimension history jobs against a data directory."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.dataset import CALENDAR, LOAD_TIME, Dataset, format_for_display
from starmart.history import (
    analysis,
    audit,
    backfill,
    durable_ids,
    maintenance,
    repair,
    rollback,
)
from starmart.operators.calendar import DateRange
from starmart.operators.scd2 import added_rows
from starmart.plans.facts import load_facts
from starmart.quality.checks import with_fact_totals
from starmart.sources.schemas import PRODUCT_CHANGES, PRODUCTS, STORED_PRODUCTS
from starmart.star import FACT_SALES, FLAGS, PRODUCT, STATE, product_members

_BACKFILL_RANGE = DateRange(date(2023, 2, 1), date(2023, 3, 1))
_RESTORE_TIME = datetime(2022, 7, 1)


def product_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that the next product load would detect, without writing anything."""
    dataset = Dataset(spark, data_dir)
    report = audit.build_change_report(
        dataset.read(STORED_PRODUCTS), product_members(dataset.sources), PRODUCT
    )
    return report.withColumnRenamed(PRODUCT.natural_key, "product_id")


def audit_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The problems in the stored product history."""
    return audit.audit_history(Dataset(spark, data_dir).read(STORED_PRODUCTS), PRODUCT)


def repair_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored product history; return every old version with its survivor."""
    return format_for_display(
        repair.repair_history(Dataset(spark, data_dir).stored_warehouse(), PRODUCT)
    )


def expire_deleted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire products deleted from the catalog and return them with the sales that a reload would now drop."""
    dataset = Dataset(spark, data_dir)
    expired = maintenance.expire_deleted_products(
        dataset.sources, dataset.stored_warehouse(), LOAD_TIME
    )
    formatted = format_for_display(
        expired.select(
            PRODUCT.key, PRODUCT.natural_key, "product_name", "start_date", "end_date"
        )
    )
    return maintenance.with_product_sales(
        formatted, dataset.sales(), F.max("order_date").alias("last_order_date")
    )


def infer_late_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholders for sold but unknown products, resolve them from the catalog, and return them."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse()
    maintenance.add_inferred_members(dataset.sales(), warehouse, LOAD_TIME)
    maintenance.resolve_inferred_members(dataset.sources, warehouse)
    inferred_members = added_rows(
        dataset.read(STORED_PRODUCTS), warehouse.read(PRODUCT.name), PRODUCT.key
    ).select(
        PRODUCT.natural_key,
        PRODUCT.key,
        (~F.col("is_inferred")).alias("is_resolved"),
        *PRODUCT.attributes
    )
    return maintenance.with_product_sales(
        inferred_members, dataset.sales(), F.min("order_date").alias("first_order_date")
    )


def rekey_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts, then load products and rekey the facts. Return a summary of the facts moved per expired version."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse(with_calendar=True)
    load_facts(dataset.sources, warehouse)
    return format_for_display(
        maintenance.rekey_facts(dataset.sources, warehouse, LOAD_TIME)
    ).withColumnsRenamed(
        {
            PRODUCT.key: "old_product_key",
            "new_key": "new_product_key",
            "hash_diff": "new_hash_diff",
        }
    )


def roll_back_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back to mid-2022 and return each stored dimension row's rollback action and rebuilt fact totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.stored_warehouse()
    before, reports = warehouse.snapshot(), []
    rollback.roll_back(dataset.sources, warehouse, _RESTORE_TIME, CALENDAR)
    for name, key in (
        (dimension.name, dimension.key) for dimension in (PRODUCT, STATE, FLAGS)
    ):
        action = rollback.rollback_action(_RESTORE_TIME).alias("action")
        restored = warehouse.read(name).select(key, "is_current")
        row_actions = before.read(name).select(key, action).join(restored, key, "left")
        totals = with_fact_totals(
            row_actions, warehouse.read(FACT_SALES), key
        ).withColumnRenamed(key, "surrogate_key")
        reports.append(totals.select(F.lit(name).alias("dim"), "*"))
    return reduce(DataFrame.unionByName, reports)


def backfill_nightly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a month of nightly loads from the catalog and its change feed, and return the resulting history."""
    dataset = Dataset(spark, data_dir)
    versions = backfill.backfill_products(
        dataset.read(PRODUCTS),
        dataset.read(PRODUCT_CHANGES),
        _BACKFILL_RANGE,
        dataset.empty_warehouse(),
    )
    return format_for_display(versions.drop(PRODUCT.key))


def durable_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every product ID in the history and the catalog to its durable ID."""
    dataset = Dataset(spark, data_dir)
    return durable_ids.durable_product_ids(
        dataset.read(STORED_PRODUCTS), dataset.read(PRODUCTS)
    )


def catalog_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the catalog by category as of each month end in the calendar."""
    return analysis.month_end_catalog(
        Dataset(spark, data_dir).read(STORED_PRODUCTS), CALENDAR
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue by category at order time and by current category."""
    dataset = Dataset(spark, data_dir)
    return analysis.restatement_impact(
        dataset.sales(), dataset.read(STORED_PRODUCTS), CALENDAR
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales in the four weeks before and after each stored price change."""
    dataset = Dataset(spark, data_dir)
    return analysis.price_change_impact(dataset.sales(), dataset.read(STORED_PRODUCTS))
