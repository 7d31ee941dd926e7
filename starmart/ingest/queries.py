"""Entry points that run the ingestion jobs against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.dataset import LOAD_TIME, Dataset
from starmart.functions.dates import year_from_date_key
from starmart.functions.sales import money_total
from starmart.ingest.order_system import load_mapped_sources
from starmart.ingest.sales_export import EXPORT_QUARANTINE, EXPORTED_SALES, ingest_lines
from starmart.ingest.snapshot import take_snapshot
from starmart.operators.calendar import DateRange
from starmart.plans.full_load import load_warehouse
from starmart.sources import schemas
from starmart.star import FACT_SALES, Dimensions

_ORDER_SYSTEM_CALENDAR = DateRange(date(1995, 1, 1), date(1999, 12, 31))


def snapshot_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the four source tables into a landing area and return the snapshot manifest."""
    dataset = Dataset(spark, data_dir)
    return take_snapshot(dataset.sources, dataset.empty_warehouse())


def ingest_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the outlets' sales export. Return the parsed rows and the quarantined rows with their reject reasons."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    ingest_lines(dataset.read(schemas.SALES_EXPORT), warehouse)
    rejected = warehouse.read(EXPORT_QUARANTINE).drop("line_text")
    return rejected.unionByName(
        warehouse.read(EXPORTED_SALES), allowMissingColumns=True
    )


def load_warehouse_mapped_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard load on an external order system and return its sales by year, region and flags."""
    warehouse = Dataset(spark, data_dir).empty_warehouse()
    load_warehouse(
        load_mapped_sources(spark, data_dir),
        warehouse,
        _ORDER_SYSTEM_CALENDAR,
        LOAD_TIME,
    )
    snapshot = warehouse.snapshot()
    return (
        Dimensions.read(snapshot)
        .describe(
            snapshot.read(FACT_SALES),
            state=["region_name"],
            flags=["promotion_code", "has_discount"],
        )
        .withColumn("order_year", year_from_date_key(F.col("order_date_key")))
        .groupBy("order_year", "region_name", "promotion_code", "has_discount")
        .agg(
            F.count("*").alias("fact_count"),
            money_total("gross_amount").alias("gross_amount"),
            money_total("net_amount").alias("net_amount"),
        )
    )
