"""Sanity checks and summaries for loaded tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal, time_literal
from starmart.functions.sales import money_total
from starmart.operators.keys import duplicate_keys
from starmart.operators.lookup import lookup
from starmart.operators.scd2 import current_rows
from starmart.sources.warehouse import Snapshot
from starmart.star import (
    DIM_DATE,
    FACT_SALES,
    FLAGS,
    PRODUCT,
    STATE,
    TABLES,
    Dimensions,
)


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame with a `total_rows` column."""
    return df.agg(F.count("*").alias("total_rows"))


def preview(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to `limit` arbitrary rows without a full table scan."""
    return df.limit(limit)


def first_dates(calendar: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest `limit` dates in the calendar."""
    return calendar.orderBy("date").limit(limit)


def first_weekend_dates(calendar: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest `limit` dates flagged as `is_weekend`."""
    return first_dates(
        calendar.where("is_weekend").select("date", "day_name", "is_weekend"), limit
    )


def with_sale_counts(dates: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the number of sales ordered on each `date`. Files outside the date range are skipped."""
    min_date, max_date = dates.agg(F.min("date"), F.max("date")).first()
    in_range = F.col("order_date").between(
        date_literal(min_date), date_literal(max_date)
    )
    counts = sales.where(in_range).groupBy(F.col("order_date").alias("date")).count()
    return dates.join(counts, "date", "left").select(
        *dates.columns, F.coalesce("count", F.lit(0)).alias("sale_count")
    )


def with_fact_totals(
    dimension: DataFrame, facts: DataFrame, join_key: str
) -> DataFrame:
    """Add the `fact_count` and `net_amount` of the facts that reference each dimension row."""
    totals = facts.groupBy(join_key).agg(
        F.count("*").alias("fact_count"), money_total("net_amount").alias("net_amount")
    )
    filled = {
        name: F.zeroifnull(name).cast(totals.schema[name].dataType)
        for name in ("fact_count", "net_amount")
    }
    return dimension.join(totals, join_key, "left").withColumns(filled)


def calendar_profile(calendar: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row with the calendar's row count, date range, duplicate key count and unmatched sale count."""
    unmatched_sales = lookup(
        sales, calendar.select(F.col("date").alias("order_date")), "order_date", "anti"
    )
    calendar_stats = calendar.agg(
        F.count("*").alias("total_rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
    return calendar_stats.select(
        "*",
        row_count(duplicate_keys(calendar, ["date_key"]))
        .scalar()
        .alias("repeated_keys"),
        row_count(unmatched_sales).scalar().alias("uncovered_sales"),
    )


def dimension_summary(calendar: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count the rows in the calendar and the current rows in each other dimension."""
    tables = {
        DIM_DATE: calendar,
        PRODUCT.name: current_rows(dimensions.product),
        STATE.name: current_rows(dimensions.state),
        FLAGS.name: current_rows(dimensions.flags),
    }
    counts = (
        df.agg(F.lit(name).alias("dim"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def key_integrity(
    facts: DataFrame, dimensions: Dimensions, calendar: DataFrame
) -> DataFrame:
    """Count facts per foreign key by reference status: `current`, `closed`, `missing` (orphaned) or `none` (null).

    The facts are pre-aggregated by key value in a single scan before any dimension is joined.
    """
    date_keys = calendar.select("date_key", F.lit(True))
    targets = {
        "order_date_key": date_keys,
        "ship_date_key": date_keys,
        PRODUCT.key: dimensions.product.select(PRODUCT.key, "is_current"),
        STATE.key: dimensions.state.select(STATE.key, "is_current"),
        FLAGS.key: dimensions.flags.select(FLAGS.key, "is_current"),
    }
    dim_keys = (
        df.toDF("key", "is_current").withColumn("foreign_key", F.lit(name))
        for name, df in targets.items()
    )
    key_counts = (
        facts.unpivot([], list(targets), "foreign_key", "key")
        .groupBy("foreign_key", "key")
        .count()
    )
    reference_status = (
        F.when(F.isnull("key"), "none")
        .when(F.isnull("is_current"), "missing")
        .when(F.col("is_current"), "current")
        .otherwise("closed")
    )
    return (
        key_counts.join(
            reduce(DataFrame.unionByName, dim_keys), ["foreign_key", "key"], "left"
        )
        .groupBy("foreign_key", reference_status.alias("points_to"))
        .agg(F.count("key").alias("key_count"), F.sum("count").alias("fact_count"))
    )


def table_row_counts(snapshot: Snapshot, **load_times: datetime) -> DataFrame:
    """Count each table's rows. For SCD2 dimensions, also count current rows and rows starting at each load time."""
    scd2_aggs = [
        F.count_if("is_current").alias("current_rows"),
        *(
            F.count_if(F.col("start_date") == time_literal(time)).alias(name)
            for name, time in load_times.items()
        ),
    ]
    table_aggs = {
        DIM_DATE: [],
        FACT_SALES: [money_total("net_amount").alias("net_amount")],
    }
    counts = (
        snapshot.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("total_rows"),
            *table_aggs.get(name, scd2_aggs)
        )
        for name in TABLES
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts)
