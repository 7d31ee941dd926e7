"""Loading and extending the calendar, and joining it as a role-playing dimension for order and ship dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.calendar import (
    DateRange,
    build_calendar,
    calendar_attributes,
    days_of_years,
)
from starmart.operators.lookup import lookup
from starmart.sources.warehouse import Warehouse
from starmart.star import DIM_DATE, with_date_keys


def load_calendar(warehouse: Warehouse, date_range: DateRange) -> DataFrame:
    """Overwrite the calendar with one row per day in `date_range`, and return it."""
    return warehouse.replace(DIM_DATE, build_calendar(warehouse.spark, date_range))


def extend_calendar_for_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Append the missing dates of every year in which a sale was ordered or shipped, and return the new rows."""
    years = sales.select(
        F.explode(F.array(F.year("order_date"), F.year("ship_date"))).alias("year")
    )
    required_dates = days_of_years(years.dropna().distinct())
    with warehouse.transaction() as txn:
        missing_dates = lookup(required_dates, txn.read(DIM_DATE), "date", "anti")
        txn.append(DIM_DATE, calendar_attributes(missing_dates))
    return txn.read_last_write(DIM_DATE)


def with_date_attributes(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the calendar attributes of each sale's order date (inner join) and ship date (left join)."""
    order_dates = calendar.select(
        F.col("date_key").alias("order_date_key"),
        F.col("day_name").alias("order_day_name"),
    )
    ship_dates = calendar.select(
        F.col("date_key").alias("ship_date_key"),
        F.col("date").alias("ship_calendar_date"),
        F.col("day_name").alias("ship_day_name"),
        F.col("week_of_year").alias("ship_week"),
        F.col("is_weekend").alias("ship_is_weekend"),
    )
    with_order_dates = lookup(with_date_keys(sales), order_dates, "order_date_key")
    enriched = lookup(with_order_dates, ship_dates, "ship_date_key", "left")
    return enriched.select(
        "order_number", "product_id", *order_dates.columns, *ship_dates.columns
    )
