"""Load the fulfilment fact tables: a per-order summary and a daily backlog snapshot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.sales import MONEY_TOTAL, count_total, gross, money_total, net
from starmart.mart import SalesMart
from starmart.operators.series import fill_gaps
from starmart.sources import schemas
from starmart.sources.warehouse import Warehouse

FACT_ORDERS = "fact_orders"
FACT_BACKLOG = "fact_backlog"


def load_order_summary(mart: SalesMart, warehouse: Warehouse) -> DataFrame:
    """Rebuild the table of orders with their totals, shipping milestones and status."""
    orders = (
        mart.facts()
        .groupBy("order_number")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count("*").alias("line_count"),
            F.count_distinct("product_id").alias("product_count"),
            count_total("quantity").alias("units"),
            money_total(gross()).alias("gross_amount"),
            money_total(net()).alias("net_amount"),
            F.min("ship_date").alias("first_ship_date"),
            F.max("ship_date").alias("last_ship_date"),
            F.count("ship_date").alias("shipped_lines"),
        )
    )
    is_shipped = F.col("shipped_lines") == F.col("line_count")
    status_columns = {
        "status": F.when(is_shipped, "shipped")
        .when(F.col("shipped_lines") == 0, "open")
        .otherwise("partial"),
        "days_to_complete": F.when(
            is_shipped, F.datediff("last_ship_date", "order_date")
        ),
    }
    return warehouse.replace(
        FACT_ORDERS, orders.withColumns(status_columns).drop("shipped_lines")
    )


def load_backlog_snapshot(
    mart: SalesMart, warehouse: Warehouse, overdue_after_days: int = 14
) -> DataFrame:
    """Rebuild the daily snapshot of unshipped order lines by region.

    To avoid exploding lines into one row per open day, each line adds to the backlog on its order date
    and subtracts on its ship date. A running sum of these daily deltas gives the backlog.
    """
    calendar = mart.calendar
    order_day = F.col("ordered")
    ship_day = F.col("shipped")
    cohorts = (
        mart.facts("region_id")
        .withColumn("ordered", calendar.day_number("order_date"))
        .withColumn(
            "shipped",
            F.least(calendar.day_number("ship_date"), F.lit(calendar.day_count)),
        )
        .where(ship_day > order_day)
        .groupBy("region_id", order_day, ship_day)
        .agg(
            F.count("*").alias("lines"),
            count_total("quantity").alias("units"),
            money_total(gross()).alias("gross"),
        )
    )
    overdue_day = F.least(order_day + overdue_after_days + 1, ship_day)
    events = F.array(
        _backlog_delta(order_day, opens=1),
        _backlog_delta(overdue_day, ages=1),
        _backlog_delta(ship_day, opens=-1, ages=-1),
    )
    all_regions = mart.sources.read(schemas.REGIONS).select(
        "region_id", F.lit(0).alias("day")
    )

    measures = ("open_lines", "overdue_lines", "open_units", "open_gross")
    daily_deltas = (
        cohorts.select("region_id", F.inline(events))
        .unionByName(all_regions, allowMissingColumns=True)
        .where(F.col("day") < calendar.day_count)
        .groupBy("region_id", "day")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
    )
    running_window = Window.partitionBy("region_id").orderBy("day")
    backlog = fill_gaps(daily_deltas, ["region_id"], "day", calendar.day_count).select(
        calendar.day_at(F.col("day")).alias("snapshot_date"),
        "region_id",
        *(F.sum(name).over(running_window).alias(name) for name in measures),
    )
    return warehouse.replace(
        FACT_BACKLOG,
        backlog.withColumn("open_gross", F.col("open_gross").cast(MONEY_TOTAL)),
    )


def _backlog_delta(day: Column, opens: int = 0, ages: int = 0) -> Column:
    return F.struct(
        day.alias("day"),
        (F.col("lines") * opens).alias("open_lines"),
        (F.col("lines") * ages).alias("overdue_lines"),
        (F.col("units") * opens).alias("open_units"),
        (F.col("gross") * opens).cast(MONEY_TOTAL).alias("open_gross"),
    )
