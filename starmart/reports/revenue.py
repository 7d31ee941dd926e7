"""Revenue reports by period, geography, category and promotion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import is_weekend, month_key, week_of_year
from starmart.functions.sales import (
    MONEY_TOTAL,
    count_total,
    gross,
    money_total,
    net,
    sale_flags,
)
from starmart.mart import SalesMart
from starmart.operators.series import fill_gaps
from starmart.operators.skew import find_hot_keys, required_partitions
from starmart.star import FLAGS

_AXIS_BITS = {"order_year": 4, "region_id": 2, "product_category": 1}


def sales_cube(mart: SalesMart) -> DataFrame:
    """Build a sales cube over year, region and category. `rolled_up` is a bitmask of the rolled-up axes.

    Sales are pre-aggregated to one row per order and cell, so even the largest order has no more rows
    than the cube. Each order is then counted on only one of its rows per subtotal. This makes the distinct
    counts additive, so only the finest-grained cells are expanded to the eight levels, never the order rows.

    Both steps share one shuffle by order. Only hot orders, too large for one task, are aggregated before shuffling.
    """
    measures = {
        "facts": F.lit(1),
        "units": F.col("quantity"),
        "gross": gross(),
        "net": net(),
    }
    facts = mart.facts("region_id", "product_category").withColumn(
        "order_year", F.year("order_date")
    )
    first_row_flags = {
        f"is_first_{level}": is_first
        for level, is_first in sorted(_first_order_row_flags().items())
    }

    def aggregate_order_cells(df: DataFrame) -> DataFrame:
        totals = (F.sum(value).alias(name) for name, value in measures.items())
        return (
            df.groupBy("order_number", *_AXIS_BITS)
            .agg(*totals)
            .withColumns(first_row_flags)
        )

    hot_keys = find_hot_keys(mart.sales(), ["order_number"])
    non_skewed_facts = facts.where(~hot_keys.is_hot()) if hot_keys else facts
    order_cells = aggregate_order_cells(
        non_skewed_facts.repartition(required_partitions(facts), "order_number")
    )
    if hot_keys:
        order_cells = order_cells.unionByName(
            aggregate_order_cells(facts.where(hot_keys.is_hot()))
        )
    cells = order_cells.groupBy(*_AXIS_BITS).agg(
        F.array(*map(F.count_if, first_row_flags)).alias("orders"),
        *(F.sum(name).alias(name) for name in measures),
    )
    masked_axes = {
        axis: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(axis))
        for axis, bit in _AXIS_BITS.items()
    }
    return (
        cells.select(
            *_AXIS_BITS, *measures, F.posexplode("orders").alias("rolled_up", "orders")
        )
        .withColumns(masked_axes)
        .groupBy("rolled_up", *_AXIS_BITS)
        .agg(
            F.sum("facts").alias("fact_count"),
            F.sum("orders").alias("order_count"),
            count_total("units").alias("units"),
            money_total("gross").alias("gross_amount"),
            money_total("net").alias("net_amount"),
        )
    )


def _first_order_row_flags() -> dict[int, Column]:
    """Map each `rolled_up` value to a flag marking an order's first row in each cell at that level.

    Every subset of three axes is a prefix of one of their rotations, so three sorts cover all levels.
    Axes are compared individually because Spark would build a struct before the sorts and carry it through them.
    """
    axes = list(_AXIS_BITS)
    flags_by_level = {0: F.lit(True)}
    for offset in range(len(axes)):
        rotated = axes[offset:] + axes[:offset]
        order_window = Window.partitionBy("order_number").orderBy(*rotated)
        is_first = F.row_number().over(order_window) == 1
        for prefix_length, next_axis in enumerate(rotated):
            flags_by_level[
                sum(_AXIS_BITS[axis] for axis in rotated[prefix_length:])
            ] = is_first
            is_first = is_first | ~F.col(next_axis).eqNullSafe(
                F.lag(next_axis).over(order_window)
            )
    return flags_by_level


def monthly_growth(mart: SalesMart) -> DataFrame:
    """Return each category's revenue for every month, with year-to-date totals and year-over-year growth."""
    calendar = mart.calendar
    monthly = (
        mart.facts("product_category")
        .groupBy("product_category", calendar.month_number("order_date").alias("month"))
        .agg(money_total(net()).alias("net_amount"))
    )
    month_start = calendar.month_at(F.col("month"))
    category_window = Window.partitionBy("product_category").orderBy("month")
    ytd_window = Window.partitionBy("product_category", F.year(month_start)).orderBy(
        "month"
    )
    year_over_year = fill_gaps(
        monthly, ["product_category"], "month", calendar.month_count
    ).select(
        "product_category",
        month_key(month_start).alias("order_month"),
        "net_amount",
        F.sum("net_amount").over(ytd_window).cast(MONEY_TOTAL).alias("ytd_net"),
        F.lag("net_amount", 12).over(category_window).alias("prior_year_net"),
    )
    return year_over_year.withColumn(
        "growth_factor", _ratio("net_amount", "prior_year_net")
    )


def weekly_state_sales(mart: SalesMart) -> DataFrame:
    """Return sales per state and calendar week, with weekend revenue and the state's rank within its region."""
    weekly = (
        mart.facts("region_id")
        .groupBy(
            F.year("order_date").alias("order_year"),
            week_of_year("order_date").alias("week_of_year"),
            F.col("customer_state_id").alias("state_id"),
            "region_id",
        )
        .agg(
            F.count("*").alias("fact_count"),
            F.count_distinct("order_number").alias("order_count"),
            money_total(net()).alias("net_amount"),
            money_total(F.when(is_weekend("order_date"), net())).alias("weekend_net"),
        )
    )
    rank_window = Window.partitionBy("order_year", "week_of_year", "region_id").orderBy(
        F.desc("net_amount")
    )
    return weekly.withColumn("region_rank", F.rank().over(rank_window))


def promotion_performance(mart: SalesMart) -> DataFrame:
    """Return the reach, revenue and discount cost of each combination of promotion code and flags.

    Orders and states are counted in stages, because two distinct counts in one aggregation would triple the rows.
    """
    measures = {"fact_count": F.lit(1), "gross_amount": gross(), "net_amount": net()}
    measures |= dict.fromkeys(("first_date", "last_date"), F.col("order_date"))
    fact_count = F.sum("fact_count").alias("fact_count")
    shared_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(
            money_total(name).alias(name)
            for name in ("gross_amount", "discount_amount", "net_amount")
        ),
    ]
    order_window = Window.partitionBy(*FLAGS.attributes, "order_number").orderBy(
        "customer_state_id"
    )
    totals = (
        mart.facts()
        .withColumns(sale_flags() | measures)
        .groupBy(*FLAGS.attributes, "customer_state_id", "order_number")
        .agg(fact_count, *shared_aggs)
        .withColumn("place", F.row_number().over(order_window))
        .groupBy(*FLAGS.attributes, "customer_state_id")
        .agg(fact_count, F.count_if(F.col("place") == 1).alias("orders"), *shared_aggs)
        .groupBy(*FLAGS.attributes)
        .agg(
            fact_count,
            F.sum("orders").alias("order_count"),
            F.count("*").alias("state_count"),
            *shared_aggs,
        )
    )
    return totals.withColumn("discount_rate", _ratio("discount_amount", "gross_amount"))


def _ratio(numerator: str, denominator: str) -> Column:
    return F.when(
        F.col(denominator) > 0,
        F.col(numerator).cast("double") / F.col(denominator).cast("double"),
    )
