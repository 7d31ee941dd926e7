"""Shipping lead times and anomalies in daily order volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal, month_key, working_days_between
from starmart.functions.sales import count_total
from starmart.mart import SalesMart
from starmart.operators.series import fill_gaps
from starmart.runtime import with_pushdown_barrier


def shipping_lead_times(mart: SalesMart) -> DataFrame:
    """Summarize working days from order to shipment per region and month, for ship dates within the calendar.

    The percentiles are exact. They are computed from a histogram with one row per distinct lead time.
    """
    has_valid_ship_date = F.col("ship_date").between(
        F.col("order_date"), date_literal(mart.calendar.last)
    )
    group_keys = ("region_id", "order_month")
    histogram = (
        mart.facts("region_id")
        .withColumn("order_month", month_key("order_date"))
        .withColumn(
            "lead",
            F.when(
                has_valid_ship_date, working_days_between("order_date", "ship_date")
            ),
        )
        .groupBy(*group_keys, "lead")
        .agg(
            F.count("*").alias("facts"),
            F.count_if(F.isnull("ship_date")).alias("unshipped"),
            F.count("lead").alias("timed"),
        )
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("timed").over(group_window.orderBy("lead")),
            "total": F.sum("timed").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("lead"))
        )

    return cumulative.groupBy(*group_keys).agg(
        F.sum("facts").alias("fact_count"),
        count_total("unshipped").alias("unshipped_count"),
        count_total("timed").alias("timed_count"),
        F.try_divide(F.sum(F.col("lead") * F.col("timed")), F.sum("timed")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def daily_anomalies(
    mart: SalesMart, lookback_weeks: int = 8, threshold: float = 4.0
) -> DataFrame:
    """Find days when a state's order count deviates from its same-weekday median over the prior `lookback_weeks`.

    The score is scaled by the median absolute deviation, floored at the Poisson noise expected for a count
    of that size. Days without orders are zero-filled, since an outage produces no rows.
    """
    calendar = mart.calendar
    daily_counts = (
        mart.facts()
        .groupBy(
            F.col("customer_state_id").alias("state_id"),
            calendar.day_number("order_date").alias("day"),
        )
        .agg(F.count_distinct("order_number").alias("order_count"))
    )
    window = Window.partitionBy("state_id").orderBy("day")
    lagged_counts = F.array(
        *(
            F.lag("order_count", 7 * week).over(window)
            for week in range(1, lookback_weeks + 1)
        )
    )
    deviations = F.array(
        *(
            F.abs(F.col("earlier")[week] - F.col("baseline"))
            for week in range(lookback_weeks)
        )
    )

    def array_median(sorted_column: str) -> Column:
        return (
            F.col(sorted_column)[(lookback_weeks - 1) // 2]
            + F.col(sorted_column)[lookback_weeks // 2]
        ) / 2

    scale = F.greatest("spread", F.sqrt("baseline"), F.lit(1.0))
    scored = (
        fill_gaps(daily_counts, ["state_id"], "day", calendar.day_count)
        .withColumn("earlier", F.sort_array(lagged_counts))
        .where(F.col("day") >= 7 * lookback_weeks)
        .withColumn("baseline", array_median("earlier"))
        .withColumn("deviations", F.sort_array(deviations))
        .withColumn("spread", array_median("deviations"))
        .withColumn("score", (F.col("order_count") - F.col("baseline")) / scale)
        .select(
            "state_id",
            calendar.day_at(F.col("day")).alias("order_date"),
            "order_count",
            "baseline",
            "spread",
            "score",
        )
    )
    return with_pushdown_barrier(scored).where(F.abs("score") > threshold)
