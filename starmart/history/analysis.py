"""Questions that only product history can answer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import count_total, money_total, net
from starmart.operators.as_of import DailyVersions, validity_intervals
from starmart.operators.calendar import DateRange
from starmart.operators.lookup import lookup
from starmart.operators.ordering import Timelines
from starmart.operators.scd2 import latest_current_rows
from starmart.runtime import materialize
from starmart.star import PRODUCT


def month_end_catalog(versions: DataFrame, months: DateRange) -> DataFrame:
    """Return product counts and price statistics per category as of the last second of each month."""

    def ceil_to_month_index(timestamp_col: Column) -> Column:
        return months.month_number(
            (timestamp_col + F.expr("INTERVAL 999999 MICROSECOND")).cast("date")
        )

    with_start_month = versions.withColumn(
        "start_month", months.month_number(F.col("start_date").cast("date"))
    )
    columns = ["product_category", "retail_price", "start_month"]
    intervals = validity_intervals(
        with_start_month, PRODUCT, columns, ceil_to_month_index, months.month_count
    )

    # Pre-aggregate products with the same validity interval before exploding it into months.
    interval_stats = intervals.groupBy(
        "product_category", "start_month", "first_tick", "last_tick"
    ).agg(
        F.count("*").alias("products"),
        F.count("retail_price").alias("priced"),
        F.sum("retail_price").alias("price_sum"),
        F.min("retail_price").alias("min_price"),
        F.max("retail_price").alias("max_price"),
    )
    is_new = F.col("start_month") == F.col("month")
    return (
        interval_stats.withColumn(
            "month", F.explode(F.sequence("first_tick", "last_tick"))
        )
        .groupBy(
            F.last_day(months.month_at(F.col("month"))).alias("month_end"),
            "product_category",
        )
        .agg(
            F.sum("products").alias("product_count"),
            count_total(F.when(is_new, F.col("products"))).alias("new_version_count"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.try_divide(F.sum("price_sum").cast("double"), F.sum("priced")).alias(
                "mean_price"
            ),
        )
    )


def restatement_impact(
    sales: DataFrame, versions: DataFrame, days: DateRange
) -> DataFrame:
    """Summarize the sales and revenue that change category when facts are restated to current product versions."""
    pruned = versions.select(
        PRODUCT.key,
        PRODUCT.natural_key,
        "product_category",
        "start_date",
        "end_date",
        "is_current",
    )
    current = latest_current_rows(pruned, PRODUCT).select(
        PRODUCT.natural_key,
        F.col(PRODUCT.key).alias("present_key"),
        F.col("product_category").alias("category_now"),
    )
    # Join each version to the current version first, so sales only need one join.
    version_pairs = lookup(pruned, current, PRODUCT.natural_key).withColumns(
        {
            "category_then": F.col("product_category"),
            "is_moved": F.col(PRODUCT.key) != F.col("present_key"),
        }
    )
    history = DailyVersions.of(
        version_pairs, PRODUCT, ["category_then", "category_now", "is_moved"], days
    )
    restated = history.add_to(
        sales.where(days.contains(F.col("order_date"))),
        "product_id",
        "order_date",
        "inner",
    )
    return restated.groupBy(
        F.year("order_date").alias("order_year"), "category_then", "category_now"
    ).agg(
        F.count("*").alias("sale_count"),
        F.count_if("is_moved").alias("moved_count"),
        money_total(net()).alias("net_amount"),
    )


def price_changes(versions: DataFrame) -> DataFrame:
    """Return versions whose retail price differs from the previous version's, where both prices are non-null."""
    prices = versions.select(
        PRODUCT.key, PRODUCT.natural_key, "start_date", "retail_price"
    )
    timelines = Timelines.of(
        prices, PRODUCT.natural_key, [F.col("start_date"), F.col(PRODUCT.key)]
    )
    # Wrap the price in a struct so that `with_previous` does not skip null prices.
    return (
        timelines.with_previous(previous=F.struct("retail_price"))
        .rows()
        .where(F.col("retail_price") != F.col("previous.retail_price"))
        .select(
            PRODUCT.key,
            PRODUCT.natural_key,
            F.col("start_date").cast("date").alias("change_date"),
            F.col("previous.retail_price").alias("old_price"),
            F.col("retail_price").alias("new_price"),
        )
    )


def price_change_impact(
    sales: DataFrame, versions: DataFrame, period_days: int = 28
) -> DataFrame:
    """Return each price change with the product's units and revenue in the periods before and after it.

    Sales are aggregated and changes deduplicated by product and day. They are then joined on date buckets
    two periods wide, which bounds the matches per bucket regardless of sales volume or change frequency.
    """

    def date_bucket(date_col: Column | str) -> Column:
        return F.floor(F.unix_date(date_col) / (2 * period_days))

    changes = materialize(price_changes(versions))
    change_keys = [PRODUCT.natural_key, "change_date"]
    buckets = F.sequence(
        *(
            date_bucket(F.date_add("change_date", days))
            for days in (-period_days, period_days - 1)
        )
    )
    bucketed_changes = (
        changes.select(*change_keys).distinct().withColumn("bucket", F.explode(buckets))
    )
    daily_sales = (
        sales.groupBy(F.col("product_id").alias(PRODUCT.natural_key), "order_date")
        .agg(F.sum("quantity").alias("units"), F.sum(net()).alias("net"))
        .withColumn("bucket", date_bucket("order_date"))
    )

    day_offset = F.datediff("order_date", "change_date")
    is_before = day_offset.between(-period_days, -1)
    is_after = day_offset.between(0, period_days - 1)
    aggregations = {
        "units_before": count_total(F.when(is_before, F.col("units"))),
        "units_after": count_total(F.when(is_after, F.col("units"))),
        "net_before": money_total(F.when(is_before, F.col("net"))),
        "net_after": money_total(F.when(is_after, F.col("net"))),
    }
    impact = (
        daily_sales.join(bucketed_changes, [PRODUCT.natural_key, "bucket"])
        .groupBy(*change_keys)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return lookup(changes, impact, change_keys, "left").fillna(0, list(aggregations))
