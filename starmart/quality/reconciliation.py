"""Reconciliation of the fact loads, whose inner joins can silently drop or fan out sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_key
from starmart.functions.sales import gross, money_total
from starmart.operators.lookup import lookup
from starmart.operators.skew import KeySample
from starmart.sources.schemas import SALE_COLUMNS
from starmart.sources.warehouse import Warehouse
from starmart.star import Dimensions

REJECTED_SALES = "rejected_sales"

_LOOKUP_NAMES = ("product", "state", "flags", "order_date")


def with_match_counts(
    sales: DataFrame,
    dimensions: Dimensions,
    calendar: DataFrame,
    skew_of: KeySample | None = None,
) -> DataFrame:
    """Add `<name>_matches` columns counting the current rows a sale matches in each dimension and the calendar."""
    flagged = dimensions.flagged(sales)
    links = dimensions.links()
    key_sample = skew_of or KeySample(flagged, *(link.on for link in links.values()))
    dates = calendar.select(
        F.col("date").alias("order_date"), F.lit(1).alias("order_date_matches")
    )
    joined = lookup(flagged, dates, "order_date", "left", skew_of=skew_of)
    for name, link in links.items():
        match_counts = link.members.groupBy(*link.on).agg(
            F.count("*").alias(f"{name}_matches")
        )
        joined = lookup(
            joined,
            match_counts,
            link.on,
            "left",
            null_safe=link.null_safe,
            skew_of=key_sample,
        )
    return joined.fillna(0, [f"{name}_matches" for name in _LOOKUP_NAMES])


def find_rejects(
    sales: DataFrame,
    dimensions: Dimensions,
    calendar: DataFrame,
    skew_of: KeySample | None = None,
) -> DataFrame:
    """Return the sales that produce no fact row, with a flag for each rejection reason."""
    reasons = {f"no_{name}": F.col(f"{name}_matches") == 0 for name in _LOOKUP_NAMES}
    checked_sales = with_match_counts(sales, dimensions, calendar, skew_of).withColumns(
        reasons
    )
    return checked_sales.where(F.greatest(*reasons)).select(*sales.columns, *reasons)


def write_rejects(
    sales: DataFrame, dimensions: Dimensions, calendar: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the rejected sales table and return it."""
    return warehouse.replace(
        REJECTED_SALES, find_rejects(sales.select(*SALE_COLUMNS), dimensions, calendar)
    )


def reconcile_fact_loads(
    sales: DataFrame, dimensions: Dimensions, calendar: DataFrame
) -> DataFrame:
    """Compare row counts and gross amounts across the source, staged load and standard load by order month."""
    staged_fanout = (
        F.col("product_matches") * F.col("state_matches") * F.col("flags_matches")
    )
    by_month_and_fanout = with_match_counts(sales, dimensions, calendar).groupBy(
        month_key("order_date").alias("order_month"),
        staged_fanout.alias("staged"),
        (staged_fanout * F.col("order_date_matches")).alias("facts"),
    )
    num_rows = F.col("rows")
    amount = F.col("amount")
    staged_per_sale = F.col("staged")
    facts_per_sale = F.col("facts")
    return (
        by_month_and_fanout.agg(
            F.count("*").alias("rows"), money_total(gross()).alias("amount")
        )
        .groupBy("order_month")
        .agg(
            F.sum(num_rows).alias("source_rows"),
            F.sum(num_rows * staged_per_sale).alias("staged_rows"),
            F.sum(num_rows * facts_per_sale).alias("fact_rows"),
            F.sum(F.when(facts_per_sale == 0, num_rows).otherwise(0)).alias(
                "dropped_rows"
            ),
            F.sum(num_rows * F.greatest(facts_per_sale - 1, F.lit(0))).alias(
                "extra_rows"
            ),
            money_total(amount).alias("source_gross"),
            money_total(amount * staged_per_sale).alias("staged_gross"),
            money_total(amount * facts_per_sale).alias("fact_gross"),
        )
    )
