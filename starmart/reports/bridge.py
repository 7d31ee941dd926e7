"""Year-over-year revenue bridge (price-volume-mix analysis)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import MONEY_TOTAL, count_total, gross, money_total, net
from starmart.mart import SalesMart


def revenue_bridge(mart: SalesMart) -> DataFrame:
    """Decompose each category's year-over-year change in net revenue into six additive effects.

    Products with positive units in both years drive the volume, mix, price and discount effects. All others
    count as new in the current year and lost from the prior year. Lines with a null net amount are excluded.
    """
    has_net_amount = net().isNotNull()
    yearly = mart.product_totals(
        [F.year("order_date").alias("year")],
        [
            F.sum(F.when(has_net_amount, F.col("quantity"))).alias("units"),
            money_total(F.when(has_net_amount, gross())).alias("gross"),
            money_total(net()).alias("net"),
        ],
        attributes=["product_category"],
    )
    exploded_years = (
        yearly.dropna(subset="units")
        .withColumn("order_year", F.explode(F.array("year", F.col("year") + 1)))
        .where(
            F.col("order_year").between(
                mart.calendar.first.year + 1, mart.calendar.last.year
            )
        )
    )
    is_prior_year = F.col("year") < F.col("order_year")
    products = exploded_years.groupBy(
        "order_year", "product_category", "product_id"
    ).agg(
        _year_totals(is_prior_year).alias("old"),
        _year_totals(~is_prior_year).alias("new"),
    )

    old, new = F.col("old"), F.col("new")
    is_retained = (old.units > 0) & (new.units > 0)

    def sum_retained(value: Column) -> Column:
        return F.sum(F.when(is_retained, value))

    gross_at_old_prices = _scale_amount(old.gross, new.units, old.units)
    volume = F.zeroifnull(
        _scale_amount(
            sum_retained(old.gross),
            sum_retained(new.units - old.units),
            sum_retained(old.units),
        )
    )
    effects = {
        "prior_net": F.sum(old.net),
        "net_amount": F.sum(new.net),
        "volume_effect": volume,
        "mix_effect": sum_retained(gross_at_old_prices - old.gross) - volume,
        "price_effect": sum_retained(new.gross - gross_at_old_prices),
        "discount_effect": sum_retained((old.gross - old.net) - (new.gross - new.net)),
        "new_effect": F.sum(F.when(~is_retained, new.net)),
        "lost_effect": F.sum(F.when(~is_retained, -old.net)),
    }
    aggs = (
        F.zeroifnull(amount).cast(MONEY_TOTAL).alias(name)
        for name, amount in effects.items()
    )
    return products.groupBy("order_year", "product_category").agg(*aggs)


def _year_totals(year_filter: Column) -> Column:
    agg_funcs = {"units": count_total, "gross": money_total, "net": money_total}
    return F.struct(
        *(
            agg_func(F.when(year_filter, F.col(name))).alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )


def _scale_amount(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return `amount * numerator / denominator`, rounded to cents with ties away from zero.

    Plain decimal division would round twice.
    """
    cents = (amount * 100).cast("decimal(30,0)") * numerator
    doubled = 2 * F.abs(cents) + denominator
    rounded = ((doubled - doubled % (2 * denominator)) / (200 * denominator)).cast(
        MONEY_TOTAL
    )
    return F.when(cents < 0, -rounded).otherwise(rounded)
