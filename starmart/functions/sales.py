"""Column expressions for sales flags, amounts and totals. All monetary values use exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def sale_flags() -> dict[str, Column]:
    """Return flags for a positive discount and a non-null promotion code (including an empty string)."""
    return {
        "has_discount": F.coalesce(F.col("discount_amount") > 0, F.lit(False)),
        "is_promo": F.col("promotion_code").isNotNull(),
    }


def gross() -> Column:
    """Return the line amount before discount."""
    return F.col("quantity") * F.col("unit_price")


def net() -> Column:
    """Return the line amount after discount, or null if the discount is null."""
    return gross() - F.col("discount_amount")


def cast_to_money(amount: Column) -> Column:
    """Cast an amount to `MONEY`, failing the job on overflow regardless of ANSI mode."""
    error_message = F.concat(
        F.lit(f"Amount does not fit {MONEY}: "), amount.cast("string")
    )
    return F.coalesce(
        amount.try_cast(MONEY), F.when(amount.isNotNull(), F.raise_error(error_message))
    )


def sale_measures() -> dict[str, Column]:
    """Return the gross and net amounts, cast to the type used in fact tables."""
    return {"gross_amount": cast_to_money(gross()), "net_amount": cast_to_money(net())}


def money_total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def count_total(number: Column | str) -> Column:
    """Sum the non-null integers, returning 0 if there are none."""
    return F.coalesce(F.sum(number), F.lit(0))
