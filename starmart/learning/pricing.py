"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import net

# With less variation in log price than this, the estimated slope is only noise.
_MIN_PRICE_VARIATION = 1e-6


def estimate_price_elasticity(
    sales: DataFrame, products: DataFrame, min_sales: int = 30
) -> DataFrame:
    """Regress log quantity on log net unit price for each category, with product fixed effects.

    Using only within-product variation prevents price differences between products from being mistaken
    for a price effect. Each product is reduced to its centred moments in a single aggregation.
    """
    paid_sales = sales.select(
        "product_id", "quantity", net().cast("double").alias("net")
    ).where("quantity > 0 AND net > 0")
    observations = paid_sales.select(
        "product_id",
        F.ln(F.col("net") / F.col("quantity")).alias("x"),
        F.ln("quantity").alias("y"),
    )
    moments = observations.groupBy("product_id").agg(
        F.count("*").alias("sales"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    return (
        moments.join(products.select("product_id", "product_category"), "product_id")
        .groupBy("product_category")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.count("*").alias("product_count"),
            F.when(
                F.sum("sxx") >= _MIN_PRICE_VARIATION, F.sum("sxy") / F.sum("sxx")
            ).alias("elasticity"),
        )
        .where(F.col("sale_count") >= min_sales)
    )
