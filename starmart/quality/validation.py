"""Business rules that sales should meet before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import gross
from starmart.operators.lookup import lookup
from starmart.quality.checks import row_count
from starmart.sources import schemas
from starmart.sources.catalog import Sources
from starmart.sources.warehouse import Warehouse

SALES_QUARANTINE = "sales_quarantine"


def failure_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. A condition that evaluates to null is not a failure."""
    discount = F.col("discount_amount")
    return {
        "order_date_missing": F.isnull("order_date"),
        "ship_before_order": F.col("ship_date") < F.col("order_date"),
        "quantity_not_positive": F.isnull("quantity") | (F.col("quantity") <= 0),
        "price_not_positive": F.isnull("unit_price") | (F.col("unit_price") <= 0),
        "discount_missing": discount.isNull(),
        "discount_negative": discount < 0,
        "discount_above_gross": discount > gross(),
        "unknown_product": F.isnull("is_known_product"),
        "unknown_state": F.isnull("is_known_state"),
    }


def validate_sales(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Quarantine each invalid sale with all its `failed_rules` and return failure counts per rule."""
    sales = sources.read(schemas.SALES)
    rules = failure_rules()
    products = sources.read(schemas.PRODUCTS).select(
        "product_id", F.lit(True).alias("is_known_product")
    )
    states = sources.read(schemas.STATES).select(
        F.col("state_id").alias("customer_state_id"),
        F.lit(True).alias("is_known_state"),
    )
    joined = lookup(
        lookup(sales, states, "customer_state_id", "left"),
        products,
        "product_id",
        "left",
        skew_of=sales,
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    invalid_sales = joined.where(F.greatest(*rules.values())).select(
        *sales.columns, failed_rules.alias("failed_rules")
    )
    quarantine = warehouse.replace(SALES_QUARANTINE, invalid_sales)

    all_rules = sources.spark.range(0, 1, numPartitions=1).select(
        F.lit(list(rules)).alias("failed_rules")
    )
    return (
        quarantine.unionByName(all_rules, allowMissingColumns=True)
        .select(F.explode("failed_rules").alias("rule_name"), "order_number")
        .groupBy("rule_name")
        .agg(
            F.count("order_number").alias("failed_rows"),
            F.count_distinct("order_number").alias("failed_orders"),
        )
        .select(
            "rule_name",
            row_count(sales).scalar().alias("checked_rows"),
            "failed_rows",
            "failed_orders",
        )
    )
