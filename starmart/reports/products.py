"""Top products, ABC classification, rolling sales and market basket analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.sales import MONEY_TOTAL, count_total, money_total, net
from starmart.mart import SalesMart
from starmart.operators.baskets import frequent_pairs, frequent_itemsets
from starmart.operators.ordering import with_running_totals


def top_products(mart: SalesMart, count: int = 10) -> DataFrame:
    """Return the top products by revenue per region and year. Each task keeps only its local top N before ranking."""
    totals = mart.product_totals(
        [F.year("order_date").alias("order_year"), "region_id"],
        [
            count_total("quantity").alias("units"),
            money_total(net()).alias("net_amount"),
        ],
        attributes=["region_id", "product_name"],
    )
    rank_window = Window.partitionBy("order_year", "region_id").orderBy(
        F.desc("net_amount"), "product_id"
    )
    return (
        totals.withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= count)
        .select(
            "order_year",
            "region_id",
            "sales_rank",
            "product_id",
            "product_name",
            "units",
            "net_amount",
        )
    )


def abc_classes(mart: SalesMart, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    catalog = mart.product_totals(
        [], [money_total(net()).alias("net_amount")], keep_unsold=True
    ).fillna(0)
    revenue = F.greatest("net_amount", F.lit(0))
    ranked = with_running_totals(
        catalog,
        [F.desc("net_amount"), F.col("product_id")],
        sales_rank=F.lit(1),
        running_revenue=revenue,
    )

    preceding = (F.col("running_revenue") - revenue) * 100
    total = F.col("running_revenue_overall")
    abc_class = (
        F.when(revenue == 0, "C")
        .when(preceding < total * a_percent, "A")
        .when(preceding < total * b_percent, "B")
    )
    return ranked.select(
        "product_id",
        "net_amount",
        "sales_rank",
        F.col("running_revenue").cast(MONEY_TOTAL),
        abc_class.otherwise("C").alias("abc_class"),
    )


def rolling_sales(mart: SalesMart) -> DataFrame:
    """Return rolling totals for each day a product had sales. Each window partition has at most one row per day."""
    daily = mart.product_totals(
        ["order_date"],
        [
            count_total("quantity").alias("units"),
            money_total(net()).alias("net_amount"),
        ],
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    window_7d = product_window.rangeBetween(-6, 0)
    window_28d = product_window.rangeBetween(-27, 0)
    return daily.withColumn("day", F.unix_date("order_date")).select(
        *daily.columns,
        F.sum("units").over(window_7d).alias("units_7d"),
        F.sum("units").over(window_28d).alias("units_28d"),
        F.sum("net_amount").over(window_28d).cast(MONEY_TOTAL).alias("net_28d"),
        (F.col("day") - F.lag("day").over(product_window)).alias("days_since_previous"),
    )


def pair_affinity(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_orders` orders, with confidence and lift."""
    pairs = frequent_pairs(_basket_lines(sales), min_orders)
    confidence = F.col("pair_baskets") / F.col("a_baskets")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("pair_baskets").alias("pair_orders"),
        F.col("a_baskets").alias("a_orders"),
        F.col("b_baskets").alias("b_orders"),
        confidence.alias("confidence"),
        (confidence * F.col("all_baskets") / F.col("b_baskets")).alias("lift"),
    )


def bundle_candidates(
    sales: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction("0.0005")
) -> DataFrame:
    """Return the frequent itemsets of two or more products.

    An itemset must appear in at least `min_orders` orders and at least a `min_support` fraction of all orders.
    """
    return (
        frequent_itemsets(_basket_lines(sales), min_orders, min_support)
        .where(F.size("items") > 1)
        .select(
            F.array_join(F.col("items").cast("array<string>"), ",").alias(
                "product_ids"
            ),
            F.size("items").alias("set_size"),
            F.col("baskets").alias("order_count"),
        )
    )


def _basket_lines(sales: DataFrame) -> DataFrame:
    return sales.select(
        F.col("order_number").alias("basket"), F.col("product_id").alias("item")
    ).dropna()
