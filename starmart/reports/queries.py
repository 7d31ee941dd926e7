"""Entry points for running the reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.dataset import Dataset
from starmart.reports import bridge, estimates, operations, products, revenue


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, region and category, with all subtotals."""
    return revenue.sales_cube(Dataset(spark, data_dir).mart())


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with year-to-date totals and year-over-year growth."""
    return revenue.monthly_growth(Dataset(spark, data_dir).mart())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into volume, mix, price, discount, new and lost product effects."""
    return bridge.revenue_bridge(Dataset(spark, data_dir).mart())


def weekly_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales per state, ranked within each region."""
    return revenue.weekly_state_sales(Dataset(spark, data_dir).mart())


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reach, revenue and discount cost of each promotion."""
    return revenue.promotion_performance(Dataset(spark, data_dir).mart())


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per region and year."""
    return products.top_products(Dataset(spark, data_dir).mart())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes, with cutoffs at 80% and 95% of cumulative revenue."""
    return products.abc_classes(Dataset(spark, data_dir).mart())


def product_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per product with rolling 7-day and 28-day totals."""
    return products.rolling_sales(Dataset(spark, data_dir).mart())


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that were ordered together at least three times."""
    return products.pair_affinity(Dataset(spark, data_dir).sales())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of two or more products that are frequently ordered together."""
    return products.bundle_candidates(Dataset(spark, data_dir).sales())


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping lead times in working days per region and month."""
    return operations.shipping_lead_times(Dataset(spark, data_dir).mart())


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a state's order count was abnormally high or low."""
    return operations.daily_anomalies(Dataset(spark, data_dir).mart())


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches per region, then estimate distinct orders and products at four rollup levels."""
    dataset = Dataset(spark, data_dir)
    return estimates.distinct_rollup(
        estimates.write_distinct_sketches(dataset.mart(), dataset.empty_warehouse())
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of line revenue per year and category."""
    return estimates.amount_quantiles(Dataset(spark, data_dir).mart())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, states and promotion codes that appear in about 1% or more of all sales."""
    return estimates.heavy_hitters(
        Dataset(spark, data_dir).sales(),
        ["product_id", "customer_state_id", "promotion_code"],
    )
