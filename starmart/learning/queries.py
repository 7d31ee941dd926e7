"""Entry points that run the models on a directory of tables. The calendar's last year is the holdout period."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.dataset import CALENDAR, Dataset
from starmart.learning import catalog, demand, pricing, promotions, shipping
from starmart.runtime import run_in_parallel
from starmart.sources.schemas import PRODUCTS, PROMOTION_CALENDAR, SHOP_SALES

_HOLDOUT_START = CALENDAR.last.replace(month=1, day=1)
_PRODUCT_HOLDOUT_MODULUS = 5


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily order line counts per region for the holdout year."""
    return demand.forecast_regions(Dataset(spark, data_dir).mart(), _HOLDOUT_START)


def predict_shipping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days to shipment for order lines in the holdout year."""
    return shipping.predict_lead_days(Dataset(spark, data_dir).mart(), _HOLDOUT_START)


def segment_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by sales seasonality."""
    return catalog.cluster_by_seasonality(Dataset(spark, data_dir).mart())


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabeled products and a one-fifth holdout set, training on the rest."""
    is_holdout = F.col("product_id") % _PRODUCT_HOLDOUT_MODULUS == 0
    return catalog.predict_categories(
        Dataset(spark, data_dir).read(PRODUCTS), is_holdout
    )


def fit_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each category."""
    dataset = Dataset(spark, data_dir)
    return pricing.estimate_price_elasticity(dataset.sales(), dataset.read(PRODUCTS))


def estimate_promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental units and revenue per promotion for the main channel and, if present, the web shop."""
    dataset = Dataset(spark, data_dir)
    channel_jobs = {"main": partial(promotions.promotion_uplift, dataset.mart())}
    if dataset.has(SHOP_SALES):
        shop_tables = dataset.read(SHOP_SALES), dataset.read(PROMOTION_CALENDAR)
        channel_jobs["web shop"] = partial(
            promotions.scheduled_uplift, dataset.mart(), *shop_tables
        )
    estimates = zip(channel_jobs, run_in_parallel(spark, channel_jobs.values()))
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("channel", F.lit(channel)) for channel, df in estimates),
    )
