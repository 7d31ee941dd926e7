"""Map an order system with TPC-H-style tables to the four logical sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sales import MONEY
from starmart.operators.lookup import lookup
from starmart.runtime import materialize
from starmart.sources import schemas
from starmart.sources.catalog import Sources

_SOURCE_SCHEMAS = {
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_discount double, l_shipdate timestamp_ntz",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_orderpriority string",
    "customer": "c_custkey bigint, c_nationkey int",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_retailprice double",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

# Order priorities that are mapped to promotion codes.
_PROMOTED_PRIORITIES = ("1-URGENT", "2-HIGH")


def load_mapped_sources(spark: SparkSession, folder: str) -> Sources:
    """Load parts as products, nations as states and order lines as sales.

    Attributes missing from the source system are null. The joined sales are materialized because a load
    reads them twice.
    """
    tables = {
        name: spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
        for name, schema in _SOURCE_SCHEMAS.items()
    }
    products = tables["part"].select(
        F.col("p_partkey").alias("product_id"),
        F.col("p_name").alias("product_name"),
        F.col("p_type").alias("product_category"),
        F.col("p_brand").alias("item_group"),
        F.col("p_retailprice").try_cast(MONEY).alias("retail_price"),
    )
    mapped_tables = {
        schemas.SALES: materialize(
            _build_sales(
                tables["lineitem"], tables["orders"], tables["customer"], products
            )
        ),
        schemas.PRODUCTS: products,
        schemas.STATES: tables["nation"].toDF("state_id", "state_name", "region_id"),
        schemas.REGIONS: tables["region"].toDF("region_id", "region_name"),
    }
    return Sources.of_frames(spark, mapped_tables)


def _build_sales(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, products: DataFrame
) -> DataFrame:
    order_lines = lineitem.withColumnsRenamed(
        {"l_orderkey": "o_orderkey", "l_partkey": "product_id"}
    )
    with_prices = lookup(
        order_lines, products.select("product_id", "retail_price"), "product_id"
    )
    with_orders = lookup(with_prices, orders, "o_orderkey", skew_of=order_lines)
    with_customers = lookup(
        with_orders, customer.withColumnRenamed("c_custkey", "o_custkey"), "o_custkey"
    )

    quantity = F.col("l_quantity").try_cast("int")
    discount = F.try_multiply(
        quantity * F.col("retail_price"), F.col("l_discount").try_cast(MONEY)
    )
    priority = F.col("o_orderpriority")
    return with_customers.select(
        F.col("o_orderkey").cast("string").alias("order_number"),
        F.col("o_orderdate").cast("date").alias("order_date"),
        F.col("l_shipdate").cast("date").alias("ship_date"),
        "product_id",
        F.col("c_nationkey").alias("customer_state_id"),
        quantity.alias("quantity"),
        F.col("retail_price").alias("unit_price"),
        discount.try_cast(MONEY).alias("discount_amount"),
        F.when(priority.isin(*_PROMOTED_PRIORITIES), priority).alias("promotion_code"),
    )
