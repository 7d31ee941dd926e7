"""Assign durable IDs to products that were relisted under new product IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalize_label
from starmart.operators.components import connected_components
from starmart.operators.lookup import lookup
from starmart.star import PRODUCT


def durable_product_ids(versions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Link product IDs by shared SKU and return each with the minimum ID and size of its connected component."""
    listings = versions.select(
        F.col(PRODUCT.natural_key).alias("product_id"), "product_sku"
    ).unionByName(catalog.select("product_id", "product_sku"))
    skus = listings.select(
        "product_id", normalize_label("product_sku").alias("sku")
    ).dropna()

    # Link each product to the minimum ID for its SKU, which connects them without a pairwise self-join.
    shared_skus = (
        skus.groupBy("sku")
        .agg(
            F.min("product_id").alias("first_id"), F.max("product_id").alias("last_id")
        )
        .where(F.col("first_id") < F.col("last_id"))
    )
    edges = lookup(skus, shared_skus, "sku").select("product_id", "first_id")
    relisted = connected_components(edges).toDF("product_id", "durable_id")
    component_sizes = relisted.groupBy("durable_id").agg(
        (F.count("*") + 1).alias("family_size")
    )

    product_ids = (
        listings.select("product_id").distinct().join(relisted, "product_id", "left")
    )
    id_mapping = product_ids.withColumn(
        "durable_id", F.coalesce("durable_id", "product_id")
    )
    return lookup(
        id_mapping, component_sizes, "durable_id", "left", skew_of=relisted
    ).fillna({"family_size": 1})
