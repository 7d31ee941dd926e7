"""Holding back sales of unknown products until the product change stream introduces them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.changes import is_delete
from starmart.operators.lookup import lookup, filter_by_keys
from starmart.runtime import materialize, materialize_all
from starmart.sources.warehouse import Snapshot, Transaction, Warehouse
from starmart.streaming.runner import start_job

PENDING_SALES = "waiting_sales"
ARRIVED_PRODUCTS = "arrived_products"
RELEASED_SALES = "released_sales"

_NUM_BUCKETS = 16


def start_release(
    sales: DataFrame,
    product_changes: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a job that buffers sales of products missing from `catalog` and releases them when the product arrives.

    Both streams feed one query, so a single checkpoint orders sales and product changes. Pending sales
    are stored in a table because stream-stream join state would put all sales of a product in one task.
    """
    product_events = product_changes.where(~is_delete()).select(
        "product_id", F.lit(False).alias("is_sale")
    )
    events = sales.withColumn("is_sale", F.lit(True)).unionByName(
        product_events, allowMissingColumns=True
    )
    return start_job(
        "release",
        events.dropna(subset="product_id"),
        warehouse,
        partial(_release_pending_sales, catalog),
        every,
    )


def read_pending_sales(snapshot: Snapshot) -> DataFrame:
    """Return the buffered sales whose product has not arrived yet."""
    return snapshot.read(PENDING_SALES).drop("room")


def _release_pending_sales(
    catalog: DataFrame, change: Transaction, batch: DataFrame
) -> None:
    """Release each sale once both the sale and its product's first change have arrived.

    Only pending sales stay buffered, partitioned by a hash bucket of `product_id` (the `room` column).
    A bucket is read only when one of its products arrives.
    """
    unmatched_sales, batch_products = materialize_all(
        lookup(batch.where("is_sale").drop("is_sale"), catalog, "product_id", "anti"),
        lookup(
            batch.where(~F.col("is_sale")).select("product_id").distinct(),
            catalog,
            "product_id",
            "anti",
        ),
    )
    product_ids = unmatched_sales.select("product_id").unionByName(batch_products)
    known_products = materialize(
        filter_by_keys(
            change.read_or_empty(ARRIVED_PRODUCTS, batch_products), product_ids
        )
    )
    new_products = change.accumulate(
        ARRIVED_PRODUCTS,
        lookup(batch_products, known_products, "product_id", "anti"),
        sort_by=["product_id"],
    )

    arrived_products = known_products.unionByName(new_products)
    bucket = F.pmod(F.hash("product_id"), F.lit(_NUM_BUCKETS))
    released = lookup(unmatched_sales, arrived_products, "product_id", "semi")
    if PENDING_SALES in change and (
        bucket_ids := [
            bucket_id
            for (bucket_id,) in new_products.select(bucket).distinct().collect()
        ]
    ):
        pending = change.read(PENDING_SALES).where(F.col("room").isin(bucket_ids))
        released = released.unionByName(
            lookup(pending, new_products, "product_id", "semi").drop("room")
        )
        change.replace_partitions(
            PENDING_SALES,
            lookup(pending, new_products, "product_id", "anti"),
            "room",
            bucket_ids,
        )
    change.accumulate(
        PENDING_SALES,
        lookup(unmatched_sales, arrived_products, "product_id", "anti").withColumn(
            "room", bucket
        ),
        ["room"],
    )
    change.accumulate(RELEASED_SALES, released)
