"""The sales data mart used by reports and models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.calendar import DateRange
from starmart.operators.changes import latest_per_key
from starmart.operators.lookup import lookup
from starmart.operators.scd2 import latest_current_rows
from starmart.sources import schemas
from starmart.sources.catalog import Sources
from starmart.sources.warehouse import Snapshot
from starmart.star import (
    PRODUCT,
    STATE,
    Columns,
    Dimensions,
    flatten_hierarchy,
    read_facts,
)


@dataclass(frozen=True)
class SalesMart:
    """A view of the fact rows that an initial load of `sources` would produce, without building the star schema.

    A sale qualifies as a fact if its order date is within `calendar`, its product is in the catalog
    and its state belongs to a known region.
    """

    sources: Sources
    calendar: DateRange

    @classmethod
    def of_star(cls, snapshot: Snapshot, calendar: DateRange) -> Self:
        """Create a mart from a loaded star schema, such as a development sample, using current dimension attributes."""
        dimensions = Dimensions.read(snapshot)
        products = latest_current_rows(dimensions.product, PRODUCT)
        states = latest_current_rows(dimensions.state, STATE)
        tables = {
            schemas.SALES: dimensions.sales_of(read_facts(snapshot)),
            schemas.PRODUCTS: products.withColumnRenamed(
                PRODUCT.natural_key, "product_id"
            ),
            schemas.STATES: states.withColumnRenamed(STATE.natural_key, "state_id"),
            schemas.REGIONS: latest_per_key(states, ["region_id"], [STATE.key]),
        }
        return cls(Sources.of_frames(snapshot.spark, tables), calendar)

    def sales(self) -> DataFrame:
        """Return all source sales, including those that do not qualify as facts."""
        return self.sources.read(schemas.SALES)

    def facts(self, *attributes: str) -> DataFrame:
        """Return the qualifying sales, enriched with the given product and state attributes."""
        return self.facts_among(self.sales(), *attributes)

    def facts_among(self, sales: DataFrame, *attributes: str) -> DataFrame:
        """Like `facts`, but for a subset of the sales or a streaming micro-batch."""
        filtered_sales = self._dated_and_placed(sales, attributes)
        return lookup(
            filtered_sales, self._products(attributes), "product_id", skew_of=sales
        )

    def product_totals(
        self,
        group_cols: Columns,
        agg_exprs: Columns,
        attributes: Sequence[str] = (),
        keep_unsold: bool = False,
    ) -> DataFrame:
        """Aggregate the facts by `product_id` and `group_cols`. Unsold products, if kept, have null totals.

        The catalog is joined after aggregation, which avoids shuffling all sales when it is too large
        to broadcast. As a result, `group_cols` can use state attributes but not product attributes.
        """
        aggregated = (
            self._dated_and_placed(self.sales(), attributes)
            .groupBy("product_id", *group_cols)
            .agg(*agg_exprs)
        )
        return aggregated.join(
            self._products(attributes),
            "product_id",
            "right" if keep_unsold else "inner",
        )

    def _dated_and_placed(
        self, sales: DataFrame, attributes: Sequence[str]
    ) -> DataFrame:
        states = flatten_hierarchy(
            self.sources.read(schemas.STATES), self.sources.read(schemas.REGIONS)
        ).select(
            F.col("state_id").alias("customer_state_id"),
            *(name for name in attributes if name in schemas.STATE_ATTRIBUTES),
        )
        return lookup(
            sales.where(self.calendar.contains(F.col("order_date"))),
            states,
            "customer_state_id",
        )

    def _products(self, attributes: Sequence[str]) -> DataFrame:
        product_cols = (
            name for name in attributes if name not in schemas.STATE_ATTRIBUTES
        )
        return self.sources.read(schemas.PRODUCTS).select("product_id", *product_cols)
