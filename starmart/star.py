"""The sales star schema: table definitions and transformations from source rows to dimension members and facts."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import (
    date_key,
    date_literal,
    date_from_key,
    month_from_date_key,
)
from starmart.functions.sales import sale_flags, sale_measures
from starmart.functions.text import normalize_code
from starmart.operators.calendar import DateRange
from starmart.operators.junk import JunkDimension
from starmart.operators.lookup import lookup
from starmart.operators.scd2 import Dimension, current_rows
from starmart.operators.skew import KeySample, fits_broadcast
from starmart.runtime import run_in_parallel
from starmart.sources import schemas
from starmart.sources.catalog import Sources
from starmart.sources.warehouse import Snapshot

Columns = Sequence[Column | str]

DIM_DATE = "dim_date"
PRODUCT = Dimension(
    "dim_product", "product_key", "product_id_nk", schemas.PRODUCT_ATTRIBUTES
)
STATE = Dimension("dim_state", "state_key", "state_id_nk", schemas.STATE_ATTRIBUTES)
FLAGS = JunkDimension("dim_sale_flags", "flags_key", schemas.FLAG_ATTRIBUTES)
FACT_SALES = "fact_sales"
# Facts streamed in since the last batch load. The full set of facts is the union of this table and FACT_SALES.
LIVE_FACTS = "live_fact_sales"
FACT_SALES_AS_OF = "fact_sales_as_of"
FACT_TABLES = (FACT_SALES, LIVE_FACTS, FACT_SALES_AS_OF)
TABLES = (DIM_DATE, PRODUCT.name, STATE.name, FLAGS.name, FACT_SALES)
# Source tables for importing dimensions from another warehouse.
STORED_DIMENSIONS = {
    PRODUCT.name: schemas.STORED_PRODUCTS,
    STATE.name: schemas.STORED_STATES,
    FLAGS.name: schemas.STORED_FLAGS,
}

FACT_COLUMNS = (
    "order_number",
    "order_date_key",
    "ship_date_key",
    "product_key",
    "state_key",
    "flags_key",
    "quantity",
    "unit_price",
    "discount_amount",
    "gross_amount",
    "net_amount",
)
MONTH_PARTITION_COLUMNS = ("order_month",)

COLLATION_MARK = f"{FLAGS.name}.collation"


class Collation(StrEnum):
    """How a warehouse compares promotion codes: exactly, or ignoring case and trailing spaces.

    The flags dimension load and all lookups read this setting from the warehouse to stay consistent.
    """

    EXACT = "exact"
    FOLDED = "folded"

    @classmethod
    def of(cls, snapshot: Snapshot) -> Self:
        """Return the collation that the warehouse was loaded with."""
        return cls(snapshot.marks.get(COLLATION_MARK, cls.EXACT))

    @property
    def compared(self) -> tuple[str, ...]:
        """The join keys between sales and the flags dimension."""
        return (
            FLAGS.attributes
            if self is Collation.EXACT
            else ("folded_code", "has_discount", "is_promo")
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add any derived join key in `compared` to a DataFrame that has the flag attributes."""
        return (
            df
            if self is Collation.EXACT
            else df.withColumn("folded_code", normalize_code("promotion_code"))
        )


def flatten_hierarchy(states: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each state to its region name, dropping states with no matching region."""
    return lookup(states, regions, "region_id")


def product_members(sources: Sources) -> DataFrame:
    """Build the product dimension members from the current source data."""
    return PRODUCT.members(sources.read(schemas.PRODUCTS), "product_id")


def state_members(sources: Sources) -> DataFrame:
    """Build the state dimension members from the current source data. Renaming a region changes all its states."""
    return STATE.members(
        flatten_hierarchy(sources.read(schemas.STATES), sources.read(schemas.REGIONS)),
        "state_id",
    )


def flag_combinations(sales: DataFrame) -> DataFrame:
    """Return the distinct combinations of promotion code, discount flag and promotion flag in `sales`."""
    return FLAGS.combinations(sales.withColumns(sale_flags()))


def sales_extract(sales: DataFrame) -> DataFrame:
    """Select the nine source columns needed to build fact rows."""
    return sales.select(*schemas.SALE_COLUMNS)


def with_date_keys(sales: DataFrame) -> DataFrame:
    """Add the order and ship date keys, without checking that they exist in the date dimension."""
    return sales.withColumns(
        {
            "order_date_key": date_key("order_date"),
            "ship_date_key": date_key("ship_date"),
        }
    )


def filter_to_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep sales whose order date is in `calendar`. The range filter is pushed down; only gaps require a semi join."""
    min_date, max_date, day_count = calendar.agg(
        F.min("date"), F.max("date"), F.size(F.collect_set("date"))
    ).first()
    in_range_df = sales.where(
        F.col("order_date").between(date_literal(min_date), date_literal(max_date))
    )
    if not day_count or day_count == DateRange(min_date, max_date).day_count:
        return in_range_df
    return lookup(
        in_range_df,
        calendar.select(F.col("date").alias("order_date")),
        "order_date",
        "semi",
    )


def with_order_month(facts: DataFrame) -> DataFrame:
    """Add `order_month` (yyyyMM), the partition column of the fact tables."""
    return facts.withColumn("order_month", month_from_date_key(F.col("order_date_key")))


def distinct_months(df: DataFrame) -> list[int | None]:
    """Collect the distinct `order_month` values to the driver. There are only twelve per year."""
    return [month for (month,) in df.select("order_month").distinct().collect()]


def in_months(months: Sequence[int | None]) -> Column:
    """Build a predicate for `order_month` being in `months`. None matches rows with a null order date."""
    month_filter = F.col("order_month").isin(
        [month for month in months if month is not None]
    )
    return month_filter | F.isnull("order_month") if None in months else month_filter


def read_facts(snapshot: Snapshot) -> DataFrame:
    """Read the union of batch and streaming facts, without the partition column."""
    return read_facts_by_month(snapshot).drop(*MONTH_PARTITION_COLUMNS)


def read_facts_by_month(snapshot: Snapshot) -> DataFrame:
    """Read the union of batch and streaming facts. Filtering on `order_month` prunes partitions in both tables."""
    names = [name for name in (FACT_SALES, LIVE_FACTS) if name in snapshot] or [
        FACT_SALES
    ]
    return reduce(
        DataFrame.unionByName,
        (snapshot.read(name).drop("recorded_at") for name in names),
    )


@dataclass(frozen=True)
class DimensionLookup:
    """A surrogate key lookup on a dimension's current rows. `members` contains `key` and the join keys `on`."""

    key: str
    on: Sequence[str]
    members: DataFrame
    null_safe: bool = False

    def add_key(self, sales: DataFrame, skew_of: KeySample | None = None) -> DataFrame:
        """Add the surrogate key with an inner join. Unmatched sales are dropped, and multiple matches fan out."""
        return lookup(
            sales, self.members, self.on, null_safe=self.null_safe, skew_of=skew_of
        )


@dataclass(frozen=True)
class Dimensions:
    """The three dimension tables that supply surrogate keys for fact rows."""

    product: DataFrame
    state: DataFrame
    flags: DataFrame
    collation: Collation = Collation.EXACT

    @classmethod
    def read(cls, snapshot: Snapshot) -> Self:
        """Read the dimensions from a warehouse snapshot."""
        return cls(
            *(snapshot.read(dimension.name) for dimension in (PRODUCT, STATE, FLAGS)),
            Collation.of(snapshot),
        )

    def flagged(self, sales: DataFrame) -> DataFrame:
        """Add the join keys for the flags dimension to `sales`."""
        return self.collation.prepare(sales.withColumns(sale_flags()))

    def links(self) -> dict[str, DimensionLookup]:
        """Return the dimension lookups to apply to the output of `flagged`, smallest dimension first."""
        states = current_rows(self.state).select(
            F.col(STATE.natural_key).alias("customer_state_id"), STATE.key
        )
        flags = current_rows(self.flags).select(*FLAGS.attributes, FLAGS.key)
        if self.collation is Collation.FOLDED:
            # Deduplicate on the normalized code, since stored variants of one code would fan out the join.
            grouped_flags = self.collation.prepare(flags).groupBy(
                *self.collation.compared
            )
            flags = grouped_flags.agg(F.max(FLAGS.key).alias(FLAGS.key))
        products = current_rows(self.product).select(
            F.col(PRODUCT.natural_key).alias("product_id"), PRODUCT.key
        )
        return {
            "state": DimensionLookup(STATE.key, ["customer_state_id"], states),
            "flags": DimensionLookup(
                FLAGS.key, self.collation.compared, flags, null_safe=True
            ),
            "product": DimensionLookup(PRODUCT.key, ["product_id"], products),
        }

    def key_sample(self, sales: DataFrame) -> KeySample:
        """Sample order dates and join keys for skew. Steps on `sales` or a subset can reuse this as `skew_of`."""
        return KeySample(
            self.flagged(sales),
            ["order_date"],
            *(dim_lookup.on for dim_lookup in self.links().values()),
        )

    def facts_of(
        self,
        sales: DataFrame,
        keep: Sequence[str] = (),
        skew_of: KeySample | None = None,
    ) -> DataFrame:
        """Build fact rows that reference the current dimension versions, appending the `sales` columns in `keep`."""
        keyed_df = self.flagged(sales)
        dim_lookups = self.links().values()
        sample = skew_of or KeySample(
            keyed_df, *(dim_lookup.on for dim_lookup in dim_lookups)
        )
        # Broadcast size checks are cached, so run them in parallel up front instead of serially in each lookup.
        run_in_parallel(
            sales.sparkSession,
            [partial(fits_broadcast, dim_lookup.members) for dim_lookup in dim_lookups],
        )
        for dim_lookup in dim_lookups:
            keyed_df = dim_lookup.add_key(keyed_df, skew_of=sample)
        return (
            with_date_keys(keyed_df)
            .withColumns(sale_measures())
            .select(*FACT_COLUMNS, *keep)
        )

    def describe(
        self,
        facts: DataFrame,
        *,
        product: Columns = (),
        state: Columns = (),
        flags: Columns = (),
    ) -> DataFrame:
        """Enrich `facts` with the given dimension columns, joining on the surrogate keys."""
        enriched_df = facts
        sample = KeySample(facts, [PRODUCT.key], [STATE.key], [FLAGS.key])
        for dim_df, key, columns in (
            (self.product, PRODUCT.key, product),
            (self.state, STATE.key, state),
            (self.flags, FLAGS.key, flags),
        ):
            if columns:
                enriched_df = lookup(
                    enriched_df, dim_df.select(key, *columns), key, skew_of=sample
                )
        return enriched_df

    def sales_of(self, facts: DataFrame) -> DataFrame:
        """Reconstruct the nine source sales columns from fact rows."""
        enriched_df = self.describe(
            facts,
            product=[F.col(PRODUCT.natural_key).alias("product_id")],
            state=[F.col(STATE.natural_key).alias("customer_state_id")],
            flags=["promotion_code"],
        )
        date_columns = {
            name: date_from_key(F.col(f"{name}_key"))
            for name in ("order_date", "ship_date")
        }
        return sales_extract(enriched_df.withColumns(date_columns))
