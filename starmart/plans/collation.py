"""A preview of the flag dimension under `Collation.FOLDED`, before loading a warehouse with that collation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import sale_flags
from starmart.operators import junk
from starmart.operators.lookup import lookup
from starmart.operators.scd2 import current_rows
from starmart.runtime import materialize
from starmart.star import FLAGS, Collation

FOLDED_FLAGS = junk.JunkDimension(
    "dim_folded_flags", FLAGS.key, Collation.FOLDED.compared
)


def build_folded_flags(flags_df: DataFrame, load_time: datetime) -> DataFrame:
    """Build the dimension with one row per combination of normalized promotion code and flags in `flags_df`."""
    return junk.new_junk_rows(
        None,
        FOLDED_FLAGS.combinations(Collation.FOLDED.prepare(flags_df)),
        FOLDED_FLAGS,
        load_time,
    )


def folded_flags_lookup(flags_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Add the normalized promotion code and the surrogate key shared by all its spelling variants."""
    members = current_rows(dimension_df).select(
        *FOLDED_FLAGS.attributes, FOLDED_FLAGS.key
    )
    return lookup(
        Collation.FOLDED.prepare(flags_df),
        members,
        FOLDED_FLAGS.attributes,
        null_safe=True,
    )


def folded_flag_usage(sales: DataFrame, load_time: datetime) -> DataFrame:
    """Build the folded dimension from `sales`, and count the sales and spelling variants that match each row."""
    variant_counts = materialize(
        sales.withColumns(sale_flags()).groupBy(*FLAGS.attributes).count()
    )
    return (
        folded_flags_lookup(
            variant_counts, build_folded_flags(variant_counts, load_time)
        )
        .groupBy(*FOLDED_FLAGS.attributes, FOLDED_FLAGS.key)
        .agg(
            F.sum("count").alias("sale_count"),
            F.count("promotion_code").alias("spellings"),
        )
    )
