"""Helpers for change data capture (CDC) feeds with late, duplicate or out-of-order records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return a predicate that matches deletes. Every other change type is an upsert with the full new row."""
    return F.col("change_type") == "D"


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return the latest row per key, ordered by `order_cols`. Map-side aggregation prevents skew from hot keys."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    )
    return latest.select(
        *(name if name in key_cols else f"_latest.{name}" for name in df.columns)
    )
