"""Surrogate key generation and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY_BUCKETS = 4096


def max_key(existing: DataFrame | None, key: str) -> Column:
    """Return the maximum existing key as a scalar subquery, or 0 if there are no positive keys."""
    return (
        F.lit(0)
        if existing is None
        else existing.agg(F.greatest(F.max(key), F.lit(0))).scalar()
    )


def assign_surrogate_keys(
    new_rows: DataFrame,
    existing: DataFrame | None,
    key: str,
    unique_cols: Sequence[str],
) -> DataFrame:
    """Prepend a unique surrogate `key` greater than all existing keys. `unique_cols` must identify each row.

    Rows are hashed into buckets with interleaved key sequences, so each bucket is numbered
    independently, without a global sort or count. Keys have gaps, but depend only on the set of
    rows, so they are deterministic across task retries and changes in partitioning.
    """
    bucket = F.pmod(F.xxhash64(*unique_cols), F.lit(_KEY_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*unique_cols))
        .cast("long")
        - 1
    )
    return new_rows.select(
        (max_key(existing, key) + row_index * _KEY_BUCKETS + bucket + 1).alias(key), "*"
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in `occurrences`."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
