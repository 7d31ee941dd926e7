"""Type-2 slowly changing dimensions: one row per version of a member.

A version is valid from `start_date` (inclusive) to `end_date` (exclusive). Only `is_current`
determines which version is current, so inconsistent history never fails a load.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.functions.hashing import row_hash
from starmart.operators.changes import latest_per_key
from starmart.operators.keys import assign_surrogate_keys, max_key
from starmart.operators.lookup import lookup

# Sentinel end date for versions that are still valid.
OPEN_END = datetime(9999, 12, 31)
VALIDITY_COLUMNS = ("start_date", "end_date", "is_current", "hash_diff")


@dataclass(frozen=True)
class Dimension:
    """The table name, surrogate key, natural key and tracked attributes of a type-2 dimension."""

    name: str
    key: str
    natural_key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The table's columns in order."""
        return (self.key, self.natural_key, *self.attributes, *VALIDITY_COLUMNS)

    def hash_of(self, df: DataFrame) -> Column:
        """Return the hash of the tracked attributes in `df`."""
        return row_hash(df.schema[name] for name in self.attributes)

    def members(self, source: DataFrame, id_column: str) -> DataFrame:
        """Project source rows to the merge input schema: natural key, tracked attributes and `hash_diff`."""
        natural_key = F.col(id_column).alias(self.natural_key)
        return source.select(
            natural_key, *self.attributes, self.hash_of(source).alias("hash_diff")
        )


def current_rows(versions: DataFrame) -> DataFrame:
    """Return the current versions."""
    return versions.where("is_current")


def latest_current_rows(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate current versions by natural key, keeping the one with the highest surrogate key."""
    return latest_per_key(
        current_rows(versions), [dimension.natural_key], [dimension.key]
    )


def open_validity_columns(load_time: datetime) -> dict[str, Column]:
    """Return the validity columns for a current version that starts at `load_time`."""
    return {
        "start_date": time_literal(load_time),
        "end_date": time_literal(OPEN_END),
        "is_current": F.lit(True),
    }


def end_validity_columns(next_start: Column) -> dict[str, Column]:
    """Return the validity columns that end a version at `next_start`, or keep it current if that is null."""
    return {
        "end_date": F.coalesce(next_start, time_literal(OPEN_END)),
        "is_current": next_start.isNull(),
    }


def changed_members(
    existing: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the current versions whose hash differs from the source member's."""
    return (
        _with_source_hash(existing, members, dimension)
        .where(_has_changed())
        .select(*existing.columns)
    )


def missing_members(
    existing: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the new and changed source members, which have no matching current version."""
    return lookup(
        members, current_rows(existing), [dimension.natural_key, "hash_diff"], "anti"
    )


def expire_changed(
    existing: DataFrame, members: DataFrame, dimension: Dimension, load_time: datetime
) -> DataFrame:
    """Expire the current versions of changed members and return the full dimension."""
    return _expire(existing, members, dimension, load_time, _has_changed())


def expire_deleted(
    existing: DataFrame, members: DataFrame, dimension: Dimension, load_time: datetime
) -> DataFrame:
    """Expire the current versions of members deleted from the source and return the full dimension."""
    return _expire(
        existing, members, dimension, load_time, F.col("_source_hash").isNull()
    )


def new_versions(
    existing: DataFrame | None,
    members: DataFrame,
    dimension: Dimension,
    load_time: datetime,
) -> DataFrame:
    """Build a current version with a new surrogate key for every new or changed member."""
    missing = (
        members if existing is None else missing_members(existing, members, dimension)
    )
    keyed = assign_surrogate_keys(
        missing, existing, dimension.key, [dimension.natural_key]
    )
    return keyed.withColumns(open_validity_columns(load_time)).select(
        *dimension.columns
    )


def merge(
    existing: DataFrame | None,
    members: DataFrame,
    dimension: Dimension,
    load_time: datetime,
) -> DataFrame:
    """Return the dimension after an idempotent SCD2 merge. Members deleted from the source stay current.

    `members` must be unique by natural key. `existing` is None for the initial load.
    """
    inserts = new_versions(existing, members, dimension, load_time)
    if existing is None:
        return inserts
    return expire_changed(existing, members, dimension, load_time).unionByName(
        inserts, allowMissingColumns=True
    )


def closed_rows(
    before: DataFrame, after: DataFrame, key: str, load_time: datetime
) -> DataFrame:
    """Return the rows of `after` that were expired by the load at `load_time`."""
    expired = after.where(
        ~F.col("is_current") & (F.col("end_date") == time_literal(load_time))
    )
    return lookup(expired, current_rows(before), key, "semi")


def added_rows(before: DataFrame | None, after: DataFrame, key: str) -> DataFrame:
    """Return the rows of `after` that were inserted since `before`."""
    return after.where(F.col(key) > max_key(before, key))


def _with_source_hash(
    existing: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    source_hashes = members.select(
        dimension.natural_key, F.col("hash_diff").alias("_source_hash")
    )
    return lookup(current_rows(existing), source_hashes, dimension.natural_key, "left")


def _has_changed() -> Column:
    return F.coalesce(F.col("hash_diff") != F.col("_source_hash"), F.lit(False))


def _expire(
    existing: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    load_time: datetime,
    should_expire: Column,
) -> DataFrame:
    """Expire the current versions matching `should_expire`. Historical rows bypass the join and are not shuffled."""
    end_date = F.when(should_expire, time_literal(load_time)).otherwise(
        F.col("end_date")
    )
    joined = _with_source_hash(existing, members, dimension)
    updated = joined.withColumns(
        {"end_date": end_date, "is_current": ~should_expire}
    ).select(*existing.columns)
    return existing.where(~F.col("is_current")).unionByName(updated)
