"""Insert-only junk dimensions, with one row per observed combination of flags."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame

from starmart.functions.hashing import row_hash
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.lookup import lookup
from starmart.operators.scd2 import current_rows, open_validity_columns

# Placeholder for null attributes in the stored hash. Joins use null-safe equality instead.
NULL_TEXT = "<NULL>"


@dataclass(frozen=True)
class JunkDimension:
    """The table name, surrogate key and attribute columns of a junk dimension."""

    name: str
    key: str
    attributes: tuple[str, ...]

    def hash_of(self, df: DataFrame) -> Column:
        """Return the hash of the attribute columns in `df`."""
        return row_hash((df.schema[name] for name in self.attributes), NULL_TEXT)

    def combinations(self, df: DataFrame) -> DataFrame:
        """Return the distinct attribute combinations in `df`."""
        return df.select(*self.attributes).distinct()


def missing_combinations(
    existing: DataFrame, combinations: DataFrame, dimension: JunkDimension
) -> DataFrame:
    """Return the combinations that have no current row, using null-safe equality."""
    return lookup(
        combinations,
        current_rows(existing),
        dimension.attributes,
        "anti",
        null_safe=True,
    )


def new_junk_rows(
    existing: DataFrame | None,
    combinations: DataFrame,
    dimension: JunkDimension,
    load_time: datetime,
) -> DataFrame:
    """Return the rows to append so that each of the distinct `combinations` has a current row."""
    missing = (
        combinations
        if existing is None
        else missing_combinations(existing, combinations, dimension)
    )
    keyed = assign_surrogate_keys(
        missing, existing, dimension.key, dimension.attributes
    )
    return keyed.withColumns(
        {**open_validity_columns(load_time), "hash_diff": dimension.hash_of(keyed)}
    )
