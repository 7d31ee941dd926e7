"""Skew-aware joins between a large DataFrame and a lookup table of any size."""

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.screening import split_by_bloom_filter
from starmart.operators.skew import (
    UniformKeySample,
    KeySample,
    find_hot_keys,
    fits_broadcast,
    fits_one_task,
    is_estimated_broadcastable,
    may_fit_broadcast,
)
from starmart.runtime import materialize

JoinType = Literal["inner", "left", "semi", "anti"]

# Splitting out hot keys scans the input twice, which is only worthwhile if most rows avoid the shuffle.
_DOMINANT_ROW_SHARE = 0.6
_MAX_PUSHDOWN_VALUES = 256


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "inner",
    *,
    null_safe: bool = False,
    where: Column | None = None,
    skew_of: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join `rows` to `table` on key columns of the same name, plus the optional `where` condition.

    The cheapest safe join strategy is chosen:

    1. If the table is small enough, it is broadcast.
    2. If most rows have hot keys whose table rows can be broadcast, only the remaining rows are shuffled.
    3. Otherwise all rows are shuffled, with each hot key salted across several tasks.

    `skew_of` is a cheaper DataFrame to sample for hot keys, such as the source scan of a chain of
    lookups, or a `KeySample` shared by that chain. Filter `rows` beforehand: Spark cannot push
    predicates down past the salt column.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _require_equal_types(rows, table, keys)
    join = partial(_join, how=how, null_safe=null_safe, where=where)
    needs_keys_only = how in ("semi", "anti") and where is None
    if needs_keys_only:
        table = table.select(*keys)

    can_broadcast = fits_broadcast(table)
    if needs_keys_only:
        table = table.distinct()
    if not can_broadcast and may_fit_broadcast(table) and not fits_one_task(rows):
        # Spark estimates join size as the product of its inputs. Measuring is far cheaper than shuffling `rows`.
        table = materialize(table)
        can_broadcast = fits_broadcast(table)
    if can_broadcast:
        return join(rows, F.broadcast(table), keys)

    if is_estimated_broadcastable(table):
        # Force a sort-merge join, or Spark would still broadcast the table based on its size estimate.
        table = table.hint("merge")
    hot_keys = find_hot_keys(rows if skew_of is None else skew_of, keys)
    if not hot_keys:
        return join(rows, table, keys)

    if hot_keys.share > _DOMINANT_ROW_SHARE and fits_broadcast(
        hot_table := materialize(table.where(hot_keys.is_hot()))
    ):
        hot_joined = join(rows.where(hot_keys.is_hot()), F.broadcast(hot_table), keys)
        return hot_joined.unionByName(
            join(rows.where(~hot_keys.is_hot()), table.where(~hot_keys.is_hot()), keys)
        )

    salt_col = _unique_column_name("salt", rows, table)
    salted_table = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), hot_keys.pieces() - 1))
    )
    return join(
        rows.withColumn(salt_col, hot_keys.salt(rows)), salted_table, [*keys, salt_col]
    ).drop(salt_col)


def filter_by_keys(
    df: DataFrame, keys: DataFrame, few_per_key: bool = False
) -> DataFrame:
    """Return the rows of `df` that match a row of `keys` on all its columns, using null-safe equality.

    Key predicates are also pushed down to the scan to enable data skipping in files sorted by key:
    equality for columns with few distinct values, and a min/max range otherwise. If `keys` is too large
    to broadcast, a Bloom filter removes most non-matching rows before the shuffle.
    Set `few_per_key` to skip the hot-key scan when no key has many rows in `df`.
    """
    stats_exprs = (
        F.struct(F.min(name), F.max(name), F.approx_count_distinct(name))
        for name in keys.columns
    )
    key_count, *col_stats = keys.agg(F.count("*"), *stats_exprs).first()
    low_cardinality_cols = [
        name
        for name, (_, _, distinct_count) in zip(keys.columns, col_stats)
        if distinct_count <= _MAX_PUSHDOWN_VALUES
    ]
    values = (
        dict(
            zip(
                low_cardinality_cols,
                keys.agg(*map(F.collect_set, low_cardinality_cols)).first(),
            )
        )
        if low_cardinality_cols
        else {}
    )
    for name, (min_value, max_value, _) in zip(keys.columns, col_stats):
        column = F.col(name)
        predicates = (
            [column == value for value in values[name]]
            if name in values
            else [column.between(min_value, max_value)]
        )
        df = df.where(_any_of([column.isNull(), *predicates]))
    if not fits_one_task(df) and not fits_broadcast(keys):
        df, _ = split_by_bloom_filter(df, keys, key_count)
    return lookup(
        df,
        keys,
        keys.columns,
        "semi",
        null_safe=True,
        skew_of=UniformKeySample(df) if few_per_key else None,
    )


def _any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates into a balanced OR tree. Parquet pushdown would use only the min and max of a long IN list."""
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    null_safe: bool,
    where: Column | None,
) -> DataFrame:
    key_aliases = {
        key: _unique_column_name(f"table_{key}", rows, table) for key in keys
    }
    equality_op = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    if where is not None:
        condition &= where
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name, prefixed with enough underscores to avoid collisions in `dfs`."""
    name = f"_{base_name}"
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def _require_equal_types(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> None:
    """Reject mismatched join key types: equal values would hash differently, so salting would drop matches."""
    for key in keys:
        left_type = rows.schema[key].dataType.simpleString()
        right_type = table.schema[key].dataType.simpleString()
        if left_type != right_type:
            raise TypeError(
                f"The key {key} is {left_type} in the rows but {right_type} in the table"
            )
