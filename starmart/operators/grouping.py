"""Aggregation on high-cardinality keys, where most groups contain a single row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from starmart.operators.skew import find_hot_keys, fits_one_task, required_partitions


def aggregate_mostly_unique(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    skew_of: DataFrame | None = None
) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*aggregates)` with per-task memory independent of the input size.

    Spark's map-side partial aggregation would hold all of a scan task's rows in memory while barely reducing
    them, so rows are repartitioned by key first. Only the few hot keys are aggregated before the shuffle.
    `skew_of` is an optional, cheaper DataFrame to sample for hot keys.
    """

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys).agg(*aggregates)

    if fits_one_task(df):
        return aggregate(df)
    hot_keys = find_hot_keys(df if skew_of is None else skew_of, keys)
    non_hot_df = df.where(~hot_keys.is_hot()) if hot_keys else df
    aggregated = aggregate(non_hot_df.repartition(required_partitions(df), *keys))
    return (
        aggregated.unionByName(aggregate(df.where(hot_keys.is_hot())))
        if hot_keys
        else aggregated
    )
