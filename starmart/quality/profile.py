"""Exact column profiles."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, null and distinct counts and the top value frequency for each column.

    String columns also get a blank count and a maximum length.
    """
    return reduce(
        DataFrame.unionByName, (_profile(name, df) for name, df in tables.items())
    )


def _profile(table_name: str, df: DataFrame) -> DataFrame:
    """Profile a table in a single scan, using one grouping set per column to count values in their native type."""
    columns = df.columns
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    frequencies = df.groupingSets([[name] for name in columns], *columns).agg(
        F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns)).alias(
            "_column"
        ),
        F.count("*").alias("_frequency"),
    )
    value_stats = frequencies.select(
        F.col("_column").alias("column_name"),
        F.col("_frequency").alias("frequency"),
        F.array_contains(F.array(*map(F.isnotnull, columns)), True).alias("is_known"),
        F.coalesce(*string_columns, F.lit(None).cast("string")).alias("text"),
    )
    # Placeholder rows ensure that every column is reported, even if the table is empty.
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(columns)).alias("column_name")
    )

    frequency = F.col("frequency")
    is_not_null = F.col("is_known")
    blank_count = F.sum(F.when(F.trim("text") == "", frequency).otherwise(0))
    return (
        value_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum(F.coalesce(frequency, F.lit(0))).alias("row_count"),
            F.sum(F.when(~is_not_null, frequency).otherwise(0)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, frequency).otherwise(0)).alias("top_count"),
            F.when(F.col("column_name").isin(string_columns), blank_count).alias(
                "blank_count"
            ),
            F.max(F.length("text")).alias("max_length"),
        )
    )
