"""Gap filling for time series, so that periods with no activity also have a row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    totals: DataFrame, keys: Sequence[str], period_col: str, period_count: int
) -> DataFrame:
    """Return a row per key for every period from 0 to `period_count` - 1, zero-filling missing periods.

    `totals` must have at most one row per key and period, which bounds the window size. Each row is exploded
    to cover the gap up to the next row, so no join is needed and the result stays partitioned by `keys`.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    start = F.when(F.lag(period_col).over(window).isNull(), 0).otherwise(
        F.col(period_col)
    )
    end = F.coalesce(F.lead(period_col).over(window), F.lit(period_count)) - 1
    exploded = totals.withColumn("_periods", F.sequence(start, end)).withColumn(
        "_period", F.explode("_periods")
    )

    is_original = F.col("_period") == F.col(period_col)
    measures = [name for name in totals.columns if name not in (*keys, period_col)]
    return exploded.select(
        *keys,
        F.col("_period").alias(period_col),
        *(
            F.when(is_original, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
