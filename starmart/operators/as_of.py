"""Point-in-time (as-of) joins against SCD Type 2 history that may have gaps and overlaps.

Time is discretized into numbered ticks, such as midnights or month ends, and ticks are bucketed
into blocks. At most one version of a dimension member applies per tick, so each member and block
reduces to a bounded list of non-overlapping intervals that can be matched with an equi-join,
regardless of the number of versions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.calendar import DateRange
from starmart.operators.lookup import JoinType, lookup
from starmart.operators.scd2 import Dimension
from starmart.runtime import materialize

_BLOCK_TICKS = 366


def validity_intervals(
    versions: DataFrame,
    dimension: Dimension,
    columns: Sequence[str],
    ceil_to_tick: Callable[[Column], Column],
    tick_count: int,
) -> DataFrame:
    """Build each member's non-overlapping intervals (`first_tick` to `last_tick`) with the valid version's `columns`.

    `ceil_to_tick` maps a timestamp to the first tick at or after it; ticks run from 0 to
    `tick_count` - 1. Overlaps are resolved by latest start date, then highest surrogate key.
    """
    first_tick = F.col("first_tick")
    last_tick = F.col("last_tick")
    block = F.col("block")
    version_ranges = versions.select(
        dimension.natural_key,
        F.greatest(ceil_to_tick(F.col("start_date")), F.lit(0)).alias("first_tick"),
        (F.least(ceil_to_tick(F.col("end_date")), F.lit(tick_count)) - 1).alias(
            "last_tick"
        ),
        F.struct("start_date", dimension.key, F.struct(*columns).alias("values")).alias(
            "version"
        ),
    ).where(first_tick <= last_tick)

    # Keep one candidate per distinct tick range to bound the list collected for each member and block.
    candidates = (
        version_ranges.withColumn(
            "block",
            F.explode(F.sequence(_block_index(first_tick), _block_index(last_tick))),
        )
        .groupBy(
            dimension.natural_key,
            block,
            F.greatest(first_tick, block * _BLOCK_TICKS).alias("first_tick"),
            F.least(last_tick, (block + 1) * _BLOCK_TICKS - 1).alias("last_tick"),
        )
        .agg(F.max("version").alias("version"))
        .groupBy(dimension.natural_key, block)
        .agg(
            F.collect_list(F.struct("version", first_tick, last_tick)).alias(
                "contenders"
            )
        )
    )

    boundaries = F.array_sort(
        F.array_union(
            "contenders.first_tick",
            F.transform("contenders.last_tick", lambda tick: tick + 1),
        )
    )

    def build_interval(start_tick: Column, index: Column) -> Column:
        latest = F.array_max(
            F.filter(
                "contenders", lambda x: start_tick.between(x.first_tick, x.last_tick)
            )
        )
        end_tick = F.get("cuts", index + 1) - 1
        return F.struct(
            start_tick.alias("first_tick"),
            end_tick.alias("last_tick"),
            latest.version.alias("version"),
        )

    return (
        candidates.withColumn("cuts", boundaries)
        .select(
            dimension.natural_key, block, F.inline(F.transform("cuts", build_interval))
        )
        .where(F.col("version").isNotNull())
        .select(dimension.natural_key, block, first_tick, last_tick, "version.values.*")
    )


@dataclass(frozen=True)
class DailyVersions:
    """The version of each dimension member that was valid at the start of each day in a date range."""

    natural_key: str
    days: DateRange
    spans: DataFrame

    @classmethod
    def of(
        cls,
        versions: DataFrame,
        dimension: Dimension,
        columns: Sequence[str],
        date_range: DateRange,
    ) -> Self:
        """Resolve the history into daily validity intervals, keeping each version's `columns`."""

        def ceil_to_day(timestamp: Column) -> Column:
            return (
                date_range.day_number(
                    (timestamp - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
                )
                + 1
            )

        intervals = validity_intervals(
            versions, dimension, columns, ceil_to_day, date_range.day_count
        )
        return cls(dimension.natural_key, date_range, materialize(intervals))

    def add_to(
        self,
        df: DataFrame,
        key_col: str,
        date_col: str,
        how: JoinType = "left",
        skew_of: DataFrame | None = None,
    ) -> DataFrame:
        """Join each row on `key_col` to the version valid as of `date_col`. Each row matches at most one version."""
        tick = self.days.day_number(date_col)
        joined = lookup(
            df.withColumn("block", _block_index(tick)),
            self.spans.withColumnRenamed(self.natural_key, key_col),
            [key_col, "block"],
            how,
            where=tick.between(F.col("first_tick"), F.col("last_tick")),
            skew_of=(
                None
                if skew_of is None
                else skew_of.withColumn("block", _block_index(tick))
            ),
        )
        return joined.drop("block", "first_tick", "last_tick")


def _block_index(tick: Column) -> Column:
    return F.floor(tick / _BLOCK_TICKS).cast("int")
