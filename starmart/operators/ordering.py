"""Parallel computation of order-dependent columns for which a plain window would use a single task.

Rows are range-partitioned into consecutive slices. Each slice is processed independently, and
one summary row per slice carries its state over to the subsequent slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.operators.skew import find_hot_keys, shuffle_partitions
from starmart.runtime import materialize

_SLICE = "_slice"


def _materialize_range_partitions(partitioned: DataFrame) -> DataFrame:
    """Add the partition ID and materialize. Range boundaries are sampled, so recomputing could change them."""
    return materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))


def _preceding_rows_window(
    partition_by: Sequence[str], order: Sequence[Column], descending: bool
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(
        *(col.desc() if descending else col.asc() for col in order)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timelines:
    """Rows ordered uniquely within each key, with access to values from preceding and following rows.

    Only rows with hot keys are range-partitioned into slices. All other keys use a plain window.
    """

    key: str
    order: Sequence[Column]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[Column]) -> Self:
        """Build timelines from `df`, partitioned by `key` and sorted ascending by the `order` expressions."""
        hot_keys = find_hot_keys(df, [key])
        if not hot_keys:
            return cls(key, order, df, None)
        partitioned = df.where(hot_keys.is_hot()).repartitionByRange(
            shuffle_partitions(df), key, *order
        )
        return cls(
            key,
            order,
            df.where(~hot_keys.is_hot()),
            _materialize_range_partitions(partitioned),
        )

    def with_previous(self, **values: Column) -> Self:
        """Add the previous non-null value of each expression."""
        return self._with_nearest(values, descending=False)

    def with_next(self, **values: Column) -> Self:
        """Add the next non-null value of each expression."""
        return self._with_nearest(values, descending=True)

    def rows(self) -> DataFrame:
        """Return all rows, including the added columns."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE))
        )

    def _with_nearest(self, values: Mapping[str, Column], descending: bool) -> Self:
        preceding_rows = _preceding_rows_window([self.key], self.order, descending)
        nearest = {
            name: F.last(value, ignorenulls=True).over(preceding_rows)
            for name, value in values.items()
        }
        sliced = (
            None
            if self.sliced is None
            else materialize(self._across_slices(values, descending))
        )
        return replace(self, ordinary=self.ordinary.withColumns(nearest), sliced=sliced)

    def _across_slices(
        self, values: Mapping[str, Column], descending: bool
    ) -> DataFrame:
        last_by = F.min_by if descending else F.max_by
        sort_key = F.struct(*self.order)
        boundary_values = self.sliced.groupBy(self.key, _SLICE).agg(
            *(
                last_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in values.items()
            )
        )
        preceding_slices = _preceding_rows_window(
            [self.key], [F.col(_SLICE)], descending
        )
        carryover = F.struct(
            *(
                F.last(name, ignorenulls=True).over(preceding_slices).alias(name)
                for name in values
            )
        )
        carryover_df = boundary_values.select(
            F.struct(self.key, _SLICE).alias("_into"), carryover.alias("_carried")
        )

        preceding_rows = _preceding_rows_window(
            [self.key, _SLICE], self.order, descending
        )
        nearest = {
            name: F.coalesce(
                F.last(value, ignorenulls=True).over(preceding_rows),
                F.col("_carried")[name],
            )
            for name, value in values.items()
        }
        # Safe to broadcast: the slice and hot-key counts are both bounded by the number of shuffle partitions.
        joined = self.sliced.join(
            F.broadcast(carryover_df), F.struct(self.key, _SLICE) == F.col("_into")
        )
        return joined.withColumns(nearest).drop("_into", "_carried")


def with_running_totals(
    df: DataFrame, order: Sequence[Column], **measures: Column
) -> DataFrame:
    """Add a global running total for each measure. Measures must be non-null and `order` must be unique.

    Each measure's grand total is also added, as `<name>_overall`.
    """
    sliced = _materialize_range_partitions(df.repartitionByRange(*order))
    subtotals = sliced.groupBy(_SLICE).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    # Safe to collect: one row per shuffle partition, regardless of table size.
    totals_by_slice = {row[_SLICE]: row for row in subtotals.collect()}
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    total_cols = {}
    for name, measure in measures.items():
        offsets = [0]
        for slice_id in range(max(totals_by_slice, default=0) + 1):
            offsets.append(
                offsets[-1]
                + (
                    totals_by_slice[slice_id][name]
                    if slice_id in totals_by_slice
                    else 0
                )
            )
        sum_type = subtotals.schema[name].dataType
        total_cols[name] = F.lit(offsets)[F.col(_SLICE)].cast(sum_type) + F.sum(
            measure
        ).over(running_window)
        total_cols[f"{name}_overall"] = F.lit(offsets[-1]).cast(sum_type)
    return sliced.withColumns(total_cols).drop(_SLICE)
