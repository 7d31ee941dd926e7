"""Forecast daily demand from multiplicative trend, month and weekday effects, adjusted for annually recurring peaks."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.learning.daily_model import fit_daily_model, build_seasonal_features
from starmart.mart import SalesMart
from starmart.operators.calendar import DateRange
from starmart.operators.series import fill_gaps
from starmart.runtime import materialize


def forecast_regions(mart: SalesMart, first_forecast_day: date) -> DataFrame:
    """Forecast each region's daily order line count from `first_forecast_day` to the end of the calendar.

    Only earlier days are used for training; actual counts are returned for comparison. All regions
    share one model, fitted to their combined total to reduce noise and scaled to each region's level.
    """
    calendar = mart.calendar
    counts = (
        mart.facts("region_id")
        .groupBy("region_id", calendar.day_number("order_date").alias("day"))
        .count()
    )
    daily = materialize(fill_gaps(counts, ["region_id"], "day", calendar.day_count))
    is_history = F.col("day") < (first_forecast_day - calendar.first).days
    # Safe to collect: at most one row per calendar day.
    history = dict(daily.where(is_history).groupBy("day").sum("count").collect())
    shares = _forecast_totals(history, calendar) / max(sum(history.values()), 1)

    level = F.sum(F.when(is_history, F.col("count"))).over(
        Window.partitionBy("region_id")
    )
    future = daily.withColumn("level", level).where(~is_history & (F.col("level") > 0))
    share = F.expr(f"array({', '.join(f'{value!r}D' for value in shares.tolist())})")[
        F.col("day")
    ]
    return future.select(
        "region_id",
        calendar.day_at(F.col("day")).alias("forecast_date"),
        F.col("count").alias("actual_count"),
        (share * F.col("level")).alias("forecast_count"),
    )


def _forecast_totals(history: Mapping[int, int], calendar: DateRange) -> np.ndarray:
    """Predict each calendar day's order line count across all regions, training on history from the first sale."""
    if not any(history.values()):
        return np.zeros(calendar.day_count)
    train_days = np.arange(
        min(day for day, count in history.items() if count), max(history) + 1
    )
    line_counts = np.array([history[day] for day in train_days], float)
    day_offsets = np.arange(calendar.day_count)
    dates = [calendar.first + timedelta(offset) for offset in day_offsets.tolist()]
    features = np.column_stack(
        [
            build_seasonal_features(dates),
            (day_offsets.clip(train_days[0], train_days[-1]) - train_days[-1])
            / len(train_days),
        ]
    )
    model = fit_daily_model(features[train_days], line_counts)

    # Extrapolate growth linearly and decline as its reciprocal, so a trend from a short history cannot compound.
    slope = model.coefficients[-1] / len(train_days)
    expected = model.predict(features) * (
        1 + abs(slope) * np.maximum(day_offsets - train_days[-1], 0)
    ) ** np.sign(slope)

    indices_by_month_day = defaultdict(list)
    for i, day in enumerate(train_days):
        indices_by_month_day[dates[day].month, dates[day].day].append(i)
    peak_multipliers = {
        month_day: line_counts[indices].sum() / expected[train_days[indices]].sum()
        for month_day, indices in indices_by_month_day.items()
        if abs(model.surprises[indices].sum()) > max(len(indices) / 2, 1)
    }
    return expected * [peak_multipliers.get((day.month, day.day), 1) for day in dates]
