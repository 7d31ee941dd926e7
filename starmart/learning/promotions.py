"""Estimate the incremental units and revenue (uplift) of each promotion.

Counting orders that redeem a code does not measure uplift, since many would have been placed anyway.
Instead, daily totals of all sales, including returns and large orders, are regressed on trend, year,
month, weekday, and one factor per promotion that is active on the days it ran. All factors are
fitted jointly, so overlapping promotions are identified by their non-overlapping days.

Results have the columns `promotion`, `promotion_id`, `first_date`, `last_date`, `day_count` (observed days),
`status`, and `extra_units` and `extra_net` with their standard errors. Effects may be negative.
They are null unless the status is 'estimated': a promotion is 'unobserved' if it has no trading days,
and 'inseparable' if its days coincide with those of other promotions or with all days. Overlap with much
rarer codes widens its standard error but does not make it inseparable. The estimate is observational:
it assumes that promotion timing depends only on seasonality.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.sales import net
from starmart.functions.text import normalize_code
from starmart.learning.daily_model import fit_daily_model, build_seasonal_features
from starmart.learning.exposures import Exposures, with_running_totals
from starmart.mart import SalesMart
from starmart.operators.calendar import DateRange
from starmart.runtime import materialize

# Codes are normalized to lowercase, so this label cannot collide with a real code.
VOUCHERS = "Vouchers"

_MEASURES = ("units", "net")
# A longer gap between redemptions ends the promotion's current run.
_MAX_GAP_DAYS = 7
# Leading and trailing days below this fraction of a typical day's line count are treated as date typos.
_TRADING_SHARE = 0.1
# A promotion is separable if the fit attributes at least this fraction of its own effect to it.
_MIN_RESOLUTION = 0.99
# Minimum exposure scale, as a share of order lines, so that rare codes are not lost to rounding error.
_MIN_SCALE = 1e-3


def scheduled_uplift(
    mart: SalesMart, sales: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Estimate the uplift in `sales` from each scheduled promotion.

    `promotions` has the columns `promotion_id`, `promotion_code`, `first_day` and `last_day`.
    The mart supplies products and states. Its calendar is extended to cover all promotions.
    """
    runs = F.array(F.struct("first_day", "last_day")).alias("runs")
    schedule = promotions.select(
        F.col("promotion_code").alias("promotion"), "promotion_id", runs
    )
    bounds = promotions.agg(
        F.min(F.least("first_day", "last_day")),
        F.max(F.greatest("first_day", "last_day")),
    ).first()
    days = [mart.calendar.first, mart.calendar.last, *filter(None, bounds)]
    facts = replace(mart, calendar=DateRange(min(days), max(days))).facts_among(sales)
    return _estimate_effects(
        facts.groupBy("order_date").agg(*_sales_aggregates()), schedule
    )


def promotion_uplift(mart: SalesMart) -> DataFrame:
    """Estimate uplift without a promotion calendar. A code is active while it is redeemed at least weekly.

    Spelling variants of a code are merged. Codes used by a single order on a single day are pooled as
    vouchers; every other code gets its own row. A promotion's strength in each month of the year is
    proportional to the share of order lines that redeem it in that month.
    """
    order_bounds = F.min("order_number").alias("first_order"), F.max(
        "order_number"
    ).alias("last_order")
    by_date_and_code = mart.facts().groupBy(
        "order_date", normalize_code("promotion_code").alias("code")
    )
    totals = materialize(by_date_and_code.agg(*_sales_aggregates(), *order_bounds))
    is_single_use = (F.count("*").over(Window.partitionBy("code")) == 1) & F.expr(
        "first_order = last_order"
    )
    labeled = totals.dropna(subset="code").withColumn(
        "promotion", F.when(is_single_use, VOUCHERS).otherwise(totals.code)
    )
    redemptions = materialize(
        labeled.groupBy("promotion", "order_date").agg(F.sum("lines").alias("quotes"))
    )

    promotion_window = Window.partitionBy("promotion").orderBy("order_date")
    gap_days = F.datediff("order_date", F.lag("order_date").over(promotion_window))
    runs = (
        redemptions.withColumn("starts_run", gap_days > _MAX_GAP_DAYS)
        .withColumn("run", F.count_if("starts_run").over(promotion_window))
        .groupBy("promotion", "run")
        .agg(
            F.struct(
                F.min("order_date").alias("first_day"),
                F.max("order_date").alias("last_day"),
            ).alias("days")
        )
        .groupBy("promotion")
        .agg(
            F.lit(None).cast("long").alias("promotion_id"),
            F.collect_list("days").alias("runs"),
        )
    )
    return _estimate_effects(totals, runs, redemptions)


def _sales_aggregates() -> list[Column]:
    return [
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(net()).alias("net"),
    ]


def _estimate_effects(
    totals: DataFrame, promotions: DataFrame, redemptions: DataFrame | None = None
) -> DataFrame:
    sums = (F.zeroifnull(F.sum(name)).cast("double") for name in ("lines", *_MEASURES))
    # Safe to collect: at most one row per calendar day.
    daily_totals = {
        day: values
        for day, *values in totals.groupBy("order_date").agg(*sums).collect()
    }
    days = _trading_days({day: values[0] for day, values in daily_totals.items()})
    result = materialize(
        promotions.withColumn("factor", F.monotonically_increasing_id())
    )
    if days:
        series = np.array([daily_totals.get(day, (0, 0, 0)) for day in days]).T
        result = result.join(
            _fit_effects(
                _build_promotion_edges(result, days), days, series, redemptions
            ),
            "factor",
            "left",
        )

    effect_cols = [
        f"extra_{measure}{suffix}" for measure in _MEASURES for suffix in ("", "_error")
    ]
    missing_cols = [
        name
        for name in ("day_count", "resolution", *effect_cols)
        if name not in result.columns
    ]
    day_count = F.zeroifnull("day_count").cast("int")
    status = (
        F.when(_is_separable(), "estimated")
        .when(day_count > 0, "inseparable")
        .otherwise("unobserved")
    )
    return result.withColumns(
        dict.fromkeys(missing_cols, F.lit(None).cast("double"))
    ).select(
        "promotion",
        "promotion_id",
        F.array_min("runs").first_day.alias("first_date"),
        F.array_max("runs").last_day.alias("last_date"),
        day_count.alias("day_count"),
        status.alias("status"),
        *(F.when(_is_separable(), F.col(name)).alias(name) for name in effect_cols),
    )


def _fit_effects(
    edges: DataFrame,
    days: Sequence[date],
    series: np.ndarray,
    redemptions: DataFrame | None,
) -> DataFrame:
    """Return each factor's `day_count`, `resolution` and effect on every measure with a positive total."""
    line_counts, *measures = series
    years = np.array([day.year for day in days])
    trend = np.linspace(0, 1, len(days))
    baseline = np.column_stack(
        [build_seasonal_features(days), years[:, None] == np.unique(years)[1:], trend]
    )
    edges = materialize(
        edges
        if redemptions is None
        else _scale_by_quote_share(edges, days, line_counts, redemptions)
    )
    exposures = Exposures.of(edges, baseline)
    day_counts = edges.groupBy("factor").agg(F.expr("sum(sign * day) AS day_count"))
    factors = materialize(day_counts.join(exposures.resolutions(), "factor"))
    if redemptions is not None:
        exposure = F.col("exposure") * F.when(
            _is_separable(), F.col("strength")
        ).otherwise(1)
        exposures = Exposures.of(
            materialize(edges.join(factors, "factor").withColumn("exposure", exposure)),
            baseline,
        )

    expected_lines = fit_daily_model(exposures.axes, line_counts).predict(
        exposures.axes
    )
    for measure, values in zip(_MEASURES, measures):
        if values.sum() > 0:
            effects = exposures.effects(values, expected_lines)
            factors = factors.join(
                effects.toDF("factor", f"extra_{measure}", f"extra_{measure}_error"),
                "factor",
            )
    return factors


def _is_separable() -> Column:
    return F.col("resolution") >= _MIN_RESOLUTION


def _trading_days(line_counts: dict[date, float]) -> list[date]:
    if not line_counts:
        return []
    counts = np.array(list(line_counts.values()))
    typical_count = np.quantile(counts, 0.1, weights=counts, method="inverted_cdf")
    active_days = [
        day
        for day, count in line_counts.items()
        if count >= _TRADING_SHARE * typical_count
    ]
    period = DateRange(min(active_days), max(active_days))
    return [period.first + timedelta(offset) for offset in range(period.day_count)]


def _build_promotion_edges(promotions: DataFrame, days: Sequence[date]) -> DataFrame:
    """Split each run's trading days into monthly intervals and return their start and end edges with exposure 1."""
    first = F.greatest("first_day", F.lit(days[0]))
    last = F.least("last_day", F.lit(days[-1]))
    months = F.explode(
        F.sequence(
            F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")
        )
    )
    bounds = {
        -1: F.greatest(first, "month"),
        1: F.date_add(F.least(last, F.last_day("month")), 1),
    }
    edges = [
        F.struct(
            F.datediff(day, F.lit(days[0])).alias("day"), F.lit(sign).alias("sign")
        )
        for sign, day in bounds.items()
    ]
    return (
        promotions.select("factor", "promotion", F.inline("runs"))
        .where(first <= last)
        .withColumn("month", months)
        .select(
            "factor",
            "promotion",
            F.month("month").alias("month"),
            F.inline(F.array(*edges)),
        )
        .withColumn("exposure", F.lit(1.0))
    )


def _scale_by_quote_share(
    edges: DataFrame,
    days: Sequence[date],
    line_counts: np.ndarray,
    redemptions: DataFrame,
) -> DataFrame:
    """Scale each exposure to the promotion's peak monthly share of order lines on its active days.

    `strength` is each month's share relative to that peak.
    """
    in_period = redemptions.where(F.col("order_date").between(days[0], days[-1]))
    by_month = in_period.groupBy("promotion", F.month("order_date").alias("month")).agg(
        F.sum("quotes").alias("quotes")
    )
    active_lines = F.sum("lines").over(Window.partitionBy("promotion", "month"))
    peak_share = F.max("share").over(Window.partitionBy("promotion"))
    return (
        with_running_totals(edges, {"lines": line_counts})
        .join(by_month, ["promotion", "month"], "left")
        .withColumn("share", F.zeroifnull(F.try_divide("quotes", active_lines)))
        .withColumn("exposure", F.greatest(peak_share, F.lit(_MIN_SCALE)))
        .withColumn(
            "strength", F.coalesce(F.try_divide("share", peak_share), F.lit(1.0))
        )
        .select("factor", "day", "sign", "exposure", "strength")
    )
