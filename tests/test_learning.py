"""Test the ML models for holdout accuracy, data leakage, recovery of simulated effects and degenerate input."""

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.dataset import CALENDAR, Dataset
from starmart.learning import queries
from starmart.learning.catalog import predict_categories
from starmart.learning.daily_model import fit_daily_model
from starmart.learning.demand import forecast_regions
from starmart.learning.exposures import Exposures
from starmart.learning.promotions import VOUCHERS, promotion_uplift, scheduled_uplift
from starmart.learning.shipping import predict_lead_days
from starmart.mart import SalesMart
from starmart.operators.calendar import DateRange
from starmart.sources import schemas
from starmart.sources.catalog import Sources
from tests.awkward import generate_edge_case_tables
from tests.support import (
    run_sql,
    bag,
    create_source_df,
    product,
    sale,
    create_small_sources,
    write_tables,
)

SHARE_COLUMNS = ["q1_share", "q2_share", "q3_share", "q4_share"]
MODELS = [
    queries.forecast_daily_sales,
    queries.predict_shipping_days,
    queries.segment_products,
    queries.predict_product_category,
    queries.estimate_promotion_uplift,
]


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, tables_dir):
    counts = Counter(run_sql(tables_dir, "SELECT region_id, order_date FROM $facts"))
    means = dict(
        run_sql(
            tables_dir,
            "SELECT region_id, count(*) / 365 FROM $facts WHERE order_year = 2021 GROUP BY ALL",
        )
    )
    forecasts = queries.forecast_daily_sales(spark, tables_dir).collect()
    assert len({row[:2] for row in forecasts}) == len(forecasts) == 365 * len(means)
    assert all(row.actual_count == counts[row[:2]] for row in forecasts)

    def squared_error(predict) -> float:
        return sum((predict(row) - row.actual_count) ** 2 for row in forecasts)

    naive_error = squared_error(
        lambda row: counts[row.region_id, row.forecast_date - timedelta(364)]
    )
    assert squared_error(lambda row: row.forecast_count) < 0.8 * min(
        naive_error, squared_error(lambda row: means[row.region_id])
    )


def test_forecast_does_not_leak_holdout_data(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    forecasts = []
    for sales_df in (
        dataset.sales(),
        dataset.sales().where("order_date < '2022-01-01'"),
    ):
        mart = SalesMart(
            Sources(spark, {**dataset.sources.bindings, schemas.SALES: sales_df}),
            CALENDAR,
        )
        forecasts.append(
            [
                row.forecast_count
                for row in sorted(forecast_regions(mart, date(2022, 1, 1)).collect())
            ]
        )
    assert forecasts[0] and forecasts[0] == pytest.approx(forecasts[1])


def test_shipping_predictions_beat_median_baseline(spark, tables_dir):
    valid_sql = "(SELECT *, (ship_date - order_date)::INT AS lead FROM $facts WHERE lead BETWEEN 0 AND 365)"
    [(median,)] = run_sql(
        tables_dir, f"SELECT median(lead) FROM {valid_sql} WHERE order_year < 2022"
    )
    holdout_sql = f"SELECT order_number, order_date, product_id, state_id, lead FROM {valid_sql} WHERE order_year = 2022"
    predictions = queries.predict_shipping_days(spark, tables_dir).collect()
    assert sorted(row[:5] for row in predictions) == sorted(
        run_sql(tables_dir, holdout_sql)
    )
    absolute_error = sum(abs(row.predicted_days - row.lead_days) for row in predictions)
    assert absolute_error < 0.6 * sum(
        abs(median - row.lead_days) for row in predictions
    )


def test_shipping_model_is_robust_to_misdated_batch(spark):
    def make_shipped_sale(day: date, lead_days: int) -> dict:
        return sale(order_date=day, ship_date=day + timedelta(lead_days))

    sales = [
        make_shipped_sale(date(2021, 1, 1) + timedelta(offset), 5)
        for offset in range(730)
    ]
    sales += [
        make_shipped_sale(date(2021, 6, 5), lead_days) for lead_days in range(100, 200)
    ]
    predictions = predict_lead_days(
        SalesMart(create_small_sources(spark, src_sales=sales), CALENDAR),
        date(2022, 1, 1),
    ).collect()
    assert [row.predicted_days for row in predictions] == pytest.approx([5] * 365)


def test_shipping_model_learns_kit_type_and_quantity_effects(spark):
    sales = []
    for i in range(3_650):
        day = date(2021, 1, 1) + timedelta(i // 5)
        is_slow = i % 10 == 0
        quantity = [8, 64, 1][i % 3]
        lead_time = timedelta(3 + 57 * is_slow + 10 * (quantity == 64))
        sales.append(
            sale(
                order_date=day,
                ship_date=day + lead_time,
                product_id=1 + is_slow,
                quantity=quantity,
            )
        )
    sources = create_small_sources(
        spark, src_sales=sales, src_product=[product(1), product(2, kit_type="SCALE")]
    )
    predictions = predict_lead_days(
        SalesMart(sources, CALENDAR), date(2022, 1, 1)
    ).collect()
    assert [row.predicted_days for row in predictions] == pytest.approx(
        [row.lead_days for row in predictions], abs=0.1
    )


def test_forecast_captures_annual_peak_and_ignores_outlier(spark):
    days = [CALENDAR.first + timedelta(offset) for offset in range(4 * 365)] * 5
    days += [date(year, 11, 11) for year in range(2018, 2022)] * 195 + [
        date(2021, 3, 3)
    ] * 2_000
    mart = SalesMart(
        create_small_sources(spark, src_sales=[sale(order_date=day) for day in days]),
        CALENDAR,
    )
    forecast = {
        row.forecast_date: row.forecast_count
        for row in forecast_regions(mart, date(2022, 1, 1)).collect()
    }
    assert forecast.pop(date(2022, 11, 11)) == pytest.approx(200, rel=0.1)
    assert list(forecast.values()) == pytest.approx([5] * 364, rel=0.1)


def test_category_is_predicted_from_token_seen_once(spark):
    labels = {"alpha": "Boat", "beta": "Plane", "gamma": "Truck"}
    products = [
        product(1, product_name=name, product_category=label)
        for name, label in labels.items()
    ]
    products += [
        product(10 + i, product_name=name, product_category=None)
        for i, name in enumerate(labels)
    ]
    predictions = (
        predict_categories(
            create_source_df(spark, schemas.PRODUCTS, products), F.lit(False)
        )
        .sort("product_id")
        .collect()
    )
    assert [row.predicted_category for row in predictions] == ["boat", "plane", "truck"]


def test_product_clusters_are_compact_and_converged(spark, tables_dir):
    products_pdf = (
        queries.segment_products(spark, tables_dir).toPandas().sort_values("product_id")
    )
    share_exprs = ", ".join(
        f"avg((quarter(order_date) = {quarter})::INT)" for quarter in range(1, 5)
    )
    reference_sql = f"SELECT product_id, count(*), {share_exprs} FROM $facts GROUP BY 1 HAVING count(*) >= 10 ORDER BY 1"
    np.testing.assert_allclose(
        products_pdf.drop(columns="segment"), run_sql(tables_dir, reference_sql)
    )

    points = products_pdf[SHARE_COLUMNS].to_numpy()
    centroids = products_pdf.groupby("segment")[SHARE_COLUMNS].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), products_pdf.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_category_predictions_beat_item_group_baseline(spark, tables_dir):
    baseline_sql = """
        WITH labelled AS (SELECT *, lower(trim(product_category)) AS label FROM src_product WHERE label <> ''),
        usual AS (SELECT item_group, mode(label) AS guess FROM labelled WHERE product_id % 5 <> 0 GROUP BY 1)
        SELECT count(*), avg((label IS NOT DISTINCT FROM guess)::INT) FROM labelled
        LEFT JOIN usual ON labelled.item_group IS NOT DISTINCT FROM usual.item_group WHERE product_id % 5 = 0"""
    [(holdout_count, baseline_accuracy)] = run_sql(tables_dir, baseline_sql)
    predictions = queries.predict_product_category(spark, tables_dir).collect()
    is_correct = [
        row.predicted_category == row.actual_category
        for row in predictions
        if row.actual_category
    ]
    assert len(predictions) > len(is_correct) == holdout_count
    assert np.mean(is_correct) >= baseline_accuracy + 0.2


def test_category_predictions_do_not_depend_on_holdout_labels(spark, awkward_dir):
    products_df = Dataset(spark, awkward_dir).read(schemas.PRODUCTS)
    is_holdout = F.col("product_id") < 12
    relabelled_df = products_df.withColumn(
        "product_category", F.coalesce(F.when(is_holdout, "other"), "product_category")
    )
    expected_df, actual_df = (
        predict_categories(df, is_holdout).drop("actual_category")
        for df in (products_df, relabelled_df)
    )
    assert bag(expected_df) == bag(actual_df)


@pytest.mark.parametrize("won_share", [0, 1])
def test_simulated_uplift_is_recovered_despite_seasonality_trend_and_overlap(
    spark, won_share
):
    sales = []
    baseline_units_by_code = {"double": 0, "dud": 0}
    for offset in range(CALENDAR.day_count):
        day = CALENDAR.first + timedelta(offset)
        baseline_quantity = 3 if day.month == 12 else 1
        codes = ["Double "] * 3 * (offset % 91 < 28) + ["dud"] * 2 * (
            offset % 63 < 21 or day.month == 12
        )
        non_promo_count = (
            20
            + offset // 200
            + 10 * (day.month == 12)
            - (0 if won_share else len(codes))
        )
        for code in codes + [None] * non_promo_count:
            quantity = baseline_quantity * (2 if code == "Double " else 1)
            overrides = {
                "order_date": day,
                "quantity": quantity,
                "unit_price": Decimal(10),
                "promotion_code": code,
            }
            sales.append(sale(str(len(sales)), **overrides))
            if code:
                baseline_units_by_code[code.strip().lower()] += baseline_quantity

    estimates = promotion_uplift(
        SalesMart(create_small_sources(spark, src_sales=sales), CALENDAR)
    ).collect()
    assert {row.promotion for row in estimates} == set(baseline_units_by_code)
    for row in estimates:
        baseline_units = baseline_units_by_code[row.promotion]
        true_uplift = baseline_units * ((row.promotion == "double") + won_share)
        assert row.extra_units == pytest.approx(true_uplift, abs=0.1 * baseline_units)
        assert row.extra_net == pytest.approx(10 * row.extra_units)


@pytest.fixture(scope="module")
def promoted_sales() -> tuple[list[dict], list[dict], dict[str, float]]:
    """Return two years of simulated sales, the promotion calendar and the true uplift in units per promotion.

    While any promotion is active, about half of the orders use an active code.
    """
    rng = np.random.default_rng(5)
    sales = []
    true_uplift = Counter()
    promotions = {
        "win": (100, 160, 1.5),
        "dud": (130, 200, 1.0),
        "loss": (400, 450, 0.7),
    }
    promotions |= {
        "twin a": (600, 620, 1.1),
        "twin b": (600, 620, 1.1),
        "future": (900, 910, 2.0),
    }
    for offset in range(730):
        day = CALENDAR.first + timedelta(offset)
        active = {
            code: multiplier
            for code, (first, last, multiplier) in promotions.items()
            if first <= offset <= last
        }
        expected_count = (
            60
            * 1.0005**offset
            * (1.4 if day.weekday() > 4 else 1)
            * math.prod(active.values())
        )
        true_uplift.update(
            {
                code: expected_count * (1 - 1 / multiplier)
                for code, multiplier in active.items()
            }
        )
        codes = rng.choice(
            [*active, *[None] * max(len(active), 1)], rng.poisson(expected_count)
        )
        sales += [sale(order_date=day, promotion_code=code) for code in codes]
    sales += [
        sale(order_date=date(2018, 10, day), promotion_code=f"single use {day}")
        for day in range(1, 9)
    ]
    calendar = [
        {
            "promotion_code": code,
            "first_day": CALENDAR.first + timedelta(first),
            "last_day": CALENDAR.first + timedelta(last),
        }
        for code, (first, last, _) in promotions.items()
    ]
    return sales, calendar, true_uplift


@pytest.mark.parametrize("has_calendar", [True, False])
def test_overlapping_promotion_effects_are_estimated_separately(
    spark, promoted_sales, has_calendar
):
    sales, calendar, true_uplift = promoted_sales
    mart = SalesMart(create_small_sources(spark, src_sales=sales), CALENDAR)
    calendar_df = create_source_df(spark, schemas.PROMOTION_CALENDAR, calendar)
    uplift_df = (
        scheduled_uplift(mart, mart.sales(), calendar_df)
        if has_calendar
        else promotion_uplift(mart)
    )
    estimates = {row.promotion: row for row in uplift_df.collect()}
    assert estimates.keys() == {*true_uplift, "future" if has_calendar else VOUCHERS}
    for code in ("win", "dud", "loss"):
        assert (
            abs(estimates[code].extra_units - true_uplift[code])
            < 3 * estimates[code].extra_units_error
            < true_uplift["win"] / 4
        )
    assert (estimates["twin a"].status, estimates["twin a"].extra_units) == (
        "inseparable",
        None,
    )
    assert not has_calendar or (
        estimates["future"].status,
        estimates["future"].extra_net,
    ) == ("unobserved", None)


def generate_daily_orders(day_count: int, get_daily_codes) -> list[dict]:
    """Generate 100 non-promotional orders per day, plus one order for each of that day's promotion codes."""
    return [
        sale(
            f"{offset}-{order_index}",
            order_date=CALENDAR.first + timedelta(offset),
            promotion_code=code,
        )
        for offset in range(day_count)
        for order_index, code in enumerate([None] * 100 + get_daily_codes(offset))
    ]


def test_only_single_order_codes_are_pooled(spark):
    sales = generate_daily_orders(
        120,
        lambda offset: ["thin"] * (20 <= offset < 70) + ["pair"] * 2 * (offset == 80),
    )
    sales += [
        sale("large", order_date=CALENDAR.first + timedelta(100), promotion_code="once")
    ] * 30
    uplift_df = promotion_uplift(
        SalesMart(create_small_sources(spark, src_sales=sales), CALENDAR)
    )
    estimates = {row.promotion: row.extra_units for row in uplift_df.collect()}
    assert estimates == pytest.approx(
        {"thin": 50, "pair": 2, VOUCHERS: 30}, rel=0.1, abs=0.5
    )


def test_uplift_reports_all_codes_and_recovers_campaign_with_more_codes_than_days(
    spark,
):
    def get_daily_codes(offset: int) -> list[str]:
        return [f"friend {offset}", f"club {offset}"] * 2 + ["big"] * 50 * (
            20 <= offset < 45
        )

    uplift_df = promotion_uplift(
        SalesMart(
            create_small_sources(
                spark, src_sales=generate_daily_orders(90, get_daily_codes)
            ),
            CALENDAR,
        )
    )
    estimates = {row.promotion: row for row in uplift_df.collect()}
    assert estimates.keys() == {
        code for offset in range(90) for code in get_daily_codes(offset)
    }
    assert estimates.pop("big").extra_units == pytest.approx(50 * 25, rel=0.02)
    assert {(row.status, row.day_count) for row in estimates.values()} == {
        ("inseparable", 1)
    }


def test_effects_from_interval_boundaries_match_dense_design_matrix_fit(spark):
    rng = np.random.default_rng(6)
    baseline = np.column_stack([np.ones(40), np.linspace(0, 1, 40)])
    design_matrix = np.column_stack([np.zeros((40, 50)), baseline])
    boundaries = []
    for factor in range(50):
        for start, stop in (
            np.sort(rng.choice(41, 4, replace=False)).reshape(2, 2).tolist()
        ):
            design_matrix[start:stop, factor] = exposure = rng.uniform(0.001, 1)
            boundaries += [(factor, start, -1, exposure), (factor, stop, 1, exposure)]
    totals = rng.poisson(300, 40).astype(float)
    line_counts = np.full(40, 100.0)
    exposures = Exposures.of(
        spark.createDataFrame(
            boundaries, "factor long, day int, sign int, exposure double"
        ),
        baseline,
    )

    model = fit_daily_model(design_matrix, totals, line_counts)
    effects = exposures.effects(totals, line_counts).collect()
    assert len(effects) == 50
    for factor, *actual in effects:
        daily_uplift = -model.predict(design_matrix) * np.expm1(
            -model.coefficients[factor] * design_matrix[:, factor]
        )
        gradient = daily_uplift @ design_matrix
        gradient[factor] = model.predict(design_matrix) @ design_matrix[:, factor]
        assert actual == pytest.approx(
            [daily_uplift.sum(), np.sqrt(gradient @ model.covariance @ gradient)],
            rel=1e-5,
        )


def test_uplift_is_stable_when_last_day_is_dropped(spark, promoted_sales):
    sources = create_small_sources(spark, src_sales=promoted_sales[0])
    effects = []
    for day_count in (729, 730):
        mart = SalesMart(
            sources,
            DateRange(CALENDAR.first, CALENDAR.first + timedelta(day_count - 1)),
        )
        effects.append(
            promotion_uplift(mart).where("promotion = 'win'").first().extra_units
        )
    assert effects[0] == pytest.approx(effects[1], rel=0.01)


@pytest.mark.parametrize("query", MODELS)
@pytest.mark.parametrize("tables", ["awkward", "one of each", "empty"])
def test_models_return_finite_values_on_degenerate_input(
    spark, tmp_path, query, tables
):
    shipped_sales = [
        sale(order_date=day, ship_date=day)
        for day in (date(2021, 12, 31), date(2022, 1, 1))
    ] * 6
    datasets = {
        "awkward": generate_edge_case_tables(),
        "one of each": {
            schemas.SALES: shipped_sales,
            schemas.PRODUCTS: [product(1), product(5)],
            schemas.STATES: [{"state_id": 10, "region_id": 1}],
            schemas.REGIONS: [{"region_id": 1}],
        },
        "empty": dict.fromkeys(schemas.OPERATIONAL_TABLES, []),
    }
    rows = query(spark, write_tables(tmp_path, datasets[tables])).collect()
    for name, value in (field for row in rows for field in row.asDict().items()):
        if isinstance(value, float):
            assert math.isfinite(value)
        if name in ("forecast_count", "predicted_days", "segment"):
            assert value >= 0
