"""Test column expressions against known values and day-by-day reference calculations."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.functions.sales import sale_flags, sale_measures
from starmart.functions.text import normalize_code, normalize_label
from starmart.operators.calendar import DateRange, build_calendar, date_series
from starmart.runtime import settings
from starmart.sources.schemas import PRODUCT_ATTRIBUTES, PRODUCTS, SALES
from starmart.star import FLAGS, PRODUCT
from tests.awkward import compute_dimension_hash
from tests.support import create_source_df, product, sale


def test_calendar_matches_python_reference(spark):
    date_range = DateRange(date(1995, 1, 1), date(2030, 12, 31))
    expected, week = [], 0
    for day in (
        date_range.first + timedelta(offset) for offset in range(date_range.day_count)
    ):
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        date_parts = (day.year, (day.month + 2) // 3, day.month, day.day)
        expected.append(
            (
                int(f"{day:%Y%m%d}"),
                day,
                *date_parts,
                f"{day:%B}",
                f"{day:%A}",
                week,
                day.isoweekday() > 5,
            )
        )

    calendar = build_calendar(spark, date_range).collect()
    assert calendar == expected
    assert max(row.week_of_year for row in calendar) == 54


def test_calendar_is_empty_for_reversed_date_range(spark):
    assert build_calendar(
        spark, DateRange(date(2020, 1, 2), date(2020, 1, 1))
    ).isEmpty()


def test_date_keys_round_trip(spark):
    dates_df = date_series(spark, DateRange(date.min, date.max))
    assert dates_df.where(
        dates.date_from_key(dates.date_key("date")) != F.col("date")
    ).isEmpty()


def test_working_days_match_python_reference(spark):
    intervals_df = date_series(
        spark, DateRange(date(1969, 12, 15), date(1970, 1, 15))
    ).select("date", F.explode(F.sequence(F.lit(0), F.lit(16))).alias("length"))
    result_df = intervals_df.select(
        "*", dates.working_days_between("date", F.date_add("date", "length"))
    )
    for start, length, actual in result_df.collect():
        assert actual == sum(
            (start + timedelta(offset)).isoweekday() <= 5
            for offset in range(1, length + 1)
        )


def test_format_timestamp_ignores_session_time_zone_dst_gap(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        formatted_df = spark.range(1).select(
            dates.format_timestamp(
                dates.time_literal(datetime(2019, 3, 10, 2, 30, 0, 5))
            )
        )
        assert formatted_df.first()[0] == "2019-03-10 02:30:00"


def test_product_hash_does_not_truncate_long_unicode_text(spark):
    products = [
        product(1),
        product(
            2, product_name="é|🚁" * 700, channels=None, retail_price=Decimal("0.00")
        ),
    ]
    hashes = [
        row.hash_diff
        for row in PRODUCT.members(
            create_source_df(spark, PRODUCTS, products), "product_id"
        ).collect()
    ]
    assert hashes[0].hex() == "e27af854b11095d4e9b88fc4dfb0d8fa"
    assert hashes == [
        compute_dimension_hash(*map(row.get, PRODUCT_ATTRIBUTES)) for row in products
    ]


@pytest.mark.parametrize(
    ("code", "discount", "expected"),
    [
        (None, None, "dc9c7f551ed8ad1e29c5637bbec2fb54"),
        (None, Decimal("0.01"), "d5654bcab205dd92c5efd6e43ad7376f"),
        ("SALE", Decimal("5.00"), "6f797ca027e4737ff8b75c53c08589a9"),
    ],
)
def test_flags_hash(spark, code, discount, expected):
    flagged_df = create_source_df(
        spark, SALES, [sale(promotion_code=code, discount_amount=discount)]
    ).withColumns(sale_flags())
    assert flagged_df.select(FLAGS.hash_of(flagged_df)).first()[0].hex() == expected


def test_normalization_trims_only_ascii_spaces_and_preserves_accents(spark):
    texts = [None, "", "  ", " SalÉ ", "A\t", "A ", "ΟΔΟΣ", "İ"]
    normalized_df = (
        spark.range(1)
        .select(F.explode(F.lit(texts)).alias("text"))
        .select(normalize_code("text"), normalize_label("text"))
    )
    assert normalized_df.collect() == [
        (text and text.rstrip(" ").lower(), (text or "").strip(" ").lower() or None)
        for text in texts
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amount_overflow_raises(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="does not fit"
    ):
        create_source_df(
            spark, SALES, [sale(quantity=10, unit_price=Decimal(10**15))]
        ).withColumns(sale_measures()).collect()
