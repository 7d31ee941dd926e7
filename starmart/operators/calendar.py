"""Date ranges and the calendar dimension built from them."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, date_literal, is_weekend, week_of_year


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. Empty if `first` is after `last`."""

    first: date
    last: date

    @property
    def day_count(self) -> int:
        """The number of days in the range."""
        return max((self.last - self.first).days + 1, 0)

    @property
    def month_count(self) -> int:
        """The number of calendar months that the range overlaps."""
        return max(
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1,
            0,
        )

    def contains(self, date_col: Column) -> Column:
        """Check whether the date is in the range, using a predicate that can be pushed down to file scans."""
        return date_col.between(date_literal(self.first), date_literal(self.last))

    def day_number(self, date_col: Column | str) -> Column:
        """Return the date's zero-based day offset from the start of the range."""
        return F.datediff(date_col, date_literal(self.first))

    def day_at(self, offset: Column) -> Column:
        """Return the date at a zero-based day offset."""
        return F.date_add(date_literal(self.first), offset.cast("int"))

    def month_number(self, date_col: Column | str) -> Column:
        """Return the date's zero-based month offset from the first month of the range."""
        return (
            (F.year(date_col) - self.first.year) * 12
            + F.month(date_col)
            - self.first.month
        )

    def month_at(self, offset: Column) -> Column:
        """Return the first day of the month at a zero-based month offset."""
        return F.add_months(date_literal(self.first.replace(day=1)), offset)


def date_series(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Generate one row per `date` in the range."""
    return spark.range(0, date_range.day_count, numPartitions=1).select(
        date_range.day_at(F.col("id")).alias("date")
    )


def days_of_years(years: DataFrame) -> DataFrame:
    """Explode each `year` into one row per `date`."""
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    offsets = years.select(
        "year",
        F.explode(F.sequence(F.lit(0), F.datediff(year_end, year_start))).alias(
            "offset"
        ),
    )
    return offsets.select(F.date_add(year_start, "offset").alias("date"))


def calendar_attributes(dates: DataFrame) -> DataFrame:
    """Derive the ten calendar columns for each `date`. Month and day names are English regardless of locale."""
    return dates.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "EEEE").alias("day_name"),
        week_of_year("date").alias("week_of_year"),
        is_weekend("date").alias("is_weekend"),
    )


def build_calendar(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Build the calendar dimension for a date range."""
    return calendar_attributes(date_series(spark, date_range))
