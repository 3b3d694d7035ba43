"""Date expressions for the reporting calendar and fiscal year."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofweek,
    explode,
    lit,
    quarter,
    rpad,
    sequence,
    weekofyear,
)

# Sentinel end date for open-ended periods.
OPEN_END_DATE = date(9999, 12, 31)


def date_literal(value: date) -> Column:
    """Return a date literal that is independent of the time zone."""
    return lit(value.isoformat()).cast("date")


def timestamp_literal(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def year_and_month(date_col: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def months_since(date_col: Column, origin: date) -> Column:
    """Return the number of calendar months from `origin` to `date_col`, ignoring the day."""
    return (F.year(date_col) - origin.year) * 12 + F.month(date_col) - origin.month


@dataclass(frozen=True)
class Calendar:
    """A reporting calendar with an inclusive date range and a fiscal year start month."""

    start: date = date(2022, 1, 1)
    end: date = date(2026, 12, 31)
    fiscal_start_month: int = 9

    def __post_init__(self):
        if self.start > self.end or self.fiscal_start_month not in range(1, 13):
            raise ValueError(f"{self} has no days or no such month")

    def holds(self, date_col: Column) -> Column:
        """Return true for dates in range. Filtering on this avoids a join with the calendar."""
        return date_col.between(date_literal(self.start), date_literal(self.end))

    def days(self) -> Column:
        """Generate one row per day."""
        return explode(sequence(date_literal(self.start), date_literal(self.end)))

    def fiscal_year_of_month(self, year: Column, month: Column) -> Column:
        """Return a month's fiscal year, labeled by the calendar year in which it starts."""
        return year - (month < self.fiscal_start_month).cast("int")

    def fiscal_year(self, date_col: Column) -> Column:
        return self.fiscal_year_of_month(F.year(date_col), F.month(date_col))

    def attributes(self, date_col: Column) -> list[Column]:
        """Return the date dimension attributes that reports group by.

        Weeks are ISO weeks and weekdays start at 0 for Sunday. English month and day names are
        right-padded with spaces to nine characters, the length of the longest name.
        """
        return [
            F.year(date_col).alias("year"),
            quarter(date_col).alias("quarter"),
            F.month(date_col).alias("month"),
            rpad(date_format(date_col, "MMMM"), 9, " ").alias("month_name"),
            weekofyear(date_col).alias("week_of_year"),
            dayofmonth(date_col).alias("day_of_month"),
            (dayofweek(date_col) - 1).alias("day_of_week"),
            rpad(date_format(date_col, "EEEE"), 9, " ").alias("day_name"),
            self.fiscal_year(date_col).alias("fiscal_year"),
        ]
