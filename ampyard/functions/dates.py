"""Strict parsing and formatting of timezone-naive timestamps, and the reporting period.

Nothing here uses the session time zone, so values never shift at daylight saving transitions.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    rpad,
    sequence,
    trunc,
    weekday,
    when,
)

# Spark's casts are lenient about formats, so strings must match one of these patterns before casting.
_DAY = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DAY_OR_MONTH = r"\A(?!0000)\d{4}-\d\d(-\d\d)?\z"
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?\z"
_DAY_FIRST_TIME = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d\z"


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first_day: date
    last_day: date

    def __post_init__(self):
        if self.last_day < self.first_day:
            raise ValueError(f"The period ends on {self.last_day}, before it begins.")

    def contains(self, day: Column) -> Column:
        return day.between(self.first_day, self.last_day)

    def days(self) -> Column:
        """Return an array of all dates in the period."""
        return sequence(lit(self.first_day), lit(self.last_day))

    def months(self) -> Column:
        """Return an array of the first day of each month in the period."""
        first_month = self.first_day.replace(day=1)
        return sequence(lit(first_month), lit(self.last_day), expr("interval 1 month"))


REPORTING_PERIOD = Period(date(2024, 1, 1), date(2025, 12, 31))
PERIOD_SETTING = "spark.ampyard.period"


def reporting_period(spark: SparkSession) -> Period:
    """Return the period set in the Spark config as `<first day>/<last day>`, or the default period."""
    setting = spark.conf.get(PERIOD_SETTING, None)
    return (
        Period(*map(date.fromisoformat, setting.split("/")))
        if setting
        else REPORTING_PERIOD
    )


def parse_day(text: Column) -> Column:
    """Parse `yyyy-MM-dd` as a date, returning null for invalid input."""
    return when(text.rlike(_DAY), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse `yyyy-MM-dd` or `yyyy-MM` to the first day of the month, returning null for invalid input."""
    return when(text.rlike(_DAY_OR_MONTH), month_of(text.try_cast("date")))


@cache
def parse_billing_time(column: str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss[.fraction]` or `dd/MM/yyyy HH:mm`, returning null for invalid input."""
    text = col(column)
    reordered = concat(
        text.substr(7, 4),
        lit("-"),
        text.substr(4, 2),
        lit("-"),
        text.substr(1, 2),
        text.substr(11, 6),
    )
    iso = when(text.rlike(_ISO_TIME), text).when(text.rlike(_DAY_FIRST_TIME), reordered)
    return iso.try_cast("timestamp_ntz")


def format_iso_time(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS`."""
    text = time.cast("string")
    return concat(text.substr(1, 19), lit("."), rpad(text.substr(21, 6), 6, "0"))


def format_day_first_time(time: Column) -> Column:
    """Format a timestamp as `dd/MM/yyyy HH:mm`."""
    text = time.cast("string")
    return concat(
        text.substr(9, 2),
        lit("/"),
        text.substr(6, 2),
        lit("/"),
        text.substr(1, 4),
        text.substr(11, 6),
    )


def day_of(time: str) -> Column:
    """Return the date of a timezone-naive timestamp."""
    return col(time).cast("date")


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Check whether a date is in `dates`, which must be non-empty. `isin` would fail on years before 1000."""
    literals = ", ".join(f"date '{day}'" for day in sorted(dates))
    return expr(f"{column} in ({literals})")


def month_of(day: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def iso_weekday(day: str | Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def is_weekend(day: str | Column) -> Column:
    return iso_weekday(day) >= 6
