"""Exact arithmetic for money and meter readings, with safe handling of division by zero."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide
from pyspark.sql.types import DecimalType


@cache
def to_decimal(column: str, precision: int, scale: int) -> Column:
    """Cast to decimal, rounding the shortest decimal form half away from zero. NaN and overflow become null."""
    return col(column).try_cast(DecimalType(precision, scale))


def rounded_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide as decimals and round half away from zero, returning null if the denominator is zero.

    With doubles, floating-point error would round ties such as 1.005 in the wrong direction.
    """
    quotient = try_divide(
        numerator.cast("decimal(22,3)"), denominator.cast("decimal(18,2)")
    )
    return F.round(quotient, scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(column: str) -> Column:
    """Return the unrounded, order-independent mean of a decimal column. Spark's `avg` would round it."""
    return ratio(F.sum(column), count(column))


def total(column: str | Column) -> Column:
    """Sum a money or energy column and cast it to the decimal type that all marts use for totals."""
    return F.sum(column).cast("decimal(18,2)")


def null_to_zero(column: str | Column) -> Column:
    """Replace nulls with zero, preserving the column's type."""
    return coalesce(column, lit(0).cast("tinyint"))
