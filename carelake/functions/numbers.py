"""Sums and ratios that keep full precision until the final step and handle empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide


def null_to_zero(column: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(column, lit(0))


def total(column: Column | str) -> Column:
    """Aggregate function: return the sum, or zero if there are no non-null values."""
    return null_to_zero(F.sum(column))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(
    numerator: Column, count: Column, precision: int, scale: int
) -> Column:
    """Divide an amount or count by ``count``, rounding half away from zero; null if it is zero.

    Uses decimal division because floating-point error can round a tie the wrong way.
    """
    quotient = try_divide(numerator.cast("decimal(24,2)"), count.cast("decimal(19,0)"))
    return quotient.cast(f"decimal({precision},{scale})")


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to one decimal place."""
    return rounded_ratio(part * 100, whole, 4, 1)
