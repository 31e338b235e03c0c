"""Sums, means and ratios that are either exact or rounded only once."""

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, rint, try_divide, when

from stayline.schema import MONEY_TOTAL


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return coalesce(value, lit(0))


def to_hundredths(name: str) -> Column:
    """Convert a stored amount or volume of up to ten digits to an exact bigint of hundredths.

    Spark sums bigints about twice as fast as decimals, with a quarter of the shuffle size. The sum
    can reach 92 quadrillion whole units before it overflows.
    """
    return _round_to_hundredths(name).cast("bigint")


def from_hundredths(hundredths: Column) -> Column:
    """Convert hundredths back to a decimal with two places. Inverse of `to_hundredths`."""
    return (hundredths * Decimal("0.01")).cast(MONEY_TOTAL)


def sum_fixed_point(name: str) -> Column:
    """Sum a stored amount exactly using `to_hundredths`; null if there are no non-null values."""
    return from_hundredths(F.sum(to_hundredths(name)))


def sum_money(amount: Column | str) -> Column:
    """Sum decimals of any precision, such as totals, exactly; 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide by an integer `denominator` and round to `scale` decimal places; null if it is 0.

    Ties round away from zero. Spark rounds a high-precision decimal quotient to six places, so
    double rounding could turn 0.0049999 into 0.01. Subtracting the remainder first makes the
    quotient exact at `scale + 1` places.
    """
    dividend = numerator.cast("decimal(38,4)")
    divisor = when(denominator != 0, denominator).cast("decimal(19,0)")
    remainder = dividend % (divisor * Decimal(1).scaleb(-scale - 1))
    return F.round((dividend - remainder) / divisor, scale)


def rounded_mean(value: Column | str, scale: int) -> Column:
    """Average the non-null values, rounding once to `scale` decimal places."""
    return rounded_ratio(F.sum(value), count(value), scale)


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, from 0.00 to 100.00; null if `total` is 0."""
    return rounded_ratio(part * 100, total, 2).cast("decimal(5,2)")


def unrounded_mean(name: str) -> Column:
    """Average non-null values with up to two decimal places, returning the nearest double.

    `avg` keeps only six places for decimals and depends on row order for doubles. Integer
    hundredths sum exactly, so equal means produce identical doubles and tie when ranked.
    """
    return try_divide(F.sum(_round_to_hundredths(name)), count(name) * 100.0)


def cumulative_share(name: str, order_col: str) -> Column:
    """Return the running sum of a column as a fraction of its total.

    The window is unpartitioned, so use this only on small summary tables.
    """
    running_window = Window.orderBy(order_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sum, total = (
        F.sum(name).over(w).cast("double") for w in (running_window, full_window)
    )
    return try_divide(running_sum, total)


def round_to_int(value: Column) -> Column:
    """Round a double to the nearest int, ties to even; null if it is non-finite or out of range."""
    return rint(value).try_cast("int")


def _round_to_hundredths(name: str) -> Column:
    return expr(f"rint(double(`{name}`) * 100)")
