"""Numeric parsing, and precision-preserving sums, means and ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmill.schemas import AMOUNT, PRICE, TOTAL

_COUNT_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DIGITS = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
# Limit exponent length: the cast would expand longer ones digit by digit or fail the task.
_AMOUNT_PATTERN = rf"\A *[+-]?{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,3}})? *\z"
_ZERO_PATTERN = rf"\A *[+-]?(?:(?:0+(?:\.0*)?|\.0+)[eE]\+?[0-9]+|{_DIGITS}[eE]-0*[1-9][0-9]{{3,}}) *\z"


def parse_count(text: Column) -> Column:
    """Parse digits with an optional sign and surrounding spaces as a bigint; null if invalid."""
    return F.when(text.rlike(_COUNT_PATTERN), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse a numeric string, rounding to six decimal places; null if invalid or out of range."""
    return F.coalesce(
        F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(AMOUNT)),
        F.when(text.rlike(_ZERO_PATTERN), F.lit(0).cast(AMOUNT)),
    )


def to_millionths(amount: Column) -> Column:
    """Convert a stored amount to integer millionths. The result always fits in a bigint."""
    return (amount * 1_000_000).cast("bigint")


def from_millionths(millionths: Column) -> Column:
    """Convert integer millionths back to an amount. Inverse of :func:`to_millionths`."""
    return (millionths * F.lit(Decimal("0.000001"))).cast(AMOUNT)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of non-null amounts, defaulting to 0 because charts need a value."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles without rounding, returning null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def mean(amount: Column | str) -> Column:
    """Return the unrounded mean of non-null amounts. The exact sum makes it order-independent."""
    return safe_divide(F.sum(amount), F.count(amount))


def median_of_sorted(sorted_values: Column | str) -> Column:
    """Return the median of a sorted array (exact for decimals), or null if it is empty."""
    size = F.array_size(sorted_values)
    middle_sum = F.get(sorted_values, F.shiftright(size - 1, 1)) + F.get(
        sorted_values, F.shiftright(size, 1)
    )
    return middle_sum * F.lit(Decimal("0.5"))


def average_price(revenue: Column, sales: Column) -> Column:
    """Return ``revenue / sales`` rounded half away from zero to four places; null if sales is 0.

    Decimal division already rounds, and double rounding can change the last digit. To avoid this,
    compute the exact integer quotient in ten-thousandths and round based on the remainder.
    """
    scaled_revenue = revenue.cast(TOTAL) * 10_000
    sales = sales.cast(TOTAL)
    remainder = F.try_mod(scaled_revenue, sales)
    sign = F.when((scaled_revenue < 0) == (sales < 0), 1).otherwise(-1)
    carry = F.when(F.abs(remainder) * 2 >= F.abs(sales), sign).otherwise(0)
    quotient = F.try_divide(scaled_revenue - remainder, sales).cast("decimal(32,0)")
    return ((quotient + carry) * F.lit(Decimal("0.0001"))).cast(PRICE)
