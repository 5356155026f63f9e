"""Premiums, means and standard deviations, rounded once using HALF_UP (ties away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from solemart.functions.columns import ColumnOrName, as_column
from solemart.schemas import FRACTION, PERCENT

# Precision is high enough for any sum, but low enough for Spark to keep a scale of 16 in division.
_DIVIDEND_TYPE = DecimalType(26, 4)


def relative_change(price: str, base: str) -> Column:
    """Return ``(price - base) / base`` to four decimal places, or null if the base is null or 0.

    This runs once per sale, so it avoids slow decimal division. Integer cents are exact as doubles,
    as is their quotient truncated to half a basis point, which is enough to round correctly.
    """
    price_cents, base_cents = (
        f"rint(double({amount}) * 100)" for amount in (price, base)
    )
    half_basis_points = (
        f"bigint(try_divide(({price_cents} - {base_cents}) * 20000, {base_cents}))"
    )
    return F.expr(f"cast({half_basis_points} AS decimal(16, 0)) * 0.00005").cast(
        FRACTION
    )


def safe_divide(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a decimal sum by a count without final rounding; return null if the count is 0."""
    return F.try_divide(as_column(total).cast(_DIVIDEND_TYPE), as_column(count))


def mean(value: str) -> Column:
    """Aggregate a decimal column to its mean. The caller rounds the result by casting.

    Spark's ``avg`` rounds to four extra decimal places, which can cause double-rounding errors.
    """
    return safe_divide(f"sum({value})", f"count({value})")


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate like ``mean``, using ``weight`` as each row's frequency."""
    return safe_divide(
        f"sum({value} * {weight})", f"sum(nvl2({value}, {weight}, NULL))"
    )


def as_percent(fraction: ColumnOrName) -> Column:
    """Convert a fraction to a percentage with one decimal place."""
    return (as_column(fraction).cast(DecimalType(20, 3)) * 100).cast(PERCENT)


def to_basis_points(fraction: str) -> Column:
    """Convert a four-decimal fraction to whole basis points, which are exact as doubles."""
    return F.expr(f"rint(double({fraction}) * 10000)")


def from_basis_points(points: ColumnOrName) -> Column:
    """Convert basis points to a four-decimal fraction, ignoring floating-point noise near ties."""
    return (as_column(points).cast(DecimalType(24, 8)) * F.lit(Decimal("0.0001"))).cast(
        FRACTION
    )


def volatility(fraction: str) -> Column:
    """Aggregate a fraction to its population standard deviation, with four decimal places."""
    return from_basis_points(F.stddev_pop(to_basis_points(fraction)))
