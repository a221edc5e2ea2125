"""Money and ratio helpers. Amounts stay decimal, so totals do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from ordermill.schemas import MONEY


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the ``MONEY`` decimal type."""
    return _column(amount).cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Sum the amounts as ``MONEY``, returning null if there are no non-null values."""
    return to_money(F.sum(amount))


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum the amounts as ``MONEY``, returning 0 if there are no non-null values."""
    return to_money(zero_if_null(F.sum(amount)))


def divide_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or 0 if the denominator is 0 or either input is null."""
    return zero_if_null(divide_or_null(numerator, denominator))


def rounded_mean(total: Column | str, count: Column | str, scale: int) -> Column:
    """Divide an integer or decimal total by a count, rounding half away from zero.

    Uses decimal division because, as a double, a tie such as 1.005 would round the wrong way.
    """
    mean = try_divide(total, _column(count).cast("decimal(19,0)"))
    return F.round(mean, scale).try_cast(f"decimal(18,{scale})")
