"""Arithmetic on monetary amounts and counts.

Amounts are summed and compared as exact decimals, so ties, thresholds and rounding never depend
on partitioning. They are converted to floating point only for output.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    nullif,
    shiftright,
    signum,
    try_divide,
)
from pyspark.sql.types import DecimalType

QUANTITY = DecimalType(15, 3)
PRICE = DecimalType(18, 4)
# Two digits below Spark's maximum precision, so totals can be added without losing scale.
MONEY = DecimalType(36, QUANTITY.scale + PRICE.scale)


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_literal(value: float) -> Column:
    """Return an exact decimal literal: 0.1 is one tenth, not the nearest double."""
    return lit(Decimal(str(value)))


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(col), lit(0))


def sum_money(col: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return total(col).cast(MONEY)


def coalesce_zero(col: Column | str) -> Column:
    return coalesce(col, lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int, scale: int = 1
) -> Column:
    """Round ``scale * numerator / denominator`` half away from zero; null if ``denominator`` is 0.

    Integer division counts half-units of the last decimal place, which avoids double rounding.
    """
    numerator = as_column(numerator).cast(MONEY)
    denominator = as_column(denominator)
    half_units = call_function(
        "div",
        F.abs(numerator) * (2 * scale * 10**digits),
        nullif(F.abs(denominator), lit(0)),
    )
    sign = (signum(numerator) * signum(denominator)).cast("long")
    return sign * shiftright(half_units + 1, 1) / 10**digits


def percent(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    return rounded_ratio(numerator, denominator, digits, scale=100)


def delta_pct(current: Column, previous: Column) -> Column:
    """Return the percent change to one decimal place, or null if ``previous`` is null or 0."""
    return percent(current - previous, F.abs(previous), 1)


def reaches_share(
    amount: Column | str, total_amount: Column | str, min_share: float
) -> Column:
    """Check that ``amount`` is at least ``min_share`` of ``total_amount`` by cross-multiplying."""
    fraction = Fraction(str(min_share))
    # Spark reduces the scale by one at this precision. Multiply by 10 so the dropped digit is 0.
    scaled_amount = as_column(amount) * (10 * fraction.denominator)
    return scaled_amount >= as_column(total_amount) * (10 * fraction.numerator)


def is_within_tolerance(
    amount: Column | str, target: Column | str, tolerance: float
) -> Column:
    """Check that ``amount`` differs from ``target`` by strictly less than ``tolerance * target``."""
    return ~reaches_share(
        F.abs(as_column(amount) - as_column(target)), target, tolerance
    )


def return_rate(returns_value: Column | str, revenue: Column | str) -> Column:
    """Compute the ratio of returned value to revenue, clamped to [0, 1]."""
    return greatest(
        least(coalesce_zero(ratio(returns_value, revenue)), lit(1.0)), lit(0.0)
    )


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast computed amounts to double for display. Quantities and prices keep their type."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
            and field.dataType not in (QUANTITY, PRICE)
        }
    )
