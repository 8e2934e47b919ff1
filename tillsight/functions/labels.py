"""Format numbers as human-readable text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    format_string,
    lit,
    regexp_count,
    when,
)

NOT_AVAILABLE = "n/a"


def format_whole_units(amount: Column) -> Column:
    """Format an amount as a whole number using half-even rounding, e.g. ``-1,234``."""
    return format_number(bround(amount), 0)


def money_text(amount: Column, currency: Column | str) -> Column:
    """Format an amount with a currency prefix, e.g. ``GBP 1,234``."""
    return concat(lit(currency), lit(" "), format_whole_units(amount))


def format_compact_money(amount: Column, currency: str) -> Column:
    """Format an amount in compact notation, e.g. ``GBP 1.23M``, ``GBP 4.5k`` or ``GBP 678``."""

    def format_scaled(exponent: int, digits: int, suffix: str) -> Column:
        scaled_amount = F.round(amount, digits - exponent) / 10**exponent
        return concat(
            lit(f"{currency} "), format_number(scaled_amount, digits), lit(suffix)
        )

    return (
        when(F.abs(amount) >= 1_000_000, format_scaled(6, 2, "M"))
        .when(F.abs(amount) >= 1_000, format_scaled(3, 1, "k"))
        .otherwise(format_scaled(0, 0, ""))
    )


def format_signed_change(change: Column, unit: str = "%") -> Column:
    """Format a change with an explicit sign, e.g. ``+4.0%``, or as ``n/a`` if it is null."""
    text = concat(format_string("%+.1f", change), lit(unit))
    return when(change.isNull(), NOT_AVAILABLE).otherwise(text)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"\S+"))
