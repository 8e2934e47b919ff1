"""Split CSV records into cells and parse them into typed values. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import DecimalType

# Placeholders that CSV exports use for missing values.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = rf"\A *+{_MANTISSA} *+\z"
_SCIENTIFIC_NUMBER = rf"\A *+{_MANTISSA}[eE][+-]?0*\d{{1,4}} *+\z"
# Matches a zero mantissa, or a negative exponent so large that expanding it would stall the task.
_SCIENTIFIC_ZERO = (
    rf"\A *+(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_MANTISSA}[eE]-0*+\d{{5,}}+) *+\z"
)

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'


def present(cell: Column) -> Column:
    """Replace missing-value placeholders with null."""
    return when(~cell.isin(*NULL_TOKENS), cell)


def trim_whitespace(cell: Column) -> Column:
    return btrim(cell, lit(WHITE_SPACE))


def to_timestamp(cell: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp using ``pattern``, or strictly as ``yyyy-MM-dd HH:mm:ss`` by default."""
    if pattern is None:
        return when(cell.rlike(_TIMESTAMP), cell.try_cast("timestamp_ntz"))
    is_parseable = try_to_timestamp(cell, lit(pattern)).isNotNull()
    return when(is_parseable, to_timestamp_ntz(cell, lit(pattern)))


def to_decimal(cell: Column, decimal_type: DecimalType) -> Column:
    """Parse ASCII digits with optional sign and exponent; null if the rounded value overflows."""
    return (
        when(cell.rlike(_PLAIN_NUMBER), cell)
        .when(cell.rlike(_SCIENTIFIC_ZERO), "0")
        .when(cell.rlike(_SCIENTIFIC_NUMBER), cell)
        .try_cast(decimal_type)
    )


def to_customer_id(cell: Column) -> Column:
    """Trim an ID and strip the ``.0`` that spreadsheets add to integers. Blanks become null."""
    return regexp_replace(
        nullif(trim_whitespace(cell), lit("")), r"\A(\d++)\.0\z", "$1"
    )


def split_record(record: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null if the quoting is malformed.

    ``from_csv`` would guess at malformed records and requires one schema for all rows. Records
    without quotes are split on commas, which is much faster than matching each field.
    """
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    is_plain = ~(record.contains('"') | record.contains("\r") | record.contains("\n"))
    is_well_formed = record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return when(is_plain, split(record, ",")).when(is_well_formed, fields)


def unquoted(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
