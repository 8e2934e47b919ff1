"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    date_format,
    date_part,
    date_sub,
    lit,
    month,
    sin,
    weekday,
)

from tillsight.functions.amounts import as_column

UNDATED = "undated"


def invoice_day() -> Column:
    return col("invoice_date").cast("date")


def start_of_day(day: Column | date) -> Column:
    """Return the timestamp for midnight at the start of ``day``."""
    return lit(day).cast("timestamp_ntz")


def date_array(days: Iterable[date]) -> Column:
    return array(*map(lit, days)).cast("array<date>")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods between timestamps: 23 hours is 0 days, even across midnight."""
    return date_part(lit("DAY"), as_column(end) - as_column(start)).cast("long")


def month_label(day: Column | str) -> Column:
    return coalesce(date_format(day, "yyyy-MM"), lit(UNDATED))


def week_start(day: Column) -> Column:
    """Return the Monday of the calendar week containing ``day``."""
    return date_sub(day, weekday(day))


def encode_cyclic_month(day: Column | str) -> dict[str, Column]:
    """Encode the month as sine and cosine features, so December and January are adjacent."""
    angle = month(day) * (2 * math.pi / 12)
    return {"month_sin": F.round(sin(angle), 12), "month_cos": F.round(cos(angle), 12)}
