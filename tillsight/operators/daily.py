"""Daily sales aggregates. Days without sales are treated as closed and omitted, not zero-filled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from tillsight.functions.amounts import sum_money, total
from tillsight.functions.dates import invoice_day, start_of_day
from tillsight.operators.cleaning import is_return, is_sale, filter_sales_not_null

# Stored lines are partitioned by this column: the first day of the invoice's month.
MONTH_PARTITION = "invoice_month"


def get_sales_date_range(lines: DataFrame) -> tuple[date, date] | None:
    """Return the first and last sale dates, or None if no sale has a date."""
    first_day, last_day = (
        filter_sales_not_null(lines)
        .agg(F.min(invoice_day()), F.max(invoice_day()))
        .first()
    )
    return None if last_day is None else (first_day, last_day)


def filter_date_range(lines: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter lines to an inclusive date range, pruning month partitions where available."""
    invoice_ts = col("invoice_date")
    in_range = (invoice_ts >= start_of_day(start_date)) & (
        invoice_ts < start_of_day(end_date + timedelta(days=1))
    )
    if MONTH_PARTITION in lines.columns:
        in_range &= col(MONTH_PARTITION).between(start_date.replace(day=1), end_date)
    return lines.filter(in_range)


def aggregate_to_invoice_grain(lines: DataFrame) -> DataFrame:
    """Aggregate lines across products, recording each row's source line count in ``lines``.

    Metrics that do not depend on products give the same result on this much smaller table.
    """
    return lines.groupBy(
        "kind", "transaction_id", "invoice_date", "customer_id", "region"
    ).agg(
        sum_money("line_revenue").alias("line_revenue"),
        F.sum("quantity").alias("quantity"),
        F.max("row_seq").alias("row_seq"),
        count("*").alias("lines"),
    )


def sales_aggregates() -> list[Column]:
    """Return aggregate expressions for sales revenue, units sold and signed returns value."""
    return [
        sum_money(when(is_sale(), col("line_revenue"))).alias("revenue"),
        F.sum(when(is_sale(), col("quantity"))).alias("units"),
        sum_money(when(is_return(), col("line_revenue"))).alias("returns_value"),
    ]


def reach(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count distinct orders and customers for each group that has a sale.

    Computed separately from the sums because duplicates do not affect a distinct count. Spark can
    then count directly from the scan, where an order's lines are co-located and combine map-side.
    Each count uses its own scan, so a task holds and shuffles the values of only one column.
    """
    grouped_sales = filter_sales_not_null(lines).groupBy(*by)
    orders = grouped_sales.agg(count_distinct("transaction_id").alias("orders"))
    customers = grouped_sales.agg(count_distinct("customer_id").alias("customers"))
    return (
        orders.unionByName(customers, allowMissingColumns=True)
        .groupBy(*by)
        .agg(total("orders").alias("orders"), total("customers").alias("customers"))
    )


def _aggregate_daily(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = ["trading_day", *by]
    dated_lines = lines.filter(isnotnull("invoice_date")).withColumn(
        "trading_day", invoice_day()
    )
    return (
        dated_lines.groupBy(*keys)
        .agg(*sales_aggregates())
        .join(reach(dated_lines, keys), keys)
        .select(*keys, "revenue", "orders", "units", "customers", "returns_value")
    )


def daily_series(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate by feed and trading day. Returns dated on a day without sales are excluded."""
    return _aggregate_daily(lines, by)


def daily_by_region(lines: DataFrame) -> DataFrame:
    """Aggregate sales by trading day and region. Sales with a null region are excluded."""
    return _aggregate_daily(filter_sales_not_null(lines, "region"), ["region"]).drop(
        "returns_value"
    )


def daily_revenue(lines: DataFrame, *by: str) -> DataFrame:
    """Sum daily revenue for each ``by`` group, covering only the days on which it had sales."""
    return (
        filter_sales_not_null(lines, "invoice_date", *by)
        .groupBy(*by, invoice_day().alias("trading_day"))
        .agg(sum_money("line_revenue").alias("revenue"))
    )
