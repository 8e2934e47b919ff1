"""Detect single orders large enough to distort the metrics for a day or period.

Tables broadcast here without a size check have only one row per day or period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from tillsight.functions.amounts import (
    is_within_tolerance,
    sum_money,
    percent,
    ratio,
    reaches_share,
)
from tillsight.functions.dates import invoice_day, week_start
from tillsight.functions.documents import combine_aggregates
from tillsight.operators.anomalies import SPIKE
from tillsight.operators.cleaning import is_return, is_sale, filter_sales_not_null
from tillsight.operators.joins import skew_aware_join
from tillsight.operators.ordering import (
    FrameExtent,
    running_max,
    running_money_sum,
    scan,
)
from tillsight.operators.periods import Periods
from tillsight.runtime import materialize
from tillsight.settings import ReportSettings

REGION_WEEK_KEYS = ["region", "week_start"]


def invoice_totals(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum revenue per invoice in each group. Lines with a null invoice ID are summed together."""
    return lines.groupBy(*by, "kind", "transaction_id").agg(
        sum_money("line_revenue").alias("revenue")
    )


def find_largest_orders(
    totals: DataFrame, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Return each group's gross revenue and largest order, ``mirrored`` if a return matches it.

    No key links a cancellation to its order, so any return amount within ``tolerance`` is a match.
    """
    by = list(by)
    sort_key = struct((-col("revenue")).alias("negated"), "transaction_id")
    largest_order = F.min(when(isnotnull("transaction_id"), sort_key))
    group_stats = materialize(
        totals.filter(is_sale())
        .groupBy(*by)
        .agg(
            sum_money("revenue").alias("gross_revenue"),
            largest_order["transaction_id"].alias("transaction_id"),
            (-largest_order["negated"]).alias("order_revenue"),
        )
    )
    orders = group_stats.select(*by, "order_revenue")
    matching_returns = (
        skew_aware_join(
            totals.filter(is_return()), orders, by, spread_by="transaction_id"
        )
        .filter(is_within_tolerance(F.abs("revenue"), "order_revenue", tolerance))
        .select(*by, lit(True).alias("mirrored"))
    )
    return group_stats.join(matching_returns.distinct(), by, "left").fillna(
        False, "mirrored"
    )


def _is_dominant_order(gross_revenue: Column | str, settings: ReportSettings) -> Column:
    return coalesce(
        reaches_share("order_revenue", gross_revenue, settings.dominant_share),
        lit(False),
    )


def order_concentration(
    lines: DataFrame, periods: Periods, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Summarize the latest period's largest order per feed, with details only if it is dominant."""
    current_lines = materialize(periods.lines_in(lines, latest=1))
    by = [*periods.by, "period_end"]
    largest_orders = materialize(
        find_largest_orders(
            invoice_totals(current_lines, by), by, settings.cancellation_tolerance
        )
    )

    def first_non_null(name: str) -> Column:
        return min_by(name, when(isnotnull(name), col("row_seq"))).alias(name)

    gross_revenue = nullif(F.round("gross_revenue", 2), lit(0))
    is_dominant = _is_dominant_order(gross_revenue, settings)
    details = {
        "invoice": col("transaction_id"),
        "revenue": F.round("order_revenue", 2),
        "product_name": col("product_name"),
        "customer_id": col("customer_id"),
        "order_date": col("order_date"),
        "likely_cancelled": col("mirrored"),
    }
    order_keys = [*by, "transaction_id"]
    order_attributes = (
        skew_aware_join(
            filter_sales_not_null(current_lines),
            largest_orders.select(order_keys),
            order_keys,
            "left_semi",
        )
        .groupBy(*periods.by)
        .agg(
            first_non_null("product_name"),
            first_non_null("customer_id"),
            F.min(invoice_day()).alias("order_date"),
        )
    )
    return combine_aggregates(periods.by, largest_orders, order_attributes).select(
        *periods.by,
        is_dominant.alias("flagged"),
        percent("order_revenue", gross_revenue, 1).alias("largest_order_share_pct"),
        *(when(is_dominant, value).alias(name) for name, value in details.items()),
    )


def anomaly_largest_orders(
    anomalies: DataFrame, lines: DataFrame, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return the largest order on each spike day, to tell a busy day from a single large sale."""
    by = ["trading_day"]
    spike_days = broadcast(
        materialize(anomalies.filter(col("direction") == SPIKE).select(*by))
    )
    spike_lines = lines.withColumn("trading_day", invoice_day()).join(
        spike_days, by, "left_semi"
    )
    totals = invoice_totals(spike_lines, by)
    return find_largest_orders(totals, by, settings.cancellation_tolerance).select(
        "trading_day",
        col("gross_revenue").alias("revenue"),
        "transaction_id",
        "order_revenue",
        (100 * ratio("order_revenue", "gross_revenue")).alias("order_share_pct"),
        _is_dominant_order("gross_revenue", settings).alias("dominant"),
        col("mirrored").alias("likely_cancelled"),
    )


def with_region_week(lines: DataFrame) -> DataFrame:
    """Drop lines with a null region or date, and add ``week_start`` (Monday)."""
    valid_lines = lines.dropna(subset=["region", "invoice_date"])
    return valid_lines.withColumn("week_start", week_start(invoice_day()))


def regional_concentration(
    totals: DataFrame, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Find the largest order per region and week from invoice totals, and flag it if dominant."""
    is_dominant = _is_dominant_order("gross_revenue", settings)
    return (
        find_largest_orders(totals, REGION_WEEK_KEYS, settings.cancellation_tolerance)
        .filter(isnotnull("transaction_id"))
        .withColumns(
            {"flagged": is_dominant, "likely_cancelled": is_dominant & col("mirrored")}
        )
        .drop("mirrored")
    )


def exclude_dominant_orders(
    lines: DataFrame, periods: Periods, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Compute revenue per period, excluding the largest orders until none dominates the rest."""
    by = ["period_end"]
    totals = materialize(
        invoice_totals(periods.lines_in(filter_sales_not_null(lines)), by).drop("kind")
    )
    period_totals = totals.groupBy(by).agg(sum_money("revenue").alias("gross_revenue"))

    remaining_revenue = col("gross_revenue") - col("larger_orders")
    is_dominant = reaches_share("revenue", remaining_revenue, settings.dominant_share)
    orders = scan(
        totals.filter(isnotnull("transaction_id")).join(broadcast(period_totals), by),
        by,
        [desc("revenue"), "transaction_id"],
        {"larger_orders": running_money_sum("revenue", FrameExtent.BEFORE)},
        {"stays": running_max(~is_dominant)},
    )
    return (
        period_totals.join(
            orders.filter("NOT stays").select(*by, "revenue"), by, "left"
        )
        .groupBy(*by, "gross_revenue")
        .agg(
            count("revenue").alias("orders_removed"),
            sum_money("revenue").alias("removed_revenue"),
        )
        .withColumn("underlying_revenue", col("gross_revenue") - col("removed_revenue"))
    )
