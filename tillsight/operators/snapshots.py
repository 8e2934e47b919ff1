"""Point-in-time customer features and churn labels.

A snapshot describes customers as of midnight at the start of a cutoff day. Features use only
earlier lines and the label only later ones, which prevents data leakage.

Lines are first pre-aggregated to *customer days*, using keys finer than the customer. Data is only
partitioned by customer after that, when the date range bounds the row count of even the largest
reseller. Customer days do not depend on cutoffs, so one pass serves all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from tillsight.functions.amounts import (
    MONEY,
    sum_money,
    coalesce_zero,
    ratio,
    return_rate,
    total,
)
from tillsight.functions.dates import (
    date_array,
    elapsed_days,
    invoice_day,
    start_of_day,
)
from tillsight.operators.cleaning import is_return, is_sale, filter_sales_not_null
from tillsight.operators.cutoffs import (
    SCORING,
    SnapshotCalendar,
    require_closed_windows,
)
from tillsight.operators.daily import get_sales_date_range
from tillsight.settings import SnapshotSettings

TRAILING_DAYS = (90, 365)


def customer_days(
    lines: DataFrame, count_products: bool = True, invoices: DataFrame | None = None
) -> DataFrame:
    """Aggregate each identified customer's daily activity into metrics that roll up across days.

    A multi-day invoice gets an extra row for each later day, with ``resumed_from`` set to the
    invoice's previous day. Any date range can then count each invoice exactly once.
    Counting distinct products is the largest shuffle here; if ``count_products`` is false, that
    feature is 0. If ``invoices`` is given (the same lines after `aggregate_to_invoice_grain`),
    only the product count reads ``lines``.
    """
    has_customer_and_date = isnotnull("customer_id") & isnotnull("invoice_date")
    if invoices is None:
        known = lines.filter(has_customer_and_date)
        aggregated = _aggregate_by_timestamp(known)
    else:
        known = aggregated = invoices.filter(has_customer_and_date)
    new_products = _new_products(
        lines.filter(has_customer_and_date & lit(count_products))
    )
    return (
        _select_spend_columns(aggregated)
        .unionByName(_order_days(known), allowMissingColumns=True)
        .unionByName(new_products, allowMissingColumns=True)
        .groupBy("customer_id", "day", "resumed_from")
        .agg(
            F.min("sold_at").alias("first_sale"),
            F.max("sold_at").alias("last_sale"),
            F.min("opened_at").alias("first_order"),
            F.max("opened_at").alias("last_order"),
            F.max("placed").getField("region").alias("region"),
            *(
                F.sum(name).alias(name)
                for name in ("lines", "revenue", "returned", "orders", "new_products")
            ),
        )
    )


def _aggregate_by_timestamp(known: DataFrame) -> DataFrame:
    return known.groupBy("customer_id", "invoice_date", "kind", "region").agg(
        sum_money("line_revenue").alias("line_revenue"),
        count("*").alias("lines"),
        F.max("row_seq").alias("row_seq"),
    )


def _select_spend_columns(aggregated: DataFrame) -> DataFrame:
    region_sort_key = struct("invoice_date", "row_seq", "region")
    return aggregated.select(
        "customer_id",
        invoice_day().alias("day"),
        when(is_sale(), col("invoice_date")).alias("sold_at"),
        when(is_sale(), col("lines")).alias("lines"),
        when(is_sale(), col("line_revenue")).alias("revenue"),
        when(is_return(), col("line_revenue")).alias("returned"),
        when(is_sale() & isnotnull("region"), region_sort_key).alias("placed"),
    )


def _order_days(known: DataFrame) -> DataFrame:
    invoice_window = Window.partitionBy("customer_id", "transaction_id").orderBy("day")
    return (
        filter_sales_not_null(known, "transaction_id")
        .groupBy("customer_id", "transaction_id", invoice_day().alias("day"))
        .agg(F.min("invoice_date").alias("earliest"))
        .withColumn("resumed_from", lag("day").over(invoice_window))
        .select(
            "customer_id",
            "day",
            "resumed_from",
            lit(1).alias("orders"),
            when(isnull("resumed_from"), col("earliest")).alias("opened_at"),
        )
    )


def _new_products(known: DataFrame) -> DataFrame:
    return (
        filter_sales_not_null(known, "product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.min(invoice_day()).alias("day"))
        .groupBy("customer_id", "day")
        .agg(count("*").alias("new_products"))
    )


def _with_order_cadence(days: DataFrame) -> DataFrame:
    """Add the days since the previous order and flag each month's first purchase.

    Same-day orders are less than 24 hours apart, so only a day's first order can have a nonzero gap.
    """
    preceding_window = (
        Window.partitionBy("customer_id")
        .orderBy("day", "resumed_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    month = trunc(col("last_sale").cast("date"), "month")
    return days.withColumns(
        {
            "gap_days": elapsed_days(
                F.max("last_order").over(preceding_window), "first_order"
            ),
            "opens_month": month.isNotNull()
            & ~month.eqNullSafe(F.max(month).over(preceding_window)),
        }
    )


def _regional_totals(
    days: DataFrame, cutoffs: Sequence[date], days_ahead: int
) -> DataFrame:
    """Aggregate pre-cutoff totals per customer, cutoff and region, and flag whether a sale followed.

    Region is a grouping key because aggregating a string column would force a sort-based
    aggregation over a copy of each day per cutoff.
    """
    cutoff, day = col("snapshot_date"), col("day")

    def before_cutoff(name: str) -> Column:
        return when(day < cutoff, col(name))

    def build_trailing_totals(length: int) -> list[Column]:
        start = date_sub(cutoff, length)
        is_first_in_window = isnull("resumed_from") | (col("resumed_from") < start)
        return [
            F.sum(when(day >= start, before_cutoff("revenue"))).alias(
                f"revenue_{length}d"
            ),
            F.sum(
                when((day >= start) & is_first_in_window, before_cutoff("orders"))
            ).alias(f"orders_{length}d"),
        ]

    return (
        _with_order_cadence(days)
        .withColumn("snapshot_date", explode(date_array(cutoffs)))
        .filter(day < date_add(cutoff, days_ahead))
        .groupBy("customer_id", "snapshot_date", "region")
        .agg(
            F.min(before_cutoff("first_sale")).alias("first_purchase"),
            F.max(before_cutoff("last_sale")).alias("last_purchase"),
            F.sum(when(isnull("resumed_from"), before_cutoff("orders"))).alias(
                "frequency"
            ),
            F.sum(before_cutoff("new_products")).alias("distinct_products"),
            count_if(before_cutoff("opens_month")).alias("active_months"),
            F.sum(before_cutoff("lines")).alias("n_lines"),
            F.sum(before_cutoff("revenue")).alias("monetary"),
            F.sum(before_cutoff("gap_days")).alias("gap_days"),
            F.sum(before_cutoff("returned")).alias("returned"),
            F.max(before_cutoff("day")).alias("last_day"),
            bool_or((day >= cutoff) & isnotnull("last_sale")).alias("bought_again"),
            *(
                column
                for length in TRAILING_DAYS
                for column in build_trailing_totals(length)
            ),
        )
    )


def _totals_at_cutoffs(
    days: DataFrame, cutoffs: Sequence[date], days_ahead: int
) -> DataFrame:
    """Roll up regional totals per customer and cutoff, keeping the most recent region."""
    count_columns = [
        "frequency",
        "distinct_products",
        "active_months",
        "n_lines",
        "gap_days",
    ]
    count_columns += [f"orders_{length}d" for length in TRAILING_DAYS]
    amount_columns = ["monetary", *(f"revenue_{length}d" for length in TRAILING_DAYS)]
    return (
        _regional_totals(days, cutoffs, days_ahead)
        .groupBy("customer_id", "snapshot_date")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            *(total(name).alias(name) for name in count_columns),
            *(sum_money(name).alias(name) for name in amount_columns),
            F.abs(F.sum("returned")).cast(MONEY).alias("returns_value"),
            max_by("region", when(isnotnull("region"), col("last_day"))).alias(
                "region"
            ),
            bool_or("bought_again").alias("bought_again"),
        )
    )


def _snapshots(
    days: DataFrame,
    cutoffs: Sequence[date],
    settings: SnapshotSettings,
    days_ahead: int,
) -> DataFrame:
    cutoff = col("snapshot_date")
    frequency = col("frequency")
    tenure = elapsed_days("first_purchase", start_of_day(cutoff))
    recency = elapsed_days("last_purchase", start_of_day(cutoff))
    avg_gap = when(frequency > 1, ratio("gap_days", frequency - 1)).otherwise(tenure)
    return (
        _totals_at_cutoffs(days, sorted(set(cutoffs)), days_ahead)
        .filter(
            col("last_purchase")
            >= start_of_day(date_sub(cutoff, settings.lookback_days))
        )
        .select(
            "customer_id",
            "snapshot_date",
            "first_purchase",
            "last_purchase",
            tenure.alias("tenure_days"),
            recency.alias("recency_days"),
            "frequency",
            "distinct_products",
            "active_months",
            "n_lines",
            "monetary",
            coalesce_zero(ratio("monetary", frequency)).alias("aov"),
            coalesce_zero(ratio("n_lines", frequency)).alias("lines_per_order"),
            avg_gap.alias("avg_gap_days"),
            coalesce_zero(ratio(recency, avg_gap)).alias("gap_ratio"),
            *(
                f"{name}_{length}d"
                for length in TRAILING_DAYS
                for name in ("revenue", "orders")
            ),
            "returns_value",
            return_rate("returns_value", "monetary").alias("return_rate"),
            "region",
            (~col("bought_again")).cast("int").alias("churned"),
        )
    )


def customer_snapshots(
    days: DataFrame,
    cutoffs: Sequence[date],
    settings: SnapshotSettings = SnapshotSettings(),
) -> DataFrame:
    """Compute features as of each cutoff for customers with a purchase in its lookback window."""
    return _snapshots(days, cutoffs, settings, days_ahead=0).drop("churned")


def purchase_profiles(
    lines: DataFrame,
    cutoffs: Sequence[date],
    settings: SnapshotSettings = SnapshotSettings(),
) -> DataFrame:
    """Build cheaper snapshots for reports by omitting ``distinct_products``, which only models need."""
    days = customer_days(lines, count_products=False)
    return customer_snapshots(days, cutoffs, settings).drop("distinct_products")


def labelled_snapshots(
    days: DataFrame,
    cutoffs: Sequence[date],
    calendar: SnapshotCalendar,
    settings: SnapshotSettings = SnapshotSettings(),
) -> DataFrame:
    """Build snapshots with their ``panel`` and ``churned`` label (1 if no sale in the churn window)."""
    require_closed_windows(cutoffs, calendar.scoring, settings)
    snapshots = _snapshots(
        days, cutoffs, settings, days_ahead=settings.churn_window_days
    )
    return snapshots.select(
        *snapshots.drop("churned").columns, calendar.panel.alias("panel"), "churned"
    )


def training_panel(
    lines: DataFrame, settings: SnapshotSettings = SnapshotSettings()
) -> DataFrame:
    """Build labelled snapshots for all training cutoffs and the validation cutoff."""
    calendar = SnapshotCalendar.for_training(lines, settings)
    return labelled_snapshots(
        customer_days(lines), calendar.labelled, calendar, settings
    )


def scoring_cutoffs(lines: DataFrame) -> list[date]:
    """Return the last trading day as the only cutoff, or an empty list if there are no sales."""
    date_range = get_sales_date_range(lines)
    return [date_range[1]] if date_range else []


def scoring_frame(
    lines: DataFrame,
    settings: SnapshotSettings = SnapshotSettings(),
    invoices: DataFrame | None = None,
) -> DataFrame:
    """Build the snapshot at the start of the last trading day. See `customer_days` for ``invoices``."""
    cutoffs = scoring_cutoffs(lines if invoices is None else invoices)
    return customer_snapshots(
        customer_days(lines, invoices=invoices), cutoffs, settings
    )


def build_all_panels(
    lines: DataFrame,
    settings: SnapshotSettings = SnapshotSettings(),
    invoices: DataFrame | None = None,
) -> DataFrame:
    """Build the training panel and the scoring frame. See `customer_days` for ``invoices``."""
    calendar = SnapshotCalendar.for_training(
        lines if invoices is None else invoices, settings
    )
    return calendar_snapshots(
        customer_days(lines, invoices=invoices), calendar, settings
    )


def calendar_snapshots(
    days: DataFrame,
    calendar: SnapshotCalendar,
    settings: SnapshotSettings = SnapshotSettings(),
) -> DataFrame:
    """Build the snapshots of every ``panel`` in one pass. Scoring rows have a null label."""
    require_closed_windows(calendar.labelled, calendar.scoring, settings)
    cutoffs = (*calendar.labelled, calendar.scoring)
    snapshots = _snapshots(days, cutoffs, settings, settings.churn_window_days)
    label = when(calendar.panel != SCORING, col("churned"))
    return snapshots.withColumns({"panel": calendar.panel, "churned": label})
