"""Dashboard views filtered by date range, region and segment.

Risk flags and segments are computed over all customers first, so filters never change them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillsight.functions.amounts import sum_money, ratio, total
from tillsight.functions.documents import as_struct
from tillsight.functions.labels import format_compact_money
from tillsight.operators.anomalies import anomaly_direction
from tillsight.operators.ordering import with_global_rank
from tillsight.operators.risk import customer_value_order, when_at_risk


@dataclass(frozen=True)
class Selection:
    """Dashboard filters. Both dates are inclusive, and an empty filter matches everything."""

    first_day: date | None = None
    last_day: date | None = None
    regions: Sequence[str] = ()
    segments: Sequence[str] = ()
    listed_products: int = 15


def _isin_or_all(name: str, values: Sequence[str]) -> Column:
    return col(name).isin(*values) if values else lit(True)


def filter_selected_days(df: DataFrame, filters: Selection) -> DataFrame:
    """Keep rows whose ``trading_day`` is in the selected date range."""
    if filters.first_day:
        df = df.filter(col("trading_day") >= filters.first_day)
    if filters.last_day:
        df = df.filter(col("trading_day") <= filters.last_day)
    return df


def filtered_daily_rollup(
    region_days: DataFrame, filters: Selection = Selection()
) -> DataFrame:
    """Roll up the filtered regional metrics by day. An invoice in two regions counts twice."""
    return (
        filter_selected_days(region_days, filters)
        .filter(_isin_or_all("region", filters.regions))
        .groupBy("trading_day")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
        )
    )


def revenue_trend(
    region_days: DataFrame, baseline: DataFrame, filters: Selection = Selection()
) -> DataFrame:
    """Return daily sales, expected revenue and anomaly ``direction`` for the selected dates.

    Without a region filter, these are the same totals used for anomaly detection, including sales
    with no region. The baseline is business-wide, so its columns are null when filtering by region.
    """
    direction = when(col("is_anomaly"), anomaly_direction()).alias("direction")
    overall = filter_selected_days(baseline, filters).select(
        "trading_day",
        "revenue",
        "orders",
        "units",
        "expected_revenue",
        "is_anomaly",
        direction,
    )
    if not filters.regions:
        return overall
    regional = filtered_daily_rollup(region_days, filters)
    return regional.unionByName(overall.limit(0), allowMissingColumns=True)


def risk_pool(segmented: DataFrame, filters: Selection = Selection()) -> DataFrame:
    """Filter customers by region and segment. Dates do not apply, as a ranking is point-in-time."""
    return segmented.filter(
        _isin_or_all("region", filters.regions)
        & _isin_or_all("segment", filters.segments)
    )


def filter_domains(daily: DataFrame, region_days: DataFrame) -> DataFrame:
    """Return the filter options: each region with its sort position and the overall date range."""
    date_range = daily.agg(
        F.min("trading_day").alias("first_trading_day"),
        F.max("trading_day").alias("last_trading_day"),
    )
    regions, _ = with_global_rank(
        region_days.select("region").distinct(), "position", "region"
    )
    return regions.withColumn("days", as_struct(date_range)).select(
        "region", col("position").cast("int"), "days.*"
    )


def executive_kpis(
    region_days: DataFrame, segmented: DataFrame, filters: Selection, currency: str
) -> DataFrame:
    """Return one row of sales and customer-risk KPIs."""
    sales_kpis = filtered_daily_rollup(region_days, filters).agg(
        count("*").alias("trading_days"),
        sum_money("revenue").alias("revenue"),
        total("orders").alias("orders"),
        ratio(F.sum("revenue"), F.sum("orders")).alias("average_order_value"),
    )
    risk_kpis = risk_pool(segmented, filters).agg(
        count("*").alias("pool_customers"),
        count_if("at_risk").alias("at_risk_customers"),
        sum_money(when_at_risk("revenue_365d")).alias("revenue_at_risk_ttm"),
    )
    return sales_kpis.withColumn("risk", as_struct(risk_kpis)).select(
        *sales_kpis.columns,
        "risk.*",
        format_compact_money(col("revenue"), currency).alias("revenue_label"),
        format_compact_money(col("risk.revenue_at_risk_ttm"), currency).alias(
            "at_risk_label"
        ),
    )


def call_list(customers: DataFrame) -> DataFrame:
    """Return the at-risk customers to call, ordered by descending trailing 365-day revenue."""
    return (
        customers.filter("at_risk")
        .select(
            "risk_rank",
            "customer_id",
            "segment",
            "region",
            "churn_probability",
            "recency_days",
            "frequency",
            "revenue_365d",
            "monetary",
        )
        .orderBy(*customer_value_order())
    )
