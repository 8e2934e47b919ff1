"""Queries for daily trading metrics and revenue anomalies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import anomalies, concentration, daily, views
from tillsight.queries.tables import load_cleaned_lines, query

# Default filters for the filtered queries.
STANDING_VIEW = views.Selection(
    first_day=date(2025, 1, 1),
    last_day=date(2025, 9, 30),
    regions=("Avermoor", "Brisvane", "Côte-Ondrine"),
    segments=("Loyal", "Needs attention"),
)


@query
def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders, units, customers and returns by trading day."""
    return daily.daily_series(load_cleaned_lines(spark, data_dir))


@query
def daily_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders, units and customers by trading day and region."""
    return daily.daily_by_region(load_cleaned_lines(spark, data_dir))


@query
def filtered_daily_rollup(
    spark: SparkSession, data_dir: str, selection: views.Selection = STANDING_VIEW
) -> DataFrame:
    """Return daily totals for the selected dates and regions."""
    regional_series = daily.daily_by_region(load_cleaned_lines(spark, data_dir))
    return views.filtered_daily_rollup(regional_series, selection)


@query
def revenue_trend(
    spark: SparkSession, data_dir: str, selection: views.Selection = views.Selection()
) -> DataFrame:
    """Return the dashboard's daily trend with expected revenue, spikes and drops."""
    lines = load_cleaned_lines(spark, data_dir)
    baseline = anomalies.rolling_baseline(daily.daily_series(lines))
    return views.revenue_trend(daily.daily_by_region(lines), baseline, selection)


@query
def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions and date range available as filter values."""
    lines = load_cleaned_lines(spark, data_dir)
    return views.filter_domains(
        daily.daily_revenue(lines), daily.daily_revenue(lines, "region")
    )


@query
def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day with its expected revenue, based on the preceding days."""
    return anomalies.rolling_baseline(
        daily.daily_series(load_cleaned_lines(spark, data_dir))
    )


@query
def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading days with abnormally high or low revenue."""
    series = daily.daily_series(load_cleaned_lines(spark, data_dir))
    return anomalies.revenue_anomalies(anomalies.rolling_baseline(series))


@query
def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days evaluated and the spikes and drops among them."""
    series = daily.daily_revenue(load_cleaned_lines(spark, data_dir))
    return anomalies.anomaly_summary(anomalies.rolling_baseline(series))


@query
def regional_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous days for each region against its own baseline."""
    series = daily.daily_revenue(load_cleaned_lines(spark, data_dir), "region")
    return anomalies.detect_anomalies_by_key(series, "region")


@query
def product_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous days for each product against its own baseline."""
    series = daily.daily_revenue(load_cleaned_lines(spark, data_dir), "product_id")
    return anomalies.detect_anomalies_by_key(series, "product_id")


@query
def unmasked_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous days for each region, excluding earlier anomalies from the baseline."""
    series = daily.daily_revenue(load_cleaned_lines(spark, data_dir), "region")
    return anomalies.detect_anomalies_sequentially(series, "region")


@query
def anomaly_largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revenue spike's largest order and whether it was likely cancelled."""
    lines = load_cleaned_lines(spark, data_dir)
    anomalous_days = anomalies.select_anomalous_days(
        anomalies.rolling_baseline(daily.daily_revenue(lines))
    )
    return concentration.anomaly_largest_orders(anomalous_days, lines)
