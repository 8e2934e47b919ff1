"""Weekly queries: week-over-week metrics, order concentration and narrative summaries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.functions.labels import word_count
from tillsight.operators import (
    anomalies,
    concentration,
    daily,
    movers,
    narrative,
    periods,
    risk,
)
from tillsight.operators.periods import Periods
from tillsight.plans.narration import generate_narrative
from tillsight.queries.scores import latest_ranking
from tillsight.queries.tables import load_cleaned_lines, query
from tillsight.runtime import run_concurrently, materialize
from tillsight.settings import NarratorSettings, ReportSettings


def _load_lines_and_periods(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Periods]:
    lines = load_cleaned_lines(spark, data_dir)
    return lines, Periods.of(lines)


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_cleaned_lines(spark, data_dir)

    def build_sales_report() -> DataFrame:
        series = materialize(daily.daily_series(lines))
        alerts = anomalies.revenue_anomalies(anomalies.rolling_baseline(series))
        return materialize(narrative.build_period_report(lines, series, alerts))

    rank_customers = partial(latest_ranking, spark, data_dir)
    sales_report, (ranking, run) = run_concurrently(
        spark, build_sales_report, rank_customers
    )
    risk_summary = risk.revenue_at_risk(ranking, run)
    return materialize(
        narrative.with_customer_risk(sales_report, ranking, risk_summary)
    )


@query
def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare eight headline metrics for the last seven days with the previous seven."""
    lines, weeks = _load_lines_and_periods(spark, data_dir)
    return periods.headline_metrics(
        daily.daily_series(weeks.lines_in(lines, 2)), lines, weeks
    )


@query
def order_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether one order dominates the week's revenue and whether it was likely cancelled."""
    return concentration.order_concentration(*_load_lines_and_periods(spark, data_dir))


@query
def product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week revenue for products that meet the revenue threshold in either week."""
    lines, weeks = _load_lines_and_periods(spark, data_dir)
    return movers.compute_product_revenue_changes(
        lines, weeks, ReportSettings.mover_floor, latest=1
    )


@query
def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five products by week-over-week revenue change."""
    return movers.top_movers(*_load_lines_and_periods(spark, data_dir), latest=1).drop(
        "period_end"
    )


@query
def anomalies_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days in the current week with anomalous revenue."""
    lines, weeks = _load_lines_and_periods(spark, data_dir)
    anomalous_days = anomalies.select_anomalous_days(
        anomalies.rolling_baseline(daily.daily_revenue(lines))
    )
    return periods.anomalies_in_period(anomalous_days, weeks)


@query
def narrative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the week's metrics as text, withholding those distorted by a dominant order."""
    lines, weeks = _load_lines_and_periods(spark, data_dir)
    recent_lines = materialize(weeks.lines_in(lines, 2))
    results = run_concurrently(
        spark,
        lambda: materialize(
            periods.headline_metrics(
                daily.daily_series(recent_lines), recent_lines, weeks
            )
        ),
        lambda: concentration.order_concentration(recent_lines, weeks),
        lambda: movers.top_movers(recent_lines, weeks, latest=1),
    )
    return narrative.narrative_metrics(*results)


@query
def weekly_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the weekly summary from a template."""
    return (
        narrative.withhold_distorted_metrics(_build_report(spark, data_dir))
        .select(
            col("period.start").alias("period_start"),
            col("period.end").alias("period_end"),
            col("headline.net_revenue.current").alias("net_revenue"),
            narrative.net_direction().alias("direction"),
            narrative.narrative_text().alias("narrative"),
        )
        .withColumn("word_count", word_count(col("narrative")))
    )


@query
def model_written_narrative(
    spark: SparkSession, data_dir: str, narrator: NarratorSettings = NarratorSettings()
) -> DataFrame:
    """The week worded by a hosted language model, or in fixed sentences if none answers."""
    return generate_narrative(_build_report(spark, data_dir), narrator).drop(
        "generated_at"
    )


@query
def weekly_headline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics for every historical week."""
    lines, weeks = _load_lines_and_periods(spark, data_dir)
    return periods.headline_history(daily.daily_series(lines), lines, weeks)


@query
def weekly_movers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top gaining and declining products for every historical week."""
    return movers.top_movers(*_load_lines_and_periods(spark, data_dir))


@query
def dominant_order_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's underlying revenue after excluding dominant orders."""
    return concentration.exclude_dominant_orders(
        *_load_lines_and_periods(spark, data_dir)
    )


@query
def regional_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest order per region and calendar week, flagged if it dominates revenue."""
    regional_lines = concentration.with_region_week(load_cleaned_lines(spark, data_dir))
    totals = concentration.invoice_totals(
        regional_lines, concentration.REGION_WEEK_KEYS
    )
    return concentration.regional_concentration(totals)
