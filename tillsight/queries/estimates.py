"""Approximate distinct count and quantile queries based on sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import sketches, snapshots
from tillsight.operators.cleaning import CleaningPolicy, clean
from tillsight.queries.tables import (
    load_cleaned_lines,
    query,
    create_scratch_store,
    table,
)
from tillsight.settings import CleaningSettings


@query
def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, orders and products by month and region from daily sketches."""
    store = create_scratch_store(spark)
    lines = load_cleaned_lines(spark, data_dir, sift=True)
    store.write("daily_summaries", sketches.daily_summaries(lines))
    return sketches.approx_monthly_rollup(store.read("daily_summaries"))


@query
def approx_trailing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over each trading day's trailing week, churn window and year.

    Duplicates do not affect a sketch, so deduplication is skipped to avoid shuffling invoice lines.
    """
    policy = CleaningPolicy.of(CleaningSettings(drop_exact_duplicates=False))
    return sketches.trailing_customers(
        clean(table(spark, data_dir, "invoice_lines"), policy)
    )


@query
def approx_risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scoring run's at-risk threshold without ranking customers."""
    return sketches.approx_risk_threshold(table(spark, data_dir, "risk_scores"))


@query
def approx_rfm_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate recency, frequency and monetary quartile boundaries without ranking customers."""
    lines = load_cleaned_lines(spark, data_dir)
    profiles = snapshots.purchase_profiles(lines, snapshots.scoring_cutoffs(lines))
    return sketches.approx_rfm_edges(profiles)
