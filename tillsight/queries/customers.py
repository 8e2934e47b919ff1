"""Customer purchase behaviour and churn queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import activity, churn, cutoffs, snapshots
from tillsight.queries.tables import load_cleaned_lines, query


@query
def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training, validation and scoring cutoffs that fit the sales date range."""
    return cutoffs.snapshot_calendar(load_cleaned_lines(spark, data_dir))


@query
def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders in sequence, with the gap between them in whole days."""
    return activity.order_gaps(load_cleaned_lines(spark, data_dir))


@query
def scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for recently active customers as of the start of the last trading day."""
    return snapshots.scoring_frame(load_cleaned_lines(spark, data_dir))


@query
def training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled customer snapshots for training, plus a later snapshot for validation."""
    return snapshots.training_panel(load_cleaned_lines(spark, data_dir))


@query
def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 17 model features for every training, validation and scoring row."""
    return churn.design_matrix(
        snapshots.build_all_panels(load_cleaned_lines(spark, data_dir))
    )


def _build_churn_labels(spark: SparkSession, data_dir: str, *panels: str) -> DataFrame:
    lines = load_cleaned_lines(spark, data_dir)
    calendar = cutoffs.snapshot_calendar(lines).collect()
    snapshot_dates = [row.snapshot_date for row in calendar if row.panel in panels]
    return activity.churn_labels(lines, snapshot_dates)


@query
def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn labels for the customers active at each training and validation cutoff."""
    return _build_churn_labels(spark, data_dir, cutoffs.TRAIN, cutoffs.VALIDATION)


@query
def churn_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate at each training cutoff."""
    return activity.churn_seasonality(
        _build_churn_labels(spark, data_dir, cutoffs.TRAIN)
    )


@query
def daily_churn_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for every possible cutoff date."""
    return activity.daily_churn_curve(load_cleaned_lines(spark, data_dir))


@query
def customer_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer inactivity periods spanning a full churn window, with any reactivation."""
    return activity.customer_lapses(load_cleaned_lines(spark, data_dir))
