"""Jobs that build and refresh a store. Each runs in a scratch store and returns its results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from tillsight.operators import (
    activity,
    cleaning,
    daily,
    deliveries,
    products,
    scoring_runs,
)
from tillsight.operators.cutoffs import SCORING, snapshot_calendar
from tillsight.operators.views import Selection
from tillsight.plans import increments
from tillsight.plans.call_lists import merge_scoring_runs
from tillsight.plans.clean_stage import write_typed_feed_report, write_typed_feed
from tillsight.plans.dashboard import Dashboard
from tillsight.plans.features_stage import (
    DAILY_BY_REGION,
    DAILY_SERIES,
    PRODUCT_SUMMARY,
    run_features,
)
from tillsight.plans.models_stage import (
    detect_anomalies,
    import_scores,
    evaluate_external_scores,
    run_models,
)
from tillsight.plans.report_stage import summarize_archived_reports, run_report
from tillsight.plans.runner import build_manifest
from tillsight.queries.tables import (
    load_cleaned_lines,
    query,
    create_scratch_store,
    table,
)
from tillsight.runtime import run_concurrently, materialize
from tillsight.settings import Settings
from tillsight.sources.ledger import Ledger
from tillsight.sources.store import Store

# The retention team's filters: the first three quarters and the two middle RFM segments.
RETENTION_VIEW = Selection(
    date(2025, 1, 1),
    date(2025, 9, 30),
    segments=("Loyal", "Needs attention"),
    listed_products=20,
)


def _create_store_with_lines(spark: SparkSession, data_dir: str) -> Store:
    store = create_scratch_store(spark)
    write_typed_feed(store, table(spark, data_dir, "invoice_lines"))
    return store


def _refresh_after_increment(
    spark: SparkSession, data_dir: str, refresh: Callable[[Store], DataFrame]
) -> DataFrame:
    """Build a table from the existing lines, merge the increment, and refresh the table."""
    store = _create_store_with_lines(spark, data_dir)
    refresh(store)
    increments.merge_delivery(store, table(spark, data_dir, "invoice_increment"))
    return refresh(store)


@query
def features_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six feature tables from stored lines and return summary statistics."""
    return run_features(_create_store_with_lines(spark, data_dir))


@query
def models_stage(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Write scores, anomalies and the model report from stored features and return a summary."""
    store = _create_store_with_lines(spark, data_dir)
    run_features(store, settings)
    return run_models(store, settings)


def _build_report_with_scores(store: Store, data_dir: str) -> DataFrame:
    """Write the weekly report's inputs and run it, using external scores instead of a model's."""

    def write_daily_series_and_anomalies() -> None:
        store.write(DAILY_SERIES, daily.daily_series(Ledger(store).read()))
        detect_anomalies(store)

    scores = table(store.spark, data_dir, "risk_scores")
    run_concurrently(
        store.spark,
        write_daily_series_and_anomalies,
        lambda: import_scores(store, scores),
    )
    return run_report(store)


@query
def report_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly report from stored tables and external scores, and return its headline."""
    return _build_report_with_scores(
        _create_store_with_lines(spark, data_dir), data_dir
    )


@query
def report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report before and after merging the increment, and summarize the archive."""
    store = _create_store_with_lines(spark, data_dir)
    _build_report_with_scores(store, data_dir)
    increments.merge_delivery(store, table(spark, data_dir, "invoice_increment"))
    _build_report_with_scores(store, data_dir)
    return summarize_archived_reports(store)


@query
def dashboard_tables(
    spark: SparkSession, data_dir: str, selection: Selection = RETENTION_VIEW
) -> DataFrame:
    """Publish the dashboard tables using external scores and return their control totals."""
    store = _create_store_with_lines(spark, data_dir)
    lines = Ledger(store).read()

    def build_report_and_evaluate_scores() -> None:
        _build_report_with_scores(store, data_dir)
        evaluate_external_scores(store, table(spark, data_dir, "risk_scores"))

    run_concurrently(
        spark,
        build_report_and_evaluate_scores,
        lambda: write_typed_feed_report(store, table(spark, data_dir, "invoice_lines")),
        lambda: store.write(DAILY_BY_REGION, daily.daily_by_region(lines)),
        lambda: store.write(PRODUCT_SUMMARY, products.product_summary(lines)),
    )
    return Dashboard(store, selection).publish(create_scratch_store(spark))


@query
def rerun_with_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and control totals before and after a full rerun with late lines."""
    store = create_scratch_store(spark)

    def run_and_summarize(input_feed: DataFrame, suffix: str) -> DataFrame:
        write_typed_feed(store, input_feed)
        run_features(store)
        column_renames = {
            "row_count": f"rows_{suffix}",
            "control_total": f"total_{suffix}",
        }
        return materialize(
            build_manifest(store).drop("stage").withColumnsRenamed(column_renames)
        )

    feed = table(spark, data_dir, "invoice_lines")
    combined_feed = deliveries.followed_by(
        feed, table(spark, data_dir, "invoice_increment")
    )
    manifest_before = run_and_summarize(feed, "before")
    return manifest_before.join(
        run_and_summarize(combined_feed, "after"), "output_name"
    ).select("output_name", "rows_before", "rows_after", "total_before", "total_after")


@query
def merge_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the increment into the stored lines and count the rows inserted per month."""
    store = _create_store_with_lines(spark, data_dir)
    return increments.merge_delivery(store, table(spark, data_dir, "invoice_increment"))


@query
def upsert_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the increment into the daily series and return each day with its change type."""
    return _refresh_after_increment(spark, data_dir, increments.refresh_daily_series)


@query
def upsert_daily_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the increment into the regional series and return each row with its change type."""
    return _refresh_after_increment(spark, data_dir, increments.refresh_daily_by_region)


@query
def upsert_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the increment into the product summary and return each row with its change type."""
    return _refresh_after_increment(spark, data_dir, increments.refresh_product_summary)


@query
def refresh_scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the stored scoring frame after merging the increment."""
    return _refresh_after_increment(spark, data_dir, increments.refresh_scoring_frame)


@query
def restated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn labels changed or added by late-arriving lines in the increment."""
    lines = load_cleaned_lines(spark, data_dir)
    late_lines = cleaning.clean(table(spark, data_dir, "invoice_increment"))
    calendar = materialize(snapshot_calendar(lines).filter(col("panel") != SCORING))
    cutoffs = [row.snapshot_date for row in calendar.collect()]
    return (
        activity.restated_labels(lines, late_lines, cutoffs)
        .join(broadcast(calendar), "snapshot_date")
        .select(
            "customer_id", "snapshot_date", "panel", "churned_before", "churned_after"
        )
    )


@query
def call_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each customer entered and left the call list, merging the latest run last."""
    store = create_scratch_store(spark)
    scores = table(spark, data_dir, "risk_scores")
    latest_run_date = scoring_runs.get_latest_run_date(
        scores.filter(isnotnull("score"))
    )
    merge_scoring_runs(
        store, scores.filter(col("snapshot_date") < lit(latest_run_date))
    )
    return merge_scoring_runs(store, scores)
