"""Queries that evaluate external churn scores and identify at-risk customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import daily, evaluation, risk, scoring_runs, segments, views
from tillsight.operators.views import Selection
from tillsight.queries.tables import load_cleaned_lines, query, table
from tillsight.queries.trading import STANDING_VIEW
from tillsight.runtime import create_scratch_dir
from tillsight.settings import Settings
from tillsight.sources.csv_files import read_call_list, write_call_list


def latest_ranking(spark: SparkSession, data_dir: str) -> tuple[DataFrame, date | None]:
    """Return the risk ranking and date of the latest scoring run."""
    scores = table(spark, data_dir, "risk_scores")
    run_date = scoring_runs.get_latest_run_date(scores)
    return (
        scoring_runs.rank_external_scores(
            load_cleaned_lines(spark, data_dir), scores, run_date
        ),
        run_date,
    )


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.with_segments(latest_ranking(spark, data_dir)[0])


def _load_scores_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = table(spark, data_dir, "risk_scores")
    return scoring_runs.scores_with_outcomes(
        load_cleaned_lines(spark, data_dir), scores
    )


@query
def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for each scoring run with known outcomes."""
    return evaluation.ranking_quality(
        _load_scores_with_outcomes(spark, data_dir), ["snapshot_date"]
    )


@query
def decile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-decile precision, recall and lift, plus the calibration gap, per labelled run."""
    return evaluation.decile_metrics(
        _load_scores_with_outcomes(spark, data_dir), ["snapshot_date"]
    )


@query
def rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rank stability between consecutive scoring runs."""
    return scoring_runs.rank_stability(table(spark, data_dir, "risk_scores"))


@query
def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active customers by their latest score and flag the top decile as at risk."""
    return latest_ranking(spark, data_dir)[0]


@query
def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical revenue from at-risk customers."""
    return risk.revenue_at_risk(*latest_ranking(spark, data_dir))


@query
def top_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five at-risk customers by trailing-year revenue."""
    return risk.top_at_risk(latest_ranking(spark, data_dir)[0])


@query
def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ranked customer's RFM quartile scores and segment."""
    return _segmented(spark, data_dir).select(
        "customer_id", "r_score", "f_score", "m_score", "rfm_total", "segment"
    )


@query
def risk_pool(
    spark: SparkSession, data_dir: str, selection: Selection = STANDING_VIEW
) -> DataFrame:
    """Return all ranked customers in the selected regions and segments, whether at risk or not."""
    return views.risk_pool(_segmented(spark, data_dir), selection).select(
        "customer_id", "region", "segment", "risk_rank", "at_risk", "revenue_365d"
    )


@query
def segment_summary(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the customer count, trailing-year revenue and at-risk count per segment."""
    return segments.segment_summary(
        views.risk_pool(_segmented(spark, data_dir), selection)
    )


@query
def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer segment transitions from the previous scoring run to the latest."""
    scores = table(spark, data_dir, "risk_scores")
    return scoring_runs.latest_segment_migration(
        load_cleaned_lines(spark, data_dir), scores
    )


@query
def customer_vs_median(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compare each at-risk customer's recency and order count with the customer medians."""
    ranking, _ = latest_ranking(spark, data_dir)
    if selection.segments:
        ranking = segments.with_segments(ranking)
    return risk.customer_vs_median(views.risk_pool(ranking, selection))


@query
def executive_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = STANDING_VIEW
) -> DataFrame:
    """Return headline sales and risk KPIs for the selected dates, regions and segments."""
    daily_by_region = daily.daily_by_region(load_cleaned_lines(spark, data_dir))
    segmented = _segmented(spark, data_dir)
    return views.executive_kpis(
        daily_by_region, segmented, selection, Settings.currency
    )


@query
def call_list_export(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Export at-risk customers to CSV, most valuable first, and read the export back."""
    ranking, run_date = latest_ranking(spark, data_dir)
    call_list = views.call_list(
        views.risk_pool(segments.with_segments(ranking), selection)
    )
    path = write_call_list(
        call_list, create_scratch_dir(spark, "calls"), run_date, Settings.currency
    )
    return read_call_list(spark, path)
