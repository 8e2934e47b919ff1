"""Operators on per-run churn scores, with columns ``customer_id``, ``snapshot_date`` and ``score``.

There is at most one run a day, so a list of runs, or a table with one row per run, stays small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    sqrt,
    when,
)

from tillsight.functions.amounts import decimal_literal, coalesce_zero, ratio
from tillsight.functions.dates import date_array, invoice_day
from tillsight.operators.activity import churn_labels
from tillsight.operators.daily import get_sales_date_range
from tillsight.operators.joins import skew_aware_join, bloom_prefilter
from tillsight.operators.ordering import FrameExtent, running_sum, scan
from tillsight.operators.risk import risk_ranking
from tillsight.operators.segments import segment_migration, with_segments
from tillsight.operators.snapshots import purchase_profiles
from tillsight.runtime import run_concurrently, materialize
from tillsight.settings import Settings, SnapshotSettings

SCORE_KEY = ["customer_id", "snapshot_date"]


def clean_scores(scores: DataFrame) -> DataFrame:
    """Drop null scores and deduplicate, keeping the highest score per customer and run."""
    return (
        scores.filter(isnotnull("score"))
        .groupBy(*SCORE_KEY)
        .agg(F.max("score").alias("score"))
    )


def get_run_dates(scores: DataFrame) -> list[date]:
    return sorted(
        row.snapshot_date for row in scores.select("snapshot_date").distinct().collect()
    )


def get_latest_run_date(scores: DataFrame) -> date | None:
    return scores.agg(F.max("snapshot_date")).first()[0]


def _run_number(run_dates: Sequence[date]) -> Column:
    return array_position(date_array(run_dates), col("snapshot_date")).cast("int")


def join_external_scores(snapshots: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join scores to snapshots by customer and date, as ``churn_probability``."""
    probabilities = clean_scores(scores).withColumnRenamed("score", "churn_probability")
    return snapshots.join(probabilities, SCORE_KEY)


def rank_external_scores(
    lines: DataFrame,
    scores: DataFrame,
    run_date: date | None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the risk ranking for one run, covering the customers active on its date.

    Lines on or after the run date, and nearly all lines of unscored customers, are filtered out
    before any shuffle.
    """
    run_scores = scores.filter(col("snapshot_date") == lit(run_date))
    filtered_lines = bloom_prefilter(
        lines.filter(invoice_day() < lit(run_date)), run_scores, ["customer_id"]
    )
    snapshot = purchase_profiles(
        filtered_lines, [run_date] if run_date else [], settings.snapshots
    )
    return risk_ranking(
        join_external_scores(snapshot, run_scores), settings.model.at_risk_share
    )


def latest_segment_migration(
    lines: DataFrame, scores: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Summarize customer segment transitions between the two most recent runs."""
    run_dates = get_run_dates(scores)[-2:]
    snapshots = purchase_profiles(lines, run_dates, settings.snapshots)
    scored = materialize(
        join_external_scores(
            snapshots, scores.filter(col("snapshot_date").isin(run_dates))
        )
    )

    def segment_customers(run_date: date | None) -> DataFrame:
        run_snapshot = scored.filter(col("snapshot_date") == lit(run_date))
        return with_segments(risk_ranking(run_snapshot, settings.model.at_risk_share))

    *_, previous_date, latest_date = None, None, *run_dates
    jobs = partial(segment_customers, previous_date), partial(
        segment_customers, latest_date
    )
    return segment_migration(*run_concurrently(lines.sparkSession, *jobs))


def scores_with_outcomes(
    lines: DataFrame, scores: DataFrame, settings: SnapshotSettings = SnapshotSettings()
) -> DataFrame:
    """Join scores to ``churned`` labels for runs whose churn window has closed.

    Only customers who were active on the run date are included.
    """
    date_range = get_sales_date_range(lines)
    churn_window = timedelta(days=settings.churn_window_days)
    closed_runs = [
        run
        for run in get_run_dates(scores)
        if date_range and run <= date_range[1] - churn_window
    ]
    return churn_labels(lines, closed_runs, settings).join(
        clean_scores(scores), SCORE_KEY
    )


def _score_distribution(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each distinct score's count, descending cumulative count and group total."""
    score_counts = scores.groupBy(*by, "score").agg(count("*").alias("tied"))
    aggregates = {
        "reached": running_sum("tied"),
        "scored": running_sum("tied", FrameExtent.WHOLE),
    }
    return scan(score_counts, by, [desc("score")], aggregates)


def filter_at_risk_by_run(scores: DataFrame, at_risk_share: float = 0.10) -> DataFrame:
    """Keep scores at or above their run's exact, interpolated ``1 - at_risk_share`` quantile."""
    valid_scores = clean_scores(scores)
    thresholds = (
        _score_distribution(valid_scores, ["snapshot_date"])
        .filter(
            col("reached") > floor(decimal_literal(at_risk_share) * (col("scored") - 1))
        )
        .groupBy("snapshot_date")
        .agg(F.max("score").alias("edge"))
    )
    return (
        valid_scores.join(broadcast(thresholds), "snapshot_date")
        .filter(col("score") >= col("edge"))
        .select(*SCORE_KEY, "score")
    )


def rank_stability(scores: DataFrame) -> DataFrame:
    """Compute Spearman's correlation between consecutive runs, over customers scored in both."""
    valid_scores = clean_scores(scores)
    previous_date = lag("snapshot_date").over(Window.orderBy("snapshot_date"))
    run_pairs = materialize(
        valid_scores.select("snapshot_date")
        .distinct()
        .withColumn("previous_date", previous_date)
        .filter(isnotnull("previous_date"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    score_pairs = materialize(
        valid_scores.select(
            *SCORE_KEY,
            lag("snapshot_date").over(customer_window).alias("previous_date"),
            col("score").alias("current"),
            lag("score").over(customer_window).alias("previous"),
        ).join(broadcast(run_pairs), run_pairs.columns, "left_semi")
    )

    sides = ["current", "previous"]
    unpivoted_scores = score_pairs.unpivot("snapshot_date", sides, "side", "score")
    distribution = materialize(
        _score_distribution(unpivoted_scores, ["snapshot_date", "side"])
    )
    # Twice the difference between a tie group's mean rank and the overall mean rank.
    centred_rank = (2 * col("reached") - col("tied") - col("scored")).cast("double")
    for side in sides:
        ranks = distribution.filter(col("side") == side).select(
            "snapshot_date",
            col("score").alias(side),
            centred_rank.alias(f"{side}_rank"),
        )
        score_pairs = skew_aware_join(
            score_pairs, ranks, ["snapshot_date", side], spread_by="customer_id"
        )

    curr_rank = col("current_rank")
    prev_rank = col("previous_rank")
    denominator = sqrt(F.sum(curr_rank * curr_rank) * F.sum(prev_rank * prev_rank))
    metrics = score_pairs.groupBy("snapshot_date").agg(
        count("*").alias("customers"),
        ratio(F.sum(curr_rank * prev_rank), denominator).alias("rank_correlation"),
        avg("current").alias("mean_score"),
        avg("previous").alias("previous_mean_score"),
    )
    return run_pairs.join(metrics, "snapshot_date", "left").fillna(0, "customers")


def call_list_history(flagged: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer and interval of consecutive flagged runs.

    Open intervals have a null ``valid_to``.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("run")
    return (
        flagged.withColumn("run", _run_number(run_dates))
        .withColumn("stretch", col("run") - row_number().over(customer_window))
        .groupBy("customer_id", "stretch")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            get(date_array(run_dates), F.max("run")).alias("valid_to"),
            count("*").alias("runs"),
            F.max("score").alias("peak_score"),
        )
        .drop("stretch")
    )


def compute_history_changes(
    history: DataFrame, flagged: DataFrame, run_date: date
) -> DataFrame:
    """Return the intervals the next run opens, extends or closes, given its ``flagged`` customers."""
    is_flagged = isnotnull("score")
    return (
        history.filter(isnull("valid_to"))
        .join(flagged.select("customer_id", "score"), "customer_id", "full")
        .select(
            "customer_id",
            coalesce("valid_from", lit(run_date)).alias("valid_from"),
            when(~is_flagged, run_date).alias("valid_to"),
            (coalesce_zero("runs") + is_flagged.cast("long")).alias("runs"),
            greatest("peak_score", "score").alias("peak_score"),
        )
    )
