"""Incrementally maintain the call list membership history across scoring runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, least, lit

from tillsight.operators import scoring_runs
from tillsight.runtime import materialize
from tillsight.settings import ModelSettings
from tillsight.sources.keyed_table import DELETED_COLUMN, KeyedTable
from tillsight.sources.store import Store

CALL_LIST_HISTORY = "call_list_history"
# Flagged customers per merge, kept to recompute peaks when a late-arriving run splits an interval.
CALL_LIST_FLAGS = "call_list_flags"

_HISTORY_KEY = ["customer_id", "valid_from"]
_RUN_MARKER_PREFIX = "_RUN_"


def merge_scoring_runs(
    store: Store, scores: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Upsert new scoring runs into the call list history and return the updated history.

    Runs may arrive out of order and in batches of any size. Only intervals that extend past the
    earliest new run are written. The merge is idempotent: already merged runs are skipped.
    """
    history = KeyedTable(store.spark, store.path(CALL_LIST_HISTORY), _HISTORY_KEY)
    version = 0 if history.version() is None else history.version() + 1
    *prior_tables, new_table = (
        f"{CALL_LIST_FLAGS}/{number:06d}" for number in range(version + 1)
    )
    merged_runs = {
        date.fromisoformat(run)
        for name in prior_tables
        for run in store.marks(name, _RUN_MARKER_PREFIX)
    }
    new_runs = sorted(
        set(scoring_runs.get_run_dates(scores.filter(isnotnull("score")))) - merged_runs
    )
    if prior_tables and not new_runs:
        return history.read()

    new_scores = scores.filter(col("snapshot_date").isin(new_runs))
    store.write(
        new_table,
        scoring_runs.filter_at_risk_by_run(new_scores, settings.at_risk_share),
    )
    for run in new_runs:
        store.mark(new_table, f"{_RUN_MARKER_PREFIX}{run}")

    all_runs = sorted(merged_runs.union(new_runs))
    if not prior_tables:
        changes = scoring_runs.call_list_history(store.read(new_table), all_runs)
    elif new_runs == all_runs[-1:]:
        changes = scoring_runs.compute_history_changes(
            history.read(), store.read(new_table), all_runs[-1]
        )
    else:
        changes = _recompute_intervals(
            history.read(), store.read(new_table, *prior_tables), all_runs, new_runs[0]
        )
    history.upsert(changes, version)
    return history.read()


def _recompute_intervals(
    history: DataFrame, flagged: DataFrame, run_dates: list[date], since: date
) -> DataFrame:
    """Recompute the intervals that extend past ``since`` and mark obsolete ones as deleted."""
    affected_intervals = materialize(
        history.filter(isnull("valid_to") | (col("valid_to") > since))
    )
    start_dates = affected_intervals.groupBy("customer_id").agg(
        F.min("valid_from").alias("start")
    )
    affected_flags = flagged.join(start_dates, "customer_id", "left").filter(
        col("snapshot_date") >= least("start", lit(since))
    )
    intervals = scoring_runs.call_list_history(affected_flags, run_dates)
    changes = intervals.join(
        affected_intervals.select(_HISTORY_KEY), _HISTORY_KEY, "full"
    )
    return changes.withColumn(DELETED_COLUMN, isnull("runs"))
