"""Models stage: compute churn scores, anomalies and a model report from stored features."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, get, lit

from tillsight.functions.amounts import money_as_double
from tillsight.functions.documents import (
    as_sorted_array,
    as_struct,
    build_document,
    record,
)
from tillsight.operators import anomalies, evaluation, risk, scoring_runs, validation
from tillsight.operators.activity import churn_labels, churn_seasonality
from tillsight.operators.churn import ChurnModel
from tillsight.operators.cutoffs import TRAIN, VALIDATION, snapshot_calendar
from tillsight.plans.features_stage import (
    DAILY_SERIES,
    SCORING_FRAME,
    TRAIN_PANEL,
    VAL_PANEL,
)
from tillsight.runtime import run_concurrently, materialize
from tillsight.settings import Settings
from tillsight.sources.ledger import Ledger
from tillsight.sources.models import latest_model, load_model, save_model
from tillsight.sources.store import Store

CHURN_SCORES = "churn_scores"
DAILY_BASELINE = "daily_baseline"
ANOMALIES = "anomalies"
MODEL_METRICS = "model_metrics"
# The training-time report is stored with its model because later runs cannot reproduce it.
FIT_REPORT = "report"

METHOD_NOTE = (
    "Scores only order customers, because their level drifts with the season. Revenue at risk is "
    "what the flagged customers spent in the past 365 days; it is no forecast of loss."
)


def run_models(store: Store, settings: Settings = Settings()) -> DataFrame:
    """Train and evaluate the churn model, score current customers, and detect daily anomalies."""
    store.require(TRAIN_PANEL, VAL_PANEL, SCORING_FRAME, DAILY_SERIES)
    spark = store.spark
    model_settings = settings.model
    train = store.read(TRAIN_PANEL)
    holdout = store.read(VAL_PANEL)
    scoring_date = _last_trading_day(store)

    model, _ = run_concurrently(
        spark,
        partial(ChurnModel.fit, train, model_settings),
        partial(detect_anomalies, store, settings),
    )
    metrics, importance, *_ = run_concurrently(
        spark,
        lambda: materialize(
            validation.panel_metrics(model, train.unionByName(holdout), model_settings)
        ),
        partial(validation.permutation_importance, model, holdout, model_settings),
        partial(_write_scores, store, model, settings),
        partial(save_model, store, model),
    )

    def get_panel_metrics(panel: str) -> Column:
        return as_struct(metrics.filter(col("panel") == panel).drop("panel"))

    report = build_document(
        spark,
        model=record(
            train=get_panel_metrics(TRAIN),
            validation=get_panel_metrics(VALIDATION),
            validation_snapshot=scoring_date
            - timedelta(days=settings.snapshots.churn_window_days),
            n_train_rows=train.agg(count("*")).scalar(),
            n_train_snapshots=train.agg(count_distinct("snapshot_date")).scalar(),
            feature_importance=as_sorted_array(importance, "position"),
        ),
        risk=_risk_section(store, scoring_date, settings),
        seasonality=as_sorted_array(
            churn_seasonality(train, settings.snapshots), "snapshot_date"
        ),
        anomalies=_anomaly_section(store),
        method_note=METHOD_NOTE,
    )
    fit_report_path = f"{latest_model(store)}/{FIT_REPORT}"
    store.write_document(fit_report_path, report)
    store.write_document(MODEL_METRICS, store.read_document(fit_report_path))
    return model_figures(store)


def detect_anomalies(store: Store, settings: Settings = Settings()) -> None:
    baseline = anomalies.rolling_baseline(
        store.read(DAILY_SERIES), settings=settings.anomaly
    )
    store.write(DAILY_BASELINE, baseline)
    store.write(ANOMALIES, anomalies.revenue_anomalies(store.read(DAILY_BASELINE)))


def _last_trading_day(store: Store) -> date | None:
    return store.read(DAILY_SERIES).agg(F.max("trading_day")).first()[0]


def _write_scores(store: Store, model: ChurnModel, settings: Settings) -> None:
    predictions = model.predict(store.read(SCORING_FRAME))
    store.write(
        CHURN_SCORES, risk.risk_ranking(predictions, settings.model.at_risk_share)
    )


def _risk_section(
    store: Store, scoring_date: date | None, settings: Settings
) -> Column:
    ranking = store.read(CHURN_SCORES)
    at_risk_share = settings.model.at_risk_share
    return as_struct(
        money_as_double(risk.revenue_at_risk(ranking, scoring_date, at_risk_share))
    )


def _anomaly_section(store: Store) -> Column:
    return as_struct(anomalies.anomaly_summary(store.read(DAILY_BASELINE)))


def _update_model_report(
    store: Store, *stale_sections: str, **sections: Column
) -> None:
    """Drop, replace or add sections of the model report, leaving the rest unchanged."""
    if store.has(MODEL_METRICS):
        report = store.read_document(MODEL_METRICS)
    elif model_path := latest_model(store):
        report = store.read_document(f"{model_path}/{FIT_REPORT}")
    else:
        report = build_document(store.spark, method_note=METHOD_NOTE)
    store.write_document(
        MODEL_METRICS, materialize(report.drop(*stale_sections).withColumns(sections))
    )


def _read_risk_summary(store: Store) -> DataFrame:
    return store.read_document(MODEL_METRICS).select("risk.*")


def rescore(store: Store, settings: Settings = Settings()) -> DataFrame:
    """Refresh churn scores and anomalies without retraining, and return the new risk summary."""
    run_concurrently(
        store.spark,
        partial(_write_scores, store, load_model(store), settings),
        partial(detect_anomalies, store, settings),
    )
    risk_section = _risk_section(store, _last_trading_day(store), settings)
    _update_model_report(
        store, "delivered_scores", risk=risk_section, anomalies=_anomaly_section(store)
    )
    return _read_risk_summary(store)


def import_scores(
    store: Store, scores: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Rank customers by the latest external scoring run and return the new risk summary."""
    scoring_date = scoring_runs.get_latest_run_date(scores)
    ranking = scoring_runs.rank_external_scores(
        Ledger(store).read(), scores, scoring_date, settings
    )
    store.write(CHURN_SCORES, ranking)
    _update_model_report(store, risk=_risk_section(store, scoring_date, settings))
    return _read_risk_summary(store)


def evaluate_external_scores(
    store: Store, scores: DataFrame, settings: Settings = Settings()
) -> None:
    """Add external score metrics and churn seasonality to the model report.

    The metrics cover the latest run whose churn window has closed.
    """
    lines = Ledger(store).read()
    group_keys = ["snapshot_date"]
    outcomes = materialize(
        scoring_runs.scores_with_outcomes(lines, scores, settings.snapshots)
    )
    latest_outcomes = outcomes.filter(
        col("snapshot_date") == lit(scoring_runs.get_latest_run_date(outcomes))
    )
    decile_metrics = evaluation.decile_metrics(
        latest_outcomes, group_keys, settings.model.at_risk_share
    )
    calendar = snapshot_calendar(lines, settings.snapshots).filter(
        col("panel") == TRAIN
    )
    labels = churn_labels(
        lines, scoring_runs.get_run_dates(calendar), settings.snapshots
    )
    _update_model_report(
        store,
        delivered_scores=as_struct(
            evaluation.ranking_quality(latest_outcomes, group_keys).join(
                decile_metrics, group_keys
            )
        ),
        seasonality=as_sorted_array(
            churn_seasonality(labels, settings.snapshots), "snapshot_date"
        ),
    )


def model_figures(store: Store) -> DataFrame:
    """Return the stored model report's key metrics as a single flattened row."""
    return store.read_document(MODEL_METRICS).select(
        "model.validation_snapshot",
        "risk.scoring_snapshot",
        "model.n_train_rows",
        "model.n_train_snapshots",
        col("model.validation.roc_auc").alias("validation_auc"),
        col("model.validation.lift_at_decile").alias("validation_lift"),
        get("model.feature_importance", 0)["feature"].alias("top_feature"),
        "risk.customers_scored",
        "risk.at_risk_customers",
        "risk.revenue_at_risk_ttm",
        "risk.ttm_revenue_all_customers",
        "anomalies.*",
    )
