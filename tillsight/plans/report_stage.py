"""Report stage: build the period's metrics and narrative summary from stored outputs only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size

from tillsight.functions.documents import as_struct
from tillsight.operators.narrative import build_period_report, with_customer_risk
from tillsight.plans.features_stage import DAILY_SERIES
from tillsight.plans.models_stage import ANOMALIES, CHURN_SCORES, MODEL_METRICS
from tillsight.plans.narration import generate_narrative
from tillsight.settings import Settings
from tillsight.sources.ledger import TABLE_BY_KIND, Ledger
from tillsight.sources.store import Store

LATEST_METRICS = "latest_metrics"
LATEST_NARRATIVE = "latest_narrative"
REPORT_ARCHIVE = "reports"


def run_report(store: Store, settings: Settings = Settings()) -> DataFrame:
    """Write the latest period's metrics and narrative, and return a one-row summary.

    Both are also archived by period end date. Rerunning a period overwrites its report. Reports
    for other periods are never updated, even if late-arriving data has changed their metrics.
    """
    store.require(
        *TABLE_BY_KIND.values(), DAILY_SERIES, ANOMALIES, CHURN_SCORES, MODEL_METRICS
    )
    risk = store.read_document(MODEL_METRICS).select(
        "risk.*", col("method_note").alias("basis")
    )
    lines = Ledger(store).read()
    daily = store.read(DAILY_SERIES)
    anomalies = store.read(ANOMALIES)
    sales_report = build_period_report(lines, daily, anomalies, settings)
    report = with_customer_risk(
        sales_report, store.read(CHURN_SCORES), risk, settings.report.top_n
    )
    store.write_document(LATEST_METRICS, report)
    summary = generate_narrative(store.read_document(LATEST_METRICS), settings.narrator)
    store.write_document(LATEST_NARRATIVE, summary)
    period_end = store.read_document(LATEST_METRICS).select("period.end").first()[0]
    if period_end:
        store.write_document(
            f"{REPORT_ARCHIVE}/{period_end}", _read_latest_report(store)
        )
    return summarize_latest_report(store)


def _read_latest_report(store: Store) -> DataFrame:
    summary = as_struct(store.read_document(LATEST_NARRATIVE))
    return store.read_document(LATEST_METRICS).withColumn("summary", summary)


def sales_metric_columns() -> list[Column]:
    """Return a report's headline sales metrics as flattened columns."""
    metrics = {
        "period_start": col("period.start"),
        "period_end": col("period.end"),
        "net_revenue": col("headline.net_revenue.current"),
        "net_delta_pct": col("headline.net_revenue.delta"),
        "gross_revenue": col("headline.gross_revenue.current"),
        "orders": col("headline.orders.current").cast("long"),
        "active_customers": col("headline.active_customers.current").cast("long"),
        "concentration_flagged": col("order_concentration.flagged"),
        "largest_order_share_pct": col("order_concentration.largest_order_share_pct"),
        "likely_cancelled": col("order_concentration.likely_cancelled"),
        "n_anomalies": size("anomalies_in_period").cast("long"),
        "top_gaining": get("top_products_gaining.product_id", 0),
        "top_declining": get("top_products_declining.product_id", 0),
    }
    return [column.alias(name) for name, column in metrics.items()]


def _flatten_reports(reports: DataFrame) -> DataFrame:
    return reports.select(
        *sales_metric_columns(),
        "customer_risk.at_risk_customers",
        "customer_risk.revenue_at_risk_ttm",
        get("customer_risk.top_at_risk.customer_id", 0).alias("top_at_risk_customer"),
        "summary.narrative",
    )


def summarize_latest_report(store: Store) -> DataFrame:
    """Flatten the latest metrics and narrative documents into a single row."""
    return _flatten_reports(_read_latest_report(store))


def summarize_archived_reports(store: Store) -> DataFrame:
    """Return one flattened row per archived period, with its metrics as reported at the time."""
    names = store.outputs_in(REPORT_ARCHIVE)
    metrics = _flatten_reports(
        store.read_document(*names) if names else _read_latest_report(store).limit(0)
    )
    latest_period_end = (
        store.read_document(LATEST_METRICS).select("period.end").scalar()
    )
    period_cols = ["period_end", "period_start"]
    is_latest = col("period_end").eqNullSafe(latest_period_end).alias("is_latest")
    return metrics.select(*period_cols, is_latest, *metrics.drop(*period_cols).columns)
