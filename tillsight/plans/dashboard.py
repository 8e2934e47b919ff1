"""Dashboard views built from the outputs of a completed run, without scanning invoice lines."""

from __future__ import annotations

from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, isnotnull, lit

from tillsight.functions.amounts import total
from tillsight.functions.documents import from_records
from tillsight.operators import products, risk, segments, views
from tillsight.operators.anomalies import DROP, SPIKE
from tillsight.operators.views import Selection
from tillsight.plans import clean_stage
from tillsight.plans.features_stage import (
    DAILY_BY_REGION,
    DAILY_SERIES,
    PRODUCT_SUMMARY,
)
from tillsight.plans.models_stage import (
    ANOMALIES,
    CHURN_SCORES,
    DAILY_BASELINE,
    MODEL_METRICS,
)
from tillsight.plans.report_stage import (
    LATEST_METRICS,
    LATEST_NARRATIVE,
    summarize_latest_report,
)
from tillsight.runtime import run_concurrently
from tillsight.settings import Settings
from tillsight.sources.csv_files import write_call_list
from tillsight.sources.store import Store

# Maps each published table to the column summed for its control total.
CONTROL_COLUMNS = {
    "trend": "revenue",
    "rolling_baseline": "expected_revenue",
    "spikes": "revenue",
    "drops": "revenue",
    "pool": "monetary",
    "call_list": "revenue_365d",
    "segment_summary": "ttm_revenue",
    "top_products": "revenue",
    "worst_return_rates": "return_rate",
    "pareto_curve": "cum_share",
    "cleaning_audit": "rows_dropped",
    "null_rates": "null_rate",
    "churn_seasonality": "churn_rate",
    "weekly_narrative": "net_revenue",
    "validation": "roc_auc",
}

_SUMMARY_SCHEMA = (
    "period_start date, period_end date, net_revenue double, narrative string"
)


class Dashboard:
    """Filtered views over a store. Each name in ``VIEWS`` is a method that returns a DataFrame."""

    VIEWS = (
        *CONTROL_COLUMNS,
        "filter_domains",
        "executive_kpis",
        "revenue_trend",
        "customer_vs_median",
        "pareto_cutoff",
        "quality_figures",
        "top_features",
    )

    def __init__(
        self,
        store: Store,
        filters: Selection = Selection(),
        settings: Settings = Settings(),
    ) -> None:
        self.store = store
        self.selection = filters
        self.currency = settings.currency

    def publish(self, target: Store) -> DataFrame:
        """Write the dashboard tables to ``target`` and return row counts and control totals."""

        def write_view(name: str) -> None:
            target.write(name, getattr(self, name)())

        def summarize_view(name: str) -> DataFrame:
            return target.read(name).agg(
                lit(name).alias("view_name"),
                count("*").alias("row_count"),
                total(CONTROL_COLUMNS[name]).cast("double").alias("control_total"),
            )

        # Write this view first because it computes the segment tiers that several others reuse.
        write_view("executive_kpis")
        has_model = "model" in self.store.read_document(MODEL_METRICS).columns
        view_names = (
            [*CONTROL_COLUMNS, "top_features"] if has_model else CONTROL_COLUMNS
        )
        run_concurrently(
            target.spark, *(partial(write_view, name) for name in view_names)
        )
        return reduce(DataFrame.union, map(summarize_view, CONTROL_COLUMNS))

    @cached_property
    def _segmented(self) -> DataFrame:
        return segments.with_segments(self.store.read(CHURN_SCORES))

    def _judged_days(self, table_name: str) -> DataFrame:
        """Return the baseline or anomaly rows for the selected dates.

        Anomalies are detected on business-wide totals, so a region filter yields no rows.
        """
        days = views.filter_selected_days(self.store.read(table_name), self.selection)
        return days.filter(lit(not self.selection.regions)).orderBy("trading_day")

    def filter_domains(self) -> DataFrame:
        return views.filter_domains(
            self.store.read(DAILY_SERIES), self.store.read(DAILY_BY_REGION)
        )

    def executive_kpis(self) -> DataFrame:
        daily_by_region = self.store.read(DAILY_BY_REGION)
        return views.executive_kpis(
            daily_by_region, self._segmented, self.selection, self.currency
        )

    def trend(self) -> DataFrame:
        daily_by_region = self.store.read(DAILY_BY_REGION)
        return views.filtered_daily_rollup(daily_by_region, self.selection).orderBy(
            "trading_day"
        )

    def revenue_trend(self) -> DataFrame:
        daily_by_region = self.store.read(DAILY_BY_REGION)
        baseline = self.store.read(DAILY_BASELINE)
        return views.revenue_trend(daily_by_region, baseline, self.selection).orderBy(
            "trading_day"
        )

    def rolling_baseline(self) -> DataFrame:
        return self._judged_days(DAILY_BASELINE)

    def spikes(self) -> DataFrame:
        return self._judged_days(ANOMALIES).filter(col("direction") == SPIKE)

    def drops(self) -> DataFrame:
        return self._judged_days(ANOMALIES).filter(col("direction") == DROP)

    def weekly_narrative(self) -> DataFrame:
        """Return the stored summary, or an empty DataFrame if the report stage has not run."""
        empty = from_records(self.store.spark, [], _SUMMARY_SCHEMA)
        has_report = self.store.has(LATEST_METRICS) and self.store.has(LATEST_NARRATIVE)
        return (
            summarize_latest_report(self.store).select(empty.columns)
            if has_report
            else empty
        )

    def pool(self) -> DataFrame:
        return views.risk_pool(self._segmented, self.selection)

    def segment_summary(self) -> DataFrame:
        return segments.segment_summary(self.pool()).orderBy("tier_order")

    def call_list(self) -> DataFrame:
        return views.call_list(self.pool())

    def export_call_list(self, output_dir: str) -> str:
        """Write the call list as CSV under ``output_dir`` and return the output path."""
        scoring_date = (
            self.store.read(CHURN_SCORES).agg(F.max("snapshot_date")).first()[0]
        )
        return write_call_list(
            self.call_list(), output_dir, scoring_date, self.currency
        )

    def customer_vs_median(self) -> DataFrame:
        return risk.customer_vs_median(self.pool())

    def top_products(self) -> DataFrame:
        summary = self.store.read(PRODUCT_SUMMARY)
        return products.top_products(summary, self.selection.listed_products)

    def worst_return_rates(self) -> DataFrame:
        summary = self.store.read(PRODUCT_SUMMARY)
        return products.worst_return_rates(summary, self.selection.listed_products)

    def pareto_curve(self) -> DataFrame:
        return products.pareto_curve(self.store.read(PRODUCT_SUMMARY)).orderBy(
            "revenue_rank"
        )

    def pareto_cutoff(self) -> DataFrame:
        return products.pareto_cutoff(self.store.read(PRODUCT_SUMMARY))

    def quality_figures(self) -> DataFrame:
        return clean_stage.quality_figures(self.store)

    def cleaning_audit(self) -> DataFrame:
        return clean_stage.read_rule_audit(self.store)

    def null_rates(self) -> DataFrame:
        return clean_stage.read_null_rates(self.store).filter(col("stage") == "cleaned")

    def validation(self) -> DataFrame:
        """Return out-of-time ranking metrics for external scores if evaluated, else the model's."""
        report = self.store.read_document(MODEL_METRICS)
        if "delivered_scores" in report.columns:
            return report.filter(isnotnull("delivered_scores")).select(
                "delivered_scores.*"
            )
        if "model" not in report.columns:
            return from_records(
                self.store.spark, [], "snapshot_date date, roc_auc double"
            )
        validation_date = col("model.validation_snapshot").alias("snapshot_date")
        return report.select(validation_date, "model.validation.*")

    def top_features(self) -> DataFrame:
        report = self.store.read_document(MODEL_METRICS)
        return validation.top_features(
            report.select(inline("model.feature_importance"))
        )

    def churn_seasonality(self) -> DataFrame:
        return self.store.read_document(MODEL_METRICS).select(inline("seasonality"))
